"""Small rows for the corpus operators; all texts are made up for the tests."""

import random

WORDS = "river stone apple cloud green seven paper light house under maple quiet north storm candle bridge".split()

#: Null, empty, blank, tiny and odd texts, repeated rows and one long text.
ODD_TEXTS = [None, "", " \n\t ", "a", "same words here again", "same words here again", "Grüße, 中文 🙂 \x00 é", "x" * 70_000, "word " * 3000]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(words))


def odd_documents(spark):
    """Odd texts with a null id, and columns whose names the operators use too."""
    rows = [(i if i else None, text, f"old {i}", i) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, spans int")


def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")
