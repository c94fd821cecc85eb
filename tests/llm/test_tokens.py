import random

import pytest
from corpus_rows import ODD_TEXTS, no_documents, odd_documents, prose
from tokenizers import Tokenizer

from spark_ledger.llm.bpe import BytePairs, decode_tokens, encode_texts, vocabulary_path
from spark_ledger.llm.token_counts import count_tokens

PIECES = ["a", "B", "the", "'s", "'ll", " ", "  ", "\n", "\t", "1", "23", "é", "Σ", "ΑΣ", "İ", "!", "...", " ", "\x1c", "中文", "🙂",
          "<|endoftext|>", "<|endo", "́", "²", "_", "\r\n"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_random_texts_encode_as_the_library_does(name):
    library, own, rng = Tokenizer.from_file(vocabulary_path(name)), BytePairs(vocabulary_path(name)), random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(PIECES, k=rng.randint(0, 9)))
        assert own.encode(text) == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_encoding_and_decoding_odd_documents(spark):
    path = vocabulary_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = decode_tokens(encode_texts(odd_documents(spark), path), path).collect()
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.token_ids, row.decoded) == (ids, library.decode(ids, skip_special_tokens=False))
    assert len(rows) == len(ODD_TEXTS)
    assert encode_texts(no_documents(spark), path).count() == 0


def test_counts_match_the_library(spark):
    path = vocabulary_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, "a  b \n c ", " lead", "x\n \ny", "one <|endoftext|> two", prose(1, 300), prose(2, 300)]
    docs = spark.createDataFrame([(t, "old") for t in texts], "text string, n_tokens string")
    for row in count_tokens(docs, path).collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids)
    assert count_tokens(no_documents(spark), path).count() == 0
