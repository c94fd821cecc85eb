"""Token counts of whole texts without keeping their tokens.

Texts are cut at single spaces, where the vocabulary's own splitting always
starts a new token.  Lengths of pieces that are frequent in a sample of the
texts are worked out once and broadcast; a task looks up its pieces there, then
in its worker's cache, and encodes what neither knows.  Nothing is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_ledger.llm.bpe import LONGEST_KEPT, BytePairs, load_vocabulary, ship_vocabulary, shipped_vocabulary, vocabulary_path

#: Most entries of the broadcast table.
FREQUENT_PIECES = 1 << 16
#: The sample that they are drawn from: this many texts, and this much of each.
SAMPLED_TEXTS = 4000
SAMPLED_CHARACTERS = 4096

_ODD_SPACE = re.compile(r" (?=\s|\Z)")
_NEW_PIECE = re.compile(r" (?=\S)")


def pieces_of(text: str) -> list[str]:
    """The text cut at every space before a visible character, without those spaces."""
    return _NEW_PIECE.split(text) if _ODD_SPACE.search(text) else text.split(" ")


def frequent_lengths(texts: DataFrame, vocabulary: BytePairs) -> dict[str, int]:
    """Token counts of pieces that come more than once in a bounded sample of
    the texts, each behind a space.

    Counts of the corpus do not depend on the sample, only the number of pieces
    that tasks have to encode themselves.
    """
    column = texts.columns[0]
    sample = texts.select(F.substring(column, 1, SAMPLED_CHARACTERS).alias("text")).limit(SAMPLED_TEXTS).collect()
    counts = Counter(piece for row in sample for piece in pieces_of(row.text or "")[1:] if len(piece) <= LONGEST_KEPT)
    return {piece: len(vocabulary.encode(" " + piece)) for piece, n in counts.most_common(FREQUENT_PIECES) if n > 1}


class _Lengths(dict):
    """Token counts by piece: the broadcast ones, else those that the worker knows or finds out."""

    def __init__(self, frequent: dict[str, int], vocabulary: BytePairs):
        super().__init__(frequent)
        self._vocabulary = vocabulary

    def __missing__(self, piece: str) -> int:
        return self._vocabulary.piece_lengths[piece]

    def total(self, text: str) -> int:
        pieces = pieces_of(text)
        return len(self._vocabulary.encode(pieces[0])) + sum(map(self.__getitem__, pieces[1:]))


def count_tokens(docs: DataFrame, vocabulary_file: str, text_column: str = "text",
                 count_column: str = "n_tokens") -> DataFrame:
    """Adds the number of tokens of each whole text; null and empty texts have 0.

    The vocabulary must be a byte-level one that keeps spaces with the word
    behind them.  A column that has the new name is replaced.
    """
    spark = docs.sparkSession
    frequent = spark.sparkContext.broadcast(frequent_lengths(docs.select(text_column), load_vocabulary(vocabulary_file)))
    name = ship_vocabulary(spark, vocabulary_file)

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = shipped_vocabulary(name)
        lengths = _Lengths(frequent.value, vocabulary)
        for texts in batches:
            yield pd.Series([lengths.total(text or "") for text in texts], dtype="int64")

    return docs.withColumn(count_column, counted(text_column))


def token_counts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the table ``documents``, marking texts of over 1024 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, vocabulary_path("byte_bpe_50k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))
