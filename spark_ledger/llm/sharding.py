"""A reproducible shuffle of all rows into equal shards.

Rows get global numbers, a keyed permutation of those numbers gives each row
its place in the shuffled order, and the place alone tells shard and slot.  So
any row's shard and slot can be worked out from its number, and the number of
any slot's row from the slot, without storing the shuffled order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_ledger.llm.text_arrays import mix

#: Rows are numbered within this many buckets of a hash.
BUCKETS = 4096
ROUNDS = 6


class RowPermutation:
    """A permutation of 0 to ``size - 1`` that is set by ``seed`` alone.

    A Feistel network permutes the smallest domain of 4**k numbers that holds
    ``size``; a number that lands outside walks on along its cycle until it
    comes back in.
    """

    def __init__(self, size: int, seed: int):
        self.size = size
        self._half = np.uint64(max(1, ((max(size, 2) - 1).bit_length() + 1) // 2))
        self._mask = np.uint64((1 << int(self._half)) - 1)
        with np.errstate(over="ignore"):
            self._keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))

    def _once(self, numbers: np.ndarray, keys: np.ndarray) -> np.ndarray:
        left, right = numbers >> self._half, numbers & self._mask
        for key in keys:
            left, right = right, left ^ (mix(right ^ key) & self._mask)
        return (right << self._half) | left

    def _walk(self, numbers: np.ndarray, keys: np.ndarray) -> np.ndarray:
        places = self._once(numbers.astype(np.uint64), keys)
        outside = np.flatnonzero(places >= self.size)
        while len(outside):
            places[outside] = self._once(places[outside], keys)
            outside = outside[places[outside] >= self.size]
        return places.astype(np.int64)

    def place(self, numbers: np.ndarray) -> np.ndarray:
        """Where each row number goes."""
        return self._walk(numbers, self._keys)

    def number(self, places: np.ndarray) -> np.ndarray:
        """Which row number each place holds; undoes ``place``."""
        return self._walk(places, self._keys[::-1])


def shard_rows(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Adds ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0 without gaps
    in each shard) in a shuffled order.

    Shard sizes differ by one row at most.  The result depends on the rows and
    the seed, not on how the rows are stored or partitioned; rows that are
    equal in every column are interchangeable.  Nulls count as values.  Pass
    narrow rows: a key and what else the shards need.  Columns already named
    ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    kept = [F.col(f"`{c}`") for c in rows.columns]
    bucketed = rows.withColumn("_hash", F.xxhash64(*kept)).withColumn("_bucket", F.pmod("_hash", F.lit(BUCKETS)).cast("int"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in bucketed.groupBy("_bucket").count().collect():
        counts[bucket] = n
    before = np.cumsum(counts) - counts
    permutation = RowPermutation(int(counts.sum()), seed)

    @F.pandas_udf("long")
    def placed(bucket: pd.Series, rank: pd.Series) -> pd.Series:
        return pd.Series(permutation.place(before[bucket.to_numpy()] + rank.to_numpy() - 1))

    in_bucket = F.row_number().over(Window.partitionBy("_bucket").orderBy("_hash", *kept))
    return (bucketed.withColumn("_rank", in_bucket).withColumn("_place", placed("_bucket", "_rank"))
            .select(*kept, (F.col("_place") % shards).cast("int").alias("shard"), F.floor(F.col("_place") / shards).alias("slot")))


def shard_documents_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table ``documents`` dealt into eight shards of equal row counts."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    return shard_rows(rows, 8).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))
