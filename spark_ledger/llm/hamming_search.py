"""Exact nearest neighbours among binary codes.

Codes are indexed once for each 16-bit segment.  A search first looks up codes
that equal the query in some segment, then those at one, two and more bits
from it.  Two codes at distance d have a segment in which they differ in at
most d / segments bits, so once all segments were searched up to radius r, no
code within ``segments * (r + 1) - 1`` bits is missing.  A query ends as soon
as its k-th distance is within that.

The rows are indexed in chunks; queries go to all chunks in blocks, and the best
of the chunks' answers are the answer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: About as many rows share an index, and as many queries take one pass over the rows.
CHUNK_ROWS = 1 << 20
QUERY_BLOCK = 50_000
#: Each chunk is searched by this many tasks, each with its part of the queries.
QUERY_PARTS = 12

_BITS = np.bitwise_count(np.arange(1 << 16, dtype=np.uint32))
_MASKS = [np.flatnonzero(_BITS == radius).astype(np.uint16) for radius in range(17)]


def sign_code(vector: Column) -> Column:
    """One bit for each number of a vector, set if it is above 0; a null number
    counts as 0.  The code is filled up with zeros to whole 16-bit segments.
    Null vectors give null."""
    @F.pandas_udf("binary")
    def packed(vectors: pd.Series) -> pd.Series:
        def pack(vector):
            bits = np.packbits(np.nan_to_num(np.asarray(vector, float)) > 0)
            return np.pad(bits, (0, len(bits) % 2)).tobytes()
        return vectors.map(pack, na_action="ignore")
    return packed(vector)


class SegmentIndex:
    """The codes of a chunk, sorted once by each of their segments."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, k: int):
        order = np.lexsort((ids, *codes.T))
        ids, codes = ids[order], codes[order]
        fresh = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]).any(axis=1)))
        rank = np.arange(len(ids)) - np.repeat(fresh, np.diff(np.append(fresh, len(ids))))
        self.ids, self.codes = ids[rank < k], codes[rank < k]  # of equal codes only the k smallest ids can be in an answer
        self._orders = [np.argsort(s, kind="stable") for s in self.codes.T]
        self._bounds = [np.searchsorted(s[o], np.arange((1 << 16) + 1)) for s, o in zip(self.codes.T, self._orders)]

    def search(self, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest codes, ties by id."""
        best_ids, best = self.ids[:0], np.empty(0, np.int64)
        for radius in range(17):
            for segment, (order, bounds) in enumerate(zip(self._orders, self._bounds)):
                values = _MASKS[radius] ^ code[segment]
                low, times = bounds[values], bounds[values.astype(np.int64) + 1] - bounds[values]
                at = order[np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())]
                apart = _BITS[self.codes[at] ^ code]
                new = (apart[:, :segment] > radius).all(axis=1) & (apart[:, segment + 1:] >= radius).all(axis=1)
                distances = apart[new].sum(axis=1, dtype=np.int64)
                best_ids, best = np.concatenate([best_ids, self.ids[at[new]]]), np.concatenate([best, distances])
                if len(best) > k:
                    keep = np.lexsort((best_ids, best))[:k]
                    best_ids, best = best_ids[keep], best[keep]
                if len(best) == k and best.max() <= len(code) * radius + segment:
                    return best_ids, best
        return best_ids, best


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "id", code_column: str = "code") -> DataFrame:
    """The k rows nearest to each query by Hamming distance, as ``query_id``,
    ``rank`` (from 1), ``id`` and ``distance``; ties go to the smaller id.

    A query that is itself a row finds itself.  Codes are binary with a whole
    number of 16-bit segments.  Null ids and codes are left out, as are codes
    of another length than the query's.  Rows that repeat an id count singly.
    Repeated queries are answered once; queries that share an id but not the
    code each get their own answers.  With fewer than k rows all are returned.
    """
    spark = rows.sparkSession
    pick = lambda df: df.select(F.col(id_column).cast("long").alias("id"), F.col(code_column).alias("code")).dropna()
    rows, queries = pick(rows), pick(queries).distinct().withColumn("query", F.xxhash64("code"))
    passes = -(-queries.count() // QUERY_BLOCK)
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("query_id", "query", "id", "distance")])
    found = spark.createDataFrame([], schema)
    for number in range(passes):
        block = queries.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toPandas()
        found = found.unionByName(_search(rows, block, k, schema))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "query").orderBy("distance", "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")


def _segments(codes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(codes), np.uint16).reshape(len(codes), -1)


def _search(rows: DataFrame, queries: pd.DataFrame, k: int, schema: T.StructType) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast((queries.id.to_numpy(), queries["query"].to_numpy(), list(queries.code)))

    def run(key: tuple[pa.Scalar, ...], chunk: pa.Table) -> pa.Table:
        ids, codes = chunk.column("id").to_numpy(), chunk.column("code").to_pylist()
        lengths = np.array([len(c) for c in codes])
        indexes: dict[int, SegmentIndex | None] = {}
        found: list[list[np.ndarray]] = [[], [], [], []]
        for query, number, code in zip(*(column[key[1].as_py()::QUERY_PARTS] for column in shared.value)):
            if len(code) not in indexes:
                of = np.flatnonzero(lengths == len(code))
                indexes[len(code)] = SegmentIndex(ids[of], _segments([codes[i] for i in of]), k) if len(of) and code else None
            if index := indexes[len(code)]:
                near, distances = index.search(_segments([code])[0], k)
                for column, values in zip(found, (np.full(len(near), query), np.full(len(near), number), near, distances)):
                    column.append(values)
        return pa.table([pa.array(np.concatenate([np.empty(0, np.int64), *column])) for column in found], schema.names)

    chunks = -(-rows.count() // CHUNK_ROWS)
    dealt = rows.select("*", F.pmod(F.xxhash64("id", "code"), F.lit(max(chunks, 1))).alias("chunk"),
                        F.explode(F.sequence(F.lit(0), F.lit(QUERY_PARTS - 1))).alias("part"))
    return dealt.groupBy("chunk", "part").applyInArrow(run, schema)


def nearest_embeddings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest rows, by sign code, of every 20th row of the table ``embeddings``."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(rows, rows.where(F.col("id") % 20 == 0))
