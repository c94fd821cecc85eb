"""Joins rows with a table that has one row per key, however uneven the keys are.

A key that a large share of all rows has would send them all to one task.  The
values of such keys are few, so they are shipped to the rows instead, and only
rows of other keys travel to theirs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At most this many keys are shipped to all tasks.  Each remaining key has less than this fraction of all rows.
SHIPPED_KEYS = 1000
#: Keys of fewer rows are never worth shipping.
FEW_ROWS = 10_000
#: One row in so many is read to learn which keys are frequent.  The choice changes the way rows take, not the result.
COUNTED_ROWS = 16
#: Rows that one task takes, about, where there are more than the session's usual number of tasks can share.
TASK_ROWS = 250_000


def unused_name(name: str, *tables: DataFrame) -> str:
    """``name``, with underscores before it until no table has such a column."""
    while any(name in table.columns for table in tables):
        name = f"_{name}"
    return name


def join_lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str], count_column: str,
                few_rows: int = FEW_ROWS) -> DataFrame:
    """``rows`` with the other columns of ``table``, NULL where the key is missing there.

    ``table`` has each combination of ``keys`` once; ``count_column`` tells how
    many rows have it and is not added.  Rows with a NULL key find nothing and
    stay where they are.
    """
    values = [c for c in table.columns if c not in keys and c != count_column]
    shipped, fetched, part = (unused_name(n, rows, table) for n in ("_shipped", "_fetched", "_part"))
    packed = F.struct(*values)
    frequent = table.where(F.col(count_column) > few_rows).orderBy(F.desc(count_column), *keys).limit(SHIPPED_KEYS)
    marked = rows.join(F.broadcast(frequent.select(*keys, packed.alias(shipped))), list(keys), "left")
    settled = F.col(shipped).isNotNull()
    for key in keys:
        settled = settled | F.col(key).isNull()
    # Settled rows keep to the tasks they come from: no key of the table has such a part.
    marked = marked.withColumn(part, F.when(settled, F.spark_partition_id() + 1).otherwise(F.lit(0)))
    # Always 0, but no literal: with one, Spark would drop the column from the keys by which it deals out rows.
    zero = F.least(F.col(count_column), F.lit(0)).cast("int")
    joined = marked.join(table.select(*keys, zero.alias(part), packed.alias(fetched)), [*keys, part], "left")
    found = F.coalesce(shipped, fetched)
    return joined.select(*[F.col(c) for c in rows.columns], *[found[v].alias(v) for v in values])


def split_frequent(rows: DataFrame, prepare: Callable[[DataFrame], DataFrame], keys: Sequence[str],
                   few_rows: int = FEW_ROWS) -> tuple[DataFrame, DataFrame | None]:
    """``prepare(rows)`` in two parts: rows whose ``keys`` few rows share, and the rest, None where there is none.

    Rows with equal keys are always in the same part.  Those of the first are
    dealt out by ``keys``, so they meet in one task; the second needs steps
    that combine rows before they travel.
    """
    key = F.xxhash64(*keys)
    counts = prepare(rows.sample(1 / COUNTED_ROWS, seed=1)).groupBy(key.alias("key")).agg(F.count("*").alias("n"))
    counted, found = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)),
        F.collect_list(F.when(F.col("n") > few_rows / COUNTED_ROWS, F.struct("n", "key")))).first()
    prepared = prepare(rows)
    rare, frequent = prepared, None
    if found:
        is_frequent = key.isin([key for _, key in sorted(found, reverse=True)[:SHIPPED_KEYS]])
        rare, frequent = prepared.where(~is_frequent), prepared.where(is_frequent)
    tasks = counted * COUNTED_ROWS // TASK_ROWS
    if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rare.repartition(tasks, *keys), frequent
    return rare.repartition(*keys), frequent
