"""Consecutive positions 1..n in a total order, without a one-task window.

Rows are range-partitioned on the order and sorted within each partition;
each partition's row count gives its starting offset, and a row's position
is that offset plus its index inside the partition.  The ranged rows are
checkpointed first: partition bounds come from a sample, so a second shuffle
could draw them elsewhere than the counts assume.  Only the per-partition
counts (one row per partition) are gathered, so the numbering scales with
the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_ledger.session import checkpoint_dir


def with_position(df: DataFrame, order: Sequence[Column], col: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add ``col`` (bigint) numbering rows 1..n in ``order``.

    The order should be total (tie-break on every column) for positions to
    be repeatable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33))
    )
    checkpoint_dir(spark)
    ranged = ranged.checkpoint()
    offsets = (
        ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
        .select("_pid", "_offset")
    )
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(col, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_pid", "_local", "_offset")
    )
