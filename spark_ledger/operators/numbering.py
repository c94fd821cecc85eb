"""Number identical and near-identical lines so that each gets its own key.

Lines sharing ``keys`` are numbered 1..n in ascending order of the other
columns (code point order, NULLs first).  Exact copies are interchangeable,
so they are first collapsed to one row with a count: a group of copies that
holds a third of all lines is combined map-side instead of landing in one
task.  The running count per key group then gives each distinct line its
first number, and the copies are regenerated.  A line copied more than
``chunk`` times is regenerated in chunks spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1_000_000


def _first_number(keys: Sequence[str], order: Sequence[str]) -> Column:
    """The number of the first copy of each distinct line, from the counts in ``_copies``."""
    before = (
        Window.partitionBy(*keys)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("_copies").over(before), F.lit(0)) + 1


def _copy_numbers() -> Column:
    return F.explode(F.sequence(F.col("_first"), F.col("_first") + F.col("_copies") - 1))


def collapse_gathered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct lines with what ``expand_copies`` needs to number them as ``number_duplicates`` does.

    For rows dealt out by some of ``keys``: they stay in their tasks, so no
    group may have very many rows.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return counted.withColumn("_first", _first_number(keys, [c for c in df.columns if c not in keys]))


def expand_copies(collapsed: DataFrame, id_col: str = "duplicate_id") -> DataFrame:
    """All lines again, numbered in ``id_col``."""
    cols = [c for c in collapsed.columns if c not in ("_copies", "_first")]
    return collapsed.select(*cols, _copy_numbers().alias(id_col)).withColumn(id_col, F.col(id_col).cast("int"))


def number_duplicates(df: DataFrame, keys: Sequence[str], id_col: str = "duplicate_id",
                      chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``id_col`` (int) numbering the lines of each ``keys`` group."""
    cols = df.columns
    order = [c for c in cols if c not in keys]
    base = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    first_number = _first_number(keys, order)
    copies = base.withColumn("_first", first_number)

    regular = copies.where(F.col("_copies") <= chunk).select(
        *cols,
        _copy_numbers().alias(id_col),
    )
    # Only key groups holding a line copied more than ``chunk`` times need
    # the chunked path; normally there are none and the branch is empty.
    hot_keys = base.where(F.col("_copies") > chunk).select(*[F.col(k).alias(f"_h_{k}") for k in keys]).distinct()
    hot_groups = base.join(hot_keys, [F.col(k).eqNullSafe(F.col(f"_h_{k}")) for k in keys], "left_semi")
    hot = (
        hot_groups.withColumn("_first", first_number)
        .where(F.col("_copies") > chunk)
        .select(*cols, "_first", "_copies",
                F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / chunk))).alias("_chunk"))
        .repartition(df.sparkSession.sparkContext.defaultParallelism, *keys, "_chunk")
        .select(
            *cols,
            F.explode(F.sequence(
                F.col("_first") + F.col("_chunk") * chunk,
                F.col("_first") + F.least(F.col("_copies"), (F.col("_chunk") + 1) * chunk) - 1,
            )).alias(id_col),
        )
    )
    return regular.unionByName(hot).withColumn(id_col, F.col(id_col).cast("int"))
