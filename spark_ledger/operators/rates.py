"""Daily series: calendar spine, aligning sparse quotes and filling gaps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUOTE_DATE_FORMAT = "yyyy-MM-dd"


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date,
               col: str = "transaction_date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Its size is fixed by the two bounds, never by the data.
    """
    start, end = _as_date(start), _as_date(end)
    if start > end:
        return spark.range(0).select(F.lit(None).cast("date").alias(col))
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias(col)
    )


def align_quotes(calendar: DataFrame, quotes: DataFrame, date_col: str = "date",
                 value_col: str = "close", col: str = "transaction_date") -> DataFrame:
    """Left join of calendar days to quotes whose date text is that day.

    A day without a quote keeps one row with a NULL value; a day quoted
    twice appears twice; quotes outside the calendar are dropped.
    """
    days = quotes.select(F.try_to_date(F.col(date_col), QUOTE_DATE_FORMAT).alias("_day"),
                         F.col(value_col))
    return (
        calendar.join(days, calendar[col] == days["_day"], "left")
        .select(calendar[col], F.col(value_col))
    )


def forward_fill(df: DataFrame, order: Sequence[str], value_col: str,
                 by: Sequence[str] = (), out_col: str | None = None) -> DataFrame:
    """Carry the last non-NULL value forward in ``order``; leading gaps stay NULL.

    Without ``by`` the window runs in a single task, which suits one
    calendar-bounded series; pass ``by`` to fill many series in parallel.
    """
    w = Window.orderBy(*order) if not by else Window.partitionBy(*by).orderBy(*order)
    w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out_col or value_col, F.last(F.col(value_col), ignorenulls=True).over(w))
