"""Whole-table cleansing steps, for use with ``DataFrame.transform``.

Each step rewrites the named columns in place with a built-in column
expression and leaves every other column alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_ledger import functions as LF
from spark_ledger.functions.dates import GRAINS


def _replace(df: DataFrame, cols: Sequence[str], fn) -> DataFrame:
    return df.withColumns({c: fn(F.col(c)) for c in cols})


def parse_amounts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Money text to exact decimal(18,2); malformed text raises."""
    return _replace(df, cols, LF.parse_amount)


def normalize_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Trim spaces and straighten curly quotes."""
    return _replace(df, cols, LF.normalize_text)


def blank_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Trim spaces; empty text becomes NULL."""
    return _replace(df, cols, LF.blank_to_null)


def normalize_codes(df: DataFrame, upper: Sequence[str] = (), lower: Sequence[str] = ()) -> DataFrame:
    """Upper-case codes with underscores for spaces; lower-case labels."""
    return _replace(_replace(df, upper, LF.upper_code), lower, LF.lower_label)


def split_account_label(df: DataFrame, col: str = "account_name") -> DataFrame:
    """'bank - type - name' into bank_name, account_type and account_name;
    labels with fewer than three parts keep the whole label as the name."""
    parts = F.split(F.col(col), " - ", 3)
    whole = F.size(parts) >= 3
    return df.withColumns({
        "bank_name": F.when(whole, F.get(parts, 0)),
        "account_type": F.when(whole, F.get(parts, 1)),
        "account_name": F.when(whole, F.get(parts, 2)).otherwise(F.col(col)),
    })


def parse_us_dates(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Month/day/year text to a date; bad text raises."""
    return df.withColumn(out or col, LF.parse_us_date(col))


def truncate_to_date(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """'yyyy-MM-dd HH:mm:ss' text to the date of its first ten characters."""
    return _replace(df, cols, LF.date_of_timestamp_text)


def keep_completed(df: DataFrame, state_col: str = "transaction_state") -> DataFrame:
    """Only lines whose state is exactly COMPLETED."""
    return df.where(F.col(state_col) == "COMPLETED")


def add_surrogate_key(df: DataFrame, cols: Sequence[str], out: str = "transaction_key") -> DataFrame:
    return df.withColumn(out, LF.surrogate_key(*cols))


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Merge rows equal in every column (map-side combined)."""
    return df.dropDuplicates()


def add_period(df: DataFrame, grain: str, date_col: str = "transaction_date") -> DataFrame:
    """Add ``period`` (first day of the month, quarter or year) and
    ``period_label`` ('2023-01', '2023Q1' or '2023')."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}")
    start = LF.period_start(date_col, grain)
    return df.withColumn("period", start).withColumn("period_label", LF.period_label(start, grain))
