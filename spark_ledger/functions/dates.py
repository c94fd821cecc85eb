"""Date parsing and calendar periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_DATE_FORMAT = "M/d/yyyy"

# Period grains, their months per step and how a period start is labelled.
GRAINS = {
    "month": (1, "yyyy-MM"),
    "quarter": (3, None),
    "year": (12, "yyyy"),
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_us_date(c: str | Column) -> Column:
    """Month/day/four-digit-year text, padded or not, to a date; bad text raises."""
    return F.to_date(_col(c), US_DATE_FORMAT)


def try_parse_us_date(c: str | Column) -> Column:
    """As ``parse_us_date`` but NULL for text that is not a real day."""
    return F.try_to_date(_col(c), US_DATE_FORMAT)


def date_of_timestamp_text(c: str | Column) -> Column:
    """The date of the first ten characters of 'yyyy-MM-dd HH:mm:ss' text."""
    return F.substring(_col(c), 1, 10).cast("date")


def month_start(c: str | Column) -> Column:
    return F.trunc(_col(c), "month")


def month_label(c: str | Column) -> Column:
    return F.date_format(_col(c), "yyyy-MM")


def period_start(c: str | Column, grain: str) -> Column:
    """First day of the month, quarter or year holding the date."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}")
    return F.trunc(_col(c), grain)


def period_label(start: str | Column, grain: str) -> Column:
    """'2023-01', '2023Q1' or '2023' for a period start."""
    start = _col(start)
    if grain == "quarter":
        return F.concat(F.date_format(start, "yyyy"), F.lit("Q"), F.quarter(start).cast("string"))
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}")
    return F.date_format(start, GRAINS[grain][1])
