"""Text cleansing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Curly quotes and their straight replacements: left and right single
# quotation marks become an apostrophe, left and right double quotation
# marks become a straight double quote.
CURLY_QUOTES = "‘’“”"
STRAIGHT_QUOTES = "''\"\""


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs stay."""
    return F.trim(_col(c))


def normalize_text(c: str | Column) -> Column:
    """Trim spaces, then straighten curly quotes; other characters stay."""
    return F.translate(trim_spaces(c), CURLY_QUOTES, STRAIGHT_QUOTES)


def blank_to_null(c: str | Column) -> Column:
    """Trim spaces and turn what is left empty into NULL."""
    return F.nullif(trim_spaces(c), F.lit(""))


def upper_code(c: str | Column) -> Column:
    """'Card Payment' -> 'CARD_PAYMENT'; not trimmed."""
    return F.upper(F.translate(_col(c), " ", "_"))


def lower_label(c: str | Column) -> Column:
    """Lower-case a label; not trimmed."""
    return F.lower(_col(c))


def tokens(c: str | Column) -> Column:
    """Distinct maximal runs of Unicode letters and digits, lower-cased."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(_col(c)), F.lit(r"([\p{L}\p{N}]+)"), 1)
    )
