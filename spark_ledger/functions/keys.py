"""Surrogate keys: MD5 of hyphen-joined parts, NULL written as a sentinel."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_SENTINEL = "<null>"


def key_part(c: str | Column) -> Column:
    """Text of one key part: dates as yyyy-MM-dd, decimals plainly with their
    scale, integers plainly, NULL as the sentinel."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast(T.StringType()), F.lit(NULL_SENTINEL))


def surrogate_key(*parts: str | Column) -> Column:
    """Lower-case hex MD5 of the parts joined with '-'.

    Each part is cast to text and coalesced to the sentinel first, so that
    (NULL, 'a') and ('a', NULL) give different keys.
    """
    return F.md5(F.concat_ws("-", *[key_part(p) for p in parts]))
