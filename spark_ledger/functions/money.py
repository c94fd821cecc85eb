"""Money text to exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spark_ledger.schemas import MONEY


def parse_amount(c: str | Column) -> Column:
    """'-1,234.50' -> -1234.50 as decimal(18,2).

    Every comma is dropped before an exact decimal cast.  Malformed text
    raises under ANSI mode rather than turning into NULL or zero.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(c, ",", "").cast(MONEY)


def round_cents(c: Column) -> Column:
    """Round a decimal half away from zero to two places, as decimal(18,2)."""
    return F.round(c, 2).cast(MONEY)
