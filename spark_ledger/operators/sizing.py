"""Broadcast only what has been measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups of up to this many rows and bytes are shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 64 << 20


def fits(df: DataFrame, max_rows: int, max_bytes: int = BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes of values written as text.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap even when
    the answer is no.
    """
    size = F.octet_length(F.to_json(F.struct("*")))
    rows, written = df.limit(max_rows + 1).select(size.alias("size")).agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    return rows <= max_rows and written <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """``(broadcast(df), True)`` when ``df`` fits, else ``(df, False)``.

    Beyond the bound the caller's join runs as a shuffle join, which adaptive
    execution may still turn into a broadcast once it sees the real size.
    """
    if fits(df, max_rows):
        return F.broadcast(df), True
    return df, False
