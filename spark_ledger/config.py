"""Build parameters that the ledger's results depend on."""

from __future__ import annotations

from dataclasses import dataclass

from spark_ledger.operators.sizing import DEFAULT_BROADCAST_ROWS


@dataclass(frozen=True)
class LedgerConfig:
    """``calendar_start`` and ``as_of`` bound the daily rate series (both
    included); ``converted_currency`` is the one currency converted to USD
    at the day's rate, all others keep rate 1."""

    calendar_start: str = "2023-01-01"
    as_of: str = "2026-06-30"
    converted_currency: str = "EUR"
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS


DEFAULT_CONFIG = LedgerConfig()
