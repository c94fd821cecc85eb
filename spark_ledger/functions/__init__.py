"""Column expressions built only from Spark's own functions.

Every function here takes and returns a ``Column``; none runs Python per
row, so all of them stay inside whole-stage code generation.
"""

from spark_ledger.functions.text import (
    blank_to_null,
    lower_label,
    normalize_text,
    tokens,
    trim_spaces,
    upper_code,
)
from spark_ledger.functions.money import parse_amount, round_cents
from spark_ledger.functions.dates import (
    date_of_timestamp_text,
    month_label,
    month_start,
    parse_us_date,
    period_label,
    period_start,
    try_parse_us_date,
)
from spark_ledger.functions.keys import key_part, surrogate_key
from spark_ledger.functions.patterns import contains_pattern, like_literal

__all__ = [
    "blank_to_null", "contains_pattern", "date_of_timestamp_text", "key_part",
    "like_literal", "lower_label", "month_label", "month_start",
    "normalize_text", "parse_amount", "parse_us_date", "period_label",
    "period_start", "round_cents", "surrogate_key", "tokens", "trim_spaces",
    "try_parse_us_date", "upper_code",
]
