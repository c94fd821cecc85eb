"""Value-level views of the cleansing rules.

Each function lists the distinct raw values a rule sees in the statements
beside what the rule makes of them, so a reader can audit one rule at a
time.  Distinct values are found first, so each rule runs once per value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_ledger.functions import (
    blank_to_null,
    lower_label,
    normalize_text,
    parse_amount,
    parse_us_date,
    upper_code,
)
from spark_ledger.sources.tables import LedgerInputs

BOFA_OPTIONAL_FIELDS = ["split_type", "user_description", "memo", "classification", "simple_description"]


def _revolut_tables(inputs: LedgerInputs) -> list[DataFrame]:
    return [inputs.revolut_personal, inputs.revolut_spouse, inputs.revolut_joint]


def _distinct_texts(columns: list[tuple[DataFrame, str]]) -> DataFrame:
    parts = [df.select(F.col(c).alias("raw_text")) for df, c in columns]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.where(F.col("raw_text").isNotNull()).distinct()


def parse_statement_amounts(inputs: LedgerInputs) -> DataFrame:
    """Each distinct money text and its exact two-place value."""
    cols = [(t, c) for t in _revolut_tables(inputs) for c in ("amount", "fee", "balance")]
    cols.append((inputs.bofa_activity, "amount"))
    return _distinct_texts(cols).select("raw_text", parse_amount("raw_text").alias("value"))


def normalize_descriptions(inputs: LedgerInputs) -> DataFrame:
    """Each distinct description text and its cleaned form."""
    cols = [(t, "description") for t in _revolut_tables(inputs)]
    cols.append((inputs.bofa_activity, "original_description"))
    return _distinct_texts(cols).select("raw_text", normalize_text("raw_text").alias("cleaned"))


def blank_optional_fields(bofa: DataFrame) -> DataFrame:
    """Each optional BofA field's distinct values (NULL included), trimmed
    and with empty text made NULL."""
    return (
        bofa.select(*BOFA_OPTIONAL_FIELDS)
        .unpivot([], BOFA_OPTIONAL_FIELDS, "column_name", "raw_value")
        .distinct()
        .select("column_name", "raw_value", blank_to_null("raw_value").alias("cleaned"))
    )


def normalize_type_codes(inputs: LedgerInputs) -> DataFrame:
    """Revolut type codes upper-cased with underscores; BofA categories
    lower-cased."""
    types = _distinct_texts([(t, "type") for t in _revolut_tables(inputs)]).select(
        F.lit("type").alias("field"), F.col("raw_text").alias("raw_value"),
        upper_code("raw_text").alias("normalized"))
    cats = _distinct_texts([(inputs.bofa_activity, "category")]).select(
        F.lit("category").alias("field"), F.col("raw_text").alias("raw_value"),
        lower_label("raw_text").alias("normalized"))
    return types.unionByName(cats)


def split_account_labels(bofa: DataFrame) -> DataFrame:
    """Each distinct account label cut into bank, account type and name."""
    labels = _distinct_texts([(bofa, "account_name")])
    parts = F.split(F.col("raw_text"), " - ", 3)
    whole = F.size(parts) >= 3
    return labels.select(
        F.col("raw_text").alias("label"),
        F.when(whole, F.get(parts, 0)).alias("bank_name"),
        F.when(whole, F.get(parts, 1)).alias("account_type"),
        F.when(whole, F.get(parts, 2)).otherwise(F.col("raw_text")).alias("account_name"),
    )


def parse_us_dates(bofa: DataFrame) -> DataFrame:
    """Each distinct BofA date text as a date."""
    return _distinct_texts([(bofa, "date")]).select("raw_text", parse_us_date("raw_text").alias("transaction_date"))
