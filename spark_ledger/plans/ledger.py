"""The ledger: both banks' staged transactions on one schema, in USD.

Building it needs no shuffle of its own: the daily rates and the category
map are lookups bounded by the calendar and by hand-kept rules, so both
joins broadcast them once their size has been checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_ledger.config import DEFAULT_CONFIG, LedgerConfig
from spark_ledger.functions import round_cents
from spark_ledger.operators.sizing import broadcast_if_small
from spark_ledger.plans.staging import (
    combine_revolut_accounts,
    daily_rates,
    stage_bofa,
    stage_revolut,
)
from spark_ledger.schemas import CONFORMED_COLUMNS, LEDGER_COLUMNS, MONEY, RATE
from spark_ledger.sources.tables import LedgerInputs

REVOLUT_SOURCE = "revolut"
BOFA_SOURCE = "bofa"
#: For rows that should have a counterpart in another account: the amount without fee, and a number that is the
#: same in rows repeated by a lookup.  NULL for other rows.
EXPECTED_COL = "_expected"


def _expected(condition: Column) -> Column:
    return F.when(condition, F.struct(F.monotonically_increasing_id().alias("row"), "amount")).alias(EXPECTED_COL)


def conform_revolut(staged: DataFrame) -> DataFrame:
    """Revolut rows on the shared columns; the fee is added to the amount."""
    return staged.select(
        "transaction_key",
        F.lit("IE").alias("country"),
        F.lit(REVOLUT_SOURCE).alias("source"),
        F.lit("Revolut").alias("bank"),
        F.lit("Bank").alias("account_type"),
        F.col("product").alias("account_name"),
        F.col("completed_date").alias("transaction_date"),
        "transaction_description",
        "category",
        (F.col("amount") + F.col("fee")).cast(MONEY).alias("amount"),
        "currency",
        F.col("transaction_state").alias("transaction_status"),
        "is_transfer",
        _expected(F.col("transaction_type") == "TRANSFER"),
    )


def conform_bofa(staged: DataFrame) -> DataFrame:
    """BofA rows on the shared columns; the simple description wins."""
    return staged.select(
        "transaction_key",
        F.lit("US").alias("country"),
        F.lit(BOFA_SOURCE).alias("source"),
        F.col("bank_name").alias("bank"),
        "account_type",
        "account_name",
        "transaction_date",
        F.coalesce("simple_description", "original_description").alias("transaction_description"),
        "category",
        "amount",
        "currency",
        F.col("status").alias("transaction_status"),
        "is_transfer",
        _expected(F.col("category").isin("transfers", "credit card payments")),
    )


def conform_sources(staged_revolut: DataFrame, staged_bofa: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    columns = [*CONFORMED_COLUMNS, *more]
    return conform_revolut(staged_revolut).select(*columns).unionByName(conform_bofa(staged_bofa).select(*columns))


def convert_to_usd(df: DataFrame, rates: DataFrame, config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``fx_rate`` and ``amount_usd``.

    Rows in the converted currency take every rate row of their day (a day
    listed twice doubles the row) and round half away from zero to cents;
    without a rate both columns are NULL.  Other currencies keep rate 1.
    """
    lookup, _ = broadcast_if_small(
        rates.select(F.col("transaction_date").alias("_rate_date"), F.col("rate").alias("_rate")),
        config.max_broadcast_rows)
    converted = F.col("currency") == F.lit(config.converted_currency)
    joined = df.join(lookup, converted & (F.col("transaction_date") == F.col("_rate_date")), "left")
    return (
        joined.withColumn("fx_rate", F.when(converted, F.col("_rate")).otherwise(F.lit(1).cast(RATE)))
        .withColumn("amount_usd", F.when(converted, round_cents(F.col("amount") * F.col("_rate")))
                    .otherwise(F.col("amount")).cast(MONEY))
        .drop("_rate_date", "_rate")
    )


def category_type_lookup(category_map: DataFrame) -> DataFrame:
    """The two-sided map unpivoted to (source, category, category_type)."""
    return (
        category_map.select(F.col("type").alias("category_type"), F.col(BOFA_SOURCE), F.col(REVOLUT_SOURCE))
        .unpivot("category_type", [BOFA_SOURCE, REVOLUT_SOURCE], "_map_source", "_map_category")
        .where(F.col("_map_category").isNotNull())
    )


def map_category_types(df: DataFrame, category_map: DataFrame,
                       config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``category_type``; exact, case-sensitive match on the side of the
    row's source.  A value mapped twice repeats the row."""
    lookup, _ = broadcast_if_small(category_type_lookup(category_map), config.max_broadcast_rows)
    cond = (F.col("source") == F.col("_map_source")) & (F.col("category") == F.col("_map_category"))
    return df.join(lookup, cond, "left").drop("_map_source", "_map_category")


def build_ledger_from_staged(spark: SparkSession, staged_revolut: DataFrame, staged_bofa: DataFrame,
                             quotes: DataFrame, category_map: DataFrame,
                             config: LedgerConfig = DEFAULT_CONFIG, more: Sequence[str] = ()) -> DataFrame:
    conformed = conform_sources(staged_revolut, staged_bofa, more)
    rates = daily_rates(spark, quotes, config)
    typed = map_category_types(conformed, category_map, config)
    return convert_to_usd(typed, rates, config).select(*LEDGER_COLUMNS, *more)


def build_ledger(inputs: LedgerInputs, config: LedgerConfig = DEFAULT_CONFIG, more: Sequence[str] = ()) -> DataFrame:
    """The 16-column ledger of every transaction of both banks; ``more`` may name ``EXPECTED_COL`` as a further column."""
    spark = inputs.revolut_personal.sparkSession
    combined = combine_revolut_accounts(inputs.revolut_personal, inputs.revolut_spouse, inputs.revolut_joint)
    revolut = stage_revolut(combined, inputs.vendor_rules, inputs.keyword_rules, config)
    bofa = stage_bofa(inputs.bofa_activity)
    return build_ledger_from_staged(spark, revolut, bofa, inputs.eur_usd_quotes, inputs.category_map, config, more)
