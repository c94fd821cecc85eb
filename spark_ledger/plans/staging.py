"""Staging: clean, key, flag and categorise each bank's statement lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_ledger.config import DEFAULT_CONFIG, LedgerConfig
from spark_ledger.functions import (
    blank_to_null,
    date_of_timestamp_text,
    lower_label,
    normalize_text,
    parse_amount,
    parse_us_date,
    surrogate_key,
    upper_code,
)
from spark_ledger.operators.matching import categorize_descriptions
from spark_ledger.operators.lookup import split_frequent
from spark_ledger.operators.numbering import collapse_gathered, expand_copies, number_duplicates
from spark_ledger.operators.ordering import with_position
from spark_ledger.operators.rates import align_quotes, date_spine, forward_fill
from spark_ledger.operators.sizing import BROADCAST_BYTES
from spark_ledger.operators.transfers import flag_gathered_transfers, flag_transfers
from spark_ledger.schemas import RATE, STAGED_BOFA_COLUMNS, STAGED_REVOLUT_COLUMNS
from spark_ledger.session import checkpoint_dir

# Labels given to the account of the two shared statements.
SPOUSE_PRODUCT = "Spouse"
JOINT_PRODUCT = "Joint"
COMPLETED = "COMPLETED"


# ---------------------------------------------------------------- Revolut

def combine_revolut_accounts(personal: DataFrame, spouse: DataFrame, joint: DataFrame) -> DataFrame:
    """Stack the three statements; spouse and joint lines get their account
    label as product, personal lines keep theirs.  Text is unchanged."""

    def project(df: DataFrame, product) -> DataFrame:
        return df.select(
            F.col("type").alias("transaction_type"),
            product.alias("product"),
            "started_date", "completed_date",
            F.col("description").alias("transaction_description"),
            "amount", "fee", "currency",
            F.col("state").alias("transaction_state"),
            "balance",
        )

    return (
        project(personal, F.col("product"))
        .unionByName(project(spouse, F.lit(SPOUSE_PRODUCT)))
        .unionByName(project(joint, F.lit(JOINT_PRODUCT)))
    )


REVOLUT_KEYS = ["product", "completed_at", "transaction_description", "amount", "balance"]


def _clean_completed(combined: DataFrame) -> DataFrame:
    return (
        combined.where(F.col("transaction_state") == COMPLETED)
        .select(
            upper_code("transaction_type").alias("transaction_type"),
            "product",
            "started_date",
            F.col("completed_date").alias("completed_at"),
            normalize_text("transaction_description").alias("transaction_description"),
            parse_amount("amount").alias("amount"),
            parse_amount("fee").alias("fee"),
            "currency",
            "transaction_state",
            parse_amount("balance").alias("balance"),
        )
    )


def clean_completed_revolut(combined: DataFrame) -> DataFrame:
    """Completed lines with codes, text and money cleaned and a key added.

    Keeps the full completion timestamp text in ``completed_at``, which the
    key and the transfer test use.
    """
    return _clean_completed(combined).withColumn("transaction_key", surrogate_key(*REVOLUT_KEYS))


def flagged_revolut(combined: DataFrame) -> DataFrame:
    """Completed, cleaned, keyed, cut to dates and collapsed, with transfer
    flags, before categorising; ``lines`` counts the merged export lines.

    Collapsing on the columns that determine the staged row happens before
    the transfer test, which only asks whether a counterpart exists.  Both
    need lines of one instant and size of amount together, so lines travel
    once; keys follow from the other columns and are added at the end.
    """
    def clean(lines: DataFrame) -> DataFrame:
        return _clean_completed(lines).withColumns({
            "started_date": date_of_timestamp_text("started_date"), "_size": F.abs("amount")})

    gathered, frequent = split_frequent(combined, clean, ["completed_at", "_size"])
    collapsed = gathered.groupBy(*gathered.columns).agg(F.count(F.lit(1)).alias("lines"))
    flagged = flag_gathered_transfers(collapsed, "completed_at", "product", "amount", "_size").drop("_size")
    if frequent is not None:
        frequent = frequent.drop("_size")
        counted = frequent.groupBy(*frequent.columns).agg(F.count(F.lit(1)).alias("lines"))
        flagged = flagged.unionByName(flag_transfers(counted, "completed_at", "product", "amount", counterparts=frequent))
    return flagged.withColumns({"transaction_key": surrogate_key(*REVOLUT_KEYS),
                                "completed_date": date_of_timestamp_text("completed_at")})


def stage_revolut(combined: DataFrame, vendor_rules: DataFrame, keyword_rules: DataFrame,
                  config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct completed Revolut transactions with key, transfer flag and
    category (vendor rules first, then keywords)."""
    flagged = flagged_revolut(combined)
    # Matching reads the descriptions several times and the lines only once.
    checkpoint_dir(combined.sparkSession)
    descriptions = clean_completed_revolut(combined).select("transaction_description").distinct().checkpoint()
    categories = categorize_descriptions(descriptions, "transaction_description",
                                         vendor_rules, keyword_rules).where(F.col("category").isNotNull())
    # Far fewer than the lines, which then need not travel to them.
    if (descriptions.agg(F.sum(F.octet_length("transaction_description"))).first()[0] or 0) <= BROADCAST_BYTES:
        categories = F.broadcast(categories)
    return flagged.join(categories, "transaction_description", "left").select(*STAGED_REVOLUT_COLUMNS)


def revolut_transaction_keys(combined: DataFrame) -> DataFrame:
    """Distinct key inputs of completed lines with their key."""
    return clean_completed_revolut(combined).select(
        "product", F.col("completed_at").alias("completed_date"), "transaction_description",
        "amount", "balance", "transaction_key").distinct()


def revolut_transfer_keys(combined: DataFrame) -> DataFrame:
    """Keys of completed transactions with an opposite-amount counterpart in
    another account at the same instant."""
    flagged = flagged_revolut(combined)
    return flagged.where("is_transfer").select("transaction_key").distinct()


def revolut_duplicate_lines(combined: DataFrame) -> DataFrame:
    """Each staged transaction, before categorising, with the number of
    export lines merged into it."""
    return flagged_revolut(combined).select(
        "transaction_key", "transaction_type", "product", "started_date", "completed_date",
        "transaction_description", "amount", "fee", "currency", "transaction_state", "balance",
        "is_transfer", "lines")


def order_statement(staged: DataFrame) -> DataFrame:
    """Staged rows numbered by completion day, then account (NULLs last),
    then key and the remaining columns, so every position is fixed."""
    cols = ["transaction_key", "product", "completed_date", "transaction_type", "started_date",
            "transaction_description", "amount", "fee", "currency", "transaction_state",
            "balance", "is_transfer", "category"]
    order = [F.col("completed_date").asc_nulls_last(), F.col("product").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in cols if c not in ("completed_date", "product")]
    return with_position(staged.select(*cols), order).select("position", *cols)


# ---------------------------------------------------------------- BofA

def clean_bofa(raw: DataFrame) -> DataFrame:
    """Every line with money parsed, label split, date parsed and text cleaned."""
    label = F.col("account_name")
    parts = F.split(label, " - ", 3)
    whole = F.size(parts) >= 3
    return raw.select(
        "status",
        lower_label("category").alias("category"),
        "currency",
        parse_amount("amount").alias("amount"),
        F.when(whole, F.get(parts, 0)).alias("bank_name"),
        F.when(whole, F.get(parts, 1)).alias("account_type"),
        F.when(whole, F.get(parts, 2)).otherwise(label).alias("account_name"),
        parse_us_date("date").alias("transaction_date"),
        normalize_text("original_description").alias("original_description"),
        blank_to_null("split_type").alias("split_type"),
        blank_to_null("user_description").alias("user_description"),
        blank_to_null("memo").alias("memo"),
        blank_to_null("classification").alias("classification"),
        normalize_text(blank_to_null("simple_description")).alias("simple_description"),
    )


BOFA_DUPLICATE_KEYS = ["account_name", "transaction_date", "original_description", "amount"]
BOFA_DUPLICATE_ORDER = ["status", "category", "currency", "bank_name", "account_type", "split_type",
                        "user_description", "memo", "classification", "simple_description"]


def keyed_bofa(raw: DataFrame) -> DataFrame:
    """Cleaned lines with ``duplicate_id`` and ``transaction_key``."""
    cleaned = clean_bofa(raw).select(*BOFA_DUPLICATE_KEYS, *BOFA_DUPLICATE_ORDER)
    numbered = number_duplicates(cleaned, BOFA_DUPLICATE_KEYS, "duplicate_id")
    return numbered.withColumn("transaction_key", surrogate_key(*BOFA_DUPLICATE_KEYS, "duplicate_id"))


def bofa_transaction_keys(raw: DataFrame) -> DataFrame:
    return keyed_bofa(raw).select(*BOFA_DUPLICATE_KEYS, "duplicate_id", "transaction_key")


def _flag_bofa(raw: DataFrame) -> DataFrame:
    """Lines with ``duplicate_id``, key and transfer flag.  Copies and
    counterparts both share the day and the size of the amount, so lines travel once."""
    def clean(lines: DataFrame) -> DataFrame:
        return clean_bofa(lines).select(*BOFA_DUPLICATE_KEYS, *BOFA_DUPLICATE_ORDER, F.abs("amount").alias("_size"))

    gathered, frequent = split_frequent(raw, clean, ["transaction_date", "_size"])
    others = [c for c in BOFA_DUPLICATE_KEYS if c != "transaction_date"]
    collapsed = collapse_gathered(gathered, ["transaction_date", "_size", *others])
    flagged = expand_copies(flag_gathered_transfers(
        collapsed, "transaction_date", "account_name", "amount", "_size").drop("_size"))
    if frequent is not None:
        frequent = frequent.drop("_size")
        flagged = flagged.unionByName(flag_transfers(
            number_duplicates(frequent, BOFA_DUPLICATE_KEYS), "transaction_date", "account_name", "amount", counterparts=frequent))
    return flagged.withColumn("transaction_key", surrogate_key(*BOFA_DUPLICATE_KEYS, "duplicate_id"))


def stage_bofa(raw: DataFrame) -> DataFrame:
    """Every line, cleaned, keyed and transfer-flagged on the day."""
    return _flag_bofa(raw).select(*STAGED_BOFA_COLUMNS)


def bofa_transfer_keys(raw: DataFrame) -> DataFrame:
    flagged = _flag_bofa(raw)
    return flagged.where("is_transfer").select("transaction_key").distinct()


# ---------------------------------------------------------------- rates

def daily_rates(spark: SparkSession, quotes: DataFrame, config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """One rate per calendar day (a day quoted twice appears twice), gaps
    carried forward from the latest earlier quoted day, NULL before the
    first.  Within a day quoted twice the larger close is carried."""
    calendar = date_spine(spark, config.calendar_start, config.as_of)
    aligned = align_quotes(calendar, quotes)
    filled = forward_fill(aligned, ["transaction_date", "close"], "close", out_col="rate")
    return filled.select("transaction_date", F.col("rate").cast(RATE).alias("rate"))
