"""Do the statements add up?  Balances against amounts, and money that moved
between the two banks, which are staged apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_ledger.config import DEFAULT_CONFIG, LedgerConfig
from spark_ledger.functions import date_of_timestamp_text, month_start
from spark_ledger.plans.ledger import BOFA_SOURCE, REVOLUT_SOURCE, convert_to_usd
from spark_ledger.plans.staging import JOINT_PRODUCT, SPOUSE_PRODUCT, clean_completed_revolut
from spark_ledger.schemas import TOTAL

#: Days that money may take from one bank to the other.
MOST_TRANSFER_DAYS = 5
#: An inflow may differ from its outflow by one part in this many.
AMOUNT_TOLERANCE = 50
#: Width of an amount bin on a logarithmic scale, a little more than the tolerance.
_BIN = 0.025


def ledger_reconciliation(combined: DataFrame) -> DataFrame:
    """Per Revolut account and month, the last statement balance beside the
    running sum of amounts and fees up to the same moment.

    ``difference`` stays at the opening balance while the export is complete;
    ``change`` is its step since the account's previous month, so any value
    but 0 points to a missing line.  Lines that differ only in their fee count
    once, with the larger fee.  Months without a balance give no row, but
    their amounts count.

    Amounts are added up per month before they are accumulated, so only a row
    per account and month reaches the ordered window.
    """
    account = F.when(F.col("product").isin(SPOUSE_PRODUCT, JOINT_PRODUCT), F.col("product")).otherwise("Personal")
    lines = (
        clean_completed_revolut(combined)
        .groupBy("transaction_type", "product", "started_date", "completed_at", "transaction_description",
                 "amount", "currency", "transaction_state", "balance")
        .agg(F.max(F.coalesce("fee", F.lit(0))).alias("fee"))
        .select(account.alias("account"), month_start(date_of_timestamp_text("started_date")).alias("month"),
                "started_date", "balance", (F.col("amount") + F.col("fee")).alias("flow"))
    )
    latest = lines.where(F.col("balance").isNotNull()).groupBy("account", "month").agg(
        F.max(F.struct("started_date", "balance")).alias("last"))
    upto = F.col("started_date") <= F.col("last.started_date")
    months = lines.join(latest, ["account", "month"], "left").groupBy("account", "month").agg(
        F.first("last.balance").alias("statement_balance"),
        F.sum("flow").alias("_total"), F.sum(F.when(upto, F.col("flow"))).alias("_upto"))
    by_month = Window.partitionBy("account").orderBy("month")
    earlier = F.coalesce(F.sum("_total").over(by_month.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = months.withColumn("running_sum", (earlier + F.col("_upto")).cast(TOTAL)).where(
        F.col("statement_balance").isNotNull())
    compared = sums.withColumn("difference", (F.col("statement_balance") - F.col("running_sum")).cast(TOTAL))
    return compared.select(
        "account", "month", F.col("statement_balance").cast(TOTAL).alias("statement_balance"), "running_sum", "difference",
        (F.col("difference") - F.lag("difference").over(by_month)).cast(TOTAL).alias("change"))


def cross_bank_transfers(revolut: DataFrame, bofa: DataFrame, rates: DataFrame,
                         config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Outflows of one bank that an inflow of the other answers within
    ``MOST_TRANSFER_DAYS`` days and 2% of the amount.

    Takes flagged Revolut rows and staged BofA rows; what is already known as
    a transfer inside one bank is left out.  Of several inflows the closest
    amount wins, then the earliest day, then the smallest key.  Rows without a
    date, or without a rate for their day, take no part.

    Only distinct amounts of a day are compared, in bins of similar size, so a
    common amount costs no more than a rare one.
    """
    moved = (
        revolut.where(F.col("transaction_type").isin("TRANSFER", "TOPUP"))
        .select(F.lit(REVOLUT_SOURCE).alias("source"), "transaction_key", F.col("completed_date").alias("transaction_date"),
                "amount", "currency", "is_transfer")
        .unionByName(bofa.where(F.col("category") == "transfers").select(
            F.lit(BOFA_SOURCE).alias("source"), "transaction_key", "transaction_date", "amount", "currency", "is_transfer"))
        .where(~F.col("is_transfer") & F.col("transaction_date").isNotNull())
    )
    one_rate = rates.groupBy("transaction_date").agg(F.max("rate").alias("rate"))
    rows = (
        convert_to_usd(moved, one_rate, config).where(F.col("amount_usd").isNotNull())
        .groupBy("source", "transaction_key", F.col("amount_usd").cast(TOTAL).alias("usd"))
        .agg(F.min("transaction_date").alias("date"))
    )
    size_bin = F.floor(F.ln(F.abs("usd").cast("double")) / _BIN)
    outflows = rows.where("usd < 0")
    sought = (
        outflows.select("source", "date", "usd").distinct()
        .withColumn("in_date", F.explode(F.sequence("date", F.date_add("date", MOST_TRANSFER_DAYS))))
        .withColumn("bin", F.explode(F.array(size_bin - 1, size_bin, size_bin + 1)))
    )
    inflows = (
        rows.where("usd > 0").groupBy("source", "date", "usd").agg(F.min("transaction_key").alias("in_key"))
        .select(F.when(F.col("source") == BOFA_SOURCE, REVOLUT_SOURCE).otherwise(BOFA_SOURCE).alias("source"),
                F.col("date").alias("in_date"), F.col("usd").alias("in_usd"), "in_key", size_bin.alias("bin"))
    )
    gap = F.abs(F.col("usd") + F.col("in_usd"))
    answers = (
        sought.join(inflows, ["source", "in_date", "bin"]).where(gap * AMOUNT_TOLERANCE <= -F.col("usd"))
        .groupBy("source", "date", "usd")
        .agg(F.min(F.struct(gap.alias("gap"), "in_date", "in_key", "in_usd")).alias("best"))
    )
    return outflows.join(answers, ["source", "date", "usd"]).select(
        F.col("source").alias("outflow_source"), F.col("transaction_key").alias("outflow_key"),
        F.col("date").alias("outflow_date"), F.col("usd").alias("outflow_usd"),
        F.col("best.in_key").alias("inflow_key"), F.col("best.in_date").alias("inflow_date"),
        F.col("best.in_usd").alias("inflow_usd"))
