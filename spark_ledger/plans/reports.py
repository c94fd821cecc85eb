"""Reports over the ledger: the dashboard's default view and its totals,
and whole-ledger analytics.

All of them aggregate before anything leaves the executors: grouped sums
combine map-side, top-k uses a distributed take-ordered, and positions are
numbered without gathering rows into one task.  The default view needs only
the statement lines of its months.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_ledger.functions import (
    date_of_timestamp_text, month_label, month_start, parse_us_date, period_label, period_start)
from spark_ledger.functions.dates import GRAINS
from spark_ledger.operators.ordering import with_position
from spark_ledger.operators.sizing import broadcast_if_small
from spark_ledger.plans.staging import COMPLETED
from spark_ledger.schemas import TOTAL

DEFAULT_MONTHS = 3
DEFAULT_TOP_VENDORS = 10


def _sum0(c: Column) -> Column:
    """Sum that is 0, not NULL, when nothing is summed."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)


def _month(ledger: DataFrame) -> Column:
    return month_start(F.col("transaction_date"))


def latest_months(ledger: DataFrame, k: int = DEFAULT_MONTHS) -> DataFrame:
    """The k latest months with ledger rows, newest first; gaps allowed."""
    months = (
        ledger.where(F.col("transaction_date").isNotNull())
        .select(_month(ledger).alias("month")).distinct()
        .orderBy(F.desc("month")).limit(k)
    )
    return months.select(
        F.row_number().over(Window.orderBy(F.desc("month"))).alias("position"),
        "month",
        month_label("month").alias("label"),
    )


def filter_ledger(ledger: DataFrame, months: DataFrame | list | None = None, accounts: list[str] | None = None,
                  categories: list[str] | None = None, k: int = DEFAULT_MONTHS) -> DataFrame:
    """Rows in the chosen months, accounts and categories, plus ``month``.

    ``months`` is a list of month labels ('2024-03') or first days, or a
    DataFrame with a ``month`` column.  Defaults: the k latest months with
    data (chosen before the other filters), every non-NULL account and
    every non-NULL category, so uncategorised rows drop out.  An empty list
    selects nothing.
    """
    with_month = ledger.withColumn("month", _month(ledger))
    if isinstance(months, list):
        wanted = [m if not isinstance(m, str) else f"{m}-01" if len(m) == 7 else m for m in months]
        rows = with_month.where(F.col("month").isin([F.lit(m).cast("date") for m in wanted]) if wanted
                                else F.lit(False))
    else:
        chosen = latest_months(ledger, k).select("month") if months is None else months.select("month")
        # The chosen months are at most k rows (or the caller's selection).
        rows = with_month.join(F.broadcast(chosen), "month", "left_semi")
    rows = rows.where(F.col("account_name").isNotNull() if accounts is None else F.col("account_name").isin(accounts))
    rows = rows.where(F.col("category").isNotNull() if categories is None else F.col("category").isin(categories))
    return rows.select(*ledger.columns, "month")


def statement_months(revolut: list[DataFrame], bofa: DataFrame, k: int = DEFAULT_MONTHS) -> DataFrame:
    """The months that ``latest_months`` gives for the ledger of these
    statements, read from their date columns alone."""
    dates = bofa.select(parse_us_date("date").alias("transaction_date"))
    for lines in revolut:
        dates = dates.unionByName(lines.where(F.col("state") == COMPLETED).select(
            date_of_timestamp_text("completed_date").alias("transaction_date")))
    return latest_months(dates, k)


def lines_of_months(inputs, months: list):
    """The inputs with only those statement lines that make ledger rows of the
    given months.  Keys, duplicate numbers and transfer flags depend on lines
    of the same day only, so these rows are the same as in the whole ledger."""
    within = lambda date: month_start(date).isin(months) if months else F.lit(False)
    revolut = {name: getattr(inputs, name).where((F.col("state") == COMPLETED) & within(date_of_timestamp_text("completed_date")))
               for name in ("revolut_personal", "revolut_spouse", "revolut_joint")}
    return inputs.replace(bofa_activity=inputs.bofa_activity.where(within(parse_us_date("date"))), **revolut)


def dashboard_default_view(ledger: DataFrame, k: int = DEFAULT_MONTHS) -> DataFrame:
    return filter_ledger(ledger, k=k)


def filter_options(ledger: DataFrame) -> DataFrame:
    """Months newest first, accounts and categories in code point order,
    each numbered from 1."""
    months = (
        ledger.where(F.col("transaction_date").isNotNull())
        .select(month_label(F.col("transaction_date")).alias("value")).distinct()
    )
    accounts = ledger.where(F.col("account_name").isNotNull()).select(F.col("account_name").alias("value")).distinct()
    cats = ledger.where(F.col("category").isNotNull()).select(F.col("category").alias("value")).distinct()
    parts = [
        with_position(months, [F.desc("value")]).withColumn("facet", F.lit("month")),
        with_position(accounts, [F.asc("value")]).withColumn("facet", F.lit("account")),
        with_position(cats, [F.asc("value")]).withColumn("facet", F.lit("category")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("facet", "value", F.col("position").cast("int").alias("position"))


def cash_flow(view: DataFrame) -> DataFrame:
    """Inflows, outflows (negative) and net flow in USD; exactly one row."""
    usd = F.col("amount_usd")
    return view.agg(
        _sum0(F.when(usd > 0, usd)).alias("inflows"),
        _sum0(F.when(usd < 0, usd)).alias("outflows"),
    ).withColumn("net_flow", (F.col("inflows") + F.col("outflows")).cast(TOTAL))


def category_totals(view: DataFrame) -> DataFrame:
    """Signed USD total per category, largest first."""
    totals = view.groupBy("category").agg(_sum0(F.col("amount_usd")).alias("total"))
    ranked = with_position(totals, [F.desc("total"), F.asc_nulls_last("category")])
    return ranked.select(F.col("position").cast("int").alias("position"), "category", "total")


def _delta(cur: Column, prev: Column) -> Column:
    # Hundredths of a percent by whole-number division, so that the quotient is rounded only once.
    scaled = (F.abs(cur - prev) * F.lit(10000)).cast("decimal(38,2)")
    base = F.abs(F.nullif(prev, F.lit(0))).cast("decimal(38,2)")
    rest = scaled % base
    hundredths = ((scaled - rest) / base).cast("decimal(36,0)") + F.when(2 * rest >= base, 1).otherwise(0)
    pct = F.when(cur < prev, -hundredths).otherwise(hundredths) * F.lit(Decimal("0.01"))
    return (
        F.when(prev != 0, F.concat(pct.cast("decimal(38,2)").cast("string"), F.lit("%")))
        .when(cur != 0, F.lit("New"))
        .otherwise(F.lit("N/A"))
    )


def compare_periods(view: DataFrame, grains: tuple[str, ...] = ("month", "quarter", "year")) -> DataFrame:
    """Latest period's net total against its calendar predecessor, per grain."""
    per_grain = F.explode(F.array(*[
        F.struct(F.lit(g).alias("grain"), period_start(F.col("transaction_date"), g).alias("start"))
        for g in grains
    ]))
    dated = view.where(F.col("transaction_date").isNotNull())
    totals = (
        dated.select(per_grain.alias("p"), "amount_usd")
        .groupBy(F.col("p.grain").alias("grain"), F.col("p.start").alias("start"))
        .agg(_sum0(F.col("amount_usd")).alias("total"))
    )
    steps = F.create_map(*[x for g in grains for x in (F.lit(g), F.lit(GRAINS[g][0]))])
    latest = F.max("start").over(Window.partitionBy("grain"))  # over one row per period
    total_of = lambda start: _sum0(F.when(F.col("start") == F.col(start), F.col("total")))
    joined = (
        totals.withColumn("current_start", latest)
        .withColumn("previous_start", F.add_months("current_start", -steps[F.col("grain")]))
        .groupBy("grain", "current_start", "previous_start")
        .agg(total_of("current_start").alias("current_total"), total_of("previous_start").alias("previous_total"))
    )
    label = F.lit(None).cast("string")
    prev_label = F.lit(None).cast("string")
    for g in grains:
        label = F.when(F.col("grain") == g, period_label("current_start", g)).otherwise(label)
        prev_label = F.when(F.col("grain") == g, period_label("previous_start", g)).otherwise(prev_label)
    return joined.select(
        "grain",
        label.alias("current_period"),
        prev_label.alias("previous_period"),
        "current_total",
        "previous_total",
        _delta(F.col("current_total"), F.col("previous_total")).alias("delta"),
    )


def dashboard(ledger: DataFrame) -> DataFrame:
    """Every figure of the dashboard with all months, accounts and categories
    selected, one row per section and item: flows, category totals, and the
    latest month, quarter and year beside the period before.

    Scans the ledger once per kind of figure; give it a stored table.
    """
    view = ledger.where(F.col("transaction_date").isNotNull() & F.col("account_name").isNotNull()
                        & F.col("category").isNotNull()).select("transaction_date", "category", "amount_usd")
    no_delta = F.lit(None).cast("string").alias("delta")
    flows = cash_flow(view).unpivot([], ["inflows", "outflows", "net_flow"], "item", "total").select(
        F.lit("flow").alias("section"), "item", "total", no_delta)
    categories = view.groupBy("category").agg(_sum0(F.col("amount_usd")).alias("total")).select(
        F.lit("category").alias("section"), F.col("category").alias("item"), "total", no_delta)
    periods = compare_periods(view).select(F.col("grain").alias("section"), F.inline(F.array(
        F.struct(F.col("current_period").alias("item"), F.col("current_total").alias("total"), F.col("delta").alias("delta")),
        F.struct(F.col("previous_period").alias("item"), F.col("previous_total").alias("total"), no_delta))))
    return flows.unionByName(categories).unionByName(periods)


def recurring_vendors(ledger: DataFrame, last_month: DataFrame | None = None, least_months: int = 3) -> DataFrame:
    """Vendors paid in ``least_months`` or more months in a row, with what they
    cost; a vendor that paused has a row for each run of months.

    ``last_month`` has the latest month with ledger rows in its column
    ``month``; a run that reaches it is ongoing.  By default it is looked up in
    the ledger.  Payments are added up per month before runs are formed.
    """
    payments = ledger.where((F.col("amount_usd") < 0) & ~F.col("is_transfer") & F.col("transaction_date").isNotNull())
    vendor = ["source", "transaction_description"]
    months = payments.groupBy(*vendor, _month(ledger).alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount_usd").alias("usd"))
    number = F.row_number().over(Window.partitionBy(*vendor).orderBy("month"))
    runs = months.withColumn("_run", F.add_months("month", -number)).groupBy(*vendor, "_run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("months"), F.sum("transactions").alias("transactions"),
        (-F.sum("usd")).cast(TOTAL).alias("spend")).where(F.col("months") >= least_months)
    latest = latest_months(ledger, 1) if last_month is None else last_month
    ongoing = latest.select(F.col("month").alias("last_month"), F.lit(True).alias("_ongoing"))
    return runs.join(F.broadcast(ongoing), "last_month", "left").select(
        *vendor, "first_month", "last_month", "months", "transactions", "spend",
        F.coalesce("_ongoing", F.lit(False)).alias("ongoing"))


def spend_over_time(ledger: DataFrame) -> DataFrame:
    """Monthly spend beside the previous month and the same month a year
    earlier, over the whole ledger.

    Spend is added up per month first; each monthly total then counts for its
    own month, for the next one and for the month a year later.  Months
    without ledger rows of their own are dropped.  Undated rows form a row
    with a null month and nothing to compare with.
    """
    usd = F.col("amount_usd")
    monthly = ledger.groupBy(_month(ledger).alias("month")).agg(_sum0(F.when(usd < 0, -usd)).alias("spend"))
    uses = F.explode(F.filter(F.array(*[
        F.struct(F.add_months("month", later).alias("month"), F.lit(later).alias("later")) for later in (0, 1, 12)
    ]), lambda use: (use["later"] == 0) | use["month"].isNotNull()))
    spend_of = lambda later: _sum0(F.when(F.col("use.later") == later, F.col("spend")))
    by_month = monthly.select(uses.alias("use"), "spend").groupBy(F.col("use.month").alias("month")).agg(
        F.count_if(F.col("use.later") == 0).alias("_own"), spend_of(0).alias("spend"),
        spend_of(1).alias("previous_spend"), spend_of(12).alias("year_ago_spend"))
    return by_month.where(F.col("_own") > 0).drop("_own")


def top_vendors(ledger: DataFrame, k: int = DEFAULT_TOP_VENDORS) -> DataFrame:
    """The k descriptions with the most spend, with count and date range."""
    top = (
        ledger.where(F.col("amount_usd") < 0)
        .groupBy("transaction_description")
        .agg((-F.sum("amount_usd")).cast(TOTAL).alias("spend"),
             F.count(F.lit(1)).alias("transactions"),
             F.min("transaction_date").alias("first_date"),
             F.max("transaction_date").alias("last_date"))
        .orderBy(F.desc("spend"), F.asc_nulls_last("transaction_description"))
        .limit(k)
    )
    position = F.row_number().over(
        Window.orderBy(F.desc("spend"), F.asc_nulls_last("transaction_description")))
    return top.select(position.alias("position"), "transaction_description", "spend", "transactions",
                      "first_date", "last_date")


def monthly_category_totals(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy(_month(ledger).alias("month"), "source", "category").agg(
        F.sum("amount_usd").cast(TOTAL).alias("total"), F.count(F.lit(1)).alias("transactions"))


def category_type_totals(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy(_month(ledger).alias("month"), "category_type").agg(
        F.sum("amount_usd").cast(TOTAL).alias("total"), F.count(F.lit(1)).alias("transactions"))


def transfer_summary(ledger: DataFrame) -> DataFrame:
    """Transfers per source, account and month, in original currency."""
    amt = F.col("amount")
    return (
        ledger.where(F.col("is_transfer"))
        .groupBy("source", "account_name", _month(ledger).alias("month"))
        .agg(F.count(F.lit(1)).alias("transfers"),
             _sum0(F.when(amt > 0, amt)).alias("moved_in"),
             _sum0(F.when(amt < 0, amt)).alias("moved_out"))
    )


def uncategorised_share(ledger: DataFrame) -> DataFrame:
    uncategorised = F.col("category").isNull()
    return (
        ledger.groupBy(_month(ledger).alias("month"), "source")
        .agg(F.count(F.lit(1)).alias("transactions"),
             F.count_if(uncategorised).alias("uncategorised"),
             _sum0(F.when(uncategorised, F.col("amount_usd"))).alias("uncategorised_usd"))
        .select("month", "source", "transactions", "uncategorised",
                (F.col("uncategorised") / F.col("transactions")).cast("double").alias("share"),
                "uncategorised_usd")
    )


def account_activity(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("source", "bank", "account_type", "account_name").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("is_transfer")).alias("transfers"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.sum("amount_usd").cast(TOTAL).alias("net_usd"),
    )


def currency_exposure(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy(_month(ledger).alias("month"), "currency").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast(TOTAL).alias("amount"),
        F.sum("amount_usd").cast(TOTAL).alias("amount_usd"),
        F.count_if(F.col("amount_usd").isNull()).alias("unconverted"),
    )


def approx_distinct_descriptions(ledger: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct descriptions per month and source.

    Uses mergeable HLL sketches: small groups are counted exactly and large
    ones within about 0.8% (lg_config_k=14), at constant memory per group.
    """
    return ledger.groupBy(_month(ledger).alias("month"), "source").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("transaction_description", lg_config_k))
        .cast("double").alias("distinct_descriptions"))


def approx_spend_quantiles(ledger: DataFrame, accuracy: int = 10_000,
                           quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Median, 90th and 99th percentile of single-transaction spend per
    category; each is an observed spend whose count of smaller spends is
    within 1% of the group's size of q * n.

    A mergeable quantile sketch proposes a value per quantile.  A second
    pass counts, per category, the spends below and at or below each
    proposal, and moves to the next larger spend when that rank is closer
    to q * n; the per-category proposals are small and broadcast.
    """
    spends = ledger.where(F.col("amount_usd") < 0).select(
        "category", (-F.col("amount_usd")).cast("double").alias("spend"))
    proposals = spends.groupBy("category").agg(
        F.percentile_approx("spend", list(quantiles), accuracy).alias("_q"),
        F.count(F.lit(1)).alias("_n"))
    lookup, _ = broadcast_if_small(proposals.withColumnRenamed("category", "_category"))
    joined = spends.join(lookup, F.col("category").eqNullSafe(F.col("_category")))
    aggs = []
    for i in range(len(quantiles)):
        v = F.col("_q")[i]
        aggs += [F.count_if(F.col("spend") < v).alias(f"_below{i}"),
                 F.count_if(F.col("spend") <= v).alias(f"_upto{i}"),
                 F.min(F.when(F.col("spend") > v, F.col("spend"))).alias(f"_next{i}")]
    ranks = joined.groupBy("_category", "_q", "_n").agg(*aggs)
    picked = []
    for i, q in enumerate(quantiles):
        target = F.lit(q) * F.col("_n")
        keep = F.col(f"_next{i}").isNull() | (
            F.abs(F.col(f"_below{i}") - target) <= F.abs(F.col(f"_upto{i}") - target))
        picked.append(F.when(keep, F.col("_q")[i]).otherwise(F.col(f"_next{i}")))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return ranks.select(F.col("_category").alias("category"), *[c.alias(n) for c, n in zip(picked, names)])
