"""The vendor review loop.

The audit lists known vendor rules plus uncategorised ledger descriptions
not yet known (marked TBD).  Suggestions fill TBD rows from the most
similar labelled vendor, recorded human decisions override, and the
result becomes the next build's vendor rules.

Lookups here are the hand-kept rules and decisions; the data-sized side is
always the ledger's descriptions, which are made distinct before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_ledger.functions import tokens
from spark_ledger.operators.matching import categorize_descriptions, match_patterns, vendor_matches
from spark_ledger.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from spark_ledger.session import checkpoint_dir

TBD = "TBD"


def known_vendors(vendor_rules: DataFrame) -> DataFrame:
    """Distinct (category, vendor) rules; a vendor may keep several categories."""
    return vendor_rules.select("category", "vendor").distinct()


def unmapped_vendors(ledger: DataFrame, vendor_rules: DataFrame,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Uncategorised ledger descriptions equal to no vendor, marked TBD.

    The comparison is exact (case and spaces count); NULLs on either side
    are ignored.
    """
    vendors, _ = broadcast_if_small(
        vendor_rules.where(F.col("vendor").isNotNull()).select(F.col("vendor").alias("_v")).distinct(),
        max_broadcast_rows)
    candidates = (
        ledger.where(F.col("category").isNull() & F.col("transaction_description").isNotNull())
        .select(F.col("transaction_description").alias("vendor")).distinct()
    )
    return (
        candidates.join(vendors, F.col("vendor") == F.col("_v"), "left_anti")
        .select(F.lit(TBD).alias("category"), "vendor")
    )


def category_audit(ledger: DataFrame, vendor_rules: DataFrame,
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Known vendor rules plus new TBD descriptions; the two never overlap."""
    return known_vendors(vendor_rules).unionByName(unmapped_vendors(ledger, vendor_rules, max_broadcast_rows))


def suggest_categories(audit: DataFrame, allowed: DataFrame) -> DataFrame:
    """A category for each TBD vendor from the labelled vendor with the
    highest token-set Jaccard similarity; ties go to the smallest category.

    Where two vendors share one word only, the labelled vendor with the fewest
    words is as similar as any other, so each word needs to know just that one.
    Vendors that share more also share a word besides the one that most
    labelled vendors have.  So they meet in the others, and a word that all
    vendors have pairs none of them.
    """
    allowed = allowed.select(F.col("category").alias("_allowed")).distinct()
    labelled = (
        audit.join(F.broadcast(allowed), F.col("category") == F.col("_allowed"), "left_semi")
        .select(tokens("vendor").alias("l_tokens"), "category")
        .groupBy(F.array_sort("l_tokens").alias("l_tokens")).agg(F.min("category").alias("category"))
        .select("l_tokens", F.size("l_tokens").alias("l_size"), "category")
    )
    word_index = labelled.select("*", F.explode("l_tokens").alias("token"))
    shortest = word_index.groupBy("token").agg(F.count("*").alias("vendors"), F.min(F.struct("l_size", "category")).alias("only"))
    tbd = audit.where(F.col("category") == TBD).select("vendor").distinct().withColumn("t_tokens", tokens("vendor"))

    def rank(shared: Column, labelled_size: Column, category: Column) -> Column:
        similarity = shared / (F.size("t_tokens") + labelled_size - shared)
        return F.struct((-similarity).alias("neg"), category.alias("category"))

    known = tbd.select("*", F.explode("t_tokens").alias("token")).join(shortest, "token").groupBy("vendor", "t_tokens").agg(
        F.array_sort(F.collect_list(F.struct("vendors", "token"))).alias("ranked"),
        F.min(rank(F.lit(1), F.col("only.l_size"), F.col("only.category"))).alias("alone"))
    rarer = F.slice("ranked", F.lit(1), F.size("ranked") - 1)
    together = (
        known.select("vendor", "t_tokens", F.explode(F.transform(rarer, lambda word: word["token"])).alias("token"))
        .join(word_index, "token")
        .groupBy("vendor")
        .agg(F.min(rank(F.size(F.array_intersect("t_tokens", "l_tokens")), F.col("l_size"), F.col("category"))).alias("more"))
    )
    best = known.join(together, "vendor", "left").select("vendor", F.least("alone", "more").alias("b"))
    return (
        tbd.join(best, "vendor", "left")
        .select("vendor",
                F.coalesce(F.col("b.category"), F.lit(TBD)).alias("category"),
                F.coalesce(-F.col("b.neg"), F.lit(0.0)).cast("double").alias("similarity"))
    )


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """One decision per vendor: the latest, ties to the smallest category.

    Decision times are compared as stored, never shifted through a time
    zone.
    """
    known = decisions.where(F.col("vendor").isNotNull())
    latest = known.groupBy("vendor").agg(F.max("decided_at").alias("_latest"))
    return (
        known.join(latest, "vendor")
        .where(F.col("decided_at") == F.col("_latest"))
        .groupBy("vendor").agg(F.min("category").alias("_decided"))
        .select(F.col("vendor").alias("_d_vendor"), "_decided")
    )


def apply_review(audit: DataFrame, decisions: DataFrame,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Audit rows with reviewed vendors taking their latest decision."""
    decided, _ = broadcast_if_small(latest_decisions(decisions), max_broadcast_rows)
    return (
        audit.join(decided, F.col("vendor") == F.col("_d_vendor"), "left")
        .select(F.coalesce("_decided", "category").alias("category"), "vendor")
        .distinct()
    )


def vendor_review_cycle(audit: DataFrame, allowed: DataFrame, decisions: DataFrame,
                        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Next vendor rules: TBD rows take suggestions, then decisions overlay."""
    suggested = suggest_categories(audit, allowed).select(
        F.col("vendor").alias("_s_vendor"), F.col("category").alias("_suggested"))
    filled = (
        audit.join(suggested, (F.col("category") == TBD) & (F.col("vendor") == F.col("_s_vendor")), "left")
        .select(F.coalesce("_suggested", "category").alias("category"), "vendor")
    )
    return apply_review(filled, decisions, max_broadcast_rows)


def description_stats(staged_revolut: DataFrame) -> DataFrame:
    """Per staged description: its number of rows and its category."""
    return staged_revolut.groupBy("transaction_description").agg(
        F.count(F.lit(1)).alias("rows"), F.first("category").alias("category"))


def recategorisation_diff(staged_revolut: DataFrame, new_vendor_rules: DataFrame, keyword_rules: DataFrame,
                          max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Descriptions whose category changes under the new vendor rules.

    Their counts are read both to categorise them again and to compare, so
    they are stored instead of staging all lines twice.
    """
    checkpoint_dir(staged_revolut.sparkSession)
    stats = description_stats(staged_revolut).checkpoint()
    new = categorize_descriptions(stats.select("transaction_description"), "transaction_description",
                                  new_vendor_rules, keyword_rules)
    return (
        stats.join(new.withColumnRenamed("category", "new_category"), "transaction_description")
        .where(~F.col("category").eqNullSafe(F.col("new_category")))
        .select("transaction_description", F.col("category").alias("old_category"), "new_category", "rows")
    )


def vendor_rule_usage(staged_revolut: DataFrame, vendor_rules: DataFrame,
                      max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per rule: staged rows it matches, and rows whose final category it gave."""
    stats = description_stats(staged_revolut)
    matches = vendor_matches(stats.select("transaction_description"), "transaction_description",
                             vendor_rules).where(F.col("vendor").isNotNull())
    used = (
        matches.join(stats.withColumnRenamed("category", "_final"), "transaction_description")
        .groupBy("category", "vendor")
        .agg(F.sum("rows").alias("matched"),
             F.sum(F.when(F.col("_final") == F.col("category"), F.col("rows")).otherwise(0)).alias("decided"))
    )
    return (
        known_vendors(vendor_rules).join(used, ["category", "vendor"], "left")
        .select("category", "vendor",
                F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
                F.coalesce("decided", F.lit(0)).cast("bigint").alias("decided"))
    )


def vendor_rule_conflicts(staged_revolut: DataFrame, vendor_rules: DataFrame) -> DataFrame:
    """Vendor patterns listed under several categories, one row per category.

    Patterns are compared in lower case and categories exactly.  ``matched``
    counts the staged rows the pattern matches, ``takes_now`` those that have
    this category today, and ``would_take`` those that would have it if the
    pattern were listed under this category alone.
    """
    rules = vendor_rules.where(F.col("vendor").isNotNull()).select(
        F.lower("vendor").alias("vendor"), F.col("category").alias("listed")).distinct()
    patterns = rules.groupBy("vendor").agg(F.min("listed").alias("smallest"), F.count("listed").alias("categories"))
    stats = description_stats(staged_revolut)
    found = match_patterns(stats, "transaction_description", patterns, "vendor")
    # What a text's other patterns give: its best pattern looks at the next one, all others at the best.
    ranked = Window.partitionBy("transaction_description").orderBy("smallest", "vendor")
    others = found.withColumn("other", F.when(
        F.row_number().over(ranked) == 1, F.lead("smallest").over(ranked)).otherwise(F.first("smallest").over(ranked)))
    usage = others.where("categories > 1").groupBy("vendor", "category", "other").agg(F.sum("rows").alias("rows"))
    conflicts = rules.join(patterns.where("categories > 1"), "vendor", "left_semi")
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0)).cast("bigint")
    return conflicts.join(usage, "vendor", "left").groupBy("vendor", "listed").agg(
        count(F.lit(True)).alias("matched"),
        count(F.col("category") == F.col("listed")).alias("takes_now"),
        count(F.col("other").isNull() | (F.col("listed") <= F.col("other"))).alias("would_take"),
    ).select("vendor", F.col("listed").alias("category"), "matched", "takes_now", "would_take")
