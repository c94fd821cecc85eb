"""Match texts against case-insensitive substring rules.

A rule is a pattern that must occur somewhere in the lower-cased text.
Vendor rules may hold the SQL wildcards '%' (any run) and '_' (one
character); every other character, backslash included, stands for itself.
Keyword rules are plain substrings.

A rule is looked for where a text holds one of its n-grams.  Texts are cut into
their n-grams, which meet the rules in an equi-join, for any number of rules.
Each rule is indexed by its rarest n-gram, so that a common one, even one that
every text holds, brings no candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_ledger.functions.patterns import like_literal
from spark_ledger.operators.sizing import BROADCAST_BYTES, DEFAULT_BROADCAST_ROWS

GRAM = 3
#: One text in so many is read to learn which n-grams are rare.  The choice changes the work, not the matches.
COUNTED_TEXTS = 16


def _prepare_rules(rules: DataFrame, pattern_col: str, wildcards: bool | str) -> DataFrame:
    """Adds the lower-cased pattern, whether it has wildcards,
    and its longest literal run."""
    lp = F.lower(F.col(pattern_col))
    if isinstance(wildcards, str):
        wild = F.col(wildcards) & lp.rlike("[%_]")
    else:
        wild = lp.rlike("[%_]") if wildcards else F.lit(False)
    runs = F.when(wild, F.split(lp, "[%_]", -1)).otherwise(F.array(lp))
    anchor = F.sort_array(
        F.transform(runs, lambda r: F.struct(F.length(r).alias("n"), r.alias("s"))), asc=False
    )[0]["s"]
    return rules.withColumns({"_lp": lp, "_wild": wild, "_anchor": anchor})


def _with_grams(df: DataFrame, text: Column, least: Column | int) -> DataFrame:
    """One row for each n-gram of ``text`` for n from ``least`` to ``GRAM``, as
    ``_at``, counted from 1, and ``_gram``; then one for the empty n-gram at place 1."""
    sizes = GRAM + 1 - least
    numbered = df.select("*", F.explode(F.sequence(F.lit(0), F.length(text) * sizes)).alias("_number"))
    at = F.when(F.col("_number") == 0, 1).otherwise(F.floor((F.col("_number") - 1) / sizes).cast("int") + 1)
    n = F.when(F.col("_number") == 0, 0).otherwise((F.col("_number") - 1) % sizes + least)
    placed = numbered.withColumns({"_at": at, "_n": n}).where(F.col("_at") + F.col("_n") <= F.length(text) + 1)
    return placed.withColumn("_gram", F.substring(text, F.col("_at"), F.col("_n"))).drop("_number", "_n")


def _measure(rules: DataFrame) -> tuple[int, bool]:
    """The size of the shortest n-gram that indexes a rule, and whether the rules are few enough for every task."""
    length = F.length("_anchor")
    rows, size, shortest = rules.agg(F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*")))), F.min(F.when(length > 0, length))).first()
    return min(shortest or GRAM, GRAM), rows <= DEFAULT_BROADCAST_ROWS and (size or 0) <= BROADCAST_BYTES


def _index_rules(rules: DataFrame, lowered: DataFrame) -> DataFrame:
    """Rules with the rarest n-gram of their literal run, and its place there.
    A rule of wildcards only is indexed by the empty n-gram."""
    read = F.when(F.pmod(F.xxhash64("_lt"), F.lit(COUNTED_TEXTS)) == 0, F.col("_lt")).otherwise(F.lit(""))
    counts = _with_grams(lowered.select(read.alias("_read")), F.col("_read"), GRAM).groupBy("_gram").agg(F.count("*").alias("_n"))
    length = F.length("_anchor")
    placed = _with_grams(rules, F.col("_anchor"), 1).where(F.length("_gram") == F.least(F.lit(GRAM), length)).join(counts, "_gram", "left")
    rarest = F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("_n"), F.col("_at").alias("_offset"), "_gram"))
    return placed.groupBy(*rules.columns).agg(rarest.alias("_rarest")).select(*rules.columns, "_rarest._offset", "_rarest._gram")


def match_patterns(texts: DataFrame, text_col: str, rules: DataFrame, pattern_col: str,
                   wildcards: bool | str = True, how: str = "inner", unmatched_once: bool = True) -> DataFrame:
    """Pairs of a ``texts`` row and a ``rules`` row whose pattern occurs in it.

    ``texts`` should hold distinct rows; repeated rules count once.  With
    ``how='left'`` a text without any match appears once with NULL rule columns;
    without ``unmatched_once`` texts with matches may have such a row as well.
    ``wildcards`` is a bool for all rules or the name of a boolean rules column.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    text_cols = texts.columns
    rule_cols = [c for c in rules.columns if c not in text_cols]
    prepared = _prepare_rules(rules.select(*rule_cols), pattern_col, wildcards)
    # Cutting texts is the work here, so few small texts are spread as well.
    width = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lowered = texts.repartition(width, F.xxhash64(*text_cols)).withColumn(
        "_lt", F.coalesce(F.lower(text_col), F.lit("")))
    # Spark takes the n-grams of a text for no larger than the text, so it must be told which side is small.
    shortest, small = _measure(prepared)
    indexed = _index_rules(prepared, lowered).hint("broadcast" if small else "merge")
    # Of all places where a text holds the rule's literal run, the first one counts.
    start = F.col("_at") - F.col("_offset") + 1
    occurs = F.col(text_col).isNotNull() & (start > 0) & (F.instr(F.col("_lt"), F.col("_anchor")) == start)
    like = F.like(F.col("_lt"), F.concat(F.lit("%"), like_literal(F.col("_lp")), F.lit("%")))
    grams = _with_grams(lowered, F.col("_lt"), shortest)
    matches = grams.join(indexed.withColumn("_found", F.lit(True)), (grams["_gram"] == indexed["_gram"]) & occurs & (~F.col("_wild") | like), how)
    if how == "inner":
        return matches.select(*text_cols, *rule_cols)
    # Besides its matches, each text keeps the row of its empty n-gram, which goes where there is a match.
    rows = matches.where(F.col("_found") | (grams["_gram"] == "")).select(*text_cols, *rule_cols, F.coalesce("_found", F.lit(False)).alias("_found"))
    if not unmatched_once:
        return rows.drop("_found")
    any_found = F.max("_found").over(Window.partitionBy(*text_cols))
    return rows.withColumn("_any", any_found).where(F.col("_found") | ~F.col("_any")).drop("_found", "_any")


def vendor_matches(descriptions: DataFrame, desc_col: str, vendor_rules: DataFrame) -> DataFrame:
    """Every distinct (category, vendor) rule whose vendor occurs in each
    description; one NULL row for a description without any."""
    rules = vendor_rules.select("category", "vendor").where(F.col("vendor").isNotNull()).distinct()
    return match_patterns(descriptions.select(desc_col), desc_col, rules, "vendor",
                          wildcards=True, how="left")


def keyword_categories(descriptions: DataFrame, desc_col: str, keyword_rules: DataFrame) -> DataFrame:
    """The category of the first declared keyword found in each description."""
    rules = keyword_rules.select("rule_order", "category", "keyword").where(F.col("keyword").isNotNull())
    matched = match_patterns(descriptions.select(desc_col), desc_col, rules, "keyword",
                             wildcards=False, how="left", unmatched_once=False)
    return matched.groupBy(desc_col).agg(F.min_by("category", "rule_order").alias("category"))


def categorize_descriptions(descriptions: DataFrame, desc_col: str, vendor_rules: DataFrame,
                            keyword_rules: DataFrame) -> DataFrame:
    """One category per description.

    The smallest (code point order) category among matching vendor rules
    wins; without one, the first declared matching keyword; else NULL.
    Both rule sets go through a single matching pass and one aggregation.
    """
    vendors = (
        vendor_rules.where(F.col("vendor").isNotNull())
        .select(F.lit(0).alias("_kind"), F.col("category").alias("_rule_category"),
                F.lit(0).cast("bigint").alias("_order"), F.col("vendor").alias("_pattern"),
                F.lit(True).alias("_may_wild"))
        .distinct()
    )
    keywords = keyword_rules.where(F.col("keyword").isNotNull()).select(
        F.lit(1).alias("_kind"), F.col("category").alias("_rule_category"),
        F.col("rule_order").cast("bigint").alias("_order"), F.col("keyword").alias("_pattern"),
        F.lit(False).alias("_may_wild"),
    )
    matched = match_patterns(descriptions.select(desc_col), desc_col, vendors.unionByName(keywords),
                             "_pattern", wildcards="_may_wild", how="left", unmatched_once=False)
    rank = F.when(
        F.col("_kind").isNotNull(),
        F.struct(
            F.col("_kind"),
            F.when(F.col("_kind") == 0, F.col("_rule_category")).otherwise(F.lit("")).alias("c"),
            F.col("_order"),
            F.col("_rule_category").alias("category"),
        ),
    )
    return matched.groupBy(desc_col).agg(F.min(rank)["category"].alias("category"))
