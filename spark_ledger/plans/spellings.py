"""One merchant, many spellings.

Uncategorised vendors often differ only in case, punctuation, branch numbers or
an extra word.  Grouping them lets one review decision settle all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_ledger.functions import tokens
from spark_ledger.operators.components import connected_components
from spark_ledger.plans.review import TBD
from spark_ledger.sources.scratch import Scratch


def spelling_words(vendor: str) -> Column:
    """The distinct words of a vendor in order, without those that hold a digit."""
    return F.array_sort(F.filter(tokens(vendor), lambda word: ~word.rlike(r"\p{N}")))


def similar_word_sets(sets: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of ``node`` whose ``words`` overlap by three fifths or more.

    Sets that similar share one of their rarest words: of n words, all but the
    three fifths that must be shared, and one more.  So sets meet only in those
    words, and a word that many vendors have brings few of them together.
    """
    spread = sets.select("node", "words", F.explode("words").alias("word"))
    frequency = spread.groupBy("word").agg(F.count("*").alias("sets"))
    ranked = spread.join(frequency, "word").groupBy("node", "words").agg(
        F.sort_array(F.collect_list(F.struct("sets", "word"))).alias("ranked"))
    rarest = F.expr("slice(ranked, 1, size(words) - (3 * size(words) + 4) div 5 + 1)")
    indexed = ranked.select("node", "words", F.explode(rarest).alias("entry")).select("node", "words", F.col("entry.word").alias("word"))
    x, y = indexed.alias("x"), indexed.alias("y")
    shared, both = F.size(F.array_intersect("x.words", "y.words")), F.size("x.words") + F.size("y.words")
    return (x.join(y, (F.col("x.word") == F.col("y.word")) & (F.col("x.node") < F.col("y.node")) & (5 * shared >= 3 * (both - shared)))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())


def merge_vendor_spellings(vendors: DataFrame, decisions: DataFrame) -> DataFrame:
    """Groups the spellings in ``vendors.vendor`` and gives each group its latest decision.

    Two spellings belong together when they share three fifths of their words,
    or through others that do.  Returns one row per vendor: ``merchant`` is the
    smallest spelling of its group, ``vendors`` the number of spellings, and
    ``category`` that of the latest decision on any of them (ties go to the
    smallest category), or TBD.  Vendors without words stand alone; NULL
    vendors are left out.
    """
    scratch = Scratch(vendors.sparkSession, "vendor-spellings")
    named = scratch.save(vendors.where(F.col("vendor").isNotNull()).select("vendor").distinct().withColumn("words", spelling_words("vendor")))
    sets = scratch.save(named.where(F.size("words") > 0).groupBy("words").agg(F.min("vendor").alias("node")))
    components = scratch.save(connected_components(similar_word_sets(sets), scratch))
    grouped = scratch.save(named.join(sets, "words", "left").join(components, "node", "left").select(
        "vendor", F.coalesce("component", "node", "vendor").alias("merchant")))
    sizes = grouped.groupBy("merchant").agg(F.count("*").alias("vendors"))
    decided = (decisions.join(grouped, "vendor").groupBy("merchant", "decided_at").agg(F.min("category").alias("category"))
               .groupBy("merchant").agg(F.max_by("category", "decided_at").alias("category")))
    result = scratch.save(grouped.join(sizes, "merchant").join(decided, "merchant", "left").select(
        "vendor", "merchant", "vendors", F.coalesce("category", F.lit(TBD)).alias("category")))
    scratch.drop(named, sets, components, grouped)
    return result
