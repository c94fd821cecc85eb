"""Vendor review loop and learned suggestions."""

import datetime as dt
import random
import re

from builders import make_inputs, revolut_line
from spark_ledger import jobs
from pyspark.sql import functions as F

from spark_ledger.plans import learning, reports, review, spellings
from spark_ledger.schemas import TOTAL
from spark_ledger.sources.tables import read_inputs


def _tokens(text):
    return set(re.findall(r"[^\W_]+", text.lower()))


def test_suggestions_match_brute_force_jaccard(spark, small_dir):
    inputs = read_inputs(spark, small_dir)
    audit = jobs._audit(inputs)
    allowed = {r.category for r in inputs.keyword_rules.select("category").distinct().collect()}
    rows = audit.collect()
    labelled = [(r.vendor, r.category) for r in rows if r.category in allowed]
    want = {}
    for r in rows:
        if r.category != "TBD":
            continue
        t = _tokens(r.vendor)
        best = (0.0, "TBD")
        for vendor, category in labelled:
            shared = len(t & _tokens(vendor))
            if not shared:
                continue
            sim = shared / len(t | _tokens(vendor))
            if sim > best[0] + 1e-12 or (abs(sim - best[0]) <= 1e-12 and category < best[1]):
                best = (sim, category)
        want[r.vendor] = (best[1], round(best[0], 9))
    got = {r.vendor: (r.category, round(r.similarity, 9))
           for r in review.suggest_categories(audit, inputs.keyword_rules).collect()}
    assert got == want


def test_latest_decision_wins_and_absent_vendors_are_ignored(spark):
    audit = spark.createDataFrame([("TBD", "Shop A"), ("food", "Cafe"), ("TBD", "Other")], "category string, vendor string")
    # Made-up review decisions.
    decisions = spark.createDataFrame([
        ("Shop A", "home", "r1", dt.datetime(2024, 1, 1)), ("Shop A", "gifts", None, dt.datetime(2024, 2, 1)),
        ("Cafe", "zeta", None, dt.datetime(2024, 3, 1)), ("Cafe", "alpha", None, dt.datetime(2024, 3, 1)),
        ("Nowhere", "travel", None, dt.datetime(2024, 3, 1)),
    ], "vendor string, category string, reviewer string, decided_at timestamp")
    got = sorted(tuple(r) for r in review.apply_review(audit, decisions).collect())
    assert got == [("TBD", "Other"), ("alpha", "Cafe"), ("gifts", "Shop A")]


def test_learned_suggestions_beat_majority_on_held_out_descriptions(spark, small_dir):
    ledger = jobs.build_ledger(spark, small_dir)
    examples = learning.training_examples(ledger)
    train, test = examples.randomSplit([0.8, 0.2], seed=17)
    model = learning.train_category_model(train)
    scored = learning.predict_categories(model, test.select("transaction_description")).join(
        test, "transaction_description")
    total = scored.count()
    hits = scored.where("suggested_category = category").count()
    majority = test.groupBy("category").count().agg({"count": "max"}).first()[0]
    assert total > 20 and hits / total > max(0.6, 2 * majority / total)


def test_recategorisation_diff_lists_only_changes(spark, small_dir):
    diff = jobs.recategorisation_diff(spark, small_dir).collect()
    assert all(r.old_category != r.new_category for r in diff)
    assert all(r.rows >= 1 for r in diff)


def test_rows_marked_for_review_teach_nothing(spark):
    rows = [("shop", "food", "revolut"), ("shop", "TBD", "revolut"), ("bus", None, "revolut")]
    ledger = spark.createDataFrame(rows, "transaction_description string, category string, source string")
    assert [tuple(r) for r in learning.training_examples(ledger).collect()] == [("shop", "food", 1.0)]


def test_change_between_periods_is_rounded_once(spark):
    rows = [("103174418.70", "92670246.29"), ("1.00", "3.00"), ("5.00", "0.00"), ("0.00", "0.00"), ("-100.125", "-100.00"), ("1.00005", "1.00")]
    df = spark.createDataFrame(rows, "cur string, prev string").select(F.col("cur").cast(TOTAL), F.col("prev").cast(TOTAL))
    assert [r[0] for r in df.select(reports._delta(F.col("cur"), F.col("prev"))).collect()] == ["11.33%", "-66.67%", "New", "N/A", "-0.13%", "0.00%"]


def test_spellings_of_one_merchant_share_the_latest_decision(spark):
    # Made-up vendors and review decisions.
    groups = [["ALFA Coffee, Main St 12", "alfa coffee main st", "Main st. alfa COFFEE 7", "alfa coffee main"],
              ["beta", "Beta 2"], ["beta books"], ["123"], ["--"], ["gamma one two", "gamma one two three", "one two three gamma four five"]]
    vendors = spark.createDataFrame([(v,) for g in groups for v in g] + [(None,), ("beta",)], "vendor string")
    decisions = spark.createDataFrame([
        ("alfa coffee main", "food", dt.datetime(2024, 1, 1)), ("alfa coffee main st", "rent", dt.datetime(2024, 2, 1)),
        ("alfa coffee main", "gifts", dt.datetime(2024, 2, 1)), ("Beta", "food", dt.datetime(2024, 2, 1)), (None, "food", dt.datetime(2024, 2, 1)),
    ], "vendor string, category string, decided_at timestamp")
    got = sorted(tuple(r) for r in spellings.merge_vendor_spellings(vendors, decisions).collect())
    assert got == sorted((v, min(g), len(g), "gifts" if "alfa coffee main" in g else "TBD") for g in groups for v in g)
    assert spellings.merge_vendor_spellings(vendors.limit(0), decisions).count() == 0


def test_similar_word_sets_match_brute_force(spark):
    rng = random.Random(3)
    sets = {f"v{i:03}": words for i, words in enumerate({tuple(sorted(rng.sample("abcdefgh", rng.randint(1, 6)))) for _ in range(150)})}
    got = {(r.a, r.b) for r in spellings.similar_word_sets(spark.createDataFrame(
        [(n, list(w)) for n, w in sets.items()], "node string, words array<string>")).collect()}
    assert got == {(a, b) for a in sets for b in sets if a < b and 5 * len({*sets[a]} & {*sets[b]}) >= 3 * len({*sets[a]} | {*sets[b]})}


def test_suggestions_equal_comparing_all_vendors(spark):
    """All vendors share a word; ties, equal word sets, and vendors without words occur."""
    rnd = random.Random(8)
    words = ["shop", "center", *(f"w{n}" for n in range(14))]
    def vendor():
        return " ".join(["Shop"] + rnd.choices(words, [9, 6, *[1] * 14], k=rnd.randint(0, 5)))
    rows = {(rnd.choice("abc"), vendor()) for _ in range(60)} | {("TBD", vendor()) for _ in range(80)} | {("TBD", "?!"), ("TBD", "lonely"), ("x", "not allowed")}
    allowed = spark.createDataFrame([(c,) for c in "abc"], "category string")
    found = {r.vendor: (r.category, r.similarity) for r in
             review.suggest_categories(spark.createDataFrame(sorted(rows), "category string, vendor string"), allowed).collect()}
    expected = {}
    for category, name in rows:
        if category == "TBD":
            own, best = set(re.findall(r"\w+", name.lower())), []
            for other, labelled in rows:
                theirs = set(labelled.lower().split())
                if other in "abc" and own & theirs:
                    best.append((-len(own & theirs) / len(own | theirs), other))
            expected[name] = (min(best)[1], -min(best)[0]) if best else ("TBD", 0.0)
    assert found == expected


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_the_audit_is_stored_and_not_worked_out_at_each_reading(spark):
    inputs = make_inputs(spark, [revolut_line(description="Corner shop"), revolut_line(description="Old cafe")],
                         vendors=[("food", "cafe")])
    audit = jobs._audit(inputs)
    assert sorted(tuple(r) for r in audit.collect()) == [("TBD", "Corner shop"), ("food", "cafe")]
    assert "Join" not in _plan(audit)


def test_recategorising_stages_lines_once(spark, scratch):
    rows = [("Corner shop", None), ("Corner shop", None), ("Old cafe", "food")]
    spark.createDataFrame(rows, "transaction_description string, category string").write.parquet(f"{scratch}/staged")
    rules = spark.createDataFrame([("home", "shop"), ("food", "cafe")], "category string, vendor string")
    keywords = spark.createDataFrame([], "rule_order bigint, category string, keyword string")
    changed = review.recategorisation_diff(spark.read.parquet(f"{scratch}/staged"), rules, keywords)
    assert [tuple(r) for r in changed.collect()] == [("Corner shop", None, "home", 2)]
    assert changed.inputFiles() == []
