"""Operators against brute-force Python on seeded random rows with NULLs,
zeros and repeats."""

import random
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spark_ledger.operators.matching import _index_rules, _prepare_rules, match_patterns
from spark_ledger.operators.numbering import number_duplicates
from spark_ledger.operators.ordering import with_position
from spark_ledger.operators.rates import forward_fill
from spark_ledger.operators.transfers import flag_transfers


def _random_moves(n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        time = rnd.choice([None, "t1", "t2", "t3", "t4"])
        account = rnd.choice([None, "A", "B", "C"])
        amount = rnd.choice([None, Decimal("0.00"), Decimal("5.00"), Decimal("-5.00"), Decimal("7.50"),
                             Decimal("-7.50")])
        rows.append((i, time, account, amount))
    return rows


def test_transfer_flags_match_a_self_join(spark):
    rows = _random_moves(1500, 7)
    df = spark.createDataFrame(rows, "id int, t string, acct string, amt decimal(18,2)")
    got = {r.id: r.is_transfer for r in flag_transfers(df, "t", "acct", "amt").collect()}
    want = {}
    for i, t, a, m in rows:
        want[i] = any(t is not None and t == t2 and a is not None and a2 is not None and a != a2
                      and m is not None and m2 is not None and m2 == -m for _, t2, a2, m2 in rows)
    assert got == want


@pytest.mark.parametrize("chunk", [1_000_000, 2])
def test_duplicate_numbers_match_a_sort(spark, chunk):
    rnd = random.Random(11)
    rows = [(rnd.choice(["k1", "k2", None]), rnd.choice([1, 2]), rnd.choice(["a", "b", None]),
             rnd.choice(["x", "y"])) for _ in range(400)]
    rows += [("hot", 1, "same", "same")] * 9
    df = spark.createDataFrame(rows, "k string, d int, o1 string, o2 string")
    got = Counter(tuple(r) for r in number_duplicates(df, ["k", "d"], "n", chunk=chunk).collect())

    def sort_key(r):
        return tuple((v is not None, v) for v in r[2:])

    want = []
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    for members in groups.values():
        for n, r in enumerate(sorted(members, key=sort_key), start=1):
            want.append(r + (n,))
    assert got == Counter(want)


def _like(text, pattern):
    regex = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern.lower())
    return re.fullmatch(".*" + regex + ".*", text.lower(), re.S) is not None


def test_pattern_matching_matches_brute_force(spark):
    rnd = random.Random(3)
    alphabet = "abcé_%\\ "
    texts = sorted({"".join(rnd.choice("abcdeé\\ ") for _ in range(rnd.randint(0, 8))) for _ in range(200)})
    patterns = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 4))) for _ in range(60)})
    tdf = spark.createDataFrame([(t,) for t in texts], "text string")
    pdf = spark.createDataFrame([(p,) for p in patterns], "pattern string")
    got = sorted(tuple(r) for r in match_patterns(tdf, "text", pdf, "pattern", wildcards=True).collect())
    want = sorted((t, p) for t in texts for p in patterns if _like(t, p))
    assert got == want


def test_pattern_matching_left_keeps_unmatched_texts(spark):
    tdf = spark.createDataFrame([("abc",), ("zzz",)], "text string")
    pdf = spark.createDataFrame([("b",)], "pattern string")
    got = sorted(tuple(r) for r in match_patterns(tdf, "text", pdf, "pattern", how="left").collect())
    assert got == [("abc", "b"), ("zzz", None)]


def test_an_ngram_that_all_texts_hold_brings_no_candidates(spark):
    """Every text and every rule starts with the same words; rules are found by what sets them apart."""
    texts = spark.range(3000).select(F.concat(F.lit("card payment shop "), F.col("id").cast("string")).alias("text"))
    rules = spark.range(400).select(F.concat(F.lit("card payment shop "), (F.col("id") * 7 + 1000).cast("string")).alias("pattern"))
    lowered = texts.withColumn("_lt", F.col("text"))
    index = _index_rules(_prepare_rules(rules, "pattern", True), lowered)
    assert index.where(F.length("_gram") != 3).count() == 0
    assert index.where(F.lit("card payment shop ").contains(F.col("_gram"))).count() == 0
    found = match_patterns(texts, "text", rules, "pattern").collect()
    assert sorted(map(tuple, found)) == sorted((f"card payment shop {n}",) * 2 for n in range(1000, 3000, 7))


def test_missing_text_matches_nothing(spark):
    texts = spark.createDataFrame([(None,), ("a",)], "text string")
    rules = spark.createDataFrame([("%",), ("a",)], "pattern string")
    found = match_patterns(texts, "text", rules, "pattern", how="left").collect()
    assert sorted(map(tuple, found), key=str) == [("a", "%"), ("a", "a"), (None, None)]


def test_thousands_of_rules_and_wildcard_lengths(spark):
    texts = spark.createDataFrame([("shop 1234",), ("x",)], "text string")
    rules = [(f"shop {n}",) for n in range(5000)] + [("_" * n,) for n in range(1, 3000)]
    got = {tuple(r) for r in match_patterns(texts, "text", spark.createDataFrame(rules, "pattern string"), "pattern").collect()}
    assert got == ({("shop 1234", f"shop {n}") for n in (1, 12, 123, 1234)} | {("shop 1234", "_" * n) for n in range(1, 10)} | {("x", "_")})


def test_forward_fill_carries_last_value(spark):
    rows = [(1, None), (2, 5), (3, None), (4, None), (5, 7), (6, None)]
    df = spark.createDataFrame(rows, "d int, v int")
    got = [r.v for r in forward_fill(df, ["d"], "v").orderBy("d").collect()]
    assert got == [None, 5, 5, 5, 7, 7]


def test_positions_are_consecutive_in_order(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 50), rnd.choice(["a", "b", None]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "x int, y string, id int")
    order = [F.desc("x"), F.asc_nulls_last("y"), F.asc("id")]
    got = [(r.position, r.id) for r in with_position(df, order, partitions=5).collect()]
    want_ids = [r[2] for r in sorted(rows, key=lambda r: (-r[0], r[1] is None, r[1] or "", r[2]))]
    assert sorted(got) == list(zip(range(1, 501), want_ids))


def test_transfer_flags_with_thousands_of_accounts(spark):
    rows = [(i, "t", f"account {i % 6000}", str(i % 3000 if i < 6000 else -(i % 3000))) for i in range(9000)]
    df = spark.createDataFrame(rows, "id int, t string, acct string, amt string").withColumn("amt", F.col("amt").cast("decimal(18,2)"))
    got = {r.id: r.is_transfer for r in flag_transfers(df, "t", "acct", "amt").collect()}
    holders = {}
    for _, _, account, amount in rows:
        holders.setdefault(int(amount), set()).add(account)
    assert got == {i: bool(holders.get(-int(amount), set()) - {account}) for i, _, account, amount in rows}


def test_a_fare_that_a_third_of_all_lines_share_is_spread_over_tasks(spark):
    lines = spark.range(90_000).repartition(8).select(
        "id", F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("t"), F.concat(F.lit("a"), F.col("id") % 2).alias("acct"),
        F.when(F.col("id") % 3 == 0, F.lit("-3.50")).otherwise("1.00").cast("decimal(18,2)").alias("amt"))
    lines = lines.unionByName(spark.createDataFrame([(-1, 0, "a0")], "id long, t long, acct string").withColumn("amt", F.lit("3.50").cast("decimal(18,2)")))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = flag_transfers(lines, "t", "acct", "amt").groupBy(F.spark_partition_id().alias("task")).agg(
            F.count("*").alias("n"), F.count_if("is_transfer").alias("transfers")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = sorted(r.n for r in rows)
    assert sum(sizes) == 90_001 and sizes[-1] < 3 * sizes[len(sizes) // 2]
    assert sum(r.transfers for r in rows) == 15_000 + 1


def test_positions_on_one_unique_column_of_many_rows(spark):
    df = spark.range(1_000_000).select(F.xxhash64("id").alias("key"), F.col("id").cast("string").alias("other"))
    found = with_position(df, [F.asc("key")]).agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
    assert tuple(found) == (1, 1_000_000, 1_000_000)
