"""Approximate reports against exact answers computed in Python."""

import bisect
from collections import defaultdict

from spark_ledger import jobs
from spark_ledger.plans import reports


def _month(d):
    return None if d is None else d.replace(day=1)


def test_distinct_descriptions_are_within_tolerance(spark, odd_dir):
    ledger = jobs.build_ledger(spark, odd_dir)
    exact = defaultdict(set)
    for r in ledger.select("transaction_date", "source", "transaction_description").collect():
        exact[(_month(r.transaction_date), r.source)]
        if r.transaction_description is not None:
            exact[(_month(r.transaction_date), r.source)].add(r.transaction_description)
    got = {(r.month, r.source): r.distinct_descriptions for r in reports.approx_distinct_descriptions(ledger).collect()}
    assert set(got) == set(exact)
    for key, values in exact.items():
        n = len(values)
        if n <= 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_spend_quantiles_rank_within_one_percent(spark, odd_dir):
    ledger = jobs.build_ledger(spark, odd_dir)
    spends = defaultdict(list)
    for r in ledger.where("amount_usd < 0").select("category", "amount_usd").collect():
        spends[r.category].append(float(-r.amount_usd))
    got = {r.category: r for r in reports.approx_spend_quantiles(ledger).collect()}
    assert set(got) == set(spends)
    for category, values in spends.items():
        values.sort()
        n = len(values)
        for q, v in ((0.5, got[category].p50), (0.9, got[category].p90), (0.99, got[category].p99)):
            assert v in values
            error = abs(bisect.bisect_left(values, v) - q * n)
            # Small groups cannot always reach q*n exactly; no observed spend
            # may rank closer than 1% of n better than the one returned.
            best = min(abs(bisect.bisect_left(values, x) - q * n) for x in set(values))
            assert error <= best + 0.01 * n, (category, q, v, n)
