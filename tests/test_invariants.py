"""Results do not depend on how the work is partitioned."""

from helpers import as_multiset

from spark_ledger import jobs


def test_ledger_is_the_same_for_any_partitioning(spark, odd_dir):
    previous = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    results = []
    try:
        for partitions, adaptive in (("3", "true"), ("17", "false")):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)
            results.append(as_multiset(jobs.build_ledger(spark, odd_dir).collect()))
            results.append(as_multiset(jobs.order_statement(spark, odd_dir).collect()))
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert results[0] == results[2]
    assert results[1] == results[3]
