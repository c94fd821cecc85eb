from pyspark.sql import functions as F

from spark_ledger.operators.lookup import join_lookup


def test_every_row_finds_its_key(spark):
    """Frequent, rare, missing and NULL keys, with columns named like the join's own."""
    rows = spark.range(3000).select("id", F.when(F.col("id") < 2000, F.lit(7)).when(F.col("id") % 10 > 0, F.col("id")).alias("k"), F.lit("mine").alias("_part"))
    table = rows.where("k % 3 != 0").groupBy("k").count().withColumn("double", F.col("k") * 2)
    found = join_lookup(rows, table, ["k"], "count", few_rows=100)
    assert found.columns == ["id", "k", "_part", "double"]
    for row in found.collect():
        assert row.double == (2 * row.k if row.k is not None and row.k % 3 else None) and row._part == "mine"
    assert found.count() == 3000
