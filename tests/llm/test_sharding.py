import numpy as np
from corpus_rows import no_documents, odd_documents
from pyspark.sql import functions as F

from spark_ledger.llm.sharding import RowPermutation, shard_rows


def test_permutation_is_whole_and_can_be_undone():
    for size in (1, 2, 3, 5, 64, 1000, 4097):
        permutation = RowPermutation(size, seed=3)
        places = permutation.place(np.arange(size))
        assert sorted(places) == list(range(size))
        assert list(permutation.number(places)) == list(range(size))


def test_shards_are_even_gapless_and_do_not_depend_on_storage(spark):
    rows = spark.range(1003).withColumn("size", F.col("id") % 7)
    first = sorted(map(tuple, shard_rows(rows, 8, seed=1).collect()))
    assert first == sorted(map(tuple, shard_rows(rows.repartition(5), 8, seed=1).collect()))
    slots = {}
    for _, _, shard, slot in first:
        slots.setdefault(shard, []).append(slot)
    assert sorted(map(len, slots.values())) == [125] * 5 + [126] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_odd_and_missing_rows(spark):
    assert shard_rows(odd_documents(spark), 4).count() == 9
    assert shard_rows(no_documents(spark), 4).count() == 0
