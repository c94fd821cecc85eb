import corpus_pipeline
from corpus_rows import prose
from pyspark.sql import functions as F


def test_rows_with_null_or_repeated_ids_are_judged_one_by_one(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "learnable", lambda: F.lit(True))
    monkeypatch.setattr(corpus_pipeline, "fit_quality", lambda docs, labels: None)
    monkeypatch.setattr(corpus_pipeline, "score_quality", lambda docs, model, score_column: docs.withColumn(score_column, F.lit(1.0)))
    item, first, second, clean = (prose(seed, 40) for seed in range(4))
    leaks = [prose(10 + k, 30) + " " + item + " " + prose(20 + k, 30) for k in range(2)]
    rows = [(None, first), (None, first), (7, second), (7, second), (8, clean), (8, leaks[0]), (None, leaks[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == [(0, first), (7, second), (8, clean)]
