"""Prepares a text corpus for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table with the
columns of ``docs``; the last one adds token ids.  ``run`` writes each stage's
result to the cluster's shared folder and hands it to the next.

Document ids may be null or repeated, so the first stage numbers the rows in
a column ``_row``, by which later stages drop rows; the last stage removes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_ledger.llm.bpe import encode_texts, vocabulary_path
from spark_ledger.llm.decontamination import find_benchmark_passages
from spark_ledger.llm.near_duplicates import near_duplicates
from spark_ledger.llm.personal_data import find_personal_data
from spark_ledger.llm.quality import fit_quality, learnable, score_quality
from spark_ledger.session import new_output_path

#: Documents that score below this are rejected.
LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality model rejects, and numbers the others."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(learnable())
    scored = score_quality(docs, fit_quality(docs, labels), score_column="_score")
    return scored.where(F.col("_score") >= LEAST_QUALITY).select(*docs.columns, F.monotonically_increasing_id().alias("_row"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    groups = near_duplicates(docs, id_column="_row").select(F.col("id").alias("_row"), "component_id")
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row")
    kept = docs.select("doc_id", "_row").join(groups, "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(kept.select("first._row"), "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), id_column="_row")
    return docs.join(found.select(F.col("id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data and secrets by their kinds in brackets."""
    return find_personal_data(docs, spans_column="_spans", masked_column="text").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the token ids of each text."""
    return encode_texts(docs.drop("_row"), vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_output_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
