"""Intermediate tables in the cluster's shared checkpoint folder.

A written table cuts the lineage of what reads it and outlives the executors
that wrote it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_ledger.session import new_output_path


class Scratch:
    """Writes intermediate tables and deletes them once they are not needed."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._name = name
        self._paths: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """``df`` as it reads back from a new table."""
        path = new_output_path(self._spark, self._name)
        df.write.parquet(path)
        saved = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(saved)] = path
        return saved

    def drop(self, *saved: DataFrame) -> None:
        """Deletes tables that ``save`` wrote; nothing may read them any more."""
        for df in saved:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(df)))
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
