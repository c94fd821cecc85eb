"""The statement and lookup tables a ledger build reads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_ledger.schemas import BOFA_COLUMNS, REVOLUT_COLUMNS

STATEMENT_TABLES = ("revolut_personal", "revolut_spouse", "revolut_joint", "bofa_activity")

LOOKUP_COLUMNS = {
    "eur_usd_quotes": ["date", "close"],
    "vendor_rules": ["category", "vendor"],
    "keyword_rules": ["rule_order", "category", "keyword"],
    "category_map": ["type", "bofa", "revolut"],
    "review_decisions": ["vendor", "category", "reviewer", "decided_at"],
}


@dataclass(frozen=True)
class LedgerInputs:
    """Raw statements and lookups, as lazy DataFrames."""

    revolut_personal: DataFrame
    revolut_spouse: DataFrame
    revolut_joint: DataFrame
    bofa_activity: DataFrame
    eur_usd_quotes: DataFrame
    vendor_rules: DataFrame
    keyword_rules: DataFrame
    category_map: DataFrame
    review_decisions: DataFrame | None = None

    def replace(self, **changes: DataFrame) -> "LedgerInputs":
        values = {name: getattr(self, name) for name in self.__dataclass_fields__}
        values.update(changes)
        return LedgerInputs(**values)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet`` with its columns in
    the expected order."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if name.startswith("revolut_"):
        cols = REVOLUT_COLUMNS
    elif name == "bofa_activity":
        cols = BOFA_COLUMNS
    else:
        cols = LOOKUP_COLUMNS.get(name, df.columns)
    return df.select(*[F.col(c) for c in cols])


class TableFolder:
    """Statements and lookups stored as Parquet tables in one folder, each
    read on first use so a job only resolves the tables it needs."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self._spark = spark
        self._dir = tables_dir
        self._tables: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in LedgerInputs.__dataclass_fields__:
            raise AttributeError(name)
        if name not in self._tables:
            self._tables[name] = read_table(self._spark, self._dir, name)
        return self._tables[name]

    def replace(self, **changes: DataFrame) -> LedgerInputs:
        values = {name: changes.get(name) if name in changes else getattr(self, name)
                  for name in LedgerInputs.__dataclass_fields__}
        return LedgerInputs(**values)


def read_inputs(spark: SparkSession, tables_dir: str) -> TableFolder:
    """Statements and lookups stored as Parquet tables in one folder."""
    return TableFolder(spark, tables_dir)
