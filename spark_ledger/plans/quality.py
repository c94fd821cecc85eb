"""Data-quality checks on statements, staging relations and the ledger.

A check returns its violations; no rows means a pass.  A suite runs many
checks on one table and reports ``(table_name, column_name, check_name,
failures, passed)``: all row-level checks of a table are fused into a
single aggregation over one scan, and value-level checks (accepted values,
uniqueness) aggregate only the violating values.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_ledger.functions import try_parse_us_date
from spark_ledger.schemas import REVOLUT_COLUMNS, STAGED_BOFA_COLUMNS, STAGED_REVOLUT_COLUMNS

# Revolut transaction type codes, followed by the spaced title-case
# spellings the exports also use (all codes but ATM and REFUND).
REVOLUT_TYPES = [
    "ATM", "CARD_PAYMENT", "CARD_REFUND", "CHARGE", "EXCHANGE", "FEE", "INTEREST", "REFUND",
    "REV_PAYMENT", "REWARD", "TAX", "TEMP_BLOCK", "TOPUP", "TRANSFER",
    "Card Payment", "Card Refund", "Charge", "Exchange", "Fee", "Interest", "Rev Payment",
    "Reward", "Tax", "Temp Block", "Topup", "Transfer",
]
# Accounts inside a Revolut statement.
REVOLUT_PRODUCTS = ["Current", "Pocket", "Savings", "Deposit"]
# Revolut line states.
REVOLUT_STATES = ["COMPLETED", "REVERTED", "PENDING"]
# Ledger sources.
LEDGER_SOURCES = ["revolut", "bofa"]
# Plausible EUR-to-USD range, both bounds allowed.
RATE_RANGE = (0.5, 2.0)
# Revolut timestamp text.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

REVOLUT_TABLES = ("revolut_personal", "revolut_spouse", "revolut_joint")
REVOLUT_REQUIRED = ["type", "product", "started_date", "description", "amount", "currency", "state"]
REVOLUT_REQUIRED_WHEN_COMPLETED = ["completed_date", "balance"]
BOFA_REQUIRED = ["date", "status", "original_description", "amount", "currency", "account_name",
                 "classification"]
BOFA_TEXT_TYPED = ["user_description", "memo", "simple_description"]
LEDGER_REQUIRED = ["transaction_key", "country", "source", "bank", "account_type", "account_name",
                   "transaction_date", "transaction_description", "amount", "currency",
                   "transaction_status", "is_transfer", "fx_rate", "amount_usd"]


# ---------------------------------------------------------------- generic checks

def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(col).isNull())


def check_where(df: DataFrame, predicate: Column, check, *args) -> DataFrame:
    """Apply a check only to the rows where ``predicate`` holds, e.g. a
    balance required only once a line is completed."""
    return check(df.where(predicate), *args)


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per repeated non-NULL value, with its count."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def check_accepted(df: DataFrame, col: str, values: list[str]) -> DataFrame:
    """One row per distinct non-NULL value outside the list, with its count."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(values)).groupBy(col)
            .agg(F.count(F.lit(1)).alias("rows")))


def check_expression(df: DataFrame, expr: str | Column) -> DataFrame:
    """Rows where a predicate is false."""
    cond = F.expr(expr) if isinstance(expr, str) else expr
    return df.where(~cond)


def check_not_blank(df: DataFrame, col: str) -> DataFrame:
    """Rows empty after trimming spaces; NULL passes."""
    return df.where(F.trim(F.col(col)) == "")


def check_all_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where a column that must stay empty is set."""
    return df.where(F.col(col).isNotNull())


def check_type(df: DataFrame, col: str, dtype: type) -> bool:
    """Whether the column has the expected type; reads the schema only."""
    return col in df.columns and isinstance(df.schema[col].dataType, dtype)


def check_regex(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows without a match of the regular expression anywhere; NULL passes."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).rlike(pattern))


# ---------------------------------------------------------------- single checks

def quarantine_incomplete_revolut_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """Lines missing a required field, with the failing field names sorted.

    Only NULL fails; completion date and balance are required only on
    completed lines.
    """
    parts = []
    for name, df in tables.items():
        completed = F.col("state") == "COMPLETED"
        flags = [F.when(F.col(c).isNull(), F.lit(c)) for c in REVOLUT_REQUIRED]
        flags += [F.when(completed & F.col(c).isNull(), F.lit(c)) for c in REVOLUT_REQUIRED_WHEN_COMPLETED]
        failed = F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))
        parts.append(df.select(F.lit(name).alias("table_name"), *REVOLUT_COLUMNS,
                               failed.alias("failed_columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.size("failed_columns") > 0)


def accepted_value_violations(df: DataFrame, table_name: str, allowed: dict[str, list[str]]) -> DataFrame:
    """(table_name, column_name, value, rows) for non-NULL values outside
    their lists; exact, case-sensitive comparison."""
    bad = F.explode(F.array(*[
        F.when(F.col(c).isNotNull() & ~F.col(c).isin(values), F.struct(F.lit(c).alias("c"), F.col(c).alias("v")))
        for c, values in allowed.items()
    ]))
    return (
        df.select(bad.alias("x")).where(F.col("x").isNotNull())
        .groupBy(F.col("x.c").alias("column_name"), F.col("x.v").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table_name).alias("table_name"), "column_name", "value", "rows")
    )


def check_accepted_values(revolut: dict[str, DataFrame], ledger: DataFrame) -> DataFrame:
    lists = {"type": REVOLUT_TYPES, "product": REVOLUT_PRODUCTS, "state": REVOLUT_STATES}
    out = accepted_value_violations(ledger, "transactions", {"source": LEDGER_SOURCES})
    for name, df in revolut.items():
        out = out.unionByName(accepted_value_violations(df, name, lists))
    return out


def check_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows whose value lies outside [lo, hi]; NULL passes."""
    return df.where(~F.col(col).between(lo, hi))


def check_rate_range(rates: DataFrame) -> DataFrame:
    return check_range(rates, "rate", *RATE_RANGE).select("transaction_date", "rate")


def check_us_dates(bofa: DataFrame) -> DataFrame:
    """Distinct date texts (NULL included) that are not a real month/day/year."""
    return (
        bofa.where(try_parse_us_date("date").isNull())
        .groupBy("date").agg(F.count(F.lit(1)).alias("lines"))
    )


def blank_violations(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, lines) of values empty after trimming spaces."""
    return (
        df.select(*cols).unpivot([], cols, "column_name", "value")
        .where(F.trim(F.col("value")) == "")
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("lines"))
    )


def check_blank_fields(bofa: DataFrame) -> DataFrame:
    return blank_violations(bofa, BOFA_REQUIRED)


def check_split_rows(bofa: DataFrame) -> DataFrame:
    """Raw lines of split transactions (split_type set, even blank)."""
    return bofa.where(F.col("split_type").isNotNull())


def check_column_types(schemas: dict[str, T.StructType], declared: list[tuple[str, str]]) -> list[tuple]:
    """(table_name, column_name, 'string', passed) per declared text column,
    read from schemas only."""
    rows = []
    for table, col in declared:
        dtype = schemas[table][col].dataType if col in schemas[table].fieldNames() else None
        rows.append((table, col, "string", isinstance(dtype, T.StringType)))
    return rows


def check_value_pattern(tables: dict[str, DataFrame], cols: list[str], pattern: str = TIMESTAMP_PATTERN) -> DataFrame:
    """(table_name, column_name, value, lines) of non-NULL values without a
    match of the regular expression."""
    out = None
    for name, df in tables.items():
        part = (
            df.select(*cols).unpivot([], cols, "column_name", "value")
            .where(F.col("value").isNotNull() & ~F.col("value").rlike(pattern))
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("lines"))
            .select(F.lit(name).alias("table_name"), "column_name", "value", "lines")
        )
        out = part if out is None else out.unionByName(part)
    return out


def check_duplicate_keys(ledger: DataFrame, key: str = "transaction_key") -> DataFrame:
    return (
        ledger.where(F.col(key).isNotNull()).groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    )


def missing_fx_rates(ledger: DataFrame, currency: str = "EUR") -> DataFrame:
    """Converted-currency rows without a rate, per source and day."""
    return (
        ledger.where((F.col("currency") == currency) & F.col("fx_rate").isNull())
        .groupBy("source", "transaction_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").cast("decimal(28,2)").alias("amount"))
    )


def check_unique_quote_dates(quotes: DataFrame) -> DataFrame:
    return (
        quotes.where(F.col("date").isNotNull()).groupBy("date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("close").alias("distinct_closes"))
        .where(F.col("rows") > 1)
    )


def failing_rows(df: DataFrame, table_name: str, key: str, required: list[str],
                 empty: tuple[str, ...] = ()) -> DataFrame:
    """Rows that fail a check, as (table_name, row_key, failed_columns).

    ``required`` columns must be set, ``empty`` ones must not be, and ``key``
    must occur once; every row that shares a repeated key fails.
    """
    repeated = check_unique(df, key).select(F.col(key).alias("_repeated"))
    failed = [F.when(F.col(c).isNull(), F.lit(c)) for c in required]
    failed += [F.when(F.col(c).isNotNull(), F.lit(c)) for c in empty]
    failed.append(F.when(F.col("_repeated").isNotNull(), F.lit(key)))
    names = F.array_sort(F.array_distinct(F.array_compact(F.array(*failed))))
    return df.join(repeated, F.col(key) == F.col("_repeated"), "left").select(
        F.lit(table_name).alias("table_name"), F.col(key).alias("row_key"), names.alias("failed_columns")
    ).where(F.size("failed_columns") > 0)


def quarantine_failing_ledger_inputs(revolut: DataFrame, bofa: DataFrame, quotes: DataFrame) -> DataFrame:
    """Staged transactions and quotes that would distort the ledger, with the
    columns at fault.  Revolut rows need no category yet."""
    return (
        failing_rows(revolut, "staged_revolut", "transaction_key", [c for c in STAGED_REVOLUT_COLUMNS if c != "category"])
        .unionByName(failing_rows(bofa, "staged_bofa", "transaction_key",
                                  [c for c in STAGED_BOFA_COLUMNS if c not in ("split_type", *BOFA_TEXT_TYPED)],
                                  empty=("split_type",)))
        .unionByName(failing_rows(quotes, "quotes", "date", ["date", "close"]))
    )


# ---------------------------------------------------------------- suites

@dataclass
class TableSuite:
    """Declared checks on one table.

    ``rows`` maps (column_name, check_name) to a predicate that is true on a
    failing row; ``accepted`` maps a column to its allowed values;
    ``unique`` and ``of_type`` list columns.
    """

    table_name: str
    df: DataFrame
    rows: dict[tuple[str, str], Column] = field(default_factory=dict)
    accepted: dict[str, list[str]] = field(default_factory=dict)
    unique: list[str] = field(default_factory=list)
    of_type: dict[str, type] = field(default_factory=dict)


def not_null(col: str) -> Column:
    return F.col(col).isNull()


def not_blank(col: str) -> Column:
    return F.trim(F.col(col)) == ""


def is_null(col: str) -> Column:
    return F.col(col).isNotNull()


def valid_us_date(col: str) -> Column:
    return try_parse_us_date(col).isNull()


def _result(table: str, col: str, check: str, failures: Column) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                    F.lit(check).alias("check_name"), failures.cast("bigint").alias("failures"))


def _grouping(df: DataFrame, col: str) -> list[Column]:
    """Columns that are equal exactly where values of ``col`` are.

    Ledger keys are hexadecimal text, whose bytes take half the room when
    rows travel; text that its bytes would not give back stays as it is.
    """
    if not isinstance(df.schema[col].dataType, T.StringType):
        return [F.col(col)]
    number = F.unhex(col)
    is_number = F.coalesce(F.lower(F.hex(number)) == F.col(col), F.lit(False))
    return [F.when(is_number, number).alias("number"), F.when(~is_number, F.col(col)).alias("text")]


def run_suite(suite: TableSuite) -> DataFrame:
    """Failures per declared check of one table."""
    spark = suite.df.sparkSession
    parts = []
    if suite.rows:
        counts = suite.df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(f"c{i}")
                                for i, pred in enumerate(suite.rows.values())])
        parts.append(counts.select(F.explode(F.array(*[
            _result(suite.table_name, col, check, F.col(f"c{i}"))
            for i, (col, check) in enumerate(suite.rows)
        ])).alias("r")).select("r.*"))
    if suite.accepted:
        bad = accepted_value_violations(suite.df, suite.table_name, suite.accepted)
        distinct_bad = bad.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
        declared = spark.createDataFrame([(c,) for c in suite.accepted], "column_name string")
        parts.append(
            declared.join(distinct_bad, "column_name", "left").select(
                F.lit(suite.table_name).alias("table_name"), "column_name",
                F.lit("accepted_values").alias("check_name"),
                F.coalesce("n", F.lit(0)).cast("bigint").alias("failures")))
    for col in suite.unique:
        repeated = (
            suite.df.where(F.col(col).isNotNull()).groupBy(*_grouping(suite.df, col)).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
        )
        parts.append(repeated.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(suite.table_name).alias("table_name"), F.lit(col).alias("column_name"),
            F.lit("unique").alias("check_name"), F.col("failures").cast("bigint")))
    if suite.of_type:
        rows = []
        for col, expected in suite.of_type.items():
            actual = suite.df.schema[col].dataType if col in suite.df.columns else None
            rows.append((suite.table_name, col, "of_type", 0 if isinstance(actual, expected) else 1))
        parts.append(spark.createDataFrame(
            rows, "table_name string, column_name string, check_name string, failures bigint"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def run_suites(suites: list[TableSuite]) -> DataFrame:
    out = run_suite(suites[0])
    for s in suites[1:]:
        out = out.unionByName(run_suite(s))
    return out


def source_suites(revolut: dict[str, DataFrame], bofa: DataFrame) -> list[TableSuite]:
    """Checks on the raw statement tables."""
    suites = []
    for name, df in revolut.items():
        rows = {(c, "not_null"): not_null(c) for c in REVOLUT_REQUIRED}
        completed = F.col("state") == "COMPLETED"
        rows.update({(c, "not_null_when_completed"): completed & F.col(c).isNull()
                     for c in REVOLUT_REQUIRED_WHEN_COMPLETED})
        suites.append(TableSuite(name, df, rows=rows, accepted={
            "type": REVOLUT_TYPES, "product": REVOLUT_PRODUCTS, "state": REVOLUT_STATES}))
    rows = {("date", "valid_date"): valid_us_date("date")}
    for c in BOFA_REQUIRED:
        rows[(c, "not_null")] = not_null(c)
        rows[(c, "not_blank")] = not_blank(c)
    rows[("split_type", "is_null")] = is_null("split_type")
    suites.append(TableSuite("bofa_activity", bofa, rows=rows,
                             of_type={c: T.StringType for c in BOFA_TEXT_TYPED}))
    return suites


def ledger_suite(ledger: DataFrame) -> TableSuite:
    """Checks on the built ledger, published as ``transactions``."""
    return TableSuite(
        "transactions", ledger,
        rows={(c, "not_null"): not_null(c) for c in LEDGER_REQUIRED},
        accepted={"source": LEDGER_SOURCES},
        unique=["transaction_key"],
        of_type={"category": T.StringType},
    )


def staging_suites(combined: DataFrame, staged_revolut: DataFrame, staged_bofa: DataFrame,
                   quotes: DataFrame, rates: DataFrame, vendor_rules: DataFrame, category_map: DataFrame,
                   audit: DataFrame) -> list[TableSuite]:
    """Checks on the intermediate relations between statements and ledger."""
    in_range = ~F.col("rate").between(*RATE_RANGE)
    completed = F.col("transaction_state") == "COMPLETED"
    return [
        TableSuite("combined_revolut", combined,
                   rows={(c, "not_null"): not_null(c) for c in
                         ["transaction_type", "product", "started_date", "transaction_description",
                          "amount", "fee", "currency", "transaction_state"]}
                   | {(c, "not_null_when_completed"): completed & F.col(c).isNull()
                      for c in REVOLUT_REQUIRED_WHEN_COMPLETED}),
        TableSuite("staged_revolut", staged_revolut,
                   rows={(c, "not_null"): not_null(c) for c in
                         ["transaction_key", "transaction_type", "product", "started_date",
                          "completed_date", "transaction_description", "amount", "fee", "currency",
                          "transaction_state", "balance", "is_transfer"]},
                   accepted={"transaction_type": [t for t in REVOLUT_TYPES if t.isupper()],
                             "transaction_state": ["COMPLETED"]},
                   unique=["transaction_key"],
                   of_type={"category": T.StringType}),
        TableSuite("staged_bofa", staged_bofa,
                   rows={(c, "not_null"): not_null(c) for c in
                         ["transaction_key", "status", "category", "currency", "amount", "bank_name", "account_type",
                          "account_name", "transaction_date", "original_description", "classification", "is_transfer"]}
                   | {("split_type", "is_null"): is_null("split_type")},
                   unique=["transaction_key"],
                   of_type={c: T.StringType for c in BOFA_TEXT_TYPED}),
        TableSuite("eur_usd_quotes", quotes,
                   rows={("date", "not_null"): not_null("date"), ("close", "not_null"): not_null("close")},
                   unique=["date"]),
        TableSuite("fx_rates", rates,
                   rows={("transaction_date", "not_null"): not_null("transaction_date"),
                         ("rate", "not_null"): not_null("rate"),
                         ("rate", "in_range"): in_range},
                   unique=["transaction_date"]),
        TableSuite("vendor_categories", vendor_rules,
                   rows={("category", "not_null"): not_null("category"),
                         ("vendor", "not_null"): not_null("vendor")}),
        TableSuite("category_mapping", category_map, rows={("type", "not_null"): not_null("type")}),
        TableSuite("category_audit", audit,
                   rows={("category", "not_null"): not_null("category"),
                         ("vendor", "not_null"): not_null("vendor")}),
    ]
