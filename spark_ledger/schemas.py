"""Column layouts of the statement exports, the lookups and the ledger.

Statement exports are all text and are read by position; lookups are typed
and read by header name.  Money is ``decimal(18,2)`` and rates are
``decimal(18,8)`` so that parsing, addition and rounding are exact.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 8)
TOTAL = T.DecimalType(28, 2)

REVOLUT_COLUMNS = [
    "type", "product", "started_date", "completed_date", "description",
    "amount", "fee", "currency", "state", "balance",
]

BOFA_COLUMNS = [
    "status", "date", "original_description", "split_type", "category",
    "currency", "amount", "user_description", "memo", "classification",
    "account_name", "simple_description",
]


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


REVOLUT_SCHEMA = text_schema(REVOLUT_COLUMNS)
BOFA_SCHEMA = text_schema(BOFA_COLUMNS)

QUOTES_SCHEMA = T.StructType([
    T.StructField("date", T.StringType(), True),
    T.StructField("close", T.DoubleType(), True),
])

VENDOR_RULES_SCHEMA = text_schema(["category", "vendor"])

COMBINED_REVOLUT_COLUMNS = [
    "transaction_type", "product", "started_date", "completed_date",
    "transaction_description", "amount", "fee", "currency",
    "transaction_state", "balance",
]

STAGED_REVOLUT_COLUMNS = [
    "transaction_key", "transaction_type", "product", "started_date",
    "completed_date", "transaction_description", "amount", "fee", "currency",
    "transaction_state", "balance", "is_transfer", "category",
]

STAGED_BOFA_COLUMNS = [
    "transaction_key", "status", "category", "currency", "amount", "bank_name",
    "account_type", "account_name", "transaction_date", "original_description",
    "split_type", "user_description", "memo", "classification",
    "simple_description", "is_transfer",
]

CONFORMED_COLUMNS = [
    "transaction_key", "country", "source", "bank", "account_type",
    "account_name", "transaction_date", "transaction_description", "category",
    "amount", "currency", "transaction_status", "is_transfer",
]

LEDGER_COLUMNS = CONFORMED_COLUMNS + ["category_type", "fx_rate", "amount_usd"]

LEDGER_SCHEMA = T.StructType([
    T.StructField("transaction_key", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("bank", T.StringType(), True),
    T.StructField("account_type", T.StringType(), True),
    T.StructField("account_name", T.StringType(), True),
    T.StructField("transaction_date", T.DateType(), True),
    T.StructField("transaction_description", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("amount", MONEY, True),
    T.StructField("currency", T.StringType(), True),
    T.StructField("transaction_status", T.StringType(), True),
    T.StructField("is_transfer", T.BooleanType(), True),
    T.StructField("category_type", T.StringType(), True),
    T.StructField("fx_rate", RATE, True),
    T.StructField("amount_usd", MONEY, True),
])
