"""Small hand-built inputs.  All statement lines here are made up for the tests."""

from pyspark.sql import SparkSession

from spark_ledger.schemas import BOFA_SCHEMA, QUOTES_SCHEMA, REVOLUT_SCHEMA, VENDOR_RULES_SCHEMA
from spark_ledger.sources.tables import LedgerInputs


def revolut_line(type_="CARD_PAYMENT", product="Current", started="2025-01-01 00:00:00",
                 completed="2025-01-01 00:00:00", description="test", amount="10.00", fee="0.00",
                 currency="EUR", state="COMPLETED", balance="100.00"):
    return (type_, product, started, completed, description, amount, fee, currency, state, balance)


def bofa_line(status="Posted", date="01/01/2025", original="SHOP", split=None, category="Shopping",
              currency="USD", amount="-10.00", user=None, memo=None, classification="Personal",
              account="Bank - Checking - Main", simple=None):
    return (status, date, original, split, category, currency, amount, user, memo, classification, account, simple)


def make_inputs(spark: SparkSession, personal=(), spouse=(), joint=(), bofa=(), quotes=(), vendors=(),
                keywords=(), category_map=(), decisions=()) -> LedgerInputs:
    return LedgerInputs(
        revolut_personal=spark.createDataFrame(list(personal), REVOLUT_SCHEMA),
        revolut_spouse=spark.createDataFrame(list(spouse), REVOLUT_SCHEMA),
        revolut_joint=spark.createDataFrame(list(joint), REVOLUT_SCHEMA),
        bofa_activity=spark.createDataFrame(list(bofa), BOFA_SCHEMA),
        eur_usd_quotes=spark.createDataFrame(list(quotes), QUOTES_SCHEMA),
        vendor_rules=spark.createDataFrame(list(vendors), VENDOR_RULES_SCHEMA),
        keyword_rules=spark.createDataFrame(list(keywords), "rule_order bigint, category string, keyword string"),
        category_map=spark.createDataFrame(list(category_map), "type string, bofa string, revolut string"),
        review_decisions=spark.createDataFrame(
            list(decisions), "vendor string, category string, reviewer string, decided_at timestamp"),
    )
