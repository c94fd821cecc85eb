"""The DataFrame-level steps and generic checks on small made-up rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_ledger.operators import cleanse
from spark_ledger.plans import quality


def test_cleansing_steps_compose(spark):
    df = spark.createDataFrame(
        [("Card Payment", " “Caf’e” ", "-1,234.50", "  ", "A - B - C - D", "1/2/2023", "2023-01-02 10:11:12",
          "COMPLETED"),
         ("TOPUP", "x", "5.00", None, "Solo", "12/31/2024", "2024-12-31 23:59:59", "PENDING")],
        "t string, d string, a string, m string, acct string, dt string, ts string, transaction_state string")
    out = (df.transform(lambda x: cleanse.normalize_codes(x, upper=["t"]))
           .transform(lambda x: cleanse.normalize_text(x, ["d"]))
           .transform(lambda x: cleanse.parse_amounts(x, ["a"]))
           .transform(lambda x: cleanse.blank_to_null(x, ["m"]))
           .transform(lambda x: cleanse.split_account_label(x, "acct"))
           .transform(lambda x: cleanse.parse_us_dates(x, "dt"))
           .transform(lambda x: cleanse.truncate_to_date(x, ["ts"]))
           .transform(cleanse.keep_completed)
           .transform(lambda x: cleanse.add_surrogate_key(x, ["t", "a"], "k"))
           .transform(lambda x: cleanse.add_period(x, "quarter", "dt"))).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.t, r.d, r.a, r.m) == ("CARD_PAYMENT", "\"Caf'e\"", Decimal("-1234.50"), None)
    assert (r.bank_name, r.account_type, r.account_name) == ("A", "B", "C - D")
    assert (r.dt, r.ts, r.period, r.period_label) == (dt.date(2023, 1, 2), dt.date(2023, 1, 2), dt.date(2023, 1, 1), "2023Q1")
    assert len(r.k) == 32


def test_generic_checks(spark):
    df = spark.createDataFrame([("a", "x1", " ", "COMPLETED", None), ("a", None, "v", "PENDING", "s"),
                                (None, "y", "w", "COMPLETED", None)],
                               "k string, v string, b string, state string, split string")
    assert quality.check_not_null(df, "v").count() == 1
    assert quality.check_where(df, F.col("state") == "COMPLETED", quality.check_not_null, "k").count() == 1
    assert [tuple(r) for r in quality.check_unique(df, "k").collect()] == [("a", 2)]
    assert [tuple(r) for r in quality.check_accepted(df, "state", ["COMPLETED"]).collect()] == [("PENDING", 1)]
    assert quality.check_expression(df, "v like 'x%'").count() == 1
    assert quality.check_not_blank(df, "b").count() == 1
    assert quality.check_all_null(df, "split").count() == 1
    assert quality.check_type(df, "v", T.StringType) and not quality.check_type(df, "v", T.LongType)
    assert quality.check_regex(df, "v", "^[a-z][0-9]$").count() == 1
    rates = spark.createDataFrame([(Decimal("0.5"),), (Decimal("2.0"),), (Decimal("2.1"),), (None,)], "rate decimal(18,8)")
    assert quality.check_range(rates, "rate", 0.5, 2.0).count() == 1
