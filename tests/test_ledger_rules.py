"""The ledger's rules on small hand-built statements, odd rows included."""

import datetime as dt
from decimal import Decimal

import pytest
from builders import bofa_line, make_inputs, revolut_line
from helpers import as_multiset
from pyspark.sql import functions as F

from spark_ledger.config import LedgerConfig
from spark_ledger.functions import parse_amount, surrogate_key
from spark_ledger.operators.lookup import split_frequent
from spark_ledger.operators.matching import categorize_descriptions, keyword_categories, vendor_matches
from spark_ledger.plans import quality, reports, staging
from spark_ledger.plans.ledger import build_ledger, convert_to_usd
from spark_ledger.plans.staging import combine_revolut_accounts, daily_rates, stage_bofa, stage_revolut
from spark_ledger.sources.tables import read_inputs


def _staged(spark, inputs):
    combined = combine_revolut_accounts(inputs.revolut_personal, inputs.revolut_spouse, inputs.revolut_joint)
    return stage_revolut(combined, inputs.vendor_rules, inputs.keyword_rules)


def test_money_text_parses_exactly_and_rejects_junk(spark):
    df = spark.createDataFrame([("-1,234.50",), ("1,000,000.00",), ("-0.00",), (None,)], "t string")
    assert [r[0] for r in df.select(parse_amount("t")).collect()] == [
        Decimal("-1234.50"), Decimal("1000000.00"), Decimal("0.00"), None]
    with pytest.raises(Exception):
        spark.createDataFrame([("abc",)], "t string").select(parse_amount("t")).collect()


def test_conversion_rounds_half_away_from_zero(spark):
    rows = spark.createDataFrame([("k", dt.date(2024, 1, 2), "EUR", Decimal("0.10"))],
                                 "transaction_key string, transaction_date date, currency string, amount decimal(18,2)")
    rates = spark.createDataFrame([(dt.date(2024, 1, 2), Decimal("1.15"))], "transaction_date date, rate decimal(18,8)")
    assert convert_to_usd(rows, rates).first()["amount_usd"] == Decimal("0.12")


def test_keys_keep_null_positions_apart(spark):
    df = spark.createDataFrame([(None, "a"), ("a", None)], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert keys[0] != keys[1]


def test_four_line_transfer_case(spark):
    # Four completed lines; the two opposite TRANSFER lines at one instant pair up.
    personal = [revolut_line("TRANSFER", "Current", amount="100", balance="100"),
                revolut_line("CARD_PAYMENT", "Pocket", started="2025-01-02 00:00:00",
                             completed="2025-01-02 00:00:00", amount="100", balance="200")]
    joint = [revolut_line("TRANSFER", "Current", amount="-100", balance="0")]
    spouse = [revolut_line("CARD_PAYMENT", "Current", started="2025-01-03 00:00:00",
                           completed="2025-01-03 00:00:00", amount="100", balance="100")]
    inputs = make_inputs(spark, personal, spouse, joint, vendors=[("test", "test")])
    got = {(r.product, r.is_transfer, r.category) for r in _staged(spark, inputs).collect()}
    assert got == {("Current", True, "test"), ("Joint", True, "test"), ("Pocket", False, "test"),
                   ("Spouse", False, "test")}


@pytest.mark.parametrize("lines,expected", [
    ([("Current", "2025-01-01 10:00:00", "50"), ("Savings", "2025-01-01 10:00:01", "-50")], {False}),
    ([("Current", "2025-01-01 10:00:00", "50"), ("Savings", "2025-01-01 10:00:00", "-50"),
      ("Pocket", "2025-01-01 10:00:00", "-50")], {True}),
    ([("Current", "2025-01-01 10:00:00", "50"), ("Current", "2025-01-01 10:00:00", "-50")], {False}),
    ([("Current", "2025-01-01 10:00:00", "0"), ("Savings", "2025-01-01 10:00:00", "0")], {True}),
])
def test_transfer_rule(spark, lines, expected):
    personal = [revolut_line(product=p, completed=t, amount=a, balance=str(i)) for i, (p, t, a) in enumerate(lines)]
    staged = _staged(spark, make_inputs(spark, personal))
    assert {r.is_transfer for r in staged.collect()} == expected


def test_smallest_vendor_category_wins_and_wildcards_apply(spark):
    descs = spark.createDataFrame([("Lunch at ABC food",), ("back\\slash shop",), ("ABXC",)], "d string")
    vendors = spark.createDataFrame([("food", "abc"), ("Travel", "a_c"), ("tools", "back\\slash")],
                                    "category string, vendor string")
    keywords = spark.createDataFrame([], "rule_order bigint, category string, keyword string")
    got = {r.d: r.category for r in categorize_descriptions(descs, "d", vendors, keywords).collect()}
    assert got == {"Lunch at ABC food": "Travel", "back\\slash shop": "tools", "ABXC": None}
    matches = vendor_matches(descs, "d", vendors).where(F.col("d") == "ABXC").collect()
    assert [(r.category, r.vendor) for r in matches] == [(None, None)]


def test_first_declared_keyword_wins(spark):
    descs = spark.createDataFrame([("Refund",), ("dinner",), ("Café Central",), ("nothing",)], "d string")
    keywords = spark.createDataFrame([(10, "donation", "fund"), (20, "pubs", "inn"), (30, "income", "refund"),
                                      (40, "restaurants", "CAFÉ")], "rule_order bigint, category string, keyword string")
    got = {r.d: r.category for r in keyword_categories(descs, "d", keywords).collect()}
    assert got == {"Refund": "donation", "dinner": "pubs", "Café Central": "restaurants", "nothing": None}


def test_duplicates_collapse_for_revolut_and_stay_for_bofa(spark):
    line = revolut_line()
    fee_only = revolut_line(fee="-0.50")
    b = bofa_line()
    inputs = make_inputs(spark, [line, line, fee_only], bofa=[b, b])
    staged = _staged(spark, inputs).collect()
    assert len(staged) == 2 and len({r.transaction_key for r in staged}) == 1
    bofa = stage_bofa(inputs.bofa_activity).collect()
    assert len(bofa) == 2 and len({r.transaction_key for r in bofa}) == 2


def test_fees_currencies_and_missing_rates(spark):
    personal = [revolut_line(amount="-10", fee="1", currency="USD", completed="2024-01-05 00:00:00", balance="1"),
                revolut_line(amount="5", currency="GBP", completed="2024-01-05 00:00:00", balance="2"),
                revolut_line(amount="7", currency="EUR", completed="2023-01-01 08:00:00", balance="3"),
                revolut_line(amount="8", fee=None, currency="USD", completed="2024-01-05 00:00:00", balance="4")]
    quotes = [("2023-01-03", 1.1)]
    ledger = build_ledger(make_inputs(spark, personal, quotes=quotes)).collect()
    got = {r.amount_usd if r.amount_usd is None else float(r.amount_usd): (r.fx_rate, r.currency) for r in ledger}
    assert got[-9.0] == (Decimal("1"), "USD")
    assert got[5.0] == (Decimal("1"), "GBP")
    assert [r for r in ledger if r.currency == "EUR"][0].fx_rate is None
    assert [r for r in ledger if r.amount is None][0].amount_usd is None


def test_repeated_map_rows_repeat_ledger_rows(spark):
    personal = [revolut_line(description="coffee")]
    inputs = make_inputs(spark, personal, keywords=[(1, "cafe", "coffee")],
                         category_map=[("discretionary", None, "cafe"), ("food", None, "cafe")])
    ledger = build_ledger(inputs)
    assert sorted(r.category_type for r in ledger.collect()) == ["discretionary", "food"]
    assert quality.check_duplicate_keys(ledger).first()["rows"] == 2


def test_account_labels_and_us_dates(spark):
    bofa = [bofa_line(account="A - B - C - D", date="1/2/2023"), bofa_line(account="Solo", date="01/03/2023"),
            bofa_line(account="X-Y - Z", date="12/31/2023")]
    rows = {r.account_name: (r.bank_name, r.account_type, r.transaction_date)
            for r in stage_bofa(make_inputs(spark, bofa=bofa).bofa_activity).collect()}
    assert rows == {"C - D": ("A", "B", dt.date(2023, 1, 2)), "Solo": (None, None, dt.date(2023, 1, 3)),
                    "X-Y - Z": (None, None, dt.date(2023, 12, 31))}
    bad = make_inputs(spark, bofa=[bofa_line(date="02/30/2023"), bofa_line(date=None)]).bofa_activity
    assert {(r.date, r.lines) for r in quality.check_us_dates(bad).collect()} == {("02/30/2023", 1), (None, 1)}
    with pytest.raises(Exception):
        stage_bofa(bad.where(F.col("date").isNotNull())).collect()


def _view(spark, rows):
    return spark.createDataFrame(
        [(d, Decimal(a)) for d, a in rows], "transaction_date date, amount_usd decimal(18,2)")


def test_period_comparison_outcomes(spark):
    jan_mar = _view(spark, [(dt.date(2024, 1, 5), "10"), (dt.date(2024, 3, 5), "-5")])
    month = {r.grain: r for r in reports.compare_periods(jan_mar).collect()}["month"]
    assert (month.current_period, month.previous_period, month.delta) == ("2024-03", "2024-02", "New")
    drop = _view(spark, [(dt.date(2024, 2, 5), "-100"), (dt.date(2024, 3, 5), "-50")])
    month = {r.grain: r for r in reports.compare_periods(drop).collect()}["month"]
    assert month.delta == "50.00%"
    third = _view(spark, [(dt.date(2024, 2, 5), "30"), (dt.date(2024, 3, 5), "20")])
    assert {r.grain: r for r in reports.compare_periods(third).collect()}["month"].delta == "-33.33%"
    zeros = _view(spark, [(dt.date(2024, 2, 5), "0"), (dt.date(2024, 3, 5), "0")])
    quarter = {r.grain: r for r in reports.compare_periods(zeros).collect()}["quarter"]
    assert (quarter.current_period, quarter.previous_period, quarter.delta) == ("2024Q1", "2023Q4", "N/A")


def test_calendar_carries_friday_over_the_weekend(spark):
    quotes = spark.createDataFrame([("2024-01-05", 1.1), ("2024-01-08", 1.2), ("2023-12-01", 9.0)], "date string, close double")
    config = LedgerConfig(calendar_start="2024-01-04", as_of="2024-01-08")
    got = {r.transaction_date.day: r.rate for r in daily_rates(spark, quotes, config).collect()}
    assert got == {4: None, 5: Decimal("1.1"), 6: Decimal("1.1"), 7: Decimal("1.1"), 8: Decimal("1.2")}


def test_audit_compares_descriptions_exactly(spark):
    ledger = spark.createDataFrame([("Shop", None), ("Shop", None), ("shop", None), (None, None), ("x", "cat")],
                                   "transaction_description string, category string")
    from spark_ledger.plans.review import category_audit
    vendors = spark.createDataFrame([("home", "shop")], "category string, vendor string")
    assert sorted(category_audit(ledger, vendors).collect()) == [("TBD", "Shop"), ("home", "shop")]


def test_net_flow_equals_category_totals(spark, small_dir):
    from spark_ledger import jobs
    view = reports.dashboard_default_view(jobs.build_ledger(spark, small_dir))
    net = reports.cash_flow(view).first()["net_flow"]
    assert sum(r.total for r in reports.category_totals(view).collect()) == net


def test_filter_ledger_takes_explicit_selections(spark):
    ledger = spark.createDataFrame(
        [(dt.date(2024, 1, 5), "A", "food", Decimal("-1")), (dt.date(2024, 2, 5), "B", "food", Decimal("-2")),
         (dt.date(2024, 2, 6), "A", None, Decimal("-3")), (dt.date(2024, 3, 6), None, "food", Decimal("-4"))],
        "transaction_date date, account_name string, category string, amount_usd decimal(18,2)")
    assert reports.filter_ledger(ledger, months=["2024-02"]).count() == 1
    assert reports.filter_ledger(ledger, months=["2024-01", "2024-02"], accounts=["A"]).count() == 1
    assert reports.filter_ledger(ledger, months=[]).count() == 0
    assert reports.filter_ledger(ledger, categories=[]).count() == 0
    assert reports.filter_ledger(ledger).count() == 2


@pytest.mark.parametrize("stage", [lambda i: staging.stage_bofa(i.bofa_activity), lambda i: staging.flagged_revolut(
    combine_revolut_accounts(i.revolut_personal, i.revolut_spouse, i.revolut_joint))])
def test_frequent_instants_are_staged_like_rare_ones(spark, small_dir, monkeypatch, stage):
    inputs = read_inputs(spark, small_dir)
    rare = as_multiset(stage(inputs).collect())
    parts = []

    def split(*args):
        parts.append(split_frequent(*args, few_rows=0))
        return parts[-1]

    monkeypatch.setattr(staging, "split_frequent", split)
    assert as_multiset(stage(inputs).collect()) == rare
    assert parts[0][1].count() > 0


def test_staging_reads_descriptions_of_lines_once(spark, scratch):
    inputs = make_inputs(spark, [revolut_line(description="Corner shop")], vendors=[("home", "shop")])
    lines = combine_revolut_accounts(inputs.revolut_personal, inputs.revolut_spouse, inputs.revolut_joint)
    lines.write.parquet(f"{scratch}/lines")
    staged = stage_revolut(spark.read.parquet(f"{scratch}/lines"), inputs.vendor_rules, inputs.keyword_rules)
    assert [r.category for r in staged.collect()] == ["home"]
    # The lines themselves are read for the result; their descriptions were stored before.
    assert staged._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


def test_repeated_keys_are_counted_by_their_bytes(spark):
    # Made-up keys; some differ as text but not as hexadecimal numbers.
    digest = "0a" * 16
    keys = [digest, digest, digest.upper(), "abc", "0abc", "", "", None, None, "k", "k"]
    table = spark.createDataFrame([(key,) for key in keys], "key string")
    result = quality.run_suite(quality.TableSuite("made_up", table, unique=["key"]))
    assert [tuple(row) for row in result.collect()] == [("made_up", "key", "unique", 3, False)]
    assert "unhex(key" in result._jdf.queryExecution().optimizedPlan().toString()
