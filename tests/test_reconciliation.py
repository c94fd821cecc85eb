"""Reconciliation, quarantine and rule conflicts on hand-built rows.  All lines are made up for the tests."""

import datetime as dt
from decimal import Decimal

from builders import bofa_line, make_inputs, revolut_line

from spark_ledger.plans import quality, reports, review
from spark_ledger.plans.reconciliation import cross_bank_transfers, ledger_reconciliation
from spark_ledger.plans.staging import combine_revolut_accounts, daily_rates, flagged_revolut, stage_bofa, stage_revolut


def _combined(i):
    return combine_revolut_accounts(i.revolut_personal, i.revolut_spouse, i.revolut_joint)


def test_a_missing_line_changes_the_difference_of_its_month(spark):
    line = lambda day, amount, balance, fee="0.00": revolut_line(
        started=f"2025-{day} 10:00:00", completed=f"2025-{day} 11:00:00", amount=amount, balance=balance, fee=fee)
    inputs = make_inputs(spark, personal=[
        line("01-05", "-10.00", "90.00"), line("01-05", "-10.00", "90.00", fee=None),  # the same line again
        line("02-05", "-5.00", None),  # a month without a balance still counts
        line("03-05", "-5.00", "80.00"),
        line("04-05", "-5.00", "55.00"),  # 20.00 went missing
        line("04-06", "-5.00", None)])
    rows = sorted(ledger_reconciliation(_combined(inputs)).collect(), key=lambda r: r.month)
    assert [(r.month.month, r.running_sum, r.difference, r.change) for r in rows] == [
        (1, Decimal("-10.00"), Decimal("100.00"), None), (3, Decimal("-20.00"), Decimal("100.00"), Decimal("0.00")),
        (4, Decimal("-25.00"), Decimal("80.00"), Decimal("-20.00"))]


def test_the_closest_inflow_of_the_other_bank_answers_an_outflow(spark):
    out = lambda amount, day: revolut_line("TRANSFER", amount=amount, currency="USD", completed=f"2025-01-{day} 00:00:00")
    into = lambda amount, day: bofa_line(amount=amount, date=f"01/{day}/2025", category="Transfers")
    inputs = make_inputs(spark, quotes=[("2025-01-01", 1.1)],
                         personal=[out("-100.00", "10"), out("-500.00", "10"), out("-900.00", "10")],
                         bofa=[into("98.00", "15"), into("102.01", "11"), into("500.00", "16"), into("900.00", "09"),
                               into("101.00", "12")])
    found = cross_bank_transfers(flagged_revolut(_combined(inputs)), stage_bofa(inputs.bofa_activity),
                                 daily_rates(spark, inputs.eur_usd_quotes)).collect()
    assert [(r.outflow_source, r.outflow_usd, r.inflow_usd, r.inflow_date) for r in found] == [
        ("revolut", Decimal("-100.00"), Decimal("101.00"), dt.date(2025, 1, 12))]


def test_failing_rows_name_their_columns(spark):
    inputs = make_inputs(
        spark, personal=[revolut_line(fee=None), revolut_line(description="a"), revolut_line(description="a", fee="-1.00")],
        bofa=[bofa_line(account="Card", split="Split"), bofa_line(original="FINE")],
        quotes=[("2025-01-01", 1.0), ("2025-01-01", 1.1), ("2025-01-02", None), (None, 1.0), ("2025-01-03", 1.0)])
    rows = quality.quarantine_failing_ledger_inputs(
        flagged_revolut(_combined(inputs)), stage_bofa(inputs.bofa_activity), inputs.eur_usd_quotes).collect()
    assert sorted((r.table_name, r.failed_columns) for r in rows) == [
        ("quotes", ["close"]), ("quotes", ["date"]), ("quotes", ["date"]), ("quotes", ["date"]),
        ("staged_bofa", ["account_type", "bank_name", "split_type"]),
        ("staged_revolut", ["fee"]), ("staged_revolut", ["transaction_key"]), ("staged_revolut", ["transaction_key"])]


def test_a_conflict_shows_what_each_category_would_take(spark):
    inputs = make_inputs(spark, personal=[revolut_line(description=d) for d in ("Cafe Uno", "cafe bar", "Shop")], vendors=[
        ("food", "CAFE"), ("travel", "cafe"), ("leisure", "bar"), ("a", "nowhere"), ("b", "nowhere"), ("x", "shop")])
    staged = stage_revolut(_combined(inputs), inputs.vendor_rules, inputs.keyword_rules)
    rows = review.vendor_rule_conflicts(staged, inputs.vendor_rules).collect()
    assert sorted(map(tuple, rows)) == [
        ("cafe", "food", 2, 2, 2), ("cafe", "travel", 2, 0, 1), ("nowhere", "a", 0, 0, 0), ("nowhere", "b", 0, 0, 0)]


def test_a_pause_splits_a_recurring_vendor(spark):
    days = ["2024-11-30", "2024-12-01", "2025-01-31", "2025-01-02", "2025-03-01", "2025-04-01", "2025-05-01"]
    ledger = spark.createDataFrame(
        [("bofa", None, dt.date.fromisoformat(d), Decimal("-2.00"), False) for d in days],
        "source string, transaction_description string, transaction_date date, amount_usd decimal(18,2), is_transfer boolean")
    rows = sorted(reports.recurring_vendors(ledger).collect(), key=lambda r: r.first_month)
    assert [(r.first_month.month, r.last_month.month, r.months, r.transactions, r.spend, r.ongoing) for r in rows] == [
        (11, 1, 3, 4, Decimal("8.00"), False), (3, 5, 3, 3, Decimal("6.00"), True)]


def test_staging_checks_fail_on_bad_rows(spark):
    inputs = make_inputs(spark, personal=[revolut_line(completed=None, balance=None)],
                         bofa=[bofa_line(account="Card", classification=" ")], quotes=[("2025-01-01", None)] * 2 + [(None, 1.0)])
    combined = _combined(inputs)
    staged = stage_revolut(combined, inputs.vendor_rules, inputs.keyword_rules)
    suites = quality.staging_suites(combined, staged, stage_bofa(inputs.bofa_activity), inputs.eur_usd_quotes,
                                    daily_rates(spark, inputs.eur_usd_quotes), inputs.vendor_rules, inputs.category_map,
                                    inputs.vendor_rules)
    failures = {(r.table_name, r.column_name, r.check_name): r.failures
                for r in quality.run_suites([s for s in suites if s.table_name != "fx_rates"]).collect() if not r.passed}
    assert failures == {
        ("combined_revolut", "completed_date", "not_null_when_completed"): 1,
        ("combined_revolut", "balance", "not_null_when_completed"): 1,
        ("staged_revolut", "completed_date", "not_null"): 1, ("staged_revolut", "balance", "not_null"): 1,
        ("staged_bofa", "bank_name", "not_null"): 1, ("staged_bofa", "account_type", "not_null"): 1,
        ("staged_bofa", "classification", "not_null"): 1,
        ("eur_usd_quotes", "date", "not_null"): 1, ("eur_usd_quotes", "close", "not_null"): 2,
        ("eur_usd_quotes", "date", "unique"): 1}
