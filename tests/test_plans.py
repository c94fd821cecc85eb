"""Shapes of the physical plans: no Python per row, no cartesian product,
filters and columns pushed into the scans, lookups broadcast."""

import pytest

from spark_ledger import jobs
from spark_ledger.plans import staging
from spark_ledger.sources.tables import read_inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["build_ledger", "stage_revolut", "stage_bofa", "cash_flow", "run_source_checks",
                                 "category_audit", "suggest_categories"])
def test_no_python_rows_and_no_cartesian_products(spark, small_dir, job):
    plan = _plan(getattr(jobs, job)(spark, small_dir))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert forbidden not in plan


def test_the_ledger_needs_no_nested_loops(spark, small_dir):
    plan = jobs.build_ledger(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan


def test_state_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(jobs.stage_revolut(spark, small_dir))
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,COMPLETED)]" in plan


def test_lookups_are_broadcast(spark, small_dir):
    plan = _plan(jobs.build_ledger(spark, small_dir))
    assert plan.count("BroadcastHashJoin") >= 2


def test_bofa_staging_aggregates_in_hash_maps(spark, small_dir):
    plan = _plan(jobs.stage_bofa(spark, small_dir))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_lines_of_a_bank_travel_once(spark, small_dir):
    i = read_inputs(spark, small_dir)
    revolut = staging.combine_revolut_accounts(i.revolut_personal, i.revolut_spouse, i.revolut_joint)
    for staged in (staging.stage_bofa(i.bofa_activity), staging.flagged_revolut(revolut)):
        assert _plan(staged).count("Exchange ") == 1
