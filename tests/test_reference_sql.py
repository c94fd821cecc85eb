"""Each job against independently written DuckDB SQL over the same tables."""

import pytest
from helpers import assert_same_rows, duckdb_rows

from spark_ledger import jobs
from spark_ledger.plans import (
    ledger_oracle, quality_oracle, reconciliation_oracle, report_oracle, review_oracle, staging_oracle)

ODD_CASES = {"build_ledger", "stage_revolut", "stage_bofa", "daily_rates", "bofa_transaction_keys",
             "revolut_duplicate_lines", "vendor_matches", "category_audit", "compare_periods",
             "quarantine_incomplete_revolut_lines", "check_duplicate_keys", "order_statement",
             "suggest_categories", "merge_vendor_spellings", "vendor_review_cycle", "vendor_rule_usage", "vendor_rule_conflicts",
             "ledger_reconciliation", "cross_bank_transfers", "recurring_vendors", "dashboard_from_stored_ledger",
             "dashboard_default_view", "latest_months", "spend_over_time"}


def _cases():
    for module in (ledger_oracle, staging_oracle, report_oracle, quality_oracle, review_oracle, reconciliation_oracle):
        for name in sorted(dir(module)):
            if name.endswith("_SQL") and not name.startswith("_"):
                yield name[:-4].lower(), getattr(module, name)


CASES = list(_cases())


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, small_dir, job, sql):
    assert_same_rows(getattr(jobs, job)(spark, small_dir), duckdb_rows(sql, small_dir))


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[0] in ODD_CASES],
                         ids=[c[0] for c in CASES if c[0] in ODD_CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(getattr(jobs, job)(spark, odd_dir), duckdb_rows(sql, odd_dir))
