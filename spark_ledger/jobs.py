"""Entry points: one function per job, taking a session and the folder that
holds the input tables as Parquet (``<name>.parquet``), returning a
DataFrame.  Jobs that write put their output in a new folder under the
session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_ledger.config import DEFAULT_CONFIG
from spark_ledger.functions import normalize_text
from spark_ledger.operators import matching
from spark_ledger.operators.ordering import with_position
from spark_ledger.operators.rates import align_quotes as _align_quotes
from spark_ledger.operators.rates import date_spine
from spark_ledger.plans import cleansing, learning, quality, reconciliation, reports, review, spellings, staging
from spark_ledger.plans import ledger as ledger_plan
from spark_ledger.session import checkpoint_dir, new_output_path
from spark_ledger.sources import sinks
from spark_ledger.sources.store import VersionedTable
from spark_ledger.sources.tables import LedgerInputs, read_inputs


def _combined(i: LedgerInputs) -> DataFrame:
    return staging.combine_revolut_accounts(i.revolut_personal, i.revolut_spouse, i.revolut_joint)


def _staged_revolut(i: LedgerInputs) -> DataFrame:
    return staging.stage_revolut(_combined(i), i.vendor_rules, i.keyword_rules, DEFAULT_CONFIG)


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_plan.build_ledger(read_inputs(spark, tables_dir), DEFAULT_CONFIG)


def _revolut_tables(i: LedgerInputs) -> dict[str, DataFrame]:
    return {"revolut_personal": i.revolut_personal, "revolut_spouse": i.revolut_spouse,
            "revolut_joint": i.revolut_joint}


def _completed_descriptions(i: LedgerInputs) -> DataFrame:
    return (
        staging.clean_completed_revolut(_combined(i)).select("transaction_description").distinct()
    )


# ---------------------------------------------------------------- staging

def combine_revolut_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _combined(read_inputs(spark, tables_dir))


def parse_statement_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleansing.parse_statement_amounts(read_inputs(spark, tables_dir))


def normalize_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleansing.normalize_descriptions(read_inputs(spark, tables_dir))


def blank_optional_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleansing.blank_optional_fields(read_inputs(spark, tables_dir).bofa_activity)


def normalize_type_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleansing.normalize_type_codes(read_inputs(spark, tables_dir))


def split_account_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleansing.split_account_labels(read_inputs(spark, tables_dir).bofa_activity)


def parse_us_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleansing.parse_us_dates(read_inputs(spark, tables_dir).bofa_activity)


def revolut_transaction_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.revolut_transaction_keys(_combined(read_inputs(spark, tables_dir)))


def bofa_transaction_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.bofa_transaction_keys(read_inputs(spark, tables_dir).bofa_activity)


def revolut_transfer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.revolut_transfer_keys(_combined(read_inputs(spark, tables_dir)))


def bofa_transfer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.bofa_transfer_keys(read_inputs(spark, tables_dir).bofa_activity)


def revolut_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.revolut_duplicate_lines(_combined(read_inputs(spark, tables_dir)))


def stage_revolut(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged_revolut(read_inputs(spark, tables_dir))


def stage_bofa(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_bofa(read_inputs(spark, tables_dir).bofa_activity)


def order_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.order_statement(_staged_revolut(read_inputs(spark, tables_dir)))


def daily_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.daily_rates(spark, read_inputs(spark, tables_dir).eur_usd_quotes, DEFAULT_CONFIG)


def align_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    calendar = date_spine(spark, DEFAULT_CONFIG.calendar_start, DEFAULT_CONFIG.as_of)
    return _align_quotes(calendar, read_inputs(spark, tables_dir).eur_usd_quotes)


def keyword_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = read_inputs(spark, tables_dir)
    descs = _combined(i).select(
        normalize_text("transaction_description").alias("transaction_description")).distinct()
    return matching.keyword_categories(descs, "transaction_description", i.keyword_rules)


def vendor_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = read_inputs(spark, tables_dir)
    return matching.vendor_matches(_completed_descriptions(i), "transaction_description", i.vendor_rules)


def categorize_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = read_inputs(spark, tables_dir)
    return matching.categorize_descriptions(_completed_descriptions(i), "transaction_description",
                                            i.vendor_rules, i.keyword_rules)


def conform_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = read_inputs(spark, tables_dir)
    return ledger_plan.conform_sources(_staged_revolut(i), staging.stage_bofa(i.bofa_activity))


def convert_to_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = read_inputs(spark, tables_dir)
    conformed = ledger_plan.conform_sources(_staged_revolut(i), staging.stage_bofa(i.bofa_activity))
    rates = staging.daily_rates(spark, i.eur_usd_quotes, DEFAULT_CONFIG)
    return ledger_plan.convert_to_usd(conformed, rates, DEFAULT_CONFIG).select(
        "transaction_key", "source", "transaction_date", "currency", "amount", "fx_rate", "amount_usd")


def map_category_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = read_inputs(spark, tables_dir)
    conformed = ledger_plan.conform_sources(_staged_revolut(i), staging.stage_bofa(i.bofa_activity))
    pairs = conformed.select("source", "category").distinct()
    return ledger_plan.map_category_types(pairs, i.category_map, DEFAULT_CONFIG).select(
        "source", "category", "category_type")


def build_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ledger(spark, tables_dir)


# ---------------------------------------------------------------- reports

def _months(i: LedgerInputs, k: int = reports.DEFAULT_MONTHS) -> DataFrame:
    return reports.statement_months(list(_revolut_tables(i).values()), i.bofa_activity, k)


def _default_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's default view, built from the lines of its months only."""
    i = read_inputs(spark, tables_dir)
    months = [row["month"] for row in _months(i).collect()]  # a handful
    ledger = ledger_plan.build_ledger(reports.lines_of_months(i, months), DEFAULT_CONFIG)
    return reports.filter_ledger(ledger, months)


def _stored_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger written once to a table under the checkpoint folder and
    read back, for jobs that scan it several times: each scan reads the
    stored rows instead of rebuilding them, and lineage stops there."""
    checkpoint_dir(spark)
    return _ledger(spark, tables_dir).checkpoint(eager=True)


def dashboard_default_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _default_view(spark, tables_dir)


def latest_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _months(read_inputs(spark, tables_dir))


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.filter_options(_stored_ledger(spark, tables_dir))


def cash_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cash_flow(_default_view(spark, tables_dir))


def category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_totals(_default_view(spark, tables_dir))


def compare_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.compare_periods(_default_view(spark, tables_dir))


def spend_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.spend_over_time(_ledger(spark, tables_dir))


def top_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_vendors(_ledger(spark, tables_dir))


def monthly_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_category_totals(_ledger(spark, tables_dir))


def category_type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_type_totals(_ledger(spark, tables_dir))


def transfer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.transfer_summary(_ledger(spark, tables_dir))


def uncategorised_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.uncategorised_share(_ledger(spark, tables_dir))


def account_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.account_activity(_ledger(spark, tables_dir))


def currency_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.currency_exposure(_ledger(spark, tables_dir))


def approx_distinct_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_descriptions(_ledger(spark, tables_dir))


def approx_spend_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposals and ranks both read the spends, which are stored once."""
    checkpoint_dir(spark)
    return reports.approx_spend_quantiles(_ledger(spark, tables_dir).select("category", "amount_usd").checkpoint())


def dashboard_from_stored_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the ledger as a table and takes every figure from that table."""
    table = sinks.publish_ledger_by_month(_ledger(spark, tables_dir), new_output_path(spark, "ledger"))
    return reports.dashboard(table.read())


def recurring_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.recurring_vendors(_ledger(spark, tables_dir), _months(read_inputs(spark, tables_dir), 1))


def ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation.ledger_reconciliation(_combined(read_inputs(spark, tables_dir)))


def cross_bank_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = read_inputs(spark, tables_dir)
    return reconciliation.cross_bank_transfers(
        staging.flagged_revolut(_combined(i)), staging.stage_bofa(i.bofa_activity),
        staging.daily_rates(spark, i.eur_usd_quotes, DEFAULT_CONFIG), DEFAULT_CONFIG)


# ---------------------------------------------------------------- checks

def quarantine_incomplete_revolut_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the failing lines to a new quarantine table and reads it back."""
    failing = quality.quarantine_incomplete_revolut_lines(_revolut_tables(read_inputs(spark, tables_dir)))
    table = VersionedTable(spark, new_output_path(spark, "quarantine"))
    table.write(failing, F.col("table_name"))
    return table.read()


def quarantine_failing_ledger_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the failing rows to a new quarantine table and reads it back."""
    i = read_inputs(spark, tables_dir)
    checkpoint_dir(spark)
    failing = quality.quarantine_failing_ledger_inputs(
        staging.flagged_revolut(_combined(i)).checkpoint(), staging.stage_bofa(i.bofa_activity).checkpoint(), i.eur_usd_quotes)
    table = VersionedTable(spark, new_output_path(spark, "quarantine"))
    table.write(failing, F.col("table_name"))
    return table.read()


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = read_inputs(spark, tables_dir)
    return quality.check_accepted_values(_revolut_tables(i), ledger_plan.build_ledger(i, DEFAULT_CONFIG))


def check_rate_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_rate_range(daily_rates(spark, tables_dir))


def check_us_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_us_dates(read_inputs(spark, tables_dir).bofa_activity)


def check_blank_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_blank_fields(read_inputs(spark, tables_dir).bofa_activity)


def check_split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_split_rows(read_inputs(spark, tables_dir).bofa_activity)


def check_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads schemas only: the ledger's comes from tables without rows."""
    i = read_inputs(spark, tables_dir)
    without_rows = LedgerInputs(**{name: spark.createDataFrame([], getattr(i, name).schema)
                                   for name in LedgerInputs.__dataclass_fields__})
    schemas = {"bofa_activity": i.bofa_activity.schema,
               "transactions": ledger_plan.build_ledger(without_rows, DEFAULT_CONFIG).schema}
    declared = [("bofa_activity", c) for c in quality.BOFA_TEXT_TYPED] + [("transactions", "category")]
    return spark.createDataFrame(quality.check_column_types(schemas, declared),
                                 "table_name string, column_name string, expected string, passed boolean")


def check_value_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_value_pattern(_revolut_tables(read_inputs(spark, tables_dir)),
                                       ["started_date", "completed_date"])


def check_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_duplicate_keys(_ledger(spark, tables_dir))


def missing_fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_fx_rates(_ledger(spark, tables_dir), DEFAULT_CONFIG.converted_currency)


def check_unique_quote_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique_quote_dates(read_inputs(spark, tables_dir).eur_usd_quotes)


def run_source_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = read_inputs(spark, tables_dir)
    return quality.run_suites(quality.source_suites(_revolut_tables(i), i.bofa_activity))


def run_ledger_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.run_suite(quality.ledger_suite(_stored_ledger(spark, tables_dir)))


def run_staging_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = read_inputs(spark, tables_dir)
    combined = _combined(i)
    checkpoint_dir(spark)
    staged_revolut = staging.stage_revolut(combined, i.vendor_rules, i.keyword_rules, DEFAULT_CONFIG).checkpoint()
    staged_bofa = staging.stage_bofa(i.bofa_activity).checkpoint()
    rates = staging.daily_rates(spark, i.eur_usd_quotes, DEFAULT_CONFIG)
    ledger = ledger_plan.build_ledger_from_staged(spark, staged_revolut, staged_bofa, i.eur_usd_quotes,
                                                  i.category_map, DEFAULT_CONFIG)
    audit = review.category_audit(ledger, i.vendor_rules)
    return quality.run_suites(quality.staging_suites(combined, staged_revolut, staged_bofa, i.eur_usd_quotes,
                                                     rates, i.vendor_rules, i.category_map, audit))


# ---------------------------------------------------------------- review

def unmapped_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = read_inputs(spark, tables_dir)
    return review.unmapped_vendors(ledger_plan.build_ledger(i, DEFAULT_CONFIG), i.vendor_rules)


def merge_vendor_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of one merchant among the uncategorised vendors, with the decision that settles them."""
    return spellings.merge_vendor_spellings(unmapped_vendors(spark, tables_dir), read_inputs(spark, tables_dir).review_decisions)


def category_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = read_inputs(spark, tables_dir)
    return review.category_audit(ledger_plan.build_ledger(i, DEFAULT_CONFIG), i.vendor_rules)


def _audit(i: LedgerInputs) -> DataFrame:
    """The audit over the ledger; suggestions and reviews read it more than
    once, so it is stored.  It has a row per vendor, far fewer than the ledger."""
    checkpoint_dir(i.revolut_personal.sparkSession)
    return review.category_audit(ledger_plan.build_ledger(i, DEFAULT_CONFIG), i.vendor_rules).checkpoint()


def suggest_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = read_inputs(spark, tables_dir)
    return review.suggest_categories(_audit(i), i.keyword_rules)


def apply_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = read_inputs(spark, tables_dir)
    return review.apply_review(_audit(i), i.review_decisions)


def _next_vendor_rules(i: LedgerInputs) -> DataFrame:
    return review.vendor_review_cycle(_audit(i), i.keyword_rules, i.review_decisions)


def vendor_review_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the next vendor rules to a new folder, rebuilds the ledger
    with them into a new table, and returns the rules read back."""
    i = read_inputs(spark, tables_dir)
    path = new_output_path(spark, "vendor-rules")
    sinks.export_vendor_rules(_next_vendor_rules(i), path)
    rules = sinks.read_vendor_rules_csv(spark, path)
    rebuilt = ledger_plan.build_ledger(i.replace(vendor_rules=rules), DEFAULT_CONFIG)
    sinks.publish_ledger_by_month(rebuilt, new_output_path(spark, "ledger"))
    return rules


def recategorisation_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = read_inputs(spark, tables_dir)
    return review.recategorisation_diff(_staged_revolut(i), _next_vendor_rules(i), i.keyword_rules)


def vendor_rule_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = read_inputs(spark, tables_dir)
    return review.vendor_rule_usage(_staged_revolut(i), i.vendor_rules)


def vendor_rule_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = read_inputs(spark, tables_dir)
    return review.vendor_rule_conflicts(_staged_revolut(i), i.vendor_rules)


def learned_category_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model reads the same few columns for training and for scoring."""
    checkpoint_dir(spark)
    texts = _ledger(spark, tables_dir).select("source", "transaction_description", "category")
    return learning.learned_category_suggestions(texts.checkpoint())


# ---------------------------------------------------------------- sinks

def publish_ledger_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = sinks.publish_ledger_by_month(_ledger(spark, tables_dir), new_output_path(spark, "ledger"))
    return sinks.rows_per_month(table)


def export_ledger_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_output_path(spark, "ledger-csv")
    sinks.export_ledger_csv(_ledger(spark, tables_dir), path)
    return sinks.read_exported_ledger(spark, path)


def export_vendor_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = read_inputs(spark, tables_dir)
    path = new_output_path(spark, "vendor-rules")
    sinks.export_vendor_rules(_audit(i), path)
    back = sinks.read_vendor_rules_csv(spark, path)
    return with_position(back, [F.asc("category"), F.asc("vendor")]).select("position", "category", "vendor")
