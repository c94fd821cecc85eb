"""Reference SQL for the data-quality checks, written for DuckDB over the
input tables registered as views under their own names."""

from spark_ledger.plans.ledger_oracle import DAILY_RATES_CTES, LEDGER_CTES

_REVOLUT_UNION = """(
  SELECT 'revolut_personal' AS table_name, * FROM revolut_personal
  UNION ALL SELECT 'revolut_spouse', * FROM revolut_spouse
  UNION ALL SELECT 'revolut_joint', * FROM revolut_joint)"""

# Accepted Revolut type codes and their spaced title-case spellings.
_TYPES = ("'ATM','CARD_PAYMENT','CARD_REFUND','CHARGE','EXCHANGE','FEE','INTEREST','REFUND','REV_PAYMENT',"
          "'REWARD','TAX','TEMP_BLOCK','TOPUP','TRANSFER','Card Payment','Card Refund','Charge','Exchange',"
          "'Fee','Interest','Rev Payment','Reward','Tax','Temp Block','Topup','Transfer'")

CHECK_ACCEPTED_VALUES_SQL = LEDGER_CTES + f"""
SELECT table_name, 'type' AS column_name, type AS value, count(*) AS rows FROM {_REVOLUT_UNION}
WHERE type IS NOT NULL AND type NOT IN ({_TYPES}) GROUP BY ALL
UNION ALL
SELECT table_name, 'product', product, count(*) FROM {_REVOLUT_UNION}
WHERE product IS NOT NULL AND product NOT IN ('Current', 'Pocket', 'Savings', 'Deposit') GROUP BY ALL
UNION ALL
SELECT table_name, 'state', state, count(*) FROM {_REVOLUT_UNION}
WHERE state IS NOT NULL AND state NOT IN ('COMPLETED', 'REVERTED', 'PENDING') GROUP BY ALL
UNION ALL
SELECT 'transactions', 'source', source, count(*) FROM ledger
WHERE source IS NOT NULL AND source NOT IN ('revolut', 'bofa') GROUP BY ALL"""

CHECK_RATE_RANGE_SQL = "WITH" + DAILY_RATES_CTES + """
SELECT transaction_date, rate FROM daily_rates WHERE rate < 0.5 OR rate > 2.0"""

CHECK_US_DATES_SQL = """
SELECT date, count(*) AS lines FROM bofa_activity WHERE try_strptime(date, '%m/%d/%Y') IS NULL GROUP BY date"""

CHECK_BLANK_FIELDS_SQL = """
SELECT column_name, value, count(*) AS lines FROM (
  SELECT 'date' AS column_name, date AS value FROM bofa_activity
  UNION ALL SELECT 'status', status FROM bofa_activity
  UNION ALL SELECT 'original_description', original_description FROM bofa_activity
  UNION ALL SELECT 'amount', amount FROM bofa_activity
  UNION ALL SELECT 'currency', currency FROM bofa_activity
  UNION ALL SELECT 'account_name', account_name FROM bofa_activity
  UNION ALL SELECT 'classification', classification FROM bofa_activity
) WHERE trim(value, ' ') = '' GROUP BY ALL"""

CHECK_SPLIT_ROWS_SQL = "SELECT * FROM bofa_activity WHERE split_type IS NOT NULL"

CHECK_VALUE_PATTERN_SQL = f"""
SELECT table_name, column_name, value, count(*) AS lines FROM (
  SELECT table_name, 'started_date' AS column_name, started_date AS value FROM {_REVOLUT_UNION}
  UNION ALL SELECT table_name, 'completed_date', completed_date FROM {_REVOLUT_UNION}
) WHERE value IS NOT NULL
  AND NOT regexp_matches(value, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
GROUP BY ALL"""

CHECK_UNIQUE_QUOTE_DATES_SQL = """
SELECT date, count(*) AS rows, count(DISTINCT close) AS distinct_closes FROM eur_usd_quotes
WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1"""

QUARANTINE_INCOMPLETE_REVOLUT_LINES_SQL = f"""
SELECT * FROM (
  SELECT table_name, type, product, started_date, completed_date, description, amount, fee, currency, state,
         balance,
         list_sort(list_filter([
           CASE WHEN type IS NULL THEN 'type' END, CASE WHEN product IS NULL THEN 'product' END,
           CASE WHEN started_date IS NULL THEN 'started_date' END,
           CASE WHEN description IS NULL THEN 'description' END, CASE WHEN amount IS NULL THEN 'amount' END,
           CASE WHEN currency IS NULL THEN 'currency' END, CASE WHEN state IS NULL THEN 'state' END,
           CASE WHEN state = 'COMPLETED' AND completed_date IS NULL THEN 'completed_date' END,
           CASE WHEN state = 'COMPLETED' AND balance IS NULL THEN 'balance' END], lambda x: x IS NOT NULL))
           AS failed_columns
  FROM {_REVOLUT_UNION}) WHERE len(failed_columns) > 0"""


def _not_null_rows(table: str, columns: list[str], source: str) -> list[str]:
    return [f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'not_null' AS check_name, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {source}" for c in columns]


_LEDGER_REQUIRED = ["transaction_key", "country", "source", "bank", "account_type", "account_name",
                    "transaction_date", "transaction_description", "amount", "currency", "transaction_status",
                    "is_transfer", "fx_rate", "amount_usd"]

RUN_LEDGER_CHECKS_SQL = LEDGER_CTES + """, results AS (
""" + "\nUNION ALL\n".join(_not_null_rows("transactions", _LEDGER_REQUIRED, "ledger") + [
    "SELECT 'transactions', 'transaction_key', 'unique', count(*) FROM "
    "(SELECT transaction_key FROM ledger WHERE transaction_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)",
    "SELECT 'transactions', 'source', 'accepted_values', count(DISTINCT source) FROM ledger "
    "WHERE source IS NOT NULL AND source NOT IN ('revolut', 'bofa')",
    "SELECT 'transactions', 'category', 'of_type', 0",
]) + """
)
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM results"""

_REVOLUT_REQUIRED = ["type", "product", "started_date", "description", "amount", "currency", "state"]
_BOFA_REQUIRED = ["date", "status", "original_description", "amount", "currency", "account_name",
                  "classification"]


def _revolut_suite(table: str) -> list[str]:
    rows = _not_null_rows(table, _REVOLUT_REQUIRED, table)
    rows += [f"SELECT '{table}', '{c}', 'not_null_when_completed', count(*) FILTER "
             f"(WHERE state = 'COMPLETED' AND {c} IS NULL) FROM {table}" for c in ["completed_date", "balance"]]
    lists = {"type": _TYPES, "product": "'Current', 'Pocket', 'Savings', 'Deposit'",
             "state": "'COMPLETED', 'REVERTED', 'PENDING'"}
    rows += [f"SELECT '{table}', '{c}', 'accepted_values', count(DISTINCT {c}) FROM {table} "
             f"WHERE {c} IS NOT NULL AND {c} NOT IN ({values})" for c, values in lists.items()]
    return rows


_BOFA_SUITE = (
    ["SELECT 'bofa_activity', 'date', 'valid_date', count(*) FILTER "
     "(WHERE try_strptime(date, '%m/%d/%Y') IS NULL) FROM bofa_activity"]
    + _not_null_rows("bofa_activity", _BOFA_REQUIRED, "bofa_activity")
    + [f"SELECT 'bofa_activity', '{c}', 'not_blank', count(*) FILTER (WHERE trim({c}, ' ') = '') "
       f"FROM bofa_activity" for c in _BOFA_REQUIRED]
    + ["SELECT 'bofa_activity', 'split_type', 'is_null', count(split_type) FROM bofa_activity"]
    + [f"SELECT 'bofa_activity', '{c}', 'of_type', 0" for c in ["user_description", "memo", "simple_description"]]
)

RUN_SOURCE_CHECKS_SQL = "WITH results AS (\n" + "\nUNION ALL\n".join(
    _revolut_suite("revolut_personal") + _revolut_suite("revolut_spouse") + _revolut_suite("revolut_joint")
    + _BOFA_SUITE) + """
)
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM results"""
