"""Reference SQL for the reconciliation reports, written for DuckDB over the
input tables registered as views under their own names."""

from spark_ledger.plans.ledger_oracle import LEDGER_CTES, STAGED_REVOLUT_CTES

LEDGER_RECONCILIATION_SQL = "WITH" + STAGED_REVOLUT_CTES + r""",
lines AS (
  SELECT CASE WHEN product IN ('Spouse', 'Joint') THEN product ELSE 'Personal' END AS account,
         CAST(date_trunc('month', CAST(substr(started_date, 1, 10) AS DATE)) AS DATE) AS month,
         started_date, balance, amount + max(coalesce(fee, 0)) AS flow
  FROM rv_clean
  GROUP BY transaction_type, product, started_date, completed_at, transaction_description, amount, currency, balance
),
last_balance AS (
  SELECT * FROM lines WHERE balance IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account, month ORDER BY started_date DESC, balance DESC) = 1
),
sums AS (
  SELECT b.account, b.month, b.balance AS statement_balance,
         (SELECT sum(flow) FROM lines l WHERE l.account = b.account AND l.started_date <= b.started_date) AS running_sum
  FROM last_balance b
)
SELECT account, month, statement_balance, running_sum, statement_balance - running_sum AS difference,
       statement_balance - running_sum
         - lag(statement_balance - running_sum) OVER (PARTITION BY account ORDER BY month) AS change
FROM sums"""

CROSS_BANK_TRANSFERS_SQL = LEDGER_CTES + r""",
moved AS (
  SELECT 'revolut' AS source, transaction_key, completed_date AS day, amount, currency FROM staged_revolut
  WHERE transaction_type IN ('TRANSFER', 'TOPUP') AND NOT is_transfer AND completed_date IS NOT NULL
  UNION ALL
  SELECT 'bofa', transaction_key, transaction_date, amount, currency FROM staged_bofa
  WHERE category = 'transfers' AND NOT is_transfer AND transaction_date IS NOT NULL
),
day_rates AS (SELECT transaction_date, max(rate) AS rate FROM daily_rates GROUP BY 1),
priced AS (
  SELECT DISTINCT source, transaction_key, day,
         CASE WHEN currency = 'EUR' THEN CAST(round(amount * rate, 2) AS DECIMAL(18,2)) ELSE amount END AS usd
  FROM moved LEFT JOIN day_rates ON transaction_date = day
)
SELECT o.source AS outflow_source, o.transaction_key AS outflow_key, o.day AS outflow_date, o.usd AS outflow_usd,
       i.transaction_key AS inflow_key, i.day AS inflow_date, i.usd AS inflow_usd
FROM priced o JOIN priced i ON o.usd < 0 AND i.usd > 0 AND i.source <> o.source
  AND i.day BETWEEN o.day AND o.day + 5 AND abs(i.usd + o.usd) * 50 <= -o.usd
QUALIFY row_number() OVER (PARTITION BY o.source, o.transaction_key, o.usd
                           ORDER BY abs(i.usd + o.usd), i.day, i.transaction_key) = 1"""
