"""Reference SQL for the reports, written for DuckDB over the input tables
registered as views under their own names.  Each statement builds on the
ledger relation of ``LEDGER_CTES`` and states a report's rule directly.
"""

from spark_ledger.plans.ledger_oracle import LEDGER_CTES

_VIEW = r""",
months AS (
  SELECT DISTINCT CAST(date_trunc('month', transaction_date) AS DATE) AS month
  FROM ledger WHERE transaction_date IS NOT NULL ORDER BY month DESC LIMIT 3
),
dashboard AS (
  SELECT l.*, CAST(date_trunc('month', l.transaction_date) AS DATE) AS month FROM ledger l
  WHERE CAST(date_trunc('month', l.transaction_date) AS DATE) IN (SELECT month FROM months)
    AND l.account_name IS NOT NULL AND l.category IS NOT NULL
)
"""

DASHBOARD_DEFAULT_VIEW_SQL = LEDGER_CTES + _VIEW + "SELECT * FROM dashboard"

LATEST_MONTHS_SQL = LEDGER_CTES + _VIEW + """
SELECT CAST(row_number() OVER (ORDER BY month DESC) AS INTEGER) AS position, month,
       strftime(month, '%Y-%m') AS label FROM months"""

CASH_FLOW_SQL = LEDGER_CTES + _VIEW + """
SELECT CAST(coalesce(sum(amount_usd) FILTER (WHERE amount_usd > 0), 0) AS DECIMAL(28,2)) AS inflows,
       CAST(coalesce(sum(amount_usd) FILTER (WHERE amount_usd < 0), 0) AS DECIMAL(28,2)) AS outflows,
       CAST(coalesce(sum(amount_usd) FILTER (WHERE amount_usd > 0), 0)
          + coalesce(sum(amount_usd) FILTER (WHERE amount_usd < 0), 0) AS DECIMAL(28,2)) AS net_flow
FROM dashboard"""

CATEGORY_TOTALS_SQL = LEDGER_CTES + _VIEW + """,
totals AS (SELECT category, CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(28,2)) AS total
           FROM dashboard GROUP BY category)
SELECT CAST(row_number() OVER (ORDER BY total DESC, category ASC) AS INTEGER) AS position, category, total
FROM totals"""

COMPARE_PERIODS_SQL = LEDGER_CTES + _VIEW + r""",
grains AS (SELECT * FROM (VALUES ('month', 1), ('quarter', 3), ('year', 12)) g(grain, step)),
per AS (
  SELECT g.grain, g.step, CAST(date_trunc(g.grain, d.transaction_date) AS DATE) AS start, d.amount_usd
  FROM dashboard d CROSS JOIN grains g WHERE d.transaction_date IS NOT NULL
),
totals AS (SELECT grain, step, start, coalesce(sum(amount_usd), 0) AS total FROM per GROUP BY grain, step, start),
latest AS (SELECT grain, step, max(start) AS cur FROM totals GROUP BY grain, step),
pairs AS (
  SELECT l.grain, l.cur, CAST(l.cur - to_months(l.step) AS DATE) AS prev,
         CAST(coalesce((SELECT total FROM totals t WHERE t.grain = l.grain AND t.start = l.cur), 0) AS DECIMAL(28,2)) AS ct,
         CAST(coalesce((SELECT total FROM totals t WHERE t.grain = l.grain
                        AND t.start = CAST(l.cur - to_months(l.step) AS DATE)), 0) AS DECIMAL(28,2)) AS pt
  FROM latest l
)
SELECT grain,
  CASE grain WHEN 'month' THEN strftime(cur, '%Y-%m') WHEN 'quarter' THEN strftime(cur, '%Y') || 'Q' || quarter(cur)
       ELSE strftime(cur, '%Y') END AS current_period,
  CASE grain WHEN 'month' THEN strftime(prev, '%Y-%m') WHEN 'quarter' THEN strftime(prev, '%Y') || 'Q' || quarter(prev)
       ELSE strftime(prev, '%Y') END AS previous_period,
  ct AS current_total, pt AS previous_total,
  CASE WHEN pt <> 0 THEN CAST(round(CAST((ct - pt) * 100 AS DECIMAL(38,10)) / abs(pt), 2) AS DECIMAL(38,2)) || '%'
       WHEN ct <> 0 THEN 'New' ELSE 'N/A' END AS delta
FROM pairs"""

_MONTH = "CAST(date_trunc('month', transaction_date) AS DATE)"

SPEND_OVER_TIME_SQL = LEDGER_CTES + f""",
monthly AS (
  SELECT {_MONTH} AS month,
         CAST(-coalesce(sum(amount_usd) FILTER (WHERE amount_usd < 0), 0) AS DECIMAL(28,2)) AS spend
  FROM ledger GROUP BY 1
)
SELECT m.month, m.spend, CAST(coalesce(p.spend, 0) AS DECIMAL(28,2)) AS previous_spend,
       CAST(coalesce(y.spend, 0) AS DECIMAL(28,2)) AS year_ago_spend
FROM monthly m
LEFT JOIN monthly p ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
LEFT JOIN monthly y ON y.month = CAST(m.month - INTERVAL 12 MONTH AS DATE)"""

TOP_VENDORS_SQL = LEDGER_CTES + """,
spend AS (
  SELECT transaction_description, CAST(-sum(amount_usd) AS DECIMAL(28,2)) AS spend, count(*) AS transactions,
         min(transaction_date) AS first_date, max(transaction_date) AS last_date
  FROM ledger WHERE amount_usd < 0 GROUP BY transaction_description
)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, transaction_description ASC NULLS LAST) AS INTEGER) AS position,
       * FROM spend ORDER BY spend DESC, transaction_description ASC NULLS LAST LIMIT 10"""

MONTHLY_CATEGORY_TOTALS_SQL = LEDGER_CTES + f"""
SELECT {_MONTH} AS month, source, category, CAST(sum(amount_usd) AS DECIMAL(28,2)) AS total, count(*) AS transactions
FROM ledger GROUP BY ALL"""

CATEGORY_TYPE_TOTALS_SQL = LEDGER_CTES + f"""
SELECT {_MONTH} AS month, category_type, CAST(sum(amount_usd) AS DECIMAL(28,2)) AS total, count(*) AS transactions
FROM ledger GROUP BY ALL"""

TRANSFER_SUMMARY_SQL = LEDGER_CTES + f"""
SELECT source, account_name, {_MONTH} AS month, count(*) AS transfers,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(28,2)) AS moved_in,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(28,2)) AS moved_out
FROM ledger WHERE is_transfer GROUP BY ALL"""

UNCATEGORISED_SHARE_SQL = LEDGER_CTES + f"""
SELECT {_MONTH} AS month, source, count(*) AS transactions, count(*) FILTER (WHERE category IS NULL) AS uncategorised,
       CAST(count(*) FILTER (WHERE category IS NULL) AS DOUBLE) / count(*) AS share,
       CAST(coalesce(sum(amount_usd) FILTER (WHERE category IS NULL), 0) AS DECIMAL(28,2)) AS uncategorised_usd
FROM ledger GROUP BY ALL"""

ACCOUNT_ACTIVITY_SQL = LEDGER_CTES + """
SELECT source, bank, account_type, account_name, count(*) AS transactions,
       count(*) FILTER (WHERE is_transfer) AS transfers, min(transaction_date) AS first_date,
       max(transaction_date) AS last_date, CAST(sum(amount_usd) AS DECIMAL(28,2)) AS net_usd
FROM ledger GROUP BY ALL"""

CURRENCY_EXPOSURE_SQL = LEDGER_CTES + f"""
SELECT {_MONTH} AS month, currency, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
       CAST(sum(amount_usd) AS DECIMAL(28,2)) AS amount_usd,
       count(*) FILTER (WHERE amount_usd IS NULL) AS unconverted
FROM ledger GROUP BY ALL"""

FILTER_OPTIONS_SQL = LEDGER_CTES + """
SELECT 'month' AS facet, value, CAST(row_number() OVER (ORDER BY value DESC) AS INTEGER) AS position
FROM (SELECT DISTINCT strftime(transaction_date, '%Y-%m') AS value FROM ledger WHERE transaction_date IS NOT NULL)
UNION ALL
SELECT 'account', value, CAST(row_number() OVER (ORDER BY value) AS INTEGER)
FROM (SELECT DISTINCT account_name AS value FROM ledger WHERE account_name IS NOT NULL)
UNION ALL
SELECT 'category', value, CAST(row_number() OVER (ORDER BY value) AS INTEGER)
FROM (SELECT DISTINCT category AS value FROM ledger WHERE category IS NOT NULL)"""

CHECK_DUPLICATE_KEYS_SQL = LEDGER_CTES + """
SELECT transaction_key, count(*) AS rows FROM ledger WHERE transaction_key IS NOT NULL
GROUP BY transaction_key HAVING count(*) > 1"""

MISSING_FX_RATES_SQL = LEDGER_CTES + """
SELECT source, transaction_date, count(*) AS rows, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM ledger WHERE currency = 'EUR' AND fx_rate IS NULL GROUP BY ALL"""

UNMAPPED_VENDORS_SQL = LEDGER_CTES + """
SELECT DISTINCT 'TBD' AS category, transaction_description AS vendor FROM ledger
WHERE category IS NULL AND transaction_description IS NOT NULL
  AND transaction_description NOT IN (SELECT vendor FROM vendor_rules WHERE vendor IS NOT NULL)"""

CATEGORY_AUDIT_SQL = LEDGER_CTES + """
SELECT DISTINCT category, vendor FROM vendor_rules
UNION
SELECT DISTINCT 'TBD', transaction_description FROM ledger
WHERE category IS NULL AND transaction_description IS NOT NULL
  AND transaction_description NOT IN (SELECT vendor FROM vendor_rules WHERE vendor IS NOT NULL)"""

PUBLISH_LEDGER_BY_MONTH_SQL = LEDGER_CTES + f"""
SELECT {_MONTH} AS month, count(*) AS rows FROM ledger GROUP BY 1"""

EXPORT_LEDGER_CSV_SQL = LEDGER_CTES + "SELECT * FROM ledger"

EXPORT_VENDOR_RULES_SQL = LEDGER_CTES + """,
audit AS (
  SELECT DISTINCT category, vendor FROM vendor_rules
  UNION
  SELECT DISTINCT 'TBD', transaction_description FROM ledger
  WHERE category IS NULL AND transaction_description IS NOT NULL
    AND transaction_description NOT IN (SELECT vendor FROM vendor_rules WHERE vendor IS NOT NULL)
)
SELECT row_number() OVER (ORDER BY category, vendor) AS position, category, vendor FROM audit"""

RECURRING_VENDORS_SQL = LEDGER_CTES + f""",
paid AS (
  SELECT source, transaction_description, {_MONTH} AS month, count(*) AS n, -sum(amount_usd) AS spend
  FROM ledger WHERE amount_usd < 0 AND NOT is_transfer AND transaction_date IS NOT NULL GROUP BY ALL
),
marked AS (
  SELECT *, year(month) * 12 + month(month)
            - row_number() OVER (PARTITION BY source, transaction_description ORDER BY month) AS run
  FROM paid
)
SELECT source, transaction_description, min(month) AS first_month, max(month) AS last_month, count(*) AS months,
       sum(n) AS transactions, sum(spend) AS spend, max(month) = (SELECT max({_MONTH}) FROM ledger) AS ongoing
FROM marked GROUP BY source, transaction_description, run HAVING count(*) >= 3"""

DASHBOARD_FROM_STORED_LEDGER_SQL = LEDGER_CTES + """,
picked AS (
  SELECT * FROM ledger WHERE transaction_date IS NOT NULL AND account_name IS NOT NULL AND category IS NOT NULL
),
grains AS (SELECT * FROM (VALUES ('month', 1), ('quarter', 3), ('year', 12)) g(grain, step)),
periods AS (
  SELECT grain, unnest([0, 1]) AS back, step,
         (SELECT max(CAST(date_trunc(grain, transaction_date) AS DATE)) FROM picked) AS latest FROM grains
),
starts AS (SELECT grain, back, CAST(latest - to_months(CAST(back * step AS INTEGER)) AS DATE) AS start FROM periods),
sums AS (
  SELECT grain, back, start, coalesce((SELECT sum(amount_usd) FROM picked
    WHERE CAST(date_trunc(grain, transaction_date) AS DATE) = start), 0) AS total FROM starts
)
SELECT 'flow' AS section, 'inflows' AS item, coalesce(sum(amount_usd) FILTER (WHERE amount_usd > 0), 0) AS total,
       CAST(NULL AS VARCHAR) AS delta FROM picked
UNION ALL SELECT 'flow', 'outflows', coalesce(sum(amount_usd) FILTER (WHERE amount_usd < 0), 0), NULL FROM picked
UNION ALL SELECT 'flow', 'net_flow', coalesce(sum(amount_usd), 0), NULL FROM picked
UNION ALL SELECT 'category', category, coalesce(sum(amount_usd), 0), NULL FROM picked GROUP BY category
UNION ALL
SELECT c.grain,
  CASE c.grain WHEN 'month' THEN strftime(c.start, '%Y-%m')
       WHEN 'quarter' THEN strftime(c.start, '%Y') || 'Q' || quarter(c.start) ELSE strftime(c.start, '%Y') END,
  c.total,
  CASE WHEN c.back = 1 THEN NULL
       WHEN p.total <> 0 THEN CAST(round(CAST((c.total - p.total) * 100 AS DECIMAL(38,10)) / abs(p.total), 2) AS DECIMAL(38,2)) || '%'
       WHEN c.total <> 0 THEN 'New' ELSE 'N/A' END
FROM sums c JOIN sums p ON p.grain = c.grain AND p.back = 1"""
