"""Reference SQL for the ledger build, written for DuckDB over the input
tables registered as views under their own names.

It states the ledger's rules directly (a correlated EXISTS for transfers,
row_number for duplicate numbers, a LIKE join for vendors), independently
of the Spark plan, so that tests can compare the two.  ``LEDGER_CTES`` ends
with a ``ledger`` relation that report SQL builds on.
"""

STAGED_REVOLUT_CTES = r"""
combined AS (
  SELECT type AS transaction_type, product, started_date, completed_date,
         description AS transaction_description, amount, fee, currency,
         state AS transaction_state, balance FROM revolut_personal
  UNION ALL
  SELECT type, 'Spouse', started_date, completed_date, description, amount, fee, currency, state, balance
  FROM revolut_spouse
  UNION ALL
  SELECT type, 'Joint', started_date, completed_date, description, amount, fee, currency, state, balance
  FROM revolut_joint
),
rv_clean AS (
  SELECT upper(replace(transaction_type, ' ', '_')) AS transaction_type, product, started_date,
         completed_date AS completed_at,
         replace(replace(replace(replace(trim(transaction_description, ' '),
           chr(8216), ''''), chr(8217), ''''), chr(8220), '"'), chr(8221), '"') AS transaction_description,
         CAST(replace(amount, ',', '') AS DECIMAL(18,2)) AS amount,
         CAST(replace(fee, ',', '') AS DECIMAL(18,2)) AS fee,
         currency, transaction_state,
         CAST(replace(balance, ',', '') AS DECIMAL(18,2)) AS balance
  FROM combined WHERE transaction_state = 'COMPLETED'
),
rv_keyed AS (
  SELECT *, md5(coalesce(product, '<null>') || '-' || coalesce(completed_at, '<null>') || '-' ||
                coalesce(transaction_description, '<null>') || '-' ||
                coalesce(CAST(amount AS VARCHAR), '<null>') || '-' ||
                coalesce(CAST(balance AS VARCHAR), '<null>')) AS transaction_key
  FROM rv_clean
),
rv_flagged AS (
  SELECT k.*, EXISTS (SELECT 1 FROM rv_keyed o WHERE o.completed_at = k.completed_at
                      AND o.product <> k.product AND o.amount = -k.amount) AS is_transfer
  FROM rv_keyed k
),
rv_distinct AS (
  SELECT DISTINCT transaction_key, transaction_type, product,
         CAST(substr(started_date, 1, 10) AS DATE) AS started_date,
         CAST(substr(completed_at, 1, 10) AS DATE) AS completed_date,
         transaction_description, amount, fee, currency, transaction_state, balance, is_transfer
  FROM rv_flagged
),
rv_desc AS (SELECT DISTINCT transaction_description FROM rv_distinct),
rv_vendor AS (
  SELECT d.transaction_description, min(v.category) AS category
  FROM rv_desc d JOIN (SELECT DISTINCT category, vendor FROM vendor_rules) v
    ON lower(d.transaction_description) LIKE '%' || lower(v.vendor) || '%'
  GROUP BY 1
),
rv_keyword AS (
  SELECT d.transaction_description, arg_min(k.category, k.rule_order) AS category
  FROM rv_desc d JOIN keyword_rules k ON contains(lower(d.transaction_description), lower(k.keyword))
  GROUP BY 1
),
staged_revolut AS (
  SELECT r.*, coalesce(v.category, k.category) AS category
  FROM rv_distinct r
  LEFT JOIN rv_vendor v ON v.transaction_description = r.transaction_description
  LEFT JOIN rv_keyword k ON k.transaction_description = r.transaction_description
)"""

STAGED_BOFA_CTES = r"""
bofa_clean AS (
  SELECT status, lower(category) AS category, currency,
         CAST(replace(amount, ',', '') AS DECIMAL(18,2)) AS amount,
         CASE WHEN len(string_split(account_name, ' - ')) >= 3 THEN string_split(account_name, ' - ')[1] END AS bank_name,
         CASE WHEN len(string_split(account_name, ' - ')) >= 3 THEN string_split(account_name, ' - ')[2] END AS account_type,
         CASE WHEN len(string_split(account_name, ' - ')) >= 3
              THEN array_to_string(string_split(account_name, ' - ')[3:], ' - ')
              ELSE account_name END AS account_name,
         CAST(strptime(date, '%m/%d/%Y') AS DATE) AS transaction_date,
         replace(replace(replace(replace(trim(original_description, ' '),
           chr(8216), ''''), chr(8217), ''''), chr(8220), '"'), chr(8221), '"') AS original_description,
         nullif(trim(split_type, ' '), '') AS split_type,
         nullif(trim(user_description, ' '), '') AS user_description,
         nullif(trim(memo, ' '), '') AS memo,
         nullif(trim(classification, ' '), '') AS classification,
         replace(replace(replace(replace(nullif(trim(simple_description, ' '), ''),
           chr(8216), ''''), chr(8217), ''''), chr(8220), '"'), chr(8221), '"') AS simple_description
  FROM bofa_activity
),
bofa_numbered AS (
  SELECT *, row_number() OVER (
      PARTITION BY account_name, transaction_date, original_description, amount
      ORDER BY status ASC NULLS FIRST, category ASC NULLS FIRST, currency ASC NULLS FIRST,
               bank_name ASC NULLS FIRST, account_type ASC NULLS FIRST, split_type ASC NULLS FIRST,
               user_description ASC NULLS FIRST, memo ASC NULLS FIRST,
               classification ASC NULLS FIRST, simple_description ASC NULLS FIRST) AS duplicate_id
  FROM bofa_clean
),
bofa_keyed AS (
  SELECT *, md5(coalesce(account_name, '<null>') || '-' ||
                coalesce(strftime(transaction_date, '%Y-%m-%d'), '<null>') || '-' ||
                coalesce(original_description, '<null>') || '-' ||
                coalesce(CAST(amount AS VARCHAR), '<null>') || '-' ||
                CAST(duplicate_id AS VARCHAR)) AS transaction_key
  FROM bofa_numbered
),
staged_bofa AS (
  SELECT k.*, EXISTS (SELECT 1 FROM bofa_keyed o WHERE o.transaction_date = k.transaction_date
                      AND o.account_name <> k.account_name AND o.amount = -k.amount) AS is_transfer
  FROM bofa_keyed k
)"""

DAILY_RATES_CTES = r"""
calendar AS (
  SELECT CAST(d AS DATE) AS transaction_date
  FROM range(DATE '2023-01-01', DATE '2026-06-30' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
),
aligned AS (
  SELECT c.transaction_date, q.close FROM calendar c
  LEFT JOIN eur_usd_quotes q ON CAST(try_strptime(q.date, '%Y-%m-%d') AS DATE) = c.transaction_date
),
daily_rates AS (
  SELECT transaction_date,
         CAST(last_value(close IGNORE NULLS) OVER (ORDER BY transaction_date, close NULLS FIRST
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,8)) AS rate
  FROM aligned
)"""

LEDGER_CTES = "WITH" + STAGED_REVOLUT_CTES + "," + STAGED_BOFA_CTES + "," + DAILY_RATES_CTES + r""",
conformed AS (
  SELECT transaction_key, 'IE' AS country, 'revolut' AS source, 'Revolut' AS bank, 'Bank' AS account_type,
         product AS account_name, completed_date AS transaction_date, transaction_description, category,
         CAST(amount + fee AS DECIMAL(18,2)) AS amount, currency, transaction_state AS transaction_status,
         is_transfer
  FROM staged_revolut
  UNION ALL
  SELECT transaction_key, 'US', 'bofa', bank_name, account_type, account_name, transaction_date,
         coalesce(simple_description, original_description), category, amount, currency, status, is_transfer
  FROM staged_bofa
),
type_map AS (
  SELECT 'revolut' AS source, revolut AS category, type FROM category_map WHERE revolut IS NOT NULL
  UNION ALL
  SELECT 'bofa', bofa, type FROM category_map WHERE bofa IS NOT NULL
),
ledger AS (
  SELECT c.transaction_key, c.country, c.source, c.bank, c.account_type, c.account_name,
         c.transaction_date, c.transaction_description, c.category, c.amount, c.currency,
         c.transaction_status, c.is_transfer, m.type AS category_type,
         CASE WHEN c.currency = 'EUR' THEN r.rate ELSE CAST(1 AS DECIMAL(18,8)) END AS fx_rate,
         CAST(CASE WHEN c.currency = 'EUR' THEN round(c.amount * r.rate, 2) ELSE c.amount END
              AS DECIMAL(18,2)) AS amount_usd
  FROM conformed c
  LEFT JOIN type_map m ON m.source = c.source AND m.category = c.category
  LEFT JOIN daily_rates r ON c.currency = 'EUR' AND r.transaction_date = c.transaction_date
)
"""

BUILD_LEDGER_SQL = LEDGER_CTES + "SELECT * FROM ledger"
STAGE_REVOLUT_SQL = "WITH" + STAGED_REVOLUT_CTES + """
SELECT transaction_key, transaction_type, product, started_date, completed_date, transaction_description,
       amount, fee, currency, transaction_state, balance, is_transfer, category FROM staged_revolut"""
STAGE_BOFA_SQL = "WITH" + STAGED_BOFA_CTES + """
SELECT transaction_key, status, category, currency, amount, bank_name, account_type, account_name,
       transaction_date, original_description, split_type, user_description, memo, classification,
       simple_description, is_transfer FROM staged_bofa"""
DAILY_RATES_SQL = "WITH" + DAILY_RATES_CTES + " SELECT transaction_date, rate FROM daily_rates"
