"""Reference SQL for the value-level cleansing views, keys, transfer keys,
rule matching and conformed rows, written for DuckDB over the input tables
registered as views under their own names."""

from spark_ledger.plans.ledger_oracle import LEDGER_CTES, STAGED_BOFA_CTES, STAGED_REVOLUT_CTES

_CLEAN = r"""replace(replace(replace(replace(trim({c}, ' '), chr(8216), ''''), chr(8217), ''''),
  chr(8220), '"'), chr(8221), '"')"""

COMBINE_REVOLUT_ACCOUNTS_SQL = "WITH" + STAGED_REVOLUT_CTES + " SELECT * FROM combined"

PARSE_STATEMENT_AMOUNTS_SQL = """
SELECT raw_text, CAST(replace(raw_text, ',', '') AS DECIMAL(18,2)) AS value FROM (
  SELECT amount AS raw_text FROM revolut_personal UNION SELECT fee FROM revolut_personal
  UNION SELECT balance FROM revolut_personal
  UNION SELECT amount FROM revolut_spouse UNION SELECT fee FROM revolut_spouse UNION SELECT balance FROM revolut_spouse
  UNION SELECT amount FROM revolut_joint UNION SELECT fee FROM revolut_joint UNION SELECT balance FROM revolut_joint
  UNION SELECT amount FROM bofa_activity
) WHERE raw_text IS NOT NULL"""

NORMALIZE_DESCRIPTIONS_SQL = f"""
SELECT raw_text, {_CLEAN.format(c='raw_text')} AS cleaned FROM (
  SELECT description AS raw_text FROM revolut_personal UNION SELECT description FROM revolut_spouse
  UNION SELECT description FROM revolut_joint UNION SELECT original_description FROM bofa_activity
) WHERE raw_text IS NOT NULL"""

BLANK_OPTIONAL_FIELDS_SQL = """
SELECT DISTINCT column_name, raw_value, nullif(trim(raw_value, ' '), '') AS cleaned FROM (
  SELECT 'split_type' AS column_name, split_type AS raw_value FROM bofa_activity
  UNION ALL SELECT 'user_description', user_description FROM bofa_activity
  UNION ALL SELECT 'memo', memo FROM bofa_activity
  UNION ALL SELECT 'classification', classification FROM bofa_activity
  UNION ALL SELECT 'simple_description', simple_description FROM bofa_activity
)"""

NORMALIZE_TYPE_CODES_SQL = """
SELECT 'type' AS field, raw_value, upper(replace(raw_value, ' ', '_')) AS normalized FROM (
  SELECT type AS raw_value FROM revolut_personal UNION SELECT type FROM revolut_spouse
  UNION SELECT type FROM revolut_joint) WHERE raw_value IS NOT NULL
UNION ALL
SELECT 'category', raw_value, lower(raw_value) FROM (SELECT DISTINCT category AS raw_value FROM bofa_activity)
WHERE raw_value IS NOT NULL"""

SPLIT_ACCOUNT_LABELS_SQL = """
SELECT label,
  CASE WHEN len(string_split(label, ' - ')) >= 3 THEN string_split(label, ' - ')[1] END AS bank_name,
  CASE WHEN len(string_split(label, ' - ')) >= 3 THEN string_split(label, ' - ')[2] END AS account_type,
  CASE WHEN len(string_split(label, ' - ')) >= 3 THEN array_to_string(string_split(label, ' - ')[3:], ' - ')
       ELSE label END AS account_name
FROM (SELECT DISTINCT account_name AS label FROM bofa_activity WHERE account_name IS NOT NULL)"""

PARSE_US_DATES_SQL = """
SELECT raw_text, CAST(strptime(raw_text, '%m/%d/%Y') AS DATE) AS transaction_date
FROM (SELECT DISTINCT date AS raw_text FROM bofa_activity WHERE date IS NOT NULL)"""

REVOLUT_TRANSACTION_KEYS_SQL = "WITH" + STAGED_REVOLUT_CTES + """
SELECT DISTINCT product, completed_at AS completed_date, transaction_description, amount, balance, transaction_key
FROM rv_keyed"""

BOFA_TRANSACTION_KEYS_SQL = "WITH" + STAGED_BOFA_CTES + """
SELECT account_name, transaction_date, original_description, amount, CAST(duplicate_id AS INTEGER) AS duplicate_id,
       transaction_key FROM bofa_keyed"""

REVOLUT_TRANSFER_KEYS_SQL = "WITH" + STAGED_REVOLUT_CTES + """
SELECT DISTINCT transaction_key FROM rv_flagged WHERE is_transfer"""

BOFA_TRANSFER_KEYS_SQL = "WITH" + STAGED_BOFA_CTES + """
SELECT DISTINCT transaction_key FROM staged_bofa WHERE is_transfer"""

REVOLUT_DUPLICATE_LINES_SQL = "WITH" + STAGED_REVOLUT_CTES + """
SELECT transaction_key, transaction_type, product, CAST(substr(started_date, 1, 10) AS DATE) AS started_date,
       CAST(substr(completed_at, 1, 10) AS DATE) AS completed_date, transaction_description, amount, fee, currency,
       transaction_state, balance, is_transfer, count(*) AS lines
FROM rv_flagged GROUP BY ALL"""

ORDER_STATEMENT_SQL = "WITH" + STAGED_REVOLUT_CTES + """
SELECT row_number() OVER (ORDER BY completed_date ASC NULLS LAST, product ASC NULLS LAST,
         transaction_key ASC NULLS LAST, transaction_type ASC NULLS LAST, started_date ASC NULLS LAST,
         transaction_description ASC NULLS LAST, amount ASC NULLS LAST, fee ASC NULLS LAST,
         currency ASC NULLS LAST, transaction_state ASC NULLS LAST, balance ASC NULLS LAST,
         is_transfer ASC NULLS LAST, category ASC NULLS LAST) AS position,
       transaction_key, product, completed_date, transaction_type, started_date, transaction_description, amount,
       fee, currency, transaction_state, balance, is_transfer, category
FROM staged_revolut"""

ALIGN_QUOTES_SQL = r"""
WITH calendar AS (
  SELECT CAST(d AS DATE) AS transaction_date
  FROM range(DATE '2023-01-01', DATE '2026-06-30' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT c.transaction_date, q.close FROM calendar c
LEFT JOIN eur_usd_quotes q ON CAST(try_strptime(q.date, '%Y-%m-%d') AS DATE) = c.transaction_date"""

KEYWORD_CATEGORIES_SQL = "WITH" + STAGED_REVOLUT_CTES + f""",
all_desc AS (SELECT DISTINCT {_CLEAN.format(c='transaction_description')} AS transaction_description FROM combined)
SELECT d.transaction_description,
       (SELECT arg_min(k.category, k.rule_order) FROM keyword_rules k
        WHERE contains(lower(d.transaction_description), lower(k.keyword))) AS category
FROM all_desc d"""

VENDOR_MATCHES_SQL = "WITH" + STAGED_REVOLUT_CTES + """,
completed_desc AS (SELECT DISTINCT transaction_description FROM rv_clean)
SELECT d.transaction_description, v.category, v.vendor
FROM completed_desc d LEFT JOIN (SELECT DISTINCT category, vendor FROM vendor_rules) v
  ON lower(d.transaction_description) LIKE '%' || lower(v.vendor) || '%'"""

CATEGORIZE_DESCRIPTIONS_SQL = "WITH" + STAGED_REVOLUT_CTES + """,
completed_desc AS (SELECT DISTINCT transaction_description FROM rv_clean)
SELECT d.transaction_description, coalesce(v.category, k.category) AS category
FROM completed_desc d
LEFT JOIN rv_vendor v ON v.transaction_description = d.transaction_description
LEFT JOIN rv_keyword k ON k.transaction_description = d.transaction_description"""

CONFORM_SOURCES_SQL = LEDGER_CTES + " SELECT * FROM conformed"

CONVERT_TO_USD_SQL = LEDGER_CTES + """
SELECT c.transaction_key, c.source, c.transaction_date, c.currency, c.amount,
       CASE WHEN c.currency = 'EUR' THEN r.rate ELSE CAST(1 AS DECIMAL(18,8)) END AS fx_rate,
       CAST(CASE WHEN c.currency = 'EUR' THEN round(c.amount * r.rate, 2) ELSE c.amount END AS DECIMAL(18,2))
         AS amount_usd
FROM conformed c LEFT JOIN daily_rates r ON c.currency = 'EUR' AND r.transaction_date = c.transaction_date"""

MAP_CATEGORY_TYPES_SQL = LEDGER_CTES + """
SELECT c.source, c.category, m.type AS category_type
FROM (SELECT DISTINCT source, category FROM conformed) c
LEFT JOIN type_map m ON m.source = c.source AND m.category = c.category"""
