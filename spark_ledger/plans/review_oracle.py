"""Reference SQL for the vendor review loop, written for DuckDB over the
input tables registered as views under their own names."""

from spark_ledger.plans.ledger_oracle import LEDGER_CTES

_AUDIT = LEDGER_CTES + r""",
audit AS (
  SELECT DISTINCT category, vendor FROM vendor_rules
  UNION
  SELECT DISTINCT 'TBD', transaction_description FROM ledger
  WHERE category IS NULL AND transaction_description IS NOT NULL
    AND transaction_description NOT IN (SELECT vendor FROM vendor_rules WHERE vendor IS NOT NULL)
),
allowed AS (SELECT DISTINCT category FROM keyword_rules),
labelled AS (
  SELECT vendor AS l_vendor, category AS l_category,
         list_distinct(regexp_extract_all(lower(vendor), '[\pL\pN]+')) AS l_tokens
  FROM audit WHERE category IN (SELECT category FROM allowed)
),
tbd AS (
  SELECT DISTINCT vendor, list_distinct(regexp_extract_all(lower(vendor), '[\pL\pN]+')) AS t_tokens
  FROM audit WHERE category = 'TBD'
),
scored AS (
  SELECT t.vendor, l.l_category,
         CAST(len(list_intersect(t.t_tokens, l.l_tokens)) AS DOUBLE)
           / (len(t.t_tokens) + len(l.l_tokens) - len(list_intersect(t.t_tokens, l.l_tokens))) AS similarity
  FROM tbd t JOIN labelled l ON len(list_intersect(t.t_tokens, l.l_tokens)) > 0
),
suggested AS (
  SELECT t.vendor,
         coalesce((SELECT s.l_category FROM scored s WHERE s.vendor = t.vendor
                   ORDER BY s.similarity DESC, s.l_category ASC LIMIT 1), 'TBD') AS category,
         coalesce((SELECT max(s.similarity) FROM scored s WHERE s.vendor = t.vendor), 0.0) AS similarity
  FROM tbd t
),
decided AS (
  SELECT d.vendor, min(d.category) AS category FROM review_decisions d
  WHERE d.vendor IS NOT NULL
    AND d.decided_at = (SELECT max(d2.decided_at) FROM review_decisions d2 WHERE d2.vendor = d.vendor)
  GROUP BY d.vendor
)
"""

SUGGEST_CATEGORIES_SQL = _AUDIT + "SELECT vendor, category, similarity FROM suggested"

APPLY_REVIEW_SQL = _AUDIT + """
SELECT DISTINCT coalesce(d.category, a.category) AS category, a.vendor
FROM audit a LEFT JOIN decided d ON d.vendor = a.vendor"""

VENDOR_REVIEW_CYCLE_SQL = _AUDIT + """,
filled AS (
  SELECT CASE WHEN a.category = 'TBD' THEN s.category ELSE a.category END AS category, a.vendor
  FROM audit a LEFT JOIN suggested s ON s.vendor = a.vendor
)
SELECT DISTINCT coalesce(d.category, f.category) AS category, f.vendor
FROM filled f LEFT JOIN decided d ON d.vendor = f.vendor"""

VENDOR_RULE_USAGE_SQL = "WITH" + LEDGER_CTES[len("WITH"):] + """,
rules AS (SELECT DISTINCT category, vendor FROM vendor_rules),
per_desc AS (SELECT transaction_description, count(*) AS n, min(category) AS final FROM staged_revolut GROUP BY 1)
SELECT r.category, r.vendor,
       coalesce(sum(p.n), 0) AS matched,
       coalesce(sum(CASE WHEN p.final = r.category THEN p.n ELSE 0 END), 0) AS decided
FROM rules r LEFT JOIN per_desc p
  ON lower(p.transaction_description) LIKE '%' || lower(r.vendor) || '%'
GROUP BY r.category, r.vendor"""

RECATEGORISATION_DIFF_SQL = _AUDIT + """,
filled AS (
  SELECT CASE WHEN a.category = 'TBD' THEN s.category ELSE a.category END AS category, a.vendor
  FROM audit a LEFT JOIN suggested s ON s.vendor = a.vendor
),
next_rules AS (
  SELECT DISTINCT coalesce(d.category, f.category) AS category, f.vendor
  FROM filled f LEFT JOIN decided d ON d.vendor = f.vendor
),
per_desc AS (SELECT transaction_description, count(*) AS n, min(category) AS old_category
             FROM staged_revolut GROUP BY 1),
new_vendor AS (
  SELECT p.transaction_description, min(r.category) AS category
  FROM per_desc p JOIN next_rules r
    ON lower(p.transaction_description) LIKE '%' || lower(r.vendor) || '%'
  WHERE r.vendor IS NOT NULL GROUP BY 1
),
new_cat AS (
  SELECT p.transaction_description, p.n, p.old_category,
         coalesce(v.category, k.category) AS new_category
  FROM per_desc p
  LEFT JOIN new_vendor v ON v.transaction_description = p.transaction_description
  LEFT JOIN rv_keyword k ON k.transaction_description = p.transaction_description
)
SELECT transaction_description, old_category, new_category, n AS rows FROM new_cat
WHERE old_category IS DISTINCT FROM new_category"""

VENDOR_RULE_CONFLICTS_SQL = LEDGER_CTES + """,
rules AS (SELECT DISTINCT lower(vendor) AS vendor, category FROM vendor_rules WHERE vendor IS NOT NULL),
clashing AS (SELECT vendor FROM rules GROUP BY vendor HAVING count(*) > 1),
per_desc AS (SELECT transaction_description AS d, count(*) AS n, min(category) AS now FROM staged_revolut GROUP BY 1),
hits AS (
  SELECT c.vendor, p.d, p.n, p.now,
         (SELECT min(r.category) FROM rules r WHERE r.vendor <> c.vendor AND lower(p.d) LIKE '%' || r.vendor || '%') AS other
  FROM clashing c JOIN per_desc p ON lower(p.d) LIKE '%' || c.vendor || '%'
)
SELECT r.vendor, r.category, coalesce(sum(h.n), 0) AS matched,
       coalesce(sum(h.n) FILTER (WHERE h.now = r.category), 0) AS takes_now,
       coalesce(sum(h.n) FILTER (WHERE h.other IS NULL OR r.category <= h.other), 0) AS would_take
FROM rules r JOIN clashing USING (vendor) LEFT JOIN hits h ON h.vendor = r.vendor
GROUP BY r.vendor, r.category"""

MERGE_VENDOR_SPELLINGS_SQL = "WITH RECURSIVE" + _AUDIT.strip()[len("WITH"):] + r""",
spelled AS (
  SELECT vendor, list_filter(t_tokens, lambda t: NOT regexp_matches(t, '\pN')) AS words
  FROM tbd WHERE vendor NOT IN (SELECT vendor FROM vendor_rules WHERE vendor IS NOT NULL)
),
linked AS (
  SELECT a.vendor AS a, b.vendor AS b FROM spelled a JOIN spelled b ON a.vendor = b.vendor
    OR (len(list_intersect(a.words, b.words)) > 0
        AND 5 * len(list_intersect(a.words, b.words)) >= 3 * (len(a.words) + len(b.words) - len(list_intersect(a.words, b.words))))
),
reached AS (SELECT a, b FROM linked UNION SELECT r.a, l.b FROM reached r JOIN linked l ON l.a = r.b),
merchants AS (SELECT a AS vendor, min(b) AS merchant, count(*) AS vendors FROM reached GROUP BY a),
settled AS (
  SELECT m.merchant, d.category, row_number() OVER (PARTITION BY m.merchant ORDER BY d.decided_at DESC, d.category) AS place
  FROM merchants m JOIN review_decisions d ON d.vendor = m.vendor
)
SELECT m.vendor, m.merchant, m.vendors, coalesce(s.category, 'TBD') AS category
FROM merchants m LEFT JOIN settled s ON s.merchant = m.merchant AND s.place = 1"""
