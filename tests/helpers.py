"""Comparison helpers shared by the tests."""

import collections
import decimal

import duckdb

INPUT_TABLES = ["revolut_personal", "revolut_spouse", "revolut_joint", "bofa_activity", "eur_usd_quotes",
                "vendor_rules", "keyword_rules", "category_map", "review_decisions"]


def normalize(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def as_multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(normalize(v) for v in row) for row in rows)


def duckdb_rows(sql: str, tables_dir: str) -> list:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(df, expected_rows):
    got = as_multiset(df.collect())
    want = as_multiset(expected_rows)
    assert got == want, f"only ours: {list((got - want).items())[:3]}; only expected: {list((want - got).items())[:3]}"

