"""Comparing a Spark result with DuckDB SQL stating its result over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "tick_log", "bar_log", "quote_log", "profile_log", "landed_payloads", "tick_messages",
    "quote_requests", "watchlists",
)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _same(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_matches(df, root: str, sql: str, round_floats: int = 6):
    """Same columns and, ignoring order, the same rows (floats to a tolerance)."""
    cols, expected = duckdb_rows(root, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = spark_rows(df)
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))

    def rounded(row):
        return tuple(round(x, round_floats) if isinstance(x, float) else x for x in row)

    got.sort(key=lambda r: _key(rounded(r)))
    expected.sort(key=lambda r: _key(rounded(r)))
    for g, e in zip(got, expected):
        assert all(_same(a, b) for a, b in zip(g, e)), (g, e)
