"""Helpers for comparing Spark results with DuckDB statements and with literals."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("raw_events", "ingest_requests", "experiments", "users", "assignments", "user_activity")


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return ("nonfinite", str(v))
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalize(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def duckdb_rows(data_dir: str, sql: str, tables=TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_rows(spark_df, expected_rows, digits: int = 9, columns=None):
    got = normalize([tuple(r) for r in spark_df.collect()], digits)
    want = normalize(expected_rows, digits)
    if columns is not None:
        assert list(spark_df.columns) == list(columns), (spark_df.columns, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i} differs:\n spark  {g}\n expect {w}"
