"""Comparison helpers for tests: rows as multisets of normalized tuples."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb

TABLES = ("api_sources", "api_responses", "fact_feed", "metric_samples", "rollup_history")


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return int(v)
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def duck_rows(con, sql: str):
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def utc(*args) -> dt.datetime:
    return dt.datetime(*args)
