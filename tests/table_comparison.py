"""Comparing query results with SQL over the same tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("case_sheet", "sheet_lines", "disease_catalog", "symptom_catalog")


def duck(folder: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB over the tables of ``folder`` registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.sql("SET TimeZone = 'UTC'")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(left: list[tuple], right: list[tuple]) -> bool:
    """Order-insensitive comparison with doubles compared to six places."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=repr)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=repr)
    return a == b


def assert_same(left, right):
    assert len(left) == len(right), (len(left), len(right))
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=repr)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=repr)
    for x, y in zip(a, b):
        assert x == y, (x, y)
