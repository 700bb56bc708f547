"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["order_line", "order_header", "orderline_text", "order_text", "late_order_text", "text_lines", "invoice", "invoice_line"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, datetime.datetime):
        return value.isoformat()
    return value


def _order_key(row):
    return tuple((v is None, repr(v)) for v in row)


def as_multiset(rows) -> list:
    return sorted((normalize(tuple(r)) for r in rows), key=_order_key)


def assert_same_rows(actual, expected, context: str = "") -> None:
    a, b = as_multiset(actual), as_multiset(expected)
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(f"{context}: {len(a)} vs {len(b)} rows; only actual {only_a}; only expected {only_b}")
