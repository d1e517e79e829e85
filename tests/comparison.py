"""DuckDB over the test tables, and comparison of rows from both engines."""

from __future__ import annotations

import datetime
import math

import duckdb

SOURCE_TABLES = ["trip_log", "landed_lines", "landed_files", "catalog_responses", "timetable", "fleet_register"]


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for table in SOURCE_TABLES:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def normalized(rows) -> list[tuple]:
    """Rows as sorted tuples with floats rounded and times as UTC text, for comparison."""
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_same_rows(actual, expected) -> None:
    a, b = normalized(actual), normalized(expected)
    if a != b:
        only_a = [r for r in set(a) - set(b)][:5]
        only_b = [r for r in set(b) - set(a)][:5]
        raise AssertionError(
            f"{len(a)} vs {len(b)} rows; only in actual: {only_a}; only in expected: {only_b}"
        )
