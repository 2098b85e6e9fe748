"""Running reference SQL in DuckDB and comparing its rows with a DataFrame's."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

EXPORT_TABLES = ("ga4_events", "ga4_events_intraday", "ga4_events_traffic", "ga3_sessions", "ga3_sessions_intraday")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Runs ``sql`` with one view per export table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in EXPORT_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def canonical(value):
    """A hashable, engine-neutral form of a value for multiset comparison."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(canonical(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(canonical(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(canonical(v) for v in row) for row in df.collect()]


def assert_same_rows(df, sql: str, data_dir: str) -> int:
    """The DataFrame and the SQL give the same columns and the same multiset of rows."""
    columns, expected = duckdb_rows(sql, data_dir)
    assert df.columns == columns, (df.columns, columns)
    got = Counter(spark_rows(df))
    want = Counter(tuple(canonical(v) for v in row) for row in expected)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
    return sum(got.values())
