"""Helpers shared by the tests: DuckDB over the tables, and comparing a
Spark result with expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

PROJECT_TABLES = (
    "lake_ticks", "tick_records", "bronze_ticks", "event_history",
    "market_responses", "stream_progress", "metric_samples",
)


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in PROJECT_TABLES:
        path = f"{root}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=names, dtype=object)


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, pd.Timestamp):
        v = value.tz_localize("UTC") if value.tzinfo is None else value.tz_convert("UTC")
        return v.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        v = pd.Timestamp(value)
        v = v.tz_localize("UTC") if v.tzinfo is None else v.tz_convert("UTC")
        return v.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return float(value)
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, int) and not isinstance(value, bool):
        return value
    return value


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in df[list(columns)].itertuples(index=False)]
    return sorted(out, key=_sort_key)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 4)) if isinstance(v, float) else repr(v))
                 for v in row)


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns, dtype=object)


def close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, columns=None):
    """Same multiset of rows; doubles equal to a relative 1e-9."""
    columns = list(columns or spark_df.columns)
    assert list(expected.columns)[: len(columns)] == columns or set(columns) <= set(expected.columns), (
        f"columns differ: {columns} vs {list(expected.columns)}"
    )
    got = rows_of(spark_rows(spark_df), columns)
    want = rows_of(expected, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for x, y in zip(got, want):
        assert all(close(a, b) for a, b in zip(x, y)), f"{x} != {y}"
