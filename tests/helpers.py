"""Comparison helpers for DataFrames against DuckDB results or Python rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def assert_same_rows(df, con, sql: str) -> None:
    expected = con.sql(sql)
    columns = expected.columns
    assert df.columns == columns, f"columns {df.columns} != {columns}"
    want = bag(expected.fetchall())
    got = bag(df.collect())
    assert got == want, (
        f"only in Spark: {list((got - want).items())[:3]}; "
        f"only in DuckDB: {list((want - got).items())[:3]}"
    )
