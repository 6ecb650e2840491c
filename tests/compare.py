"""Order-free comparison of result tables, with a tolerance for floating-point columns."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["salary_lines", "quote_lines", "rating_lines", "text_lines", "file_entries",
          "lookup_requests"]


def duckdb_on(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, (np.ndarray, list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, np.generic):
        return _norm(value.item())
    if value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    return value


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in frame.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(actual.columns) == list(expected.columns), (
        f"columns differ: {list(actual.columns)} vs {list(expected.columns)}")
    got = sorted(rows_of(actual), key=_sort_key)
    want = sorted(rows_of(expected), key=_sort_key)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(x, y) for x, y in zip(g, w)), (
            f"first differing row: {g} vs {w}")
