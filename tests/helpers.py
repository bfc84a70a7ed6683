"""Comparison of Spark results with DuckDB reference SQL, order-insensitive."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["weekly_turnover", "forecast_requests", "business_units", "turnover_feed"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def duck_frames(frames: dict[str, pd.DataFrame], sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, pdf in frames.items():
        con.register(name, pdf)
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return v
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, (bool, int, str)):
        return v
    try:
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    except (ValueError, TypeError):
        return str(v)


def _key_part(v):
    if v is None:
        return (0, 0.0, "")
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return (1, round(float(v), 4), "")
    return (2, 0.0, str(v))


def _close(a, b, rel=1e-7):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Same columns in order, same multiset of rows (floats to 1e-7 relative)."""
    cols = list(actual.columns)
    assert cols == list(expected.columns), (cols, list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    rows_a = sorted((tuple(_norm(v) for v in r) for r in actual[cols].itertuples(index=False)),
                    key=lambda r: tuple(_key_part(v) for v in r))
    rows_b = sorted((tuple(_norm(v) for v in r) for r in expected[cols].itertuples(index=False)),
                    key=lambda r: tuple(_key_part(v) for v in r))
    for ra, rb in zip(rows_a, rows_b):
        assert all(_close(x, y) for x, y in zip(ra, rb)), (ra, rb)
