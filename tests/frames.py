"""Helpers to compare Spark results with DuckDB or Python expectations."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["listing_snapshots", "captures", "price_csv_files", "resale_rows", "lookup_urls",
          "source_weights", "sweep_grid"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        # pandas shows NULL in numeric columns as NaN, so both read as missing.
        return None
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in cols) for _, r in df.iterrows()]


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], tol: float = 1e-6) -> None:
    """Same columns, same keys and equal values (floats within ``tol``)."""
    cols = list(expected.columns)
    assert sorted(actual.columns) == sorted(cols), (list(actual.columns), cols)
    a = {tuple(r[:len(key)]): r for r in rows(actual, key + [c for c in cols if c not in key])}
    e = {tuple(r[:len(key)]): r for r in rows(expected, key + [c for c in cols if c not in key])}
    assert len(a) == len(actual), "duplicate keys in result"
    missing = set(e) - set(a)
    extra = set(a) - set(e)
    assert not missing and not extra, (f"missing {list(missing)[:5]}", f"extra {list(extra)[:5]}")
    bad = []
    for k, er in e.items():
        ar = a[k]
        for x, y in zip(ar, er):
            if not _close(x, y, tol):
                bad.append((k, ar, er))
                break
    assert not bad, bad[:5]


def _close(x, y, tol) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, tol) for a, b in zip(x, y))
    if isinstance(x, bool) or isinstance(y, bool):
        return bool(x) == bool(y)
    if isinstance(x, (int, float)) and isinstance(y, (int, float)):
        return abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y)))
    return x == y
