"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["invoice_lines", "upload_lines", "series_points"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).fetchdf()
    con.close()
    return out


def _cell(x):
    if x is None or x is pd.NA:
        return None
    if isinstance(x, (float, np.floating)):
        return None if math.isnan(x) else float(x)
    if isinstance(x, (bool, np.bool_)):
        return bool(x)
    if isinstance(x, (int, np.integer)):
        return int(x)
    if isinstance(x, pd.Timestamp):
        return None if pd.isna(x) else x.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(x, dt.datetime):
        return x.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(x, dt.date):
        return dt.datetime(x.year, x.month, x.day).isoformat(sep=" ")
    if isinstance(x, (list, tuple, np.ndarray)):
        return tuple(_cell(v) for v in x)
    if x is pd.NaT:
        return None
    return x


def _rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_cell(v) for v in rec))
    return out


def _key(row):
    k = []
    for v in row:
        if v is None:
            k.append((0, ""))
        elif isinstance(v, float):
            k.append((1, f"{v:.6g}"))
        else:
            k.append((2, str(v)))
    return k


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-7,
                     abs_: float = 1e-7, sort_cols=None) -> None:
    """Same multiset of rows (column names from ``want``), floats within tolerance."""
    cols = list(want.columns)
    missing = [c for c in cols if c not in got.columns]
    assert not missing, f"missing columns {missing}; got {list(got.columns)}"
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g, w = _rows(got, cols), _rows(want, cols)
    if sort_cols is not None:
        idx = [cols.index(c) for c in sort_cols]
        g.sort(key=lambda r: [_key([r[i]]) for i in idx])
        w.sort(key=lambda r: [_key([r[i]]) for i in idx])
    else:
        g.sort(key=_key)
        w.sort(key=_key)
    for a, b in zip(g, w):
        ok = all(_close(x, y, rel, abs_) for x, y in zip(a, b))
        assert ok, f"row differs:\n got  {a}\n want {b}"
