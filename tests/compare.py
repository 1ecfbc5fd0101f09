"""Helpers that compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "firms", "firm_ledger", "contract_schedule", "live_backlog", "plan_snapshots", "plan_archive",
    "workbook_cells", "indicator_obs", "price_index_grid", "staff_ratios",
]


def duck_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _as_tuple(v):
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return None
    arr = np.ma.filled(np.ma.asarray(v, dtype=float), np.nan)
    return tuple(None if np.isnan(x) else float(x) for x in arr)


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for col in out.columns:
        s = out[col]
        nonnull = s.dropna()
        if len(nonnull) and isinstance(nonnull.iloc[0], (list, tuple, np.ndarray)):
            out[col] = s.map(_as_tuple)
            continue
        if pd.api.types.is_datetime64_any_dtype(s):
            out[col] = pd.to_datetime(s).dt.tz_localize(None) if getattr(s.dt, "tz", None) else pd.to_datetime(s)
        elif s.dtype == object:
            first = s.dropna()
            if len(first) and hasattr(first.iloc[0], "year") and not isinstance(first.iloc[0], str):
                out[col] = pd.to_datetime(s)
    return out


def assert_same(spark_df, duck_sql: str, root: str, key: list[str], rtol: float = 1e-7, atol: float = 1e-6):
    """Spark rows equal DuckDB rows, matched on ``key``, numbers within tolerance."""
    got = _norm(spark_df.toPandas())
    want = _norm(duck_views(root).execute(duck_sql).fetchdf())
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"rows: spark {len(got)} vs duckdb {len(want)}"
    assert not got.duplicated(subset=key).any(), "duplicate keys in result"
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    for col in got.columns:
        a, b = got[col], want[col]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b) and not pd.api.types.is_bool_dtype(a):
            x, y = a.astype(float).to_numpy(), b.astype(float).to_numpy()
            ok = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"{col}: first mismatch at {np.where(~ok)[0][:5]}: {x[~ok][:5]} vs {y[~ok][:5]}"
        else:
            an = a.isna().to_numpy()
            bn = b.isna().to_numpy()
            assert (an == bn).all(), f"{col}: null pattern differs"
            eq = (a[~an].astype(str).to_numpy() == b[~bn].astype(str).to_numpy())
            assert eq.all(), f"{col}: {a[~an][~eq].head().tolist()} vs {b[~bn][~eq].head().tolist()}"
