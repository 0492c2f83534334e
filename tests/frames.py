"""Comparing a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TRIP_TABLES = ["train_trips", "test_trips", "trip_routes", "route_steps", "score_requests", "tuning_trials", "model_runs"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of the folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TRIP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(
                lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
    return df


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    return df.sort_values(list(df.columns), na_position="first",
                          key=lambda s: s.astype(str)).reset_index(drop=True)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same columns, same multiset of rows; floats within tolerance."""
    assert list(actual.columns) == list(expected.columns)
    assert actual.shape == expected.shape, f"{actual.shape} != {expected.shape}"
    a, b = _sorted(_norm(actual)), _sorted(_norm(expected))
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            bad = ~np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            assert not bad.any(), f"column {c}: {xv[bad][:3]} vs {yv[bad][:3]}"
        else:
            xs, ys = x.astype(str).tolist(), y.astype(str).tolist()
            diff = [i for i in range(len(xs)) if xs[i] != ys[i]][:3]
            assert not diff, f"column {c}: {[xs[i] for i in diff]} vs {[ys[i] for i in diff]}"
