"""Order-insensitive comparison of query results with results of the same query in DuckDB."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every landed table of ``folder`` as a view under its own name."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        col = df[c]
        if col.dtype == object:
            sample = col.dropna()
            if len(sample) and hasattr(sample.iloc[0], "year") and not isinstance(sample.iloc[0], str):
                df[c] = pd.to_datetime(col)
        if str(df[c].dtype).startswith("datetime"):
            df[c] = df[c].astype("datetime64[us]")
        elif df[c].dtype == bool or str(df[c].dtype) in ("boolean", "Int64", "Int32", "Int16", "Int8", "Float64"):
            df[c] = df[c].astype(float)
    return df


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    key = df.copy()
    for c in key.columns:
        if key[c].dtype.kind == "f":
            key[c] = key[c].round(5)
    return df.loc[key.sort_values(list(key.columns), na_position="last").index].reset_index(drop=True)


def differences(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-9) -> list[str]:
    """Column-wise differences between two results as multisets of rows; empty when they agree."""
    a, b = _normalise(actual), _normalise(expected)
    if list(a.columns) != list(b.columns):
        return [f"columns {list(a.columns)} != {list(b.columns)}"]
    if len(a) != len(b):
        return [f"{len(a)} rows != {len(b)} rows"]
    a, b = _sorted(a), _sorted(b)
    problems = []
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype.kind in "fiu" or y.dtype.kind in "fiu":
            xv = pd.to_numeric(x, errors="coerce").astype(float).to_numpy()
            yv = pd.to_numeric(y, errors="coerce").astype(float).to_numpy()
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol) | (np.isnan(xv) & np.isnan(yv))
        else:
            ok = (x.astype(str) == y.astype(str)).to_numpy()
        if not ok.all():
            i = int(np.where(~ok)[0][0])
            problems.append(f"{c}: {int((~ok).sum())} rows differ, e.g. {x.iloc[i]!r} != {y.iloc[i]!r}")
    return problems
