"""Row-set comparison of a Spark result with a reference result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("edge_logs", "raw_messages", "bus_messages"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _cell_key(v) -> str:
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return "\x00null"
    try:
        if pd.isna(v):
            return "\x00null"
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        return f"{v:.6g}"
    if isinstance(v, (pd.Timestamp, dt.datetime)) and (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
        return v.strftime("%Y-%m-%d")
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    expected = expected[list(actual.columns)]
    a, e = _normalize(actual), _normalize(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    float_cols = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(e[c])]
    other = [c for c in a.columns if c not in float_cols]
    ka = a.apply(lambda r: "|".join(_cell_key(r[c]) for c in other + float_cols), axis=1)
    ke = e.apply(lambda r: "|".join(_cell_key(r[c]) for c in other + float_cols), axis=1)
    a = a.assign(_k=ka.values).sort_values("_k").reset_index(drop=True)
    e = e.assign(_k=ke.values).sort_values("_k").reset_index(drop=True)
    for c in other:
        left = a[c].map(_cell_key)
        right = e[c].map(_cell_key)
        bad = left != right
        assert not bad.any(), f"column {c} differs:\n{a[bad].head()}\n{e[bad].head()}"
    for c in float_cols:
        x = a[c].astype(float).to_numpy()
        y = e[c].astype(float).to_numpy()
        ok = np.isclose(x, y, rtol=rel, atol=abs_, equal_nan=True)
        assert ok.all(), f"column {c} differs:\n{a[~ok].head()}\n{e[~ok].head()}"
