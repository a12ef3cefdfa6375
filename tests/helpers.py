"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["log_lines", "event_facts", "user_ids", "profile_values", "user_snapshots", "opening_balances",
          "app_registry", "property_defs", "fx_rates", "ip_ranges", "event_catalog", "run_log"]


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "isoformat"):
        if hasattr(v, "hour") and (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
            return v.isoformat()[:10]
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    try:
        import numpy as np
        if isinstance(v, np.generic):
            return _norm(v.item())
        if isinstance(v, np.ndarray):
            return tuple(_norm(x) for x in v.tolist())
    except ImportError:
        pass
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    cols = sdf.columns
    data = [tuple(_norm(r[c].asDict() if hasattr(r[c], "asDict") else r[c]) for c in cols) for r in sdf.collect()]
    return cols, sorted(data, key=lambda r: tuple((x is None, str(x)) for x in r))
