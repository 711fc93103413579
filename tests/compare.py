"""Helpers comparing a Spark job's result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import importlib
import math
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "examples", "dataset_specs", "point_lines", "feature_points", "start_centres", "cluster_runs", "train_runs",
    "model_weights", "run_checkpoints", "embeddings", "pages",
]
PLAN_MODULES = [
    "sparkfit.plans.examples", "sparkfit.plans.regression", "sparkfit.plans.batches", "sparkfit.plans.training",
    "sparkfit.plans.clustering", "sparkfit.plans.csv_points", "sparkfit.plans.dataset_ops", "sparkfit.plans.ordered",
    "sparkfit.plans.model_upkeep", "sparkfit.streaming.jobs",
]


def job(name: str):
    """The library job computing the query ``name``."""
    for mod in PLAN_MODULES:
        fn = getattr(importlib.import_module(mod), name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def duck_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v):
    """A comparable, hashable form: timestamps as UTC microseconds, sequences as tuples."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (np.floating,)):
        return canon(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, pd.Timestamp):
        return canon(v.to_pydatetime())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    return v


def sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6e}")
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, str(v))
    return tuple(k(v) for v in row)


def close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_rows, spark_cols, duck_cols, duck_rows_, rel: float = 1e-7, abs_tol: float = 1e-7) -> str | None:
    """None when equal as multisets of rows (up to float tolerance), else a description of the first difference."""
    if list(spark_cols) != list(duck_cols):
        return f"columns differ: {list(spark_cols)} vs {list(duck_cols)}"
    a = sorted((tuple(canon(v) for v in r) for r in spark_rows), key=sort_key)
    b = sorted((tuple(canon(v) for v in r) for r in duck_rows_), key=sort_key)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if not close(x, y, rel, abs_tol):
            return f"row {i} differs:\n  spark {x}\n  duck  {y}"
    return None
