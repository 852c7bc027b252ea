"""Comparison of a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "trials",
    "trial_conditions",
    "conditions",
    "sponsors",
    "registry_studies",
    "training_rows",
    "score_requests",
    "prediction_log",
    "drift_runs",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        items = v.tolist() if hasattr(v, "tolist") else list(v)
        return "|".join(str(_norm(x)) for x in items)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if v is pd.NaT:
        return None
    if isinstance(v, (datetime.date, pd.Timestamp)):
        ts = pd.Timestamp(v)
        return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo is not None else ts
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return out


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(spark_df, con, sql: str, key: list[str] | None = None, columns: list[str] | None = None, tol=1e-6):
    columns = columns or spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    ref_df = con.execute(sql).df()
    ref = rows_of(ref_df.to_dict("records"), columns)
    assert len(got) == len(ref), f"row count {len(got)} != {len(ref)}"
    got.sort(key=sort_key)
    ref.sort(key=sort_key)
    for a, b in zip(got, ref):
        for col, x, y in zip(columns, a, b):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                assert abs(x - y) <= tol * max(1.0, abs(y)), f"{col}: {x} != {y} in {a} vs {b}"
            else:
                assert x == y, f"{col}: {x!r} != {y!r} in {a} vs {b}"
