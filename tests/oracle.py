"""Helpers to compare a Spark job with reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "ticks",
    "feed_messages",
    "bar_features",
    "spike_predictions",
    "model_runs",
    "run_params",
    "experiments",
    "request_log",
    "gauge_samples",
    "consumer_offsets",
    "scrape_lines",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(root: str, sql: str) -> pd.DataFrame:
    con = duck(root)
    try:
        return con.execute(sql).fetch_df()
    finally:
        con.close()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, np.datetime64)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_datetime64()
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) if not isinstance(x, (int, float)) else (1, f"{x:.9g}") for x in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(rel * max(abs(a), abs(b)), 1e-15)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-9, order_by: list[str] | None = None) -> None:
    """Spark result equals the expected frame as a multiset of rows (floats within ``rel``)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False, name=None)]
    e = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False, name=None)]
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    if order_by:
        idx = [list(got.columns).index(c) for c in order_by]
        g.sort(key=lambda r: _key([r[i] for i in idx]))
        e.sort(key=lambda r: _key([r[i] for i in idx]))
    else:
        g.sort(key=_key)
        e.sort(key=_key)
    bad = [(x, y) for x, y in zip(g, e) if not _close(x, y, rel)]
    assert not bad, f"{len(bad)} differing rows, first: got {bad[0][0]} expected {bad[0][1]}"
