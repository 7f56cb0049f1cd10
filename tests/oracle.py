"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "genre_map",
    "movies",
    "users",
    "ratings",
    "feedback",
    "exposures",
    "movie_factors",
    "user_factors",
    "bandit_log",
    "dump_lines",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is np.ma.masked:
        return None
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _norm(v.item())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_datetime64() if v.tzinfo else v.to_datetime64()
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=repr)


def assert_same(spark_df, folder: str, sql: str) -> int:
    """Assert equal multisets of rows (columns by name); return the row count."""
    got = spark_df.toPandas()
    want = duckdb_frame(folder, sql)
    columns = list(got.columns)
    assert sorted(columns) == sorted(want.columns), (columns, list(want.columns))
    g, w = rows(got, columns), rows(want, columns)
    if g != w:
        gs, ws = set(g), set(w)
        only_g = [r for r in g if r not in ws][:5]
        only_w = [r for r in w if r not in gs][:5]
        raise AssertionError(
            f"{len(g)} vs {len(w)} rows; only in Spark: {only_g}; only in SQL: {only_w}"
        )
    return len(g)
