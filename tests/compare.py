"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ("accounts", "credit_reports", "bar_inventory", "bar_transactions", "drink_lookup", "trips")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def norm(v, digits: int = 6):
    """A comparable plain-Python form of one value (NaN and NaT become None)."""
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        r = round(float(v), digits)
        return int(r) if r.is_integer() and abs(r) < 2**53 else r
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, np.datetime64):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "asDict"):
        return norm(v.asDict(), digits)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str], digits: int = 6) -> Counter:
    return Counter(tuple(norm(v, digits) for v in rec) for rec in pdf[columns].itertuples(index=False, name=None))


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 6) -> int:
    """Assert equal row multisets (order ignored, floats rounded); returns the row count."""
    got = spark_df.toPandas()
    want = duck(data_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g, w = rows_of(got, cols, digits), rows_of(want, cols, digits)
    if g != w:
        missing = list((w - g).items())[:5]
        extra = list((g - w).items())[:5]
        raise AssertionError(
            f"{sum(g.values())} rows vs {sum(w.values())} expected; missing {missing}; extra {extra}"
        )
    return sum(g.values())
