"""Comparing a Spark result with an expected result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("core_bars", "bar_feed", "month_bar_feed", "asset_feed", "price_history",
          "wide_prices", "custom_weights")


def spark_result(df) -> pd.DataFrame:
    """Collect a Spark DataFrame keeping nulls as None (``toPandas`` would turn
    a null in an integer column into NaN)."""
    rows = [tuple(r) for r in df.collect()]
    return pd.DataFrame(rows, columns=df.columns, dtype=object) if rows else pd.DataFrame(
        {c: pd.Series(dtype=object) for c in df.columns})


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    """Run oracle SQL on DuckDB with the tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in filter(lambda t: os.path.exists(f"{data_dir}/{t}.parquet"), TABLES):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    return pd.DataFrame(rows, columns=cols, dtype=object) if rows else pd.DataFrame(
        {c: pd.Series(dtype=object) for c in cols})


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(v) + 0.0
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return _norm(v.to_pydatetime())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, float) else (2, round(v, 6))
                 for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False,
                     rel: float = 1e-9) -> None:
    """Equal column names and equal rows (as multisets unless ``ordered``)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(expected.columns)
    a, e = _rows(actual, cols), _rows(expected, cols)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (ra, re) in enumerate(zip(a, e)):
        ok = all(_close(x, y, rel) for x, y in zip(ra, re))
        assert ok, f"row {i} differs:\n  got      {ra}\n  expected {re}"
