"""Example user callables for the trailing-window API, written in pandas.

They show what a user plugs into ``WindowedPanel``: each takes one window's
rows as a pandas DataFrame and returns a frame (or a list of frames). Chained
as drop_missing_returns -> reversal_signal -> rows_with_signal, then the
breadth rule and decile_portfolio, they reproduce the built-in daily reversal
deciles window by window.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Functions of this module run in Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REVERSAL_LOOKBACK = 22
N_BINS = 10

RETURNS_DDL = "date date, ticker string, ret double"
SIGNAL_DDL = "date date, ticker string, ret double, logret double, rev double"
DECILES_DDL = "date date, ticker string, rev double, bin int, weight double"


def drop_missing_returns(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows of the window whose return is known."""
    return rows.loc[rows["ret"].notna(), ["date", "ticker", "ret"]]


def reversal_signal(rows: pd.DataFrame) -> pd.DataFrame:
    """Sum of each ticker's previous 22 log returns within the window."""
    out = rows.sort_values(["ticker", "date"]).reset_index(drop=True)
    ret = out["ret"].astype(float)
    out["logret"] = np.where(ret > -1, np.log1p(ret.where(ret > -1)), np.nan)
    prev = out.groupby("ticker")["logret"].shift(1)
    out["rev"] = (
        prev.groupby(out["ticker"])
        .rolling(REVERSAL_LOOKBACK, min_periods=REVERSAL_LOOKBACK)
        .sum()
        .reset_index(level=0, drop=True)
    )
    return out[["date", "ticker", "ret", "logret", "rev"]]


def rows_with_signal(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows that carry a signal."""
    return rows.loc[rows["rev"].notna()]


def decile_portfolio(rows: pd.DataFrame) -> list[pd.DataFrame]:
    """Ten equal-weighted portfolios by nearest-rank deciles of ``rev``.

    Breakpoint k sits at sorted position floor(((n - 1) * k + 5) / 10); a row
    joins the first bin whose breakpoint is at or above its signal.
    """
    rows = rows.loc[rows["rev"].notna()]
    values = np.sort(rows["rev"].to_numpy())
    n = len(values)
    if n == 0:
        return []
    positions = [((n - 1) * k + 5) // 10 for k in range(1, N_BINS + 1)]
    breaks = values[positions]
    bins = np.searchsorted(breaks, rows["rev"].to_numpy(), side="left")
    frames = []
    for b in range(N_BINS):
        members = rows.loc[bins == b, ["date", "ticker", "rev"]].copy()
        if len(members):
            members["bin"] = b
            members["weight"] = 1.0 / len(members)
            frames.append(members)
    return frames
