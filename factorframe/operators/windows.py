"""Trailing windows of calendar dates, and user callables applied per window.

``trailing_windows`` tags every row with the end dates of the windows of N
consecutive calendar dates that contain it, so each row appears up to N
times. That multiplication is the price of running arbitrary per-window code;
the built-in strategies compute the same books in one pass and never use it.

Window contents are bounded by N dates times the universe, never by the
length of history. Callables that treat each ticker by itself get a large
universe in parts, so that no call outgrows a Python worker. ``windowed_book``
reproduces the built-in books window by window without that multiplication:
each window is a frame over one ticker's rows.
"""

from __future__ import annotations

import sys

from collections.abc import Callable, Sequence
from typing import Literal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorframe.functions.columns import log_return
from factorframe.operators.deciles import (
    MIN_BREADTH,
    STRATEGY_LEGS,
    assign_deciles,
    equal_weights,
    long_short,
)
from factorframe.operators.panel import trading_calendar
from factorframe.operators.signals import EXACT_SUM, SIGNAL_COLUMN, lookback

# Functions of this module run in Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW_END = "window_end"

# About how many rows of a window one call gets when its tickers are dealt out by size.
CALL_ROWS = 50_000
_GROUPS = "_ticker_groups"


def trailing_windows(panel: DataFrame, n: int,
                     columns: Sequence[str] = ("date", "ticker", "ret")) -> DataFrame:
    """Rows of every window of ``n`` consecutive calendar dates, tagged with its end.

    The calendar is the panel's sorted distinct dates, numbered 1..D. For each
    date numbered e >= n, the window ending there holds every row dated
    e - n + 1 .. e. Output: window_end, then ``columns``. D < n gives no rows.
    """
    if int(n) < 1:
        raise ValueError(f"window length must be at least 1, got {n}")
    n = int(n)
    cal = trading_calendar(panel)
    rows = panel.where(F.col("date").isNotNull()).select(*columns).join(cal, "date")
    ends = F.filter(F.sequence(F.col("date_idx"), F.col("date_idx") + (n - 1)),
                    lambda e: e >= n)
    tagged = rows.withColumn("_end_idx", F.explode(ends)).drop("date_idx")
    end_cal = cal.select(F.col("date").alias(WINDOW_END), F.col("date_idx").alias("_end_idx"))
    return tagged.join(end_cal, "_end_idx").select(WINDOW_END, *columns)


def _groups_by_size(panel: DataFrame, n: int) -> DataFrame:
    """Each window's end, and how many calls of about ``CALL_ROWS`` rows its rows fill."""
    per_date = panel.where(F.col("date").isNotNull()).groupBy("date").agg(F.count("*").alias("_rows"))
    # One row per trading date, as in the trading calendar.
    rows = F.sum("_rows").over(Window.orderBy("date").rowsBetween(1 - n, Window.currentRow))
    return F.broadcast(per_date.select(F.col("date").alias(WINDOW_END), F.ceil(rows / CALL_ROWS).alias(_GROUPS)))


def remove_windows(windows: DataFrame, min_rows: int = MIN_BREADTH) -> DataFrame:
    """Drop every window that has fewer than ``min_rows`` rows without nulls.

    The rows are counted as they pass, so a user's signals before it run once.
    """
    cond = F.lit(True)
    for c in windows.columns:
        cond = cond & F.col(c).isNotNull()
    full = F.count_if(cond).over(Window.partitionBy(WINDOW_END))
    return windows.withColumn("_full", full).where(F.col("_full") >= max(min_rows, 1)).drop("_full")


def _null_free_rows(frame: pd.DataFrame) -> int:
    return int(frame.notna().all(axis=1).sum())


def _run_steps(steps, out_cols: list[str], by_ticker: bool):
    """One window's pandas pipeline: each step maps the window's rows.

    With ``by_ticker`` the rows are those of some tickers, and steps after
    the last row is gone are left out.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        end = pdf[WINDOW_END].iloc[0]
        frames = [pdf.drop(columns=[WINDOW_END, _GROUPS], errors="ignore")]
        for kind, arg in steps:
            if by_ticker and not any(len(f) for f in frames):
                break
            if kind == "map":
                result = arg(pd.concat(frames, ignore_index=True) if len(frames) != 1 else frames[0])
                frames = list(result) if isinstance(result, (list, tuple)) else [result]
                frames = [f for f in frames if f is not None]
            else:
                whole = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame()
                frames = [whole] if _null_free_rows(whole) >= arg else []
            if not frames:
                break
        frames = [f for f in frames if len(f)]
        if not frames:
            return pd.DataFrame({c: pd.Series(dtype=object) for c in [WINDOW_END, *out_cols]})
        out = pd.concat(frames, ignore_index=True)
        out.insert(0, WINDOW_END, end)
        return out[[WINDOW_END, *out_cols]]

    return run


class WindowedPanel:
    """A panel cut into trailing windows, transformed by user callables.

    Callables take and return pandas DataFrames (one window's rows, without
    the window_end column). ``schema`` declares what a callable returns, as
    a DDL string or StructType. Steps are chainable and run lazily: the whole
    chain (signals, window removal, portfolio) executes as one grouped map
    per window, so the windows are shuffled and sent to Python once. Signals
    by groups of tickers are such a chain of their own.
    """

    def __init__(self, panel: DataFrame, window: int,
                 columns: Sequence[str] = ("date", "ticker", "ret")):
        self.window = int(window)
        self._panel = panel
        self._windows = trailing_windows(panel, self.window, columns)
        self._steps: list[tuple[str, object]] = []
        self._ticker_groups: int | Literal["auto"] | None = None
        self._schema: T.StructType | None = None

    @staticmethod
    def _struct(schema: str | T.StructType) -> T.StructType:
        return schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)

    @property
    def rows(self) -> DataFrame:
        """The windows' current rows: window_end, then the last step's columns."""
        if not self._steps:
            return self._windows
        if self._schema is None:
            raise ValueError("remove_windows needs a signal step before it")
        fields = list(self._schema.fields)
        out_schema = T.StructType([T.StructField(WINDOW_END, T.DateType())] + fields)
        run = _run_steps(list(self._steps), [f.name for f in fields], self._ticker_groups is not None)
        return self._calls().applyInPandas(run, out_schema)

    def _calls(self) -> GroupedData:
        """The windows' rows, grouped by the call that gets them."""
        windows, groups = self._windows, self._ticker_groups
        if groups is None:
            return windows.groupBy(WINDOW_END)
        if groups == "auto":
            windows = windows.join(_groups_by_size(self._panel, self.window), WINDOW_END)
        count = F.col(_GROUPS) if groups == "auto" else F.lit(groups)
        return windows.groupBy(WINDOW_END, F.pmod(F.xxhash64("ticker"), count).alias("_group"))

    def _deal(self, ticker_groups: int | Literal["auto"] | None) -> None:
        """Let the next steps run on such groups; steps on other ones come before them."""
        if ticker_groups != self._ticker_groups:
            self._windows, self._steps = self.rows, []
            self._ticker_groups = ticker_groups

    def apply_signal(self, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str | T.StructType,
                     ticker_groups: int | Literal["auto"] | None = None) -> WindowedPanel:
        """Replace each window's rows by ``fn(rows)``.

        A window's rows go to one Python worker. If ``fn`` treats each ticker
        by itself and keeps its name, ``ticker_groups`` deals a window's
        tickers to that many calls, or with "auto" to as many as its size
        asks for, so that windows over any number of tickers fit in memory.
        A ticker's rows always stay together.
        """
        if ticker_groups not in (None, "auto") and ticker_groups < 1:
            raise ValueError("ticker_groups must be at least 1")
        self._deal(ticker_groups)
        self._steps.append(("map", fn))
        self._schema = self._struct(schema)
        return self

    def remove_windows(self, min_rows: int = MIN_BREADTH) -> WindowedPanel:
        """Keep windows with at least ``min_rows`` null-free rows."""
        self._deal(None)
        if not self._steps:
            self._windows = remove_windows(self._windows, min_rows)
        else:
            self._steps.append(("keep", int(min_rows)))
        return self

    def apply_portfolio(self, fn: Callable[[pd.DataFrame], object],
                        schema: str | T.StructType) -> DataFrame:
        """All frames returned by ``fn`` over the windows, as one DataFrame.

        ``fn`` may return one frame or a list of frames per window.
        """
        self._deal(None)
        self._steps.append(("map", fn))
        self._schema = self._struct(schema)
        return self.rows


def windowed_signals(panel: DataFrame, kind: str, interval: str) -> DataFrame:
    """Window-by-window signals: window_end, ticker, signal.

    In each window of L + 1 dates, rows with a null return are dropped; a
    ticker has a signal at the window's end when it has a row on all L + 1
    dates and all L log returns before the end are defined. The signal is
    their sum, taken afresh for each window over a frame of calendar dates.

    ``panel`` has one row per ticker and date. Sums are exact decimals, so
    equal returns in another order give equal signals and rank together.
    """
    n_back = lookback(kind, interval)
    rows = panel.where(F.col("ret").isNotNull()).select("ticker", "date", "ret").join(trading_calendar(panel), "date")
    before_end = Window.partitionBy("ticker").orderBy("date_idx").rangeBetween(-n_back, -1)
    exact = log_return("ret").try_cast(EXACT_SUM)
    summed = rows.withColumns({"_sum": F.sum(exact).over(before_end), "_defined": F.count(exact).over(before_end)})
    return summed.where(F.col("_defined") == n_back).select(
        F.col("date").alias(WINDOW_END), "ticker", F.col("_sum").cast("double").alias(SIGNAL_COLUMN[kind]))


def windowed_book(panel: DataFrame, kind: str, interval: str) -> DataFrame:
    """A built-in strategy's book computed window by window: date, ticker, weight."""
    col = SIGNAL_COLUMN[kind]
    sig = windowed_signals(panel, kind, interval)
    binned = assign_deciles(sig, col, WINDOW_END, min_count=MIN_BREADTH)
    long_bin, short_bin = STRATEGY_LEGS[kind]
    book = long_short(equal_weights(binned, WINDOW_END), long_bin, short_bin, WINDOW_END)
    return book.select(F.col(WINDOW_END).alias("date"), "ticker", "weight")
