"""Cross-sectional strategies and their backtests, as single lazy plans.

A strategy turns a returns panel (ticker, date, ret, ...) into a book of
signed weights:

    lagged signal (no-gap rule) -> breadth gate -> deciles -> equal weights
    -> long one extreme decile, short the other

Spark plans this as one job with two shuffles: the panel by ticker for the
per-ticker running sums, then the signals by date and size for the
cross-sectional ranks. The trading calendar is a side branch of one row per date, small
enough for the adaptive planner to broadcast into the panel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.operators.backtest import pnl, pnl_of_positions
from factorframe.operators.deciles import (
    MIN_BREADTH,
    STRATEGY_LEGS,
    concat_portfolios,
    decile_portfolios,
    long_short_deciles,
)
from factorframe.operators.signals import SIGNAL_COLUMN, lagged_signals, lookback
from factorframe.operators.panel import filter_date_range, load_returns, with_returns_from

LEGS = STRATEGY_LEGS


def strategy_signals(panel: DataFrame, kind: str, interval: str,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows (date, ticker, signal, *keep) that carry the strategy's signal.

    The signal uses L previous returns and the no-gap rule over L + 1
    calendar dates (L = 230/11 for momentum, 22/1 for reversal).
    """
    col = SIGNAL_COLUMN[kind]
    n = lookback(kind, interval)
    cols = ["ticker", "date", "ret"] + [c for c in keep if c not in ("ticker", "date", "ret")]
    sig = lagged_signals(panel.select(*cols), {col: n}, consecutive_dates=True)
    return sig.where(F.col(col).isNotNull()).select("date", "ticker", col, *keep)


def strategy_deciles(panel: DataFrame, kind: str, interval: str,
                     min_breadth: int = MIN_BREADTH, keep: tuple[str, ...] = ()) -> DataFrame:
    """Gated, binned and weighted signals: date, ticker, signal, bin, weight, *keep."""
    col = SIGNAL_COLUMN[kind]
    signals = strategy_signals(panel, kind, interval, keep)
    return decile_portfolios(signals, col, "date", min_breadth).select("date", "ticker", col, "bin", "weight", *keep)


def strategy_book(panel: DataFrame, kind: str, interval: str,
                  min_breadth: int = MIN_BREADTH, keep: tuple[str, ...] = ()) -> DataFrame:
    """The strategy's long/short book: date, ticker, weight (then ``keep``).

    Momentum is long the top decile and short the bottom; reversal the
    opposite. Each leg is equally weighted and sums to +1 or -1; a date
    lacking either leg has no rows.
    """
    if kind not in LEGS:
        raise ValueError(f"unknown strategy {kind!r}; expected one of {sorted(LEGS)}")
    long_bin, short_bin = LEGS[kind]
    signals = strategy_signals(panel, kind, interval, keep)
    return long_short_deciles(signals, SIGNAL_COLUMN[kind], long_bin, short_bin, min_count=min_breadth, keep=keep)


def stacked_books(panel: DataFrame, kinds: tuple[str, ...], interval: str,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Books of several strategies from one pass: strategy, date, ticker, weight, *keep.

    The signals share one per-ticker pass (one set of running sums); each
    row then carries one (strategy, signal) pair per strategy, and the
    cross-section runs once over groups of (strategy, date). Stacking the
    results equals computing each book on its own.
    """
    for kind in kinds:
        if kind not in LEGS:
            raise ValueError(f"unknown strategy {kind!r}; expected one of {sorted(LEGS)}")
    sig = lagged_signals(panel.select("ticker", "date", "ret"),
                         {SIGNAL_COLUMN[k]: lookback(k, interval) for k in kinds},
                         consecutive_dates=True)
    pairs = F.array(*[F.struct(F.lit(k).alias("strategy"), F.col(SIGNAL_COLUMN[k]).alias("signal"))
                      for k in kinds])
    stacked = sig.select("date", "ticker", *keep, F.inline(pairs)).where(F.col("signal").isNotNull())
    grouped = stacked.select(F.struct("strategy", "date").alias("_group"), "ticker", "signal", *keep)
    long_bin = F.coalesce(*[F.when(F.col("_group.strategy") == k, F.lit(LEGS[k][0])) for k in kinds])
    short_bin = F.coalesce(*[F.when(F.col("_group.strategy") == k, F.lit(LEGS[k][1])) for k in kinds])
    book = long_short_deciles(grouped, "signal", long_bin, short_bin, by="_group", keep=keep)
    return book.select(F.col("_group.strategy").alias("strategy"), F.col("_group.date").alias("date"),
                       "ticker", "weight", *keep)


def strategy_positions(panel: DataFrame, kind: str, interval: str) -> DataFrame:
    """The book with each position's return on the same panel: date, ticker, weight, ret.

    A book row is a panel row with a return, so when P&L is measured on the
    panel the book was built from, each position already carries the return
    it earns: the join back to the panel, and a second pass over it, are
    not needed.
    """
    return strategy_book(panel, kind, interval, keep=("ret",))


def momentum_book(panel: DataFrame, interval: str = "daily") -> DataFrame:
    return strategy_book(panel, "momentum", interval)


def reversal_book(panel: DataFrame, interval: str = "daily") -> DataFrame:
    return strategy_book(panel, "reversal", interval)


def backtest(bars: DataFrame, kind: str, interval: str, start=None, end=None,
             signal_start=None, signal_end=None) -> DataFrame:
    """P&L of a built-in strategy over stored bars.

    The book is built on the panel of [signal_start, signal_end] (defaults:
    the backtest range); returns are the panel of [start, end], recomputed
    within that range, so a backtest starting after the signals do has
    weights but null returns on its first date.
    """
    s_start = signal_start if signal_start is not None else start
    s_end = signal_end if signal_end is not None else end
    if (s_start, s_end) == (start, end):
        return pnl_of_positions(strategy_positions(load_returns(bars, start, end), kind, interval))
    if start is not None and (s_start is None or _as_date(s_start) <= _as_date(start)):
        # The P&L range starts inside the signal range: each position's
        # return over the P&L range comes from the same per-ticker pass.
        panel = with_returns_from(load_returns(bars, s_start, s_end), start)
        book = strategy_book(panel, kind, interval, keep=("ret_from",))
        in_pnl = filter_date_range(book, start, end)
        return pnl_of_positions(in_pnl.withColumnRenamed("ret_from", "ret"))
    book = strategy_book(load_returns(bars, s_start, s_end), kind, interval)
    return pnl(book, load_returns(bars, start, end))


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def backtest_book(book, bars: DataFrame, start=None, end=None) -> DataFrame:
    """P&L of a user book of signed weights against stored bars' returns.

    ``book`` is a DataFrame of (date, ticker, weight), or a callable taking
    no arguments that returns one or a list of them (stacked, every row
    kept). Each row is one position: repeated rows count twice.
    """
    if callable(book):
        book = book()
    if isinstance(book, (list, tuple)):
        book = concat_portfolios(*book)
    return pnl(book, load_returns(bars, start, end))
