"""Books of recent dates, from recent bars.

A book needs the bars of its look-back, not all of history. The one thing that
can lie further back is the close against which a ticker's first return is
taken, when its trading was halted for long. Tickers that may be in that
position are found first; only if there are any are their older bars read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.functions.columns import nan_to_null
from factorframe.operators.deciles import latest_portfolio
from factorframe.operators.panel import filter_date_range, unique_bars, with_returns
from factorframe.operators.signals import lookback
from factorframe.plans.strategies import strategy_book

# Days within which one more trading date is expected, holidays included.
_DAYS_PER_DATE = {"daily": 2, "monthly": 31}

# Dates among which the latest book is looked for first, and how much further each later search goes.
_FIRST_SEARCH = 5
_WIDER = 6


def _earlier_dates(bars: DataFrame, before: dt.date, count: int, days: int) -> tuple[list[dt.date], bool]:
    """At least ``count`` trading dates before a date, in order, and whether there are bars before them."""
    while True:
        start = before - dt.timedelta(days)
        within = unique_bars(bars.where((F.col("date") >= start) & (F.col("date") < before)))
        # One row per trading date of the span.
        dates = sorted(row.date for row in within.select("date").distinct().collect())
        older = not bars.where(F.col("date") < (dates[0] if dates else start)).isEmpty()
        if len(dates) >= count or not older:
            return dates, older
        days *= 2


def _last_closes(bars: DataFrame) -> DataFrame:
    closes = unique_bars(bars).where(nan_to_null("close").isNotNull())
    return closes.groupBy("ticker").agg(F.max_by("close", "date").alias("close"), F.max("date").alias("date"))


def book_since(bars: DataFrame, kind: str, interval: str, since: dt.date) -> DataFrame:
    """The strategy's book on dates from ``since`` on, equal to those dates of the book of all bars."""
    n = lookback(kind, interval)
    dates, older = _earlier_dates(bars, since, n + 1, (n + 1) * _DAYS_PER_DATE[interval])
    start = dates[0] if dates else since
    recent = unique_bars(filter_date_range(bars, start)).select("ticker", "date", "close")
    if older:
        # Returns count from the n-th date before ``since``; a ticker without an earlier close here may have an older one.
        begins = recent.where(nan_to_null("close").isNotNull()).groupBy("ticker").agg(F.min("date").alias("first")).where(
            F.col("first") >= dates[-n]).select("ticker")
        if not begins.isEmpty():
            resumed = bars.where(F.col("date") < start).join(begins, "ticker", "left_semi")
            recent = recent.unionByName(_last_closes(resumed))
    panel = filter_date_range(with_returns(recent), start)
    return filter_date_range(strategy_book(panel, kind, interval), since)


def latest_book(bars: DataFrame, kind: str, interval: str) -> DataFrame:
    """Holdings of the strategy's book on its last date, looked for backwards from the last bar.

    The search widens until a date with a book is found. Without any, the
    result is empty.
    """
    first, last = bars.where(F.col("ticker").isNotNull()).agg(F.min("date"), F.max("date")).first()
    days = _FIRST_SEARCH * _DAYS_PER_DATE[interval]
    while last is not None and last - dt.timedelta(days) > first:
        found = latest_portfolio(book_since(bars, kind, interval, last - dt.timedelta(days))).persist()
        if not found.isEmpty():
            return found
        found.unpersist()
        days *= _WIDER
    return latest_portfolio(strategy_book(with_returns(unique_bars(bars)), kind, interval))
