"""Books of recent dates against the same dates of the book of all history."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from factorframe.operators.panel import load_returns
from factorframe.plans import jobs, recent
from factorframe.plans.strategies import strategy_book
from factorframe.schemas import BAR_SCHEMA


def rows_of(book):
    return sorted((r.date, r.ticker, round(r.weight, 12)) for r in book.collect())


@pytest.fixture(scope="module")
def halted(spark):
    """Made-up bars of 30 tickers; some resume after months without a bar, each on another date."""
    rng, rows = random.Random(3), []
    dates = [dt.date(2023, 1, 2) + dt.timedelta(n) for n in range(300)]
    for k in range(30):
        close = 50.0
        for n, date in enumerate(dates):
            close *= 1 + rng.gauss(0, 0.03)
            if k >= 15 or not 100 + k < n < 240 + 2 * k:
                rows.append((f"T{k:02d}", date, close, close, close, None if n == 90 + k else close, 1.0, 1.0, 1.0))
    return spark.createDataFrame(rows, BAR_SCHEMA).cache(), dates


@pytest.mark.parametrize("back", [0, 3, 30, 70, 299])
def test_recent_dates_equal_those_of_the_whole_book(halted, back):
    bars, dates = halted
    since = dates[-1 - back]
    whole = [row for row in rows_of(strategy_book(load_returns(bars), "reversal", "daily")) if row[0] >= since]
    assert whole and rows_of(recent.book_since(bars, "reversal", "daily", since)) == whole


def test_the_latest_book_may_lie_far_back(spark, halted):
    bars, dates = halted
    # Too few tickers go on trading for a book.
    thin = bars.where(f"date <= '{dates[150]}' or ticker < 'T05'")
    whole = rows_of(strategy_book(load_returns(thin), "reversal", "daily"))
    found = rows_of(recent.latest_book(thin, "reversal", "daily"))
    assert found == [row for row in whole if row[0] == dates[150]]
    assert recent.latest_book(bars.limit(0), "reversal", "daily").count() == 0


def test_only_recent_bars_are_read(spark, sf001):
    book = recent.book_since(jobs.core_bars(spark, sf001), "reversal", "daily", dt.date(2023, 12, 1))
    plan = book._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan" in line]
    assert scans and all("GreaterThanOrEqual(date" in line or "LessThan(date" in line for line in scans)
