"""Studies, trades and performance: hand-worked cases and the laws that tie them to the strategies."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from frames import assert_same_rows, duckdb_result, spark_result
from pyspark.sql import functions as F

from factorframe.operators import backtest, rebalancing
from factorframe.plans import jobs, oracle_sql
from factorframe.schemas import BAR_SCHEMA
from factorframe.sources.ingest import bar_coverage


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(n)


@pytest.fixture(scope="module")
def long_history(spark, tmp_path_factory):
    """Made-up daily bars of 25 tickers over 15 months, with gaps, missing and repeated closes and repeated keys."""
    rng, rows = random.Random(12), []
    dates = [d for d in (dt.date(2022, 1, 3) + dt.timedelta(n) for n in range(450)) if d.weekday() < 5]
    for k in range(25):
        close = 100.0
        for n, date in enumerate(dates):
            close *= 1 + rng.choice([0.0, 0.0, rng.gauss(0, 0.02)])
            odd = rng.random() if k % 5 == 0 else 1
            if odd > 0.004:
                shown = None if odd < 0.008 else float("nan") if odd < 0.01 else close
                row = (f"T{k:02d}", date, close, close, close, shown, 1.0, None, close)
                rows += [row] * (2 if odd < 0.02 else 1)
            if k == 7 and n == 260:
                rows.append((f"T{k:02d}", date, close, close, close, close + 1, 1.0, None, close))
        rows.append((None, dates[0], 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0))
    folder = tmp_path_factory.mktemp("history")
    spark.createDataFrame(rows, BAR_SCHEMA).write.parquet(str(folder / "core_bars"))
    spark.read.parquet(str(folder / "core_bars")).coalesce(1).toPandas().to_parquet(folder / "core_bars.parquet")
    return str(folder)


@pytest.mark.parametrize("name", ["momentum_daily", "windowed_momentum_daily", "decile_breakpoints", "signal_decay_daily",
                                  "monthly_momentum_from_daily", "backtest_after_costs_daily"])
def test_jobs_on_a_long_odd_history(spark, long_history, name):
    got = spark_result(getattr(jobs, name)(spark, long_history))
    assert len(got) > 10
    assert_same_rows(got, duckdb_result(long_history, oracle_sql.queries()[name]))


def test_grid_agrees_with_the_strategies(spark, sf001):
    grid = {(row.lookback, row.holding): row for row in jobs.momentum_grid_monthly(spark, sf001).collect()}
    assert len(grid) == 44
    momentum = backtest.pnl(jobs.momentum_monthly(spark, sf001), jobs.monthly_panel(spark, sf001)).orderBy("date").collect()
    assert grid[11, 1].n_dates == len(momentum) > 0
    assert grid[11, 1].total_ret == pytest.approx(momentum[-1].cumprod)
    reversal = jobs.backtest_reversal_monthly(spark, sf001).agg(F.mean("portfolio_ret")).first()[0]
    assert grid[1, 1].mean_ret == pytest.approx(-reversal)


def test_trades_add_up_to_the_book(spark, sf001):
    book = {(r.date, r.ticker): r.weight for r in jobs.momentum_monthly(spark, sf001).collect()}
    trades = jobs.rebalance_trades_monthly(spark, sf001).collect()
    for date in {d for d, _ in book}:
        held: dict[str, float] = {}
        for row in trades:
            if row.date <= date:
                held[row.ticker] = held.get(row.ticker, 0) + row.trade
        assert {t: pytest.approx(w) for t, w in held.items() if abs(w) > 1e-12} == {
            t: w for (d, t), w in book.items() if d == date}
        assert sum(row.trade for row in trades if row.date == date) == pytest.approx(0)


def test_positions_that_leave_are_closed_and_paid_for(spark):
    rows = [(day(0), "A", 1.0, 0.5), (day(0), "B", -1.0, 0.0), (day(5), "B", -1.0, 0.0), (day(5), "C", 1.0, -2.0),
            (day(6), "A", 1.0, 0.1), (day(6), "B", -1.0, 0.0)]
    positions = spark.createDataFrame(rows, "date date, ticker string, weight double, ret double")
    trades = {(r.date, r.ticker): r.trade for r in rebalancing.rebalance_trades(positions).collect()}
    assert trades == {(day(0), "A"): 1, (day(0), "B"): -1, (day(5), "A"): -1, (day(5), "C"): 1,
                      (day(6), "C"): -1, (day(6), "A"): 1}
    found = {r.date: r for r in rebalancing.returns_after_costs(positions).collect()}
    # A has grown to 1.5 / 1.5 and B has become -1 / 1.5 of the wealth on the second date; by the third all is lost.
    assert [found[day(n)].turnover for n in (0, 5, 6)] == pytest.approx([2, 1 + 1 + 1 / 3, 2])
    assert found[day(0)].net_ret == pytest.approx(0.5 - 0.002)


def test_performance_of_few_dates(spark):
    rows = [("up", day(0), 0.1), ("up", day(1), 0.1), ("fall", day(0), -0.5), ("fall", day(1), 0.5), ("once", day(3), -0.2)]
    found = backtest.performance(spark.createDataFrame(rows, "strategy string, date date, portfolio_ret double"),
                                 ("up", "fall", "once", "none"))
    got = {row.strategy: tuple(row)[1:] for row in found.collect()}
    assert got["none"] == (0, None, None, None, None, None)
    assert got["once"] == (1, pytest.approx(-0.2), -0.2, None, None, pytest.approx(0.2))
    assert got["up"] == (2, pytest.approx(0.21), 0.1, 0.0, None, 0.0)
    assert got["fall"] == (2, -0.25, 0.0, pytest.approx(0.5**0.5), 0.0, 0.5)


def test_coverage_compares_whole_bars(spark):
    def bars(*rows):
        return spark.createDataFrame([(t, day(n), 1.0, 1.0, 1.0, c, None, 1.0, 1.0) for t, n, c in rows], BAR_SCHEMA)

    nan = float("nan")
    landed = bars(("A", 0, 1.0), ("A", 0, 2.0), ("B", 0, nan), ("C", 0, 3.0), ("D", 0, 4.0), ("D", 0, 4.0))
    stored = bars(("A", 0, 2.0), ("A", 0, 2.0), ("B", 0, nan), ("C", 0, None), ("E", 1, 1.0))
    assert {tuple(row) for row in bar_coverage(landed, stored).collect()} == {(day(0), 4, 3, 1, 1), (day(1), 0, 1, 0, 0)}
