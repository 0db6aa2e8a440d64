"""Window-by-window paths equal the one-pass plans; plan shape checks."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from conftest import data_root

from frames import assert_same_rows, spark_result
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from factorframe.operators import deciles as dc
from factorframe.operators import windows as wn
from factorframe.plans import jobs, strategies, user_functions
from factorframe.schemas import BAR_SCHEMA


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_generic_window_path_equals_one_pass_deciles(spark, tables):
    data_dir = f"{data_root()}/{tables}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {tables} tables")
    got = jobs.apply_portfolio(spark, data_dir).select("window_end", "ticker", "rev", "bin", "weight")
    one_pass = strategies.strategy_deciles(jobs.daily_panel(spark, data_dir), "reversal", "daily")
    expected = one_pass.select(F.col("date").alias("window_end"), "ticker", "rev", "bin", "weight")
    assert_same_rows(spark_result(got), spark_result(expected), rel=1e-9)


def test_window_by_window_book_equals_one_pass_book(spark, sf001):
    panel = jobs.daily_panel(spark, sf001)
    for kind in ("momentum", "reversal"):
        got = wn.windowed_book(panel, kind, "daily")
        assert_same_rows(spark_result(got), spark_result(strategies.strategy_book(panel, kind, "daily")))


def test_signals_by_ticker_run_on_groups_of_a_window(spark):
    # Made-up returns of 15 tickers over 30 days; three tickers miss one in the middle.
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(day), f"T{k}", None if k < 3 and day == 15 else (day * 7 + k * k) % 13 / 100)
            for day in range(30) for k in range(15)]
    panel = spark.createDataFrame(rows, "date date, ticker string, ret double")

    def signals(groups):
        windows = wn.WindowedPanel(panel, 23)
        windows.apply_signal(user_functions.drop_missing_returns, user_functions.RETURNS_DDL)
        windows.apply_signal(user_functions.reversal_signal, user_functions.SIGNAL_DDL, ticker_groups=groups)
        windows.apply_signal(user_functions.rows_with_signal, user_functions.SIGNAL_DDL, ticker_groups=groups)
        return windows

    whole, dealt = spark_result(signals(None).remove_windows().rows), signals(4).remove_windows()
    assert len(whole) > 50
    assert_same_rows(spark_result(dealt.rows), whole)
    books = [spark_result(signals(groups).apply_portfolio(user_functions.decile_portfolio, user_functions.DECILES_DDL))
             for groups in (None, 1, 4)]
    assert_same_rows(books[1], books[0])
    assert_same_rows(books[2], books[0])
    with pytest.raises(ValueError):
        signals(0)


@pytest.mark.parametrize("name", ["apply_signal", "apply_portfolio"])
def test_no_signal_call_gets_a_large_window_whole(spark, tmp_path, monkeypatch, name):
    # Made-up closes of 40 tickers over 26 days: a window holds 920 rows.
    rows = [(f"T{k}", dt.date(2024, 1, 1) + dt.timedelta(day), 100.0 + (day * 7 + k * k) % 13)
            for day in range(26) for k in range(40)]
    bars = spark.createDataFrame(rows, "ticker string, date date, close double")
    bars.select(*[F.col(f.name if f.name in bars.columns else "close").cast(f.dataType).alias(f.name)
                  for f in BAR_SCHEMA]).write.parquet(f"{tmp_path}/core_bars.parquet")
    whole = spark_result(getattr(jobs, name)(spark, str(tmp_path)))
    drop_missing_returns = user_functions.drop_missing_returns

    def bounded(rows):
        assert len(rows) <= 460, f"a call got {len(rows)} rows"
        return drop_missing_returns(rows)

    monkeypatch.setattr(user_functions, "drop_missing_returns", bounded)
    monkeypatch.setattr(wn, "CALL_ROWS", 100, raising=False)
    assert len(whole) > 0
    assert_same_rows(spark_result(getattr(jobs, name)(spark, str(tmp_path))), whole)


def test_equal_returns_in_another_order_tie_in_both_books(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=k) for k in range(26)]
    steps = [0.013 * (k % 7) - 0.031 for k in range(22)]
    rows = []
    for t in range(30):
        # Tickers come in pairs: the second has the first one's returns in reverse.
        own = [x + 0.001 * (t // 2) for x in steps][::-1 if t % 2 else 1]
        rows += [(f"T{t:02d}", day, own[k % 22]) for k, day in enumerate(days)]
    panel = spark.createDataFrame(rows, "ticker string, date date, ret double")
    book = spark_result(strategies.strategy_book(panel, "reversal", "daily"))
    assert len(book)
    assert_same_rows(spark_result(wn.windowed_book(panel, "reversal", "daily")), book)


def test_books_have_legs_of_plus_and_minus_one(spark, sf001):
    book = jobs.reversal_daily(spark, sf001)
    legs = book.groupBy("date").agg(
        F.sum(F.when(F.col("weight") > 0, F.col("weight"))).alias("long"),
        F.sum(F.when(F.col("weight") < 0, F.col("weight"))).alias("short")).collect()
    assert legs and all(math.isclose(r["long"], 1.0) and math.isclose(r["short"], -1.0) for r in legs)


def test_results_ignore_input_order_and_partitioning(spark, sf001):
    bars = jobs.core_bars(spark, sf001)
    shuffled = bars.repartition(7, F.rand(seed=5))
    a = strategies.strategy_book(jobs.pn.load_returns(bars), "reversal", "daily")
    b = strategies.strategy_book(jobs.pn.load_returns(shuffled), "reversal", "daily")
    assert_same_rows(spark_result(a), spark_result(b))


def test_log_of_compounded_return_is_the_log_sum(spark, sf001):
    for r in jobs.backtest_momentum_daily(spark, sf001).collect():
        if r["cumsum"] is not None:
            assert math.isclose(math.log1p(r["cumprod"]), r["cumsum"], rel_tol=1e-9, abs_tol=1e-9)


def test_built_in_strategies_run_without_python_or_cartesian_products(spark, sf001):
    for name in ("momentum_daily", "reversal_daily", "momentum_monthly", "backtest_momentum_daily",
                 "decile_breakpoints", "windowed_momentum_daily"):
        df = getattr(jobs, name)(spark, sf001)
        df.collect()
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                    "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_date_range_and_columns_reach_the_scan(spark, sf001):
    df = jobs.daily_panel(spark, sf001, "2023-06-01", "2023-06-30").select("ticker", "date", "ret")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2023-06-01)" in plan
    simple = jobs.drop_null_rows(spark, sf001).select("ticker", "close")
    scan = simple._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in scan


def _exact_positions(values, k):
    n = len(values)
    return ((n - 1) * k + 5) // 10


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=2500), min_size=1, max_size=4),
       st.integers(min_value=0, max_value=2**31 - 1))
def test_approximate_breakpoints_are_within_the_stated_rank_error(spark, sizes, seed):
    rnd = random.Random(seed)
    rows = []
    for d, n in enumerate(sizes):
        # Few distinct values in some groups, to exercise ties.
        span = rnd.choice([3, 50, 10**6])
        rows += [(d, float(rnd.randrange(span))) for _ in range(n)]
    df = spark.createDataFrame(rows, "date int, mom double")
    got = {(r["date"], r["k"]): r["breakpoint"] for r in dc.approx_decile_breakpoints(df, "mom").collect()}
    for d, n in enumerate(sizes):
        values = sorted(v for dd, v in rows if dd == d)
        prev = -math.inf
        for k in range(1, 11):
            b = got[(d, k)]
            target = _exact_positions(values, k)
            lo, hi = values.index(b), len(values) - 1 - values[::-1].index(b)
            dist = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert dist <= 0.01 * n, (n, k, target, lo, hi)
            assert b >= prev
            prev = b


def test_later_prices_leave_earlier_weights_alone(spark, sf001):
    bars = jobs.core_bars(spark, sf001)
    dates = sorted(r["date"] for r in bars.select("date").distinct().where("date is not null").collect())
    cut = dates[len(dates) // 2]
    # Closes from the cut on are scaled; every row and date is kept.
    changed = bars.withColumn("close", F.when(F.col("date") >= F.lit(cut), F.col("close") * 1.37)
                              .otherwise(F.col("close")))
    before = strategies.strategy_book(jobs.pn.load_returns(bars), "reversal", "daily").where(F.col("date") < cut)
    after = strategies.strategy_book(jobs.pn.load_returns(changed), "reversal", "daily").where(F.col("date") < cut)
    assert before.count() > 0
    assert_same_rows(spark_result(after), spark_result(before))


def test_stacked_books_equal_books_computed_alone(spark, sf001):
    panel = jobs.daily_panel(spark, sf001)
    stacked = strategies.stacked_books(panel, ("momentum", "reversal"), "daily")
    for kind in ("momentum", "reversal"):
        got = stacked.where(F.col("strategy") == kind).drop("strategy")
        assert_same_rows(spark_result(got), spark_result(strategies.strategy_book(panel, kind, "daily")))
