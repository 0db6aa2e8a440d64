"""Hand-worked cases for returns, signals, deciles, books and P&L."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorframe.operators import backtest as bt
from factorframe.operators import deciles as dc
from factorframe.operators import panel as pn
from factorframe.operators.signals import lagged_signals, lookback
from factorframe.operators.windows import trailing_windows
from factorframe.plans import prices, strategies
from factorframe.schemas import BAR_SCHEMA, RAW_PRICE_SCHEMA

FIRST_DAY = dt.date(2024, 1, 1)
PANEL = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType()),
                      T.StructField("ret", T.DoubleType())])
SIGNALS = T.StructType([T.StructField("date", T.DateType()), T.StructField("ticker", T.StringType()),
                        T.StructField("mom", T.DoubleType())])


def day(i: int) -> dt.date:
    return FIRST_DAY + dt.timedelta(days=i - 1)


def bars(spark, rows):
    """rows of (ticker, day number, close) as stored bars."""
    full = [(t, day(d), 1.0, 1.0, 1.0, c, 1.0, 1.0, 1.0) for t, d, c in rows]
    return spark.createDataFrame(full, BAR_SCHEMA)


def by_key(df, *cols):
    return {tuple(r[c] for c in cols[:-1]): r[cols[-1]] for r in df.collect()}


def test_returns_against_previous_row(spark):
    out = by_key(pn.load_returns(bars(spark, [("A", 1, 100.0), ("A", 2, 110.0), ("A", 3, 99.0)])),
                 "date", "ret")
    assert out[(day(1),)] is None
    assert out[(day(2),)] == pytest.approx(0.1)
    assert out[(day(3),)] == pytest.approx(-0.1)


def test_range_is_applied_before_returns(spark):
    rows = bars(spark, [("A", 1, 100.0), ("A", 2, 110.0), ("A", 3, 99.0)])
    out = by_key(pn.load_returns(rows, day(2)), "date", "ret")
    assert out == {(day(2),): None, (day(3),): pytest.approx(-0.1)}


def test_null_and_nan_closes_carry_the_last_close(spark):
    rows = bars(spark, [("A", 1, 100.0), ("A", 2, None), ("A", 3, 121.0),
                        ("B", 1, 50.0), ("B", 2, float("nan")), ("B", 3, 55.0)])
    out = pn.load_returns(rows)
    got = by_key(out, "ticker", "date", "ret")
    assert got[("A", day(2))] == 0.0 and got[("A", day(3))] == pytest.approx(0.21)
    assert got[("B", day(2))] == 0.0 and got[("B", day(3))] == pytest.approx(0.1)
    closes = by_key(out, "ticker", "date", "close")
    assert closes[("B", day(2))] is None  # NaN is shown as null


def test_zero_close_gives_undefined_next_return(spark):
    got = by_key(pn.load_returns(bars(spark, [("A", 1, 10.0), ("A", 2, 0.0), ("A", 3, 5.0)])),
                 "date", "ret")
    assert got[(day(2),)] == -1.0 and got[(day(3),)] is None


def test_repeated_keys_resolve(spark):
    rows = bars(spark, [("A", 1, 1.0), ("A", 1, 1.0), ("A", 2, 2.0), ("A", 2, 3.0),
                        ("A", 3, float("nan")), ("A", 3, float("nan")), (None, 4, 1.0)])
    got = sorted((r["date"], r["close"]) for r in pn.unique_bars(rows).collect())
    assert [d for d, _ in got] == [day(1), day(3)]
    assert math.isnan(got[1][1])


def _panel(spark, rows):
    return spark.createDataFrame([(t, day(d), r) for t, d, r in rows], PANEL)


def test_lagged_sum_example(spark):
    rets = [None, 0.1, 0.2, -0.1, 0.05]
    panel = _panel(spark, [("A", i + 1, r) for i, r in enumerate(rets)])
    got = by_key(lagged_signals(panel, {"mom": 2}, consecutive_dates=False), "date", "mom")
    assert got[(day(4),)] == pytest.approx(0.277632, abs=1e-6)
    assert got[(day(5),)] == pytest.approx(0.076961, abs=1e-6)
    assert got[(day(2),)] is None and got[(day(3),)] is None


def test_no_gap_rule_excludes_a_ticker_that_skipped_a_day(spark):
    rows = [("A", i + 1, r) for i, r in enumerate([None, 0.1, 0.2, -0.1, 0.05])]
    rows += [("B", 1, None), ("B", 2, 0.1), ("B", 4, 0.1), ("B", 5, 0.1)]
    panel = _panel(spark, rows)
    bare = by_key(lagged_signals(panel, {"mom": 2}, consecutive_dates=False), "ticker", "date", "mom")
    assert bare[("B", day(5))] == pytest.approx(0.190620, abs=1e-6)
    ruled = by_key(lagged_signals(panel, {"mom": 2}, consecutive_dates=True), "ticker", "date", "mom")
    assert ruled[("B", day(5))] is None
    assert ruled[("A", day(5))] == pytest.approx(0.076961, abs=1e-6)


def test_undefined_log_return_blocks_the_signal(spark):
    panel = _panel(spark, [("A", 1, None), ("A", 2, -1.0), ("A", 3, 0.1), ("A", 4, 0.1), ("A", 5, 0.1)])
    got = by_key(lagged_signals(panel, {"mom": 2}, consecutive_dates=True), "date", "mom")
    assert got[(day(4),)] is None and got[(day(5),)] == pytest.approx(2 * math.log1p(0.1))


def _signals(spark, values, d=1):
    return spark.createDataFrame([(day(d), f"T{i:02d}", float(v)) for i, v in enumerate(values)], SIGNALS)


def test_nearest_rank_breakpoints_and_bins(spark):
    sig = _signals(spark, range(1, 13))
    bps = sorted((r["k"], r["breakpoint"]) for r in dc.decile_breakpoints(sig, "mom").collect())
    assert [b for _, b in bps] == [2, 3, 4, 5, 7, 8, 9, 10, 11, 12]
    bins = sorted((r["mom"], r["bin"]) for r in dc.assign_deciles(sig, "mom").collect())
    assert [b for _, b in bins] == [0, 0, 1, 2, 3, 4, 4, 5, 6, 7, 8, 9]


def test_ties_share_the_lowest_bin_and_leave_bins_empty(spark):
    sig = _signals(spark, [1, 1, 1] + list(range(4, 13)))
    bins = sorted((r["mom"], r["bin"]) for r in dc.assign_deciles(sig, "mom").collect())
    assert [b for _, b in bins] == [0, 0, 0, 2, 3, 4, 4, 5, 6, 7, 8, 9]


def test_all_equal_signals_give_no_book(spark):
    sig = _signals(spark, [5.0] * 12)
    weighted = dc.equal_weights(dc.assign_deciles(sig, "mom"))
    assert {r["bin"] for r in weighted.collect()} == {0}
    assert dc.long_short(weighted, 9, 0).count() == 0


def test_breadth_gate_needs_eleven(spark):
    sig = _signals(spark, range(10), d=1).unionByName(_signals(spark, range(11), d=2))
    kept = {r["date"] for r in dc.breadth_gate(sig, "mom").collect()}
    assert kept == {day(2)}


def test_book_weights_and_portfolio_return(spark):
    sig = _signals(spark, range(1, 13))
    book = dc.long_short(dc.equal_weights(dc.assign_deciles(sig, "mom")), 9, 0)
    weights = sorted((r["ticker"], r["weight"]) for r in book.collect())
    assert weights == [("T00", -0.5), ("T01", -0.5), ("T11", 1.0)]
    returns = sig.select("date", "ticker", (F.col("mom") / 100).alias("ret"))
    pnl = bt.pnl(book, returns).collect()
    assert pnl[0]["portfolio_ret"] == pytest.approx(0.105)


def test_positions_without_returns_sum_to_zero(spark):
    book = spark.createDataFrame([(day(1), "A", 1.0), (day(1), "B", -1.0)], "date date, ticker string, weight double")
    returns = spark.createDataFrame([(day(1), "A", None), (day(1), "B", None)], "date date, ticker string, ret double")
    row = bt.pnl(book, returns).collect()[0]
    assert row["weighted_ret_mean"] == 0.0 and row["cumprod"] == 0.0


def _per_date(spark, rets):
    rows = [(day(i + 1), r) for i, r in enumerate(rets)]
    return spark.createDataFrame(rows, "date date, portfolio_ret double")


def test_compound_and_log_sums(spark):
    out = bt.cumulative_log_returns(bt.compound_returns(_per_date(spark, [0.1, -0.05, 0.0]))).orderBy("date").collect()
    assert [r["cumprod"] for r in out] == pytest.approx([0.1, 0.045, 0.045])
    assert [r["cumsum"] for r in out] == pytest.approx([0.095310, 0.044017, 0.044017], abs=1e-6)


def test_total_loss_stops_the_log_sum_but_not_the_product(spark):
    out = bt.cumulative_log_returns(bt.compound_returns(_per_date(spark, [0.1, -1.5, 0.2]))).orderBy("date").collect()
    assert [r["cumprod"] for r in out] == pytest.approx([0.1, -1.55, -1.66])
    assert out[0]["cumsum"] == pytest.approx(0.095310, abs=1e-6)
    assert out[1]["cumsum"] is None and out[2]["cumsum"] is None


def test_month_end_resample_and_monthly_clean(spark):
    raw = spark.createDataFrame(
        [(dt.datetime(2024, 1, 30), "A", 10.0, 1.0, 1.0, 1.0, 5),
         (dt.datetime(2024, 1, 31), "A", 11.0, 1.0, 1.0, 1.0, 5),
         (dt.datetime(2024, 2, 27), "A", 12.0, 1.0, 1.0, 1.0, 5)], RAW_PRICE_SCHEMA)
    panel = bars(spark, [("A", 30, 10.0), ("A", 31, 11.0), ("A", 58, 12.0)])
    got = sorted((r["date"], r["close"]) for r in pn.resample_monthly(panel).collect())
    assert got == [(dt.date(2024, 1, 31), 11.0), (dt.date(2024, 2, 27), 12.0)]
    monthly = prices.clean_monthly(raw).collect()
    assert len(monthly) == 1 and monthly[0]["date"] == dt.date(2024, 2, 27)
    assert monthly[0]["ret"] == pytest.approx(0.090909, abs=1e-6)


def test_trailing_windows_need_full_windows(spark):
    panel = _panel(spark, [("A", i, 0.01) for i in range(1, 6)])
    ends = sorted({r["window_end"] for r in trailing_windows(panel, 3).collect()})
    assert ends == [day(3), day(4), day(5)]
    assert trailing_windows(panel, 3).count() == 9
    assert trailing_windows(panel, 6).count() == 0


def test_unknown_names_raise(spark):
    with pytest.raises(ValueError):
        lookback("momentum", "weekly")
    with pytest.raises(ValueError):
        strategies.strategy_book(_panel(spark, [("A", 1, 0.1)]), "value", "daily")
    with pytest.raises(ValueError):
        dc.select_bin(_signals(spark, [1.0]), 10, "mom")


def test_latest_portfolio_of_empty_book_is_empty(spark):
    empty = spark.createDataFrame([], "date date, ticker string, weight double")
    assert dc.latest_portfolio(empty).count() == 0


def test_returns_from_a_later_start_equal_a_recomputation(spark):
    rows = bars(spark, [("A", 1, 100.0), ("A", 2, 110.0), ("A", 3, None), ("A", 4, 121.0)])
    panel = pn.load_returns(rows)
    for start in (2, 3):
        got = by_key(pn.with_returns_from(panel, day(start)).where(F.col("date") >= day(start)),
                     "date", "ret_from")
        again = by_key(pn.load_returns(rows, day(start)), "date", "ret")
        assert got == again
    assert by_key(pn.with_returns_from(panel, day(2)), "date", "ret_from")[(day(1),)] is None


def test_a_strategy_callable_returning_frames_is_stacked(spark):
    book = spark.createDataFrame([(day(2), "A", 1.0)], "date date, ticker string, weight double")
    rows = bars(spark, [("A", 1, 100.0), ("A", 2, 110.0)])
    once = strategies.backtest_book(book, rows).collect()[0]["portfolio_ret"]
    twice = strategies.backtest_book(lambda: [book, book], rows).collect()[0]["portfolio_ret"]
    assert once == pytest.approx(0.1) and twice == pytest.approx(0.2)


def test_unknown_weighting_raises(spark):
    with pytest.raises(ValueError):
        dc.decile_portfolios(_signals(spark, [1.0]), "mom", weighting="value")
