"""Peers, forecasts, least-variance books and significance, against plain computations on small made-up panels."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from factorframe.operators import forecasts, peers
from factorframe.operators.minimum_variance import least_variance_weights, minimum_variance_books

DATES = [dt.date(2023, 1, 2) + dt.timedelta(n) for n in range(120)]


@pytest.fixture(scope="module")
def wide() -> pd.DataFrame:
    """Made-up returns by date and ticker: gaps, a total loss, a constant ticker, a twin and a newcomer."""
    rng = np.random.default_rng(5)
    values = rng.normal(0, 0.02, (120, 1)) * rng.uniform(-1, 2, 14) + rng.normal(0, 0.01, (120, 14))
    frame = pd.DataFrame(values, DATES, [f"T{k:02d}" for k in range(14)])
    frame.iloc[40:43, 2] = frame.iloc[::7, 3] = np.nan
    frame.iloc[50, 4] = -1.0
    frame["FLAT"], frame["TWIN"] = 0.001, frame["T05"]
    frame["LATE"] = frame["T06"].where(np.arange(120) > 100)
    # Changes only on dates on which T03 has no return.
    frame["STEP"] = np.where(np.arange(120) % 7 == 0, 0.3, 0.1)
    return frame


@pytest.fixture(scope="module")
def panel(spark, wide):
    rows = [(t, d, None if np.isnan(v) else float(v)) for t in wide for d, v in wide[t].items()]
    return spark.createDataFrame(rows, "ticker string, date date, ret double").persist()


@pytest.mark.parametrize("block", [512, 4])
def test_peers_are_those_with_the_greatest_correlation(panel, wide, block):
    expected = {}
    for a in wide:
        found = []
        for b in wide.columns.drop(a):
            both = wide[[a, b]].dropna()
            if len(both) >= 60 and (both.max() > both.min()).all():
                found.append((-round(both[a].corr(both[b]), 10), b, len(both)))
        for rank, (corr, b, n) in enumerate(sorted(found)[:3], 1):
            expected[a, b] = (rank, n, pytest.approx(-corr, abs=1e-9))
    found = peers.closest_peers(panel, count=3, min_dates=60, block=block).collect()
    assert {(r.ticker, r.peer): (r.peer_rank, r.n_dates, r.corr) for r in found} == expected
    assert ("T05", "TWIN") in expected and not any("FLAT" in pair or "LATE" in pair for pair in expected)


def test_forecasts_come_from_a_fit_to_earlier_dates(panel, wide):
    logs = np.log1p(wide.where(wide > -1))
    past = np.stack([logs.shift(k).to_numpy() for k in (3, 2, 1)], -1)
    complete = ~np.isnan(past).any(-1) & wide.notna().to_numpy()
    expected = {}
    for i, date in enumerate(DATES):
        known = complete[:i]
        if known.sum() >= 100:
            fit = np.linalg.lstsq(np.column_stack([np.ones(known.sum()), past[:i][known]]), wide.to_numpy()[:i][known])[0]
            expected |= {(date, wide.columns[j]): pytest.approx(fit[0] + past[i, j] @ fit[1:])
                         for j in np.flatnonzero(complete[i])}
    found = {(r.date, r.ticker): r.forecast for r in forecasts.forecast_returns(panel, 3, 100).collect()}
    assert found == expected and len(found) > 1000
    earlier = forecasts.forecast_returns(panel.where(F.col("date") < DATES[60]), 3, 100).collect()
    assert earlier and all(r.forecast == pytest.approx(found[r.date, r.ticker]) for r in earlier)


def test_a_fit_needs_varied_examples(panel):
    flat = panel.where("ticker in ('FLAT', 'STEP')").withColumn("ret", F.lit(0.001))
    assert forecasts.forecast_returns(flat, 3, 10).isEmpty()
    assert forecasts.forecast_book(panel.limit(0)).isEmpty()


@pytest.mark.parametrize("tickers, dates", [(1, 20), (40, 20), (300, 60)])
def test_no_other_weights_have_less_variance(tickers, dates):
    rng = np.random.default_rng(tickers)
    returns = rng.normal(0, 0.05, dates) * rng.uniform(-0.2, 3, (tickers, 1)) + rng.normal(
        0, 1, (tickers, dates)) * rng.uniform(0.001, 0.05, (tickers, 1))
    weights, deviation = least_variance_weights(returns)
    shrunk = np.cov(returns).reshape(tickers, tickers) / 2
    shrunk += np.diag(np.diag(shrunk))
    variance = weights @ shrunk @ weights
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1) and deviation**2 == pytest.approx(variance)
    # Least exactly if no ticker's marginal variance is below that of the book.
    assert (shrunk @ weights).min() >= variance * (1 - 1e-9)
    assert tickers == 1 or (weights == 0).any()


def test_months_hold_tickers_with_a_whole_look_back(panel, wide):
    found = minimum_variance_books(panel, dates=40).toPandas()
    firsts = [k for k, date in enumerate(DATES) if date.day == 1 and k >= 40]
    assert sorted(set(found["date"])) == [DATES[k] for k in firsts] and len(firsts) == 3
    for k in firsts:
        before = wide.iloc[k - 40:k]
        eligible = before.columns[before.notna().all() & (before.max() > before.min())]
        assert sorted(found.loc[found["date"] == DATES[k], "ticker"]) == sorted(eligible)
    assert minimum_variance_books(panel, dates=500).isEmpty()
