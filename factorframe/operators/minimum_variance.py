"""Long-only portfolios with the least expected variance, one per month.

Spark cuts each ticker's series into the look-backs of the months and gives
each month to a task of its own; weights of one month depend on all of its
tickers. The task never builds the covariance matrix: with T dates and N
tickers it holds the N x T returns and solves systems of size T.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.operators.panel import trading_calendar

# Weights are solved for in Python workers, which need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOOKBACK_DATES = 230
# Share of the sample covariances that is kept; variances are kept whole.
KEPT_COVARIANCE = 0.5

# Exchanges of many tickers at once that may fail to help before tickers are exchanged one by one.
_PATIENCE = 5


def least_variance_weights(returns: np.ndarray, kept: float = KEPT_COVARIANCE) -> tuple[np.ndarray, float]:
    """Weights of 0 or more that sum to 1 with the least variance, and its square root.

    ``returns`` has a row per ticker, none constant. Covariances are shrunk to
    ``kept`` times their sample value, below 1, so the solution is unique. A set of
    held tickers is solved exactly; tickers with a negative weight leave it
    and those that would lower the variance enter, until there are none.
    """
    centred = (returns - returns.mean(axis=1, keepdims=True)) / np.sqrt(returns.shape[1] - 1)
    variances = (centred**2).sum(axis=1)
    # In units of each ticker's own deviation: V = (1 - kept) I + kept Z Z'.
    deviations = np.sqrt(variances)
    z, target = centred / deviations[:, None], deviations.min() / deviations
    held, fewest, patience = np.ones(len(z), bool), len(z) + 1, _PATIENCE
    while True:
        part = z[held]
        inner = np.eye(z.shape[1]) * (1 - kept) / kept + part.T @ part
        solved = np.zeros(len(z))
        solved[held] = (target[held] - part @ np.linalg.solve(inner, part.T @ target[held])) / (1 - kept)
        gradient = (1 - kept) * solved + kept * (z @ (z.T @ solved)) - target
        wrong = np.where(held, solved < 0, gradient < -1e-12)
        count = int(wrong.sum())
        if count == 0:
            break
        if count < fewest:
            fewest, patience = count, _PATIENCE
        elif patience > 0:
            patience -= 1
        else:
            # Exchanging only the last one always ends.
            wrong[:np.flatnonzero(wrong)[-1]] = False
        held ^= wrong
    weights = solved / deviations
    weights /= weights.sum()
    variance = (1 - kept) * (weights**2 @ variances) + kept * ((weights @ centred)**2).sum()
    return weights, float(np.sqrt(variance))


def _month_book(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("ticker")
    weights, deviation = least_variance_weights(np.stack(rows["rets"].to_list()))
    return pd.DataFrame({"date": key[0], "ticker": rows["ticker"], "weight": weights, "book_sd": deviation})


def minimum_variance_books(panel: DataFrame, dates: int = LOOKBACK_DATES) -> DataFrame:
    """The book of each month's first trading date: date, ticker, weight, book_sd.

    Tickers with a return on each of the ``dates`` trading dates before it are
    eligible, unless all are equal; each has a row, with weight 0 if not held.
    Months without eligible tickers, or with too few dates before them, are absent.
    """
    calendar = trading_calendar(panel)
    # One row per month.
    months = calendar.groupBy(F.trunc("date", "month")).agg(
        F.min("date").alias("date"), F.min("date_idx").alias("date_idx")).where(F.col("date_idx") > dates).select(
        "date", "date_idx").collect()
    if not months:
        return panel.sparkSession.createDataFrame([], "date date, ticker string, weight double, book_sd double")
    starts = F.array(*[F.struct(F.lit(m.date).alias("date"), F.lit(m.date_idx).alias("at")) for m in months])
    # One row per ticker, as long as the calendar.
    series = panel.where(F.abs("ret") < float("inf")).join(calendar, "date").groupBy("ticker").agg(
        F.array_sort(F.collect_list(F.struct("date_idx", "ret"))).alias("series")).where(F.size("series") >= dates)
    before = F.filter("series", lambda s: (s["date_idx"] >= F.col("month.at") - dates) & (s["date_idx"] < F.col("month.at")))
    eligible = series.withColumn("month", F.explode(starts)).select(
        F.col("month.date").alias("date"), "ticker", F.transform(before, lambda s: s["ret"]).alias("rets")).where(
        (F.size("rets") == dates) & (F.array_min("rets") < F.array_max("rets")))
    return eligible.groupBy("date").applyInPandas(
        _month_book, "date date, ticker string, weight double, book_sd double")
