"""Forecasts of the next return, learned from past dates only.

For every date a regression is fitted to all earlier examples: the return of a
ticker on a date against its log returns on the dates before. Fitting needs
only sums of products. Each task adds up those of its own tickers by date;
sums of all earlier dates follow by adding up one small matrix per date, so no
example is read twice however many dates there are.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorframe.functions.columns import log_return
from factorframe.operators.deciles import STRATEGY_LEGS, long_short_deciles
from factorframe.operators.panel import trading_calendar

# The sums are taken in Python workers, which need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LAGS = 22
# Earlier examples that a fit needs: about a trading year.
MIN_EXAMPLES = 230

# Examples whose products are held at a time, about 10 MB.
_CHUNK = 2000
# A lag explained by the others up to this share of its variance has no coefficient of its own.
_COLLINEAR = 1e-10

_SUMS = "date_idx int, sums array<double>"


def examples(panel: DataFrame, lags: int = LAGS) -> DataFrame:
    """Rows whose ticker has a log return on each of the ``lags`` previous calendar dates.

    Columns: date, date_idx, ticker, ret, and ``past``, those log returns from the oldest on.
    """
    finite = panel.where(F.abs("ret") < float("inf")).select("ticker", "date", "ret", log_return("ret").alias("logret"))
    before = Window.partitionBy("ticker").orderBy("date_idx").rangeBetween(-lags, -1)
    return finite.join(trading_calendar(panel), "date").withColumn("past", F.collect_list("logret").over(before)).where(
        F.size("past") == lags).select("date", "date_idx", "ticker", "ret", "past")


def _sums_by_date(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per date, the summed products of (1, past, ret) with themselves; one matrix per date is held."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        batch = batch.sort_values("date_idx", kind="stable")
        for k in range(0, len(batch), _CHUNK):
            part = batch.iloc[k:k + _CHUNK]
            rows = np.column_stack([np.ones(len(part)), np.stack(part["past"].to_list()), part["ret"]])
            dates, starts = np.unique(part["date_idx"], return_index=True)
            for date, sums in zip(dates.tolist(), np.add.reduceat(rows[:, :, None] * rows[:, None, :], starts)):
                totals[date] = totals[date] + sums if date in totals else sums
    yield pd.DataFrame({"date_idx": list(totals), "sums": [sums.ravel() for sums in totals.values()]})


def _added(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"date_idx": [key[0]], "sums": [np.sum(np.stack(rows["sums"].to_list()), axis=0)]})


def fit_sums(sums: np.ndarray, min_examples: int = MIN_EXAMPLES) -> np.ndarray | None:
    """Intercept and coefficients of least squares from summed products; None if they aren't determined."""
    n, means = sums[0, 0], sums[0, 1:] / max(sums[0, 0], 1)
    if n < min_examples:
        return None
    spread = sums[1:, 1:] - n * np.outer(means, means)
    variances = np.diag(spread)[:-1]
    if np.any(variances <= _COLLINEAR * np.diag(sums)[1:-1]):
        return None
    scale = np.sqrt(variances)
    related = spread[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(related)[0] < _COLLINEAR:
        return None
    slopes = np.linalg.solve(related, spread[:-1, -1] / scale) / scale
    return np.concatenate([[means[-1] - means[:-1] @ slopes], slopes])


def forecast_returns(panel: DataFrame, lags: int = LAGS, min_examples: int = MIN_EXAMPLES) -> DataFrame:
    """Forecast of each example's return by the fit to all examples of earlier dates: date, ticker, forecast.

    Dates with fewer than ``min_examples`` earlier examples, or whose fit
    leaves a coefficient undetermined, have no rows. Later bars never change a forecast.
    """
    found = examples(panel, lags)

    def fit_dates(rows: pd.DataFrame) -> pd.DataFrame:
        rows, earlier, fits = rows.sort_values("date_idx"), np.zeros((lags + 2, lags + 2)), []
        for date, sums in zip(rows["date_idx"], rows["sums"]):
            fit = fit_sums(earlier, min_examples)
            if fit is not None:
                fits.append((date, fit[0], fit[1:]))
            earlier = earlier + np.reshape(sums, earlier.shape)
        return pd.DataFrame(fits, columns=["date_idx", "intercept", "slopes"])

    by_date = found.select("date_idx", "past", "ret").mapInPandas(_sums_by_date, _SUMS).groupBy("date_idx").applyInPandas(
        _added, _SUMS)
    # One row per trading date.
    fits = by_date.groupBy().applyInPandas(fit_dates, "date_idx int, intercept double, slopes array<double>")
    products = F.zip_with("slopes", "past", lambda slope, value: slope * value)
    return found.join(F.broadcast(fits), "date_idx").select(
        "date", "ticker", F.aggregate(products, F.col("intercept"), lambda total, value: total + value).alias("forecast"))


def forecast_book(panel: DataFrame, lags: int = LAGS, min_examples: int = MIN_EXAMPLES) -> DataFrame:
    """Long the decile with the highest forecasts, short the lowest: date, ticker, forecast, weight."""
    book = long_short_deciles(forecast_returns(panel, lags, min_examples), "forecast", *STRATEGY_LEGS["momentum"],
                              keep=("forecast",))
    return book.select("date", "ticker", "forecast", "weight")
