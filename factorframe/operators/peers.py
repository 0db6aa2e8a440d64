"""Closest peers: for each ticker, those whose returns move most like its own.

Every ticker is compared with every other, but no row is ever made for a pair
and date. Tickers are dealt into blocks of bounded size; a task takes two
blocks, computes all correlations between them as matrix products, and returns
only each ticker's best few. The best of all are among the best of each block.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorframe.operators.panel import trading_calendar

# The comparison runs in Python workers, which need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Common dates that a correlation needs: about a trading year, as the momentum signal does.
MIN_COMMON_DATES = 230
PEERS = 10
# Tickers per block. A task holds two blocks of one number per ticker and date, about 80 MB for 20 years.
BLOCK = 512

# Correlations that differ by less are equal.
_DECIMALS = 10
# Below this share of a ticker's squares, its variance on common dates is computed anew, without cancellation.
_UNSURE = 1e-6

_FOUND = "ticker string, peer string, n_dates long, corr double"


def _matrix(rows: pd.DataFrame, dates: int) -> tuple[np.ndarray, np.ndarray]:
    """Returns by ticker and date, less the ticker's median, with 0 where there is none; and where there is one."""
    values, present = np.zeros((len(rows), dates)), np.zeros((len(rows), dates))
    for k, (at, rets) in enumerate(zip(rows["at"], rows["rets"])):
        values[k, at] = rets - np.median(rets)
        present[k, at] = 1
    return values, present


def correlations(x: np.ndarray, in_x: np.ndarray, y: np.ndarray, in_y: np.ndarray,
                 min_dates: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of each row of x with each of y over common dates, and their number.

    NaN where there are fewer than ``min_dates`` or either row is constant on them.
    """
    n = in_x @ in_y.T
    enough = n >= min_dates
    sum_x, sum_y = x @ in_y.T, in_x @ y.T
    squares_x, squares_y = (x * x) @ in_y.T, in_x @ (y * y).T
    with np.errstate(invalid="ignore", divide="ignore"):
        var_x, var_y = squares_x - sum_x**2 / n, squares_y - sum_y**2 / n
        corr = (x @ y.T - sum_x * sum_y / n) / np.sqrt(var_x * var_y)
        unsure = enough & ~((var_x > _UNSURE * squares_x) & (var_y > _UNSURE * squares_y))
    for i, j in zip(*np.nonzero(unsure)):
        common = (in_x[i] > 0) & (in_y[j] > 0)
        a, b = x[i, common], y[j, common]
        if np.ptp(a) > 0 and np.ptp(b) > 0:
            a, b = a - a.mean(), b - b.mean()
            corr[i, j] = a @ b / math.sqrt((a @ a) * (b @ b))
        else:
            corr[i, j] = np.nan
    return np.where(enough, np.clip(corr, -1, 1), np.nan), n.astype(np.int64)


def _best(names: np.ndarray, others: np.ndarray, corr: np.ndarray, n: np.ndarray, count: int) -> Iterator[tuple]:
    """The ``count`` best of ``others`` for each name; ``others`` are in the order of their names."""
    for name, row, dates in zip(names, corr, n):
        order = np.argsort(-np.round(row, _DECIMALS), kind="stable")[:count]
        yield from ((name, others[j], dates[j], row[j]) for j in order if not np.isnan(row[j]))


def closest_peers(panel: DataFrame, count: int = PEERS, min_dates: int = MIN_COMMON_DATES,
                  block: int = BLOCK) -> DataFrame:
    """Each ticker's ``count`` closest peers: ticker, peer, peer_rank, n_dates, corr.

    corr is the correlation of both tickers' ``ret`` over the n_dates on which
    both have one. Pairs with fewer than ``min_dates`` of them, or with a
    ticker whose return never changes on them, don't count. Equal correlations
    rank by the peer's name. Tickers without a peer are absent.
    """
    dated = panel.where(F.col("ret").isNotNull()).join(trading_calendar(panel), "date")
    # One row per ticker, as long as the calendar.
    series = dated.groupBy("ticker").agg(F.array_sort(F.collect_list(F.struct("date_idx", "ret"))).alias("series")).where(
        F.size("series") >= min_dates)
    blocks = max(1, math.ceil(panel.select("ticker").distinct().count() / block))
    own = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    dealt = series.select("ticker", F.transform("series", lambda s: s["date_idx"] - 1).alias("at"),
                          F.col("series.ret").alias("rets"), own.alias("own")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = dealt.select("ticker", "at", "rets", "own", F.least("own", "other").alias("low"),
                         F.greatest("own", "other").alias("high"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low, high = key
        # Python orders text by code point.
        rows = rows.iloc[sorted(range(len(rows)), key=rows["ticker"].tolist().__getitem__)]
        dates = max(at[-1] for at in rows["at"]) + 1
        left, right = rows[rows["own"] == low], rows[rows["own"] == high]
        x, in_x = _matrix(left, dates)
        y, in_y = (x, in_x) if low == high else _matrix(right, dates)
        corr, n = correlations(x, in_x, y, in_y, min_dates)
        names, others = left["ticker"].to_numpy(), right["ticker"].to_numpy()
        if low == high:
            # Both directions of a pair get the same value; a ticker is no peer of its own.
            corr = np.triu(corr, 1) + np.triu(corr, 1).T
            np.fill_diagonal(corr, np.nan)
            found = list(_best(names, others, corr, n, count))
        else:
            found = [*_best(names, others, corr, n, count), *_best(others, names, corr.T, n.T, count)]
        return pd.DataFrame(found, columns=["ticker", "peer", "n_dates", "corr"])

    found = pairs.groupBy("low", "high").applyInPandas(compare, _FOUND)
    place = F.row_number().over(Window.partitionBy("ticker").orderBy(F.round("corr", _DECIMALS).desc(), "peer"))
    return found.withColumn("peer_rank", place).where(F.col("peer_rank") <= count).select(
        "ticker", "peer", "peer_rank", "n_dates", "corr")
