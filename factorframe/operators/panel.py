"""Operators on a long panel of bars keyed by (ticker, date).

All functions are DataFrame -> DataFrame transforms that trigger no action,
so they chain with ``df.transform`` and Catalyst plans the whole chain at once.

Partitioning: cleaning aggregates on (ticker, date) with a map-side partial
aggregate, which also spreads a ticker whose bars arrive many times over many
tasks; the per-ticker return window then shuffles the cleaned panel once by
ticker. A ticker's series is bounded by the number of trading dates, so no
window partition grows with the size of the data set.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorframe.functions.columns import nan_to_null, simple_return

DateLike = dt.date | str | None

_KEY = ("ticker", "date")

# Columns whose nulls one long can mark.
_MASK_BITS = 62


def _date_lit(d: DateLike) -> Column:
    return F.lit(d).cast("date") if isinstance(d, str) else F.lit(d)


def filter_date_range(df: DataFrame, start: DateLike = None, end: DateLike = None,
                      date_col: str = "date") -> DataFrame:
    """Rows with start <= date <= end, both inclusive; None leaves a side open.

    A null date never qualifies. Placed before any per-ticker window, the
    predicate reaches the Parquet scan as a pushed filter.
    """
    cond = F.col(date_col).isNotNull()
    if start is not None:
        cond = cond & (F.col(date_col) >= _date_lit(start))
    if end is not None:
        cond = cond & (F.col(date_col) <= _date_lit(end))
    return df.where(cond)


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column; NaN counts as a value and is kept.

    ``DataFrame.na.drop`` would also drop NaN, so the predicate is spelled out.
    """
    cond = F.lit(True)
    for c in df.columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def unique_bars(df: DataFrame, key: tuple[str, ...] = _KEY) -> DataFrame:
    """One row per key: exact repeats count once, conflicting keys are dropped.

    Rows with a null in the key are dropped. A key whose rows are all equal
    (NaN equals NaN, null equals null) keeps that row; a key with two or more
    distinct rows is ambiguous and removed entirely.

    One hash aggregate per key keeps the smallest and largest value of every
    column, and of a number whose bits say which columns are null: the rows
    agree exactly when all of these pairs are equal. Each map task combines its
    own copies before the shuffle; a bar re-sent thousands of times costs one
    shuffled row per task rather than one per copy.
    """
    values = [c for c in df.columns if c not in key]
    keyed = df.where(_all_not_null(key)) if key else df
    if not values:
        return keyed.dropDuplicates(list(key))
    compared = {f"{i}": F.col(c) for i, c in enumerate(values)}
    for k in range(0, len(values), _MASK_BITS):
        bits = [F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
                for i, c in enumerate(values[k:k + _MASK_BITS])]
        compared[f"nulls{k}"] = reduce(Column.bitwiseOR, bits)
    grouped = keyed.groupBy(*key).agg(*[
        pick(column).alias(f"{end}{name}") for name, column in compared.items()
        for pick, end in ((F.min, "_lo"), (F.max, "_hi"))])
    agree = reduce(and_, (F.col(f"_lo{name}").eqNullSafe(F.col(f"_hi{name}")) for name in compared))
    return grouped.where(agree).select(*key, *[F.col(f"_lo{i}").alias(c) for i, c in enumerate(values)])


def _all_not_null(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def with_returns(df: DataFrame, nan_as_null: bool = True, close_col: str = "close",
                 ret_col: str = "ret") -> DataFrame:
    """Add the simple return of each row against the ticker's previous row.

    Per ticker in date order, c is the latest close at or before the row that
    is not null (nor NaN when ``nan_as_null``), p is c of the previous row,
    and ret = c / p - 1, null when c or p is null or p is zero. The first row
    of every ticker has a null return, and a return may span missing dates.
    With ``nan_as_null`` a NaN close is shown as null.
    """
    wt = Window.partitionBy("ticker").orderBy("date")
    running = wt.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    close = nan_to_null(close_col) if nan_as_null else F.col(close_col)
    carried = F.last(close, ignorenulls=True).over(running)
    out = df.withColumns({close_col: close, "_c": carried})
    return out.withColumn(ret_col, simple_return("_c", F.lag("_c", 1).over(wt))).drop("_c")


def with_returns_from(panel: DataFrame, start: DateLike, ret_col: str = "ret_from") -> DataFrame:
    """Add the return each row would have if the panel started at ``start``.

    Equal to recomputing returns on the rows dated ``start`` or later: only
    closes from ``start`` on are carried, so a ticker's first row from
    ``start`` has a null return, as do rows before any close in range. Rows
    before ``start`` get null. It is computed in the same per-ticker window
    as ``ret``, so a panel serves a later returns range without a second
    pass. ``panel`` must still hold its (NaN-free) ``close``.
    """
    wt = Window.partitionBy("ticker").orderBy("date")
    running = wt.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_range = F.col("date") >= _date_lit(start)
    carried = F.last(F.when(in_range, F.col("close")), ignorenulls=True).over(running)
    out = panel.withColumn("_cr", carried)
    ret = F.when(in_range, simple_return("_cr", F.lag("_cr", 1).over(wt)))
    return out.withColumn(ret_col, ret).drop("_cr")


def load_returns(bars: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Stored bars in [start, end] with each row's simple return.

    Null keys are dropped and repeated keys resolved by ``unique_bars``; the
    date range is applied before returns, so each ticker's first row in range
    has a null return even when earlier bars exist.
    """
    ranged = filter_date_range(bars, start, end)
    cols = bars.columns
    return with_returns(unique_bars(ranged)).select(*cols, "ret")


def trading_calendar(panel: DataFrame) -> DataFrame:
    """Distinct dates of the panel numbered 1, 2, ... in ascending order.

    The distinct step is a partial aggregate; only the distinct dates (one per
    trading day, a few thousand over decades) reach the single-partition
    numbering window.
    """
    dates = panel.where(F.col("date").isNotNull()).select("date").distinct()
    numbered = dates.select(
        "date", F.row_number().over(Window.orderBy("date")).cast("int").alias("date_idx")
    )
    # One row per trading date: a few thousand rows over decades of history,
    # whatever the number of tickers, so it is always safe to broadcast.
    return F.broadcast(numbered)


def resample_monthly(panel: DataFrame) -> DataFrame:
    """Each ticker's last observed date in every calendar month and its close.

    The close is that row's close even when it is null. Output columns:
    date, ticker, close.
    """
    month = F.trunc("date", "month")
    return panel.groupBy("ticker", month.alias("_m")).agg(
        F.max("date").alias("date"), F.max_by("close", "date").alias("close")
    ).select("date", "ticker", "close")


def sort_panel(df: DataFrame) -> DataFrame:
    """Rows ordered by ticker, then date, ascending (a global sort)."""
    return df.orderBy(F.col("ticker").asc(), F.col("date").asc())
