"""Turning a book of signed weights into per-date and cumulative returns.

A weight dated t earns the return of t. Positions are joined to returns on
(date, ticker); the per-date sum is a partial aggregate, after which only one
row per date remains, so the cumulative windows run on a table whose size is
the number of dates, never the number of positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorframe.functions.columns import log_return


def position_returns(returns: DataFrame, book: DataFrame) -> DataFrame:
    """Inner join of returns and book on (date, ticker), with weight * ret.

    One row per book row that has a return row; a book row repeated twice
    joins twice. weighted_ret is null when ret or weight is null.
    """
    rets = returns.select("date", "ticker", "ret")
    joined = rets.join(book.select("date", "ticker", "weight"), ["date", "ticker"], "inner")
    return joined.select(
        "date", "ticker", "ret", "weight", (F.col("weight") * F.col("ret")).alias("weighted_ret")
    )


def portfolio_returns(positions: DataFrame) -> DataFrame:
    """Per date: sum of the non-null weighted returns, 0 when all are null.

    Positions without a return add nothing and the others are not rescaled.
    The column keeps its historical name, weighted_ret_mean, though it is a
    sum.
    """
    return positions.groupBy("date").agg(
        F.coalesce(F.sum("weighted_ret"), F.lit(0.0)).alias("weighted_ret_mean")
    )


def _through_date() -> Window:
    # One row per date: the single-partition frame holds one row per date.
    return Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def compound_returns(per_date: DataFrame, ret_col: str = "portfolio_ret") -> DataFrame:
    """Add cumprod = product of (1 + r) over this and earlier dates, minus 1.

    It continues through returns at or below -1.
    """
    return per_date.withColumn(
        "cumprod", F.product(F.lit(1.0) + F.col(ret_col)).over(_through_date()) - F.lit(1.0)
    )


def cumulative_log_returns(per_date: DataFrame, ret_col: str = "portfolio_ret") -> DataFrame:
    """Add portfolio_logret = ln(1 + r) and its running sum, cumsum.

    The log return is null when r <= -1; from the first such date on, cumsum
    stays null, since no later sum of logs is meaningful.
    """
    w = _through_date()
    logret = log_return(ret_col)
    undefined = F.sum(logret.isNull().cast("int")).over(w)
    running = F.sum(logret).over(w)
    return per_date.withColumns({"portfolio_logret": logret, "cumsum": F.when(undefined == 0, running)})


def weighted_positions(positions: DataFrame) -> DataFrame:
    """Positions that already carry their return: add weighted_ret = weight * ret."""
    return positions.select(
        "date", "ticker", "ret", "weight", (F.col("weight") * F.col("ret")).alias("weighted_ret")
    )


def pnl(book: DataFrame, returns: DataFrame) -> DataFrame:
    """Profit and loss of a book against a returns panel, one row per date.

    Columns: date, weighted_ret_mean, portfolio_ret, portfolio_logret,
    cumprod, cumsum. Dates without a joined position are absent.
    """
    return _accumulate(portfolio_returns(position_returns(returns, book)))


def pnl_of_positions(positions: DataFrame) -> DataFrame:
    """As ``pnl`` for positions (date, ticker, weight, ret) already joined."""
    return _accumulate(portfolio_returns(weighted_positions(positions)))


def _accumulate(per_date: DataFrame) -> DataFrame:
    per_date = per_date.withColumn("portfolio_ret", F.col("weighted_ret_mean"))
    out = cumulative_log_returns(compound_returns(per_date))
    return out.select(
        "date", "weighted_ret_mean", "portfolio_ret", "portfolio_logret", "cumprod", "cumsum"
    )


def performance(returns: DataFrame, strategies: tuple[str, ...]) -> DataFrame:
    """Return, risk and drawdown of each strategy from its returns per date (strategy, date, portfolio_ret).

    Columns: strategy, n_dates, total_ret, mean_ret, sd_ret (of a sample),
    sharpe (their quotient, not annualised) and max_drawdown, the greatest
    fall from the highest wealth so far, the starting one included. Every
    name in ``strategies`` has a row; without dates all but n_dates is null.
    """
    through = Window.partitionBy("strategy").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wealth = returns.withColumn("wealth", F.product(1 + F.col("portfolio_ret")).over(through))
    peak = F.greatest(F.lit(1.0), F.max("wealth").over(through))
    found = wealth.withColumn("drawdown", 1 - F.col("wealth") / peak).groupBy("strategy").agg(
        F.count(F.lit(1)).alias("n_dates"), (F.max_by("wealth", "date") - 1).alias("total_ret"),
        F.mean("portfolio_ret").alias("mean_ret"), F.stddev_samp("portfolio_ret").alias("sd_ret"),
        F.max("drawdown").alias("max_drawdown"))
    every = returns.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, strategies))).alias("strategy"))
    return every.join(F.broadcast(found), "strategy", "left").select(
        "strategy", F.coalesce("n_dates", F.lit(0).cast("long")).alias("n_dates"), "total_ret", "mean_ret", "sd_ret",
        F.try_divide("mean_ret", "sd_ret").alias("sharpe"), "max_drawdown")
