"""What a book has to trade from one of its dates to the next, and what that costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Cost of trading, as a share of the value traded.
COST_RATE = 0.001


def rebalances(book: DataFrame, carried: str | Column = "weight", by: tuple[str, ...] = ()) -> DataFrame:
    """Weight of every ticker before and after each of the book's dates: *by, date, ticker, old_weight, new_weight.

    ``carried`` is what a position has become when the book's next date
    comes; by default its weight is unchanged. A ticker has a row on each date
    on which it is held, and one with new_weight 0 on the date after it has
    left the book. Before its first date a book holds nothing. With ``by``,
    several books are compared side by side.
    """
    dates = book.select(*by, "date").distinct()
    each_book = Window.partitionBy(*by).orderBy("date")
    # One row per date and book.
    numbered = F.broadcast(dates.withColumns({"_no": F.row_number().over(each_book),
                                              "_next_date": F.lead("date").over(each_book)}))
    held = book.select(*by, "date", "ticker", "weight", (F.col(carried) if isinstance(carried, str) else carried).alias(
        "_carried")).join(numbered, [*by, "date"])
    series = Window.partitionBy(*by, "ticker").orderBy("date")
    held = held.withColumns({"_last_no": F.lag("_no").over(series), "_last_carried": F.lag("_carried").over(series),
                             "_later_no": F.lead("_no").over(series)})
    old = F.when(F.col("_last_no") == F.col("_no") - 1, F.col("_last_carried")).otherwise(F.lit(0.0))
    kept = F.struct(F.col("date").alias("day"), old.alias("old_weight"), F.col("weight").alias("new_weight"))
    closed = F.when(F.col("_next_date").isNotNull() & (F.coalesce("_later_no", F.lit(0)) != F.col("_no") + 1), F.struct(
        F.col("_next_date").alias("day"), F.col("_carried").alias("old_weight"), F.lit(0.0).alias("new_weight")))
    return held.select(*by, "ticker", F.inline(F.array_compact(F.array(kept, closed)))).select(
        *by, F.col("day").alias("date"), "ticker", "old_weight", "new_weight")


def rebalance_trades(book: DataFrame) -> DataFrame:
    """Trades that turn each book into the next: date, ticker, old_weight, new_weight, trade.

    Tickers whose weight stays the same have no row.
    """
    trade = F.col("new_weight") - F.col("old_weight")
    return rebalances(book).where("new_weight != old_weight").withColumn("trade", trade)


def returns_after_costs(positions: DataFrame, by: tuple[str, ...] = (), cost_rate: float = COST_RATE) -> DataFrame:
    """Per date: turnover, portfolio_ret, net_ret and net_cumprod of positions (*by, date, ticker, weight, ret).

    Between two dates a position drifts with its own return relative to the
    portfolio's, so the turnover counts what must really be traded. A
    portfolio that has lost everything holds nothing afterwards.
    """
    per_date = positions.groupBy(*by, "date").agg(
        F.coalesce(F.sum(F.col("weight") * F.col("ret")), F.lit(0.0)).alias("portfolio_ret"))
    growth = 1 + F.col("portfolio_ret")
    drifted = F.when(growth > 0, F.col("weight") * (1 + F.coalesce("ret", F.lit(0.0))) / growth).otherwise(F.lit(0.0))
    # One row per date and book.
    with_drift = positions.join(F.broadcast(per_date), [*by, "date"]).withColumn("drifted", drifted)
    turnover = rebalances(with_drift, "drifted", by).groupBy(*by, "date").agg(
        F.sum(F.abs(F.col("new_weight") - F.col("old_weight"))).alias("turnover"))
    net = turnover.join(per_date, [*by, "date"]).withColumn(
        "net_ret", F.col("portfolio_ret") - cost_rate * F.col("turnover"))
    through = Window.partitionBy(*by).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return net.select(*by, "date", "turnover", "portfolio_ret", "net_ret",
                      (F.product(1 + F.col("net_ret")).over(through) - 1).alias("net_cumprod"))
