"""Correcting stored bars: a fresh download replaces what the vendor has revised.

Ordinary ingestion only inserts. Here the vendor's final bar of every
(ticker, date) takes the place of all stored rows of that key. The bar table
is plain Parquet with one folder per month, so only months in which something
changes are rewritten, by Spark's dynamic partition overwrite; a second run of
the same download finds nothing to change and writes nothing.

A run can be stopped at any point and started again. The new months are
complete in a table aside before the first stored one is replaced, so a run
that finds such a table only has to put its months in place.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.functions.columns import nan_to_null
from factorframe.schemas import BAR_SCHEMA, PRICE_FIELDS
from factorframe.sources.ingest import stage_bars, stage_name
from factorframe.sources.landed import normalize_bars
from factorframe.sources.months import read_months, with_month, write_months
from factorframe.sources.store import TableStore

log = logging.getLogger(__name__)

KEY = ("ticker", "date")

# What makes one copy of a day's bar more final than another, most telling first.
FINAL_BAR_ORDER = ("volume", "trade_count", "vwap", "close", "high", "low", "open")

_NULL, _NAN, _NUMBER = 0, 1, 2


def create_monthly_table(path: str, bars: DataFrame) -> None:
    """Write ``bars`` to a new table with one folder per month of ``date``."""
    write_months(with_month(bars), path)


def read_monthly_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's bars; ``month``, the first day of each bar's month, comes last."""
    return read_months(spark, path, BAR_SCHEMA)


def _comparable(column: str) -> Column:
    kind = F.when(F.col(column).isNull(), _NULL).when(F.isnan(column), _NAN).otherwise(_NUMBER)
    return F.struct(kind.alias("kind"), nan_to_null(column).alias("number")).alias(column)


def final_bars(bars: DataFrame) -> DataFrame:
    """The final bar of every (ticker, date): that with the greatest values in FINAL_BAR_ORDER.

    In this order null comes lowest, then NaN, then numbers. The bar is
    returned whole, as it came; the order of arrival doesn't matter. Each task
    reduces a bar sent many times to one row before the shuffle.
    """
    best = bars.where(F.col("ticker").isNotNull() & F.col("date").isNotNull()).groupBy(*KEY).agg(
        F.max(F.struct(*map(_comparable, FINAL_BAR_ORDER))).alias("best"))
    return best.select(*KEY, *(
        F.when(F.col(f"best.{c}.kind") == _NAN, F.lit(float("nan"))).otherwise(F.col(f"best.{c}.number")).alias(c)
        for c in PRICE_FIELDS))


def changed_bars(final: DataFrame, stored: DataFrame) -> DataFrame:
    """The final bars that ``stored`` doesn't hold exactly once as they are.

    ``change`` is 'replaced' where the key is stored, else 'added'.
    """
    values = F.struct(*PRICE_FIELDS)
    held = stored.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_copies"), F.min(values).alias("_held"))
    compared = final.join(held, list(KEY), "left")
    unchanged = (F.col("_copies") == 1) & F.col("_held").eqNullSafe(values)
    change = F.when(F.col("_copies").isNull(), "added").otherwise("replaced").alias("change")
    return compared.where(~F.coalesce(unchanged, F.lit(False))).select(*final.columns, change)


@dataclass
class RedownloadResult:
    """Numbers of keys whose stored rows were replaced, or that are new, and the archived raw batch."""

    replaced: int
    added: int
    archived_stage: str


def redownload_bars(store: TableStore, table_path: str, landed: DataFrame, universe: DataFrame, interval: str = "daily",
                    start=None, end=None) -> RedownloadResult:
    """Replace stored bars by the final landed ones of universe tickers in [start, end], and add missing ones.

    ``table_path`` holds the bars by month (``create_monthly_table``).
    ``store`` keeps the staged batch, as for ``ingest_bars``, and the list of
    changes; both are archived at the end. Other stored rows stay as they
    are, repeats and null tickers included.
    """
    spark, stage = store.spark, stage_name(interval, start, end)
    batch = normalize_bars(stage_bars(store, landed, universe, interval, start, end))
    changes_table, months_table = f"changes_of_{stage}", f"months_of_{stage}"
    stored = read_monthly_table(spark, table_path)
    if not store.exists(changes_table):
        first, last = batch.agg(F.min("date"), F.max("date")).first()
        within = stored.where(F.col("month").between(F.trunc(F.lit(first), "month"), F.lit(last))
                              & F.col("date").between(F.lit(first), F.lit(last)))
        store.write_table(changes_table, with_month(changed_bars(final_bars(batch), within)))
    changes = store.read_table(changes_table)
    if not store.exists(months_table):
        # One row per calendar month.
        months = [row.month for row in changes.select("month").distinct().collect()]
        kept = stored.where(F.col("month").isin(months)).join(changes.select(*KEY), list(KEY), "left_anti")
        store.write_table(months_table, kept.unionByName(changes.drop("change")))
    write_months(store.read_table(months_table), table_path, replace=True)
    counts = {row.change: row["count"] for row in changes.groupBy("change").count().collect()}
    result = RedownloadResult(counts.get("replaced", 0), counts.get("added", 0), store.archive(stage))
    store.archive(changes_table)
    store.archive(months_table)
    log.info("replaced %d keys of %s and added %d", result.replaced, table_path, result.added)
    return result
