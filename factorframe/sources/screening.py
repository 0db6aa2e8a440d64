"""Screening landed bars before they are stored.

A vendor sends a day's bar many times as it grows, and now and then a broken
one. Screening tells every landed bar apart: at most one sound bar per
(ticker, date) is stored, broken ones go to a quarantine table where they can be
looked into, and the screened batch is kept as a record that accounts for
every landed row.

The record is written before anything is stored, and both appends carry the
id of the staged batch. A run that was stopped can be started again: it finds
the record, and appends only what is still missing.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorframe.schemas import BAR_SCHEMA
from factorframe.sources.ingest import BAR_CLUSTER, bounded_to_batch, core_table, stage_bars, stage_name
from factorframe.sources.landed import normalize_bars
from factorframe.sources.redownload import final_bars
from factorframe.sources.store import TableStore

log = logging.getLogger(__name__)

BROKEN, KNOWN, SUPERSEDED, STORED = "broken", "known", "superseded", "stored"


def is_sound(bar_prices: tuple[str, ...] = ("open", "high", "low", "close")) -> Column:
    """All four prices are numbers above 0, and open and close lie between low and high."""
    numbers = reduce(and_, (F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) > 0) for c in bar_prices))
    opened, high, low, close = map(F.col, bar_prices)
    return F.coalesce(numbers & opened.between(low, high) & close.between(low, high), F.lit(False))


def screen_bars(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Every distinct bar of ``batch`` with its number of copies and a status, the first that fits.

    broken: a price is missing, not above 0 or outside low to high; known:
    ``stored`` has the (ticker, date); superseded: another sound bar of the
    (ticker, date) is more final; stored: all others, at most one per key.
    Both inputs have the stored form. The order of arrival doesn't matter.
    """
    names = BAR_SCHEMA.names
    landed = batch.select(*names, F.lit(1).alias("copies"), F.lit(False).alias("final"))
    final = final_bars(batch.where(is_sound())).select(*names, F.lit(0), F.lit(True))
    # The final bar of a key finds its copies by grouping on all values, so a bar sent very often is never in one task.
    bars = landed.unionAll(final).groupBy(*names).agg(F.sum("copies").alias("n_copies"), F.max("final").alias("final"))
    keys = stored.select("ticker", "date").distinct().withColumn("known", F.lit(True))
    status = F.when(~is_sound(), BROKEN).when(F.col("known"), KNOWN).when(F.col("final"), STORED).otherwise(SUPERSEDED)
    return bars.join(keys, ["ticker", "date"], "left").select(*names, "n_copies", status.alias("status"))


@dataclass
class ScreeningResult:
    """The screened bars, how many there are of each status, and the archived raw batch."""

    bars: DataFrame
    counts: dict[str, int]
    archived_stage: str


def store_screened_bars(store: TableStore, landed: DataFrame, universe: DataFrame, interval: str = "daily",
                        start=None, end=None, table: str | None = None,
                        quarantine: str | None = None) -> ScreeningResult:
    """Screen the landed bars of universe tickers in [start, end]; store the sound ones, set the broken ones aside.

    The quarantine table (by default ``quarantine_<interval>``) holds each
    broken bar once, however often it is sent. A second run with the same
    batch stores nothing.
    """
    table, quarantine = table or core_table(interval), quarantine or f"quarantine_{interval}"
    for name in (table, quarantine):
        store.create_empty(name, BAR_SCHEMA)
    stage = stage_name(interval, start, end)
    batch = normalize_bars(stage_bars(store, landed, universe, interval, start, end))
    stage_id = store.segments(stage)[0]
    record = f"screened_{stage_id}"
    if not store.exists(record):
        store.write_table(record, screen_bars(batch, bounded_to_batch(store.read_table(table, BAR_SCHEMA), batch)))
    bars = store.read_table(record)
    sound = bars.where(F.col("status") == STORED).select(*BAR_SCHEMA.names)
    store.append_rows(table, sound, segment=f"screened-{stage_id}", cluster_by=BAR_CLUSTER)
    broken = bars.where(F.col("status") == BROKEN).select(*BAR_SCHEMA.names)
    store.append_rows(quarantine, broken.subtract(store.read_table(quarantine, BAR_SCHEMA)), segment=f"screened-{stage_id}")
    counts = dict.fromkeys((BROKEN, KNOWN, SUPERSEDED, STORED), 0)
    counts |= {row.status: row["count"] for row in bars.groupBy("status").count().collect()}
    log.info("screened bars for %s: %s", table, counts)
    return ScreeningResult(bars, counts, store.archive(stage))
