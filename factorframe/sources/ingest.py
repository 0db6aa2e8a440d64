"""Loading landed data into stored tables: universe and bar ingestion.

Bar ingestion is insert-only and idempotent:

1. stage: landed bars of universe tickers inside the date range are written
   once per (interval, range) as a stage table; a complete stage is reused;
2. new rows: the staged batch, in stored form, anti-joined on (date, ticker)
   to the stored table; stored rows win, repeats within the batch are all
   inserted;
3. append: the new rows are written as one segment of the stored table and
   made visible by a single rename, under an id derived from the stage, so a
   restarted run never appends the same batch twice;
4. archive: the stage is moved under ``_archive``.

A run killed at any point can be started again with the same arguments; the
stored table then equals the result of one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.operators.panel import filter_date_range
from factorframe.schemas import BAR_SCHEMA, LANDED_BAR_SCHEMA, UNIVERSE_SCHEMA
from factorframe.sources.landed import normalize_bars, universe_from_assets
from factorframe.sources.store import TableStore

log = logging.getLogger(__name__)

INTERVALS = ("daily", "monthly")
# Stored bars are written sorted by date within each file, so date-range
# reads skip row groups outside the range.
BAR_CLUSTER = ("date", "ticker")
UNIVERSE_TABLE = "universe"


def core_table(interval: str) -> str:
    """Name of the stored bar table of an interval."""
    _check_interval(interval)
    return f"bars_{interval}"


def _check_interval(interval: str) -> None:
    if interval not in INTERVALS:
        raise ValueError(f"unknown interval {interval!r}; expected one of {INTERVALS}")


def _day(d) -> str:
    return "open" if d is None else str(d)


def stage_name(interval: str, start=None, end=None) -> str:
    _check_interval(interval)
    return f"stage_{interval}_{_day(start)}_{_day(end)}"


def load_universe(store: TableStore, assets: DataFrame, overwrite: bool = False) -> DataFrame:
    """The stored universe, built from landed asset records when absent.

    Active US equities that are tradable, fractionable and shortable,
    flattened; written once and replaced only with ``overwrite``.
    """
    if overwrite or not store.exists(UNIVERSE_TABLE):
        store.write_table(UNIVERSE_TABLE, universe_from_assets(assets), overwrite=overwrite)
    return store.read_table(UNIVERSE_TABLE, UNIVERSE_SCHEMA)


def universe_symbols(universe: DataFrame) -> DataFrame:
    """Distinct tickers of a universe as a one-column ``symbol`` table."""
    return universe.select(F.col("ticker").alias("symbol")).where(F.col("symbol").isNotNull()).distinct()


def _instant(day: dt.date | str, next_day: bool = False):
    d = dt.date.fromisoformat(str(day))
    if next_day:
        d = d + dt.timedelta(days=1)
    return F.lit(f"{d.isoformat()}T00:00:00Z").cast("timestamp")


def select_landed_bars(landed: DataFrame, universe: DataFrame, start=None, end=None) -> DataFrame:
    """Landed bars of universe tickers (exact symbol match) in [start, end].

    The range is applied to the bar instant as UTC day bounds, a predicate
    on the raw timestamp column that Parquet can push down.
    """
    rows = landed
    if start is not None:
        rows = rows.where(F.col("timestamp") >= _instant(start))
    if end is not None:
        rows = rows.where(F.col("timestamp") < _instant(end, next_day=True))
    return rows.join(universe_symbols(universe), "symbol", "left_semi")


def stage_bars(store: TableStore, landed: DataFrame, universe: DataFrame, interval: str,
               start=None, end=None) -> DataFrame:
    """Stage landed bars of the universe in a date range, once per range.

    An existing stage for the same interval and range is returned unchanged.
    """
    name = stage_name(interval, start, end)
    if not store.exists(name):
        staged = select_landed_bars(landed, universe, start, end).select(*LANDED_BAR_SCHEMA.names)
        store.write_table(name, staged)
    return store.read_table(name, LANDED_BAR_SCHEMA)


def new_bars(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch rows whose (date, ticker) matches no stored row.

    Only the key counts; a null key never matches, so stored rows with a
    null ticker exclude nothing. Repeats in the batch are all kept.
    """
    keys = stored.select("date", "ticker")
    return batch.join(keys, ["date", "ticker"], "left_anti").select(*batch.columns)


def bounded_to_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored rows that can collide with the batch: those inside the
    batch's date span, so the anti join reads only that slice of history."""
    lo, hi = batch.agg(F.min("date"), F.max("date")).first()
    if lo is None:
        return stored.where(F.lit(False))
    return filter_date_range(stored, lo, hi)


def bar_coverage(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Per date, how stored bars compare with landed ones: date, n_landed, n_stored, n_missing, n_changed.

    Both have the stored form. Keys are distinct (ticker, date) pairs: landed,
    stored, landed but not stored, and in both without a landed row that
    equals a stored one in every value (null equals null, NaN equals NaN).
    Rows are dealt out by key once; both comparisons happen there.
    """
    rows = landed.select(*BAR_SCHEMA.names, F.lit(1).alias("is_landed"), F.lit(0).alias("is_stored")).unionAll(
        stored.select(*BAR_SCHEMA.names, F.lit(0), F.lit(1)))
    dealt = rows.where(F.col("ticker").isNotNull() & F.col("date").isNotNull()).repartition("ticker", "date")
    distinct = dealt.groupBy(*BAR_SCHEMA.names).agg(F.max("is_landed").alias("landed"), F.max("is_stored").alias("stored"))
    keys = distinct.groupBy("ticker", "date").agg(F.max("landed").alias("landed"), F.max("stored").alias("stored"),
                                                  F.max(F.col("landed") * F.col("stored")).alias("same"))
    return keys.groupBy("date").agg(
        F.sum("landed").alias("n_landed"), F.sum("stored").alias("n_stored"),
        F.sum(F.col("landed") * (1 - F.col("stored"))).alias("n_missing"),
        F.sum(F.col("landed") * F.col("stored") * (1 - F.col("same"))).alias("n_changed"))


@dataclass
class IngestResult:
    """Outcome of one ingest run."""

    table: str
    inserted: DataFrame
    inserted_count: int
    segment: str
    archived_stage: str | None


def ingest_bars(store: TableStore, landed: DataFrame, universe: DataFrame, interval: str,
                start=None, end=None, table: str | None = None) -> IngestResult:
    """Insert-only, idempotent load of landed bars into the stored bar table.

    The stored table must exist (see ``TableStore.adopt`` and
    ``create_empty``). Returns the inserted rows (read back from the new
    segment), their count and where the stage was archived.
    """
    table = table or core_table(interval)
    if not store.exists(table):
        store.create_empty(table, BAR_SCHEMA)
    name = stage_name(interval, start, end)
    staged = stage_bars(store, landed, universe, interval, start, end)
    batch = normalize_bars(staged)
    stored = store.read_table(table, BAR_SCHEMA)
    fresh = new_bars(batch, bounded_to_batch(stored, batch)).select(*BAR_SCHEMA.names)
    # The append id names this stage instance: a restart that reuses the
    # stage reuses the id, while a later run that stages afresh gets a new one.
    stage_id = store.segments(name)[0]
    segment = f"ingest-{name}-{stage_id}"
    # A restarted run may find the rows appended already; they are its rows too.
    store.append_rows(table, fresh, segment=segment, cluster_by=BAR_CLUSTER)
    inserted = store.read_table(table, BAR_SCHEMA, segments=[segment], include_base=False)
    count = inserted.count()
    log.info("inserted %d rows into %s", count, table)
    archived = store.archive(name)
    return IngestResult(table, inserted, count, segment, archived)
