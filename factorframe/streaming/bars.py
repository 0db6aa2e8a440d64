"""Streaming ingestion of landed bars, and a book kept current as they arrive.

Landed bar files are read as a Structured Streaming file source. Each
micro-batch is treated exactly like a batch ingest: universe tickers only,
stored form, anti-joined on (date, ticker) against the stored table as it was
when the stream started (rows from earlier micro-batches do not shadow later
copies, so the result equals one batch ingest of everything that arrived).

Exactly once: the stream's checkpoint records which files each micro-batch
holds, and each micro-batch is appended as a store segment named after its
batch id. A batch replayed after a restart finds its segment committed and is
skipped, so no row is lost or stored twice, however arrivals are grouped.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.operators.panel import filter_date_range, load_returns
from factorframe.plans.recent import book_since
from factorframe.plans.strategies import strategy_book
from factorframe.schemas import BAR_SCHEMA, BOOK_SCHEMA, LANDED_BAR_SCHEMA
from factorframe.sources.ingest import (
    BAR_CLUSTER,
    bounded_to_batch,
    core_table,
    new_bars,
    universe_symbols,
)
from factorframe.sources.landed import normalize_bars
from factorframe.sources.months import read_months, with_month, write_months
from factorframe.sources.store import TableStore

log = logging.getLogger(__name__)


@dataclass
class StreamReport:
    """What a stream run inserted: rows per micro-batch and the rows themselves."""

    table: str
    segment_prefix: str
    batches: list[tuple[int, int]] = field(default_factory=list)
    inserted: DataFrame | None = None


def _stream_segments(store: TableStore, table: str, prefix: str) -> list[str]:
    return [s for s in store.segments(table) if s.startswith(prefix)]


def ingest_bar_stream(spark: SparkSession, store: TableStore, source: str, universe: DataFrame,
                      interval: str = "daily", name: str = "bars", table: str | None = None,
                      max_files_per_trigger: int | None = None,
                      on_batch: Callable[[int, int], None] | None = None) -> StreamReport:
    """Run the landed-bar stream of ``source`` until it has consumed every file.

    ``source`` is the folder in which files arrive, or a single file.

    Progress lives in ``<store>/_streams/<name>``; calling again with the same
    ``name`` resumes where the previous run stopped. ``on_batch(batch_id,
    inserted)`` runs after each committed micro-batch.
    """
    table = table or core_table(interval)
    if not store.exists(table):
        store.create_empty(table, BAR_SCHEMA)
    prefix = f"stream-{name}-"
    # The stored table as of the stream's first start; restarts see the same.
    snapshot = store.note(f"{name}-snapshot")
    if snapshot is None:
        snapshot = store.segments(table)
        store.save_note(f"{name}-snapshot", snapshot)
    stored = store.read_table(table, BAR_SCHEMA, segments=snapshot)
    symbols = universe_symbols(universe)
    report = StreamReport(table, prefix)

    def process(batch: DataFrame, batch_id: int) -> None:
        segment = f"{prefix}{batch_id:010d}"
        if store.has_segment(table, segment):
            log.info("micro-batch %d already committed; skipping", batch_id)
            return
        rows = normalize_bars(batch.join(symbols, "symbol", "left_semi"))
        fresh = new_bars(rows, bounded_to_batch(stored, rows)).select(*BAR_SCHEMA.names)
        committed = store.append_rows(table, fresh, segment=segment, cluster_by=BAR_CLUSTER)
        count = 0
        if committed is not None:
            count = store.read_table(table, BAR_SCHEMA, segments=[committed], include_base=False).count()
        report.batches.append((batch_id, count))
        log.info("micro-batch %d inserted %d rows into %s", batch_id, count, table)
        if on_batch is not None:
            on_batch(batch_id, count)

    reader = spark.readStream.schema(LANDED_BAR_SCHEMA)
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isFile():
        # A stream reads folders: take the one that holds the file, and nothing else in it.
        reader = reader.option("pathGlobFilter", path.getName())
        source = path.getParent().toString()
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    report.inserted = store.read_table(
        table, BAR_SCHEMA, segments=_stream_segments(store, table, prefix), include_base=False
    )
    return report


BOOK_TABLE = "book_reversal_daily"


def _arrived_since(store: TableStore, table: str, known: list[str]) -> dt.date | None:
    """The earliest date of rows in segments that are not ``known``."""
    fresh = [segment for segment in store.segments(table) if segment not in set(known)]
    rows = store.read_table(table, BAR_SCHEMA, segments=fresh, include_base=False)
    return rows.agg(F.min("date")).first()[0]


def reversal_book_stream(spark: SparkSession, store: TableStore, source: str, universe: DataFrame,
                         name: str = "reversal", max_files_per_trigger: int | None = None,
                         refresh_every: int | None = None) -> DataFrame:
    """Stream landed daily bars in and keep the daily reversal book current.

    The book is stored by month. It is brought up to date when the run has
    consumed the files available and, with ``refresh_every``, also after every
    that many micro-batches that inserted rows. A bar can only change the book
    from its own date on, so a refresh recomputes the months from the earliest
    new bar on, late ones included, from the bars of their look-back
    (``book_since``). Only the first one reads all of history. Returns the
    final book.
    """
    table, path = core_table("daily"), f"{store.root}/{BOOK_TABLE}"
    pending = {"batches": 0}

    def refresh() -> None:
        segments, known = store.segments(table), store.note(BOOK_TABLE)
        bars = store.read_table(table, BAR_SCHEMA, segments=segments)
        since = None if known is None else _arrived_since(store, table, known)
        if known is None:
            book = strategy_book(load_returns(bars), "reversal", "daily")
        elif since is not None:
            book = book_since(bars, "reversal", "daily", since.replace(day=1))
        if known is None or since is not None:
            # A row without a ticker stands for every month, so that one that has lost its positions is replaced too.
            span = filter_date_range(bars, since and since.replace(day=1)).select(F.trunc("date", "month").alias("date"))
            write_months(with_month(book.unionByName(span.distinct(), allowMissingColumns=True)), path, replace=True)
        # The note says which segments the book was built from: a run stopped before this line is caught up by the next.
        store.save_note(BOOK_TABLE, segments)
        pending["batches"] = 0

    def after_batch(batch_id: int, inserted: int) -> None:
        if inserted:
            pending["batches"] += 1
        if refresh_every and pending["batches"] >= refresh_every:
            refresh()

    ingest_bar_stream(spark, store, source, universe, "daily", name=name,
                      max_files_per_trigger=max_files_per_trigger, on_batch=after_batch)
    if store.note(BOOK_TABLE) != store.segments(table):
        refresh()
    return read_months(spark, path, BOOK_SCHEMA).where("ticker is not null").drop("month")
