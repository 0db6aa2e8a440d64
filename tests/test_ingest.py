"""Insert-only, idempotent ingestion, in batch, after a crash and as a stream."""

from __future__ import annotations

import datetime as dt
import pathlib
import uuid

import pytest
from conftest import data_root
from frames import assert_same_rows, duckdb_result, spark_result

from factorframe.plans import jobs, oracle_sql
from factorframe.schemas import BAR_SCHEMA, LANDED_BAR_SCHEMA, UNIVERSE_SCHEMA
from factorframe.sources import ingest as ing
from factorframe.streaming.bars import ingest_bar_stream

UTC = dt.timezone.utc


def _universe(spark, tickers):
    rows = [(f"id-{t}", "us_equity", "NYSE", t, t, "active", True, True, True, True, True,
             1.0, 1.0, 0.01, 30.0, None) for t in tickers]
    return spark.createDataFrame(rows, UNIVERSE_SCHEMA)


def _landed(spark, rows):
    """rows of (symbol, day, close), stamped at New York midnight in UTC."""
    full = [(s, dt.datetime(2024, 1, d, 5, 0, tzinfo=UTC), 1.0, 1.0, 1.0, c, 1.0, 1.0, 1.0)
            for s, d, c in rows]
    return spark.createDataFrame(full, LANDED_BAR_SCHEMA)


def test_stored_rows_win_and_batch_repeats_are_inserted(spark, store):
    store.write_table("bars_daily", spark.createDataFrame(
        [("A", dt.date(2024, 1, 1), 1.0, 1.0, 1.0, 10.0, 1.0, 1.0, 1.0)], BAR_SCHEMA))
    landed = _landed(spark, [("A", 1, 99.0), ("A", 2, 11.0), ("A", 2, 11.0), ("ZZZ", 2, 5.0)])
    result = ing.ingest_bars(store, landed, _universe(spark, ["A"]), "daily")
    assert result.inserted_count == 2
    stored = sorted((r["date"], r["close"]) for r in store.read_table("bars_daily").collect())
    assert stored == [(dt.date(2024, 1, 1), 10.0), (dt.date(2024, 1, 2), 11.0), (dt.date(2024, 1, 2), 11.0)]
    again = ing.ingest_bars(store, landed, _universe(spark, ["A"]), "daily")
    assert again.inserted_count == 0 and store.read_table("bars_daily").count() == 3


def test_symbol_match_is_exact_and_range_inclusive(spark, store):
    landed = _landed(spark, [("a", 1, 1.0), ("A ", 1, 1.0), ("A", 1, 1.0), ("A", 3, 1.0), ("A", 4, 1.0)])
    result = ing.ingest_bars(store, landed, _universe(spark, ["A"]), "daily",
                             start=dt.date(2024, 1, 1), end=dt.date(2024, 1, 3))
    assert sorted(r["date"] for r in result.inserted.collect()) == [dt.date(2024, 1, 1), dt.date(2024, 1, 3)]


def test_a_complete_stage_is_reused(spark, store):
    universe = _universe(spark, ["A"])
    first = ing.stage_bars(store, _landed(spark, [("A", 1, 1.0)]), universe, "daily")
    again = ing.stage_bars(store, _landed(spark, [("A", 1, 1.0), ("A", 2, 2.0)]), universe, "daily")
    assert first.count() == again.count() == 1


def test_append_with_a_wrong_schema_is_rejected(spark, store):
    store.write_table("bars_daily", spark.createDataFrame([], "ticker string, date date, close double"))
    with pytest.raises(ValueError):
        ing.ingest_bars(store, _landed(spark, [("A", 1, 1.0)]), _universe(spark, ["A"]), "daily")


def test_restart_after_interrupted_attempts_equals_one_run(spark, sf001):
    """Leftovers of crashed attempts (a half-written stage, an uncommitted
    append) are ignored; the finished table equals one clean run."""
    store = jobs.store_with_core(spark, sf001, "restart-test")
    universe = ing.load_universe(store, jobs.asset_feed(spark, sf001))
    landed = jobs.bar_feed(spark, sf001)
    name = ing.stage_name("daily")
    landed.limit(100).write.parquet(f"{store.root}/_pending/{name}-{uuid.uuid4().hex}/seg-x")
    ing.stage_bars(store, landed, universe, "daily")
    stage_id = store.segments(name)[0]
    jobs.normalize_bars(spark, sf001).limit(50).write.parquet(
        f"{store.path('bars_daily')}/_pending-ingest-{name}-{stage_id}-{uuid.uuid4().hex}")
    ing.ingest_bars(store, landed, universe, "daily")
    ing.ingest_bars(store, landed, universe, "daily")
    got = spark_result(store.read_table("bars_daily"))
    expected = duckdb_result(sf001, oracle_sql.queries()["ingest_bars_rerun"])
    assert_same_rows(got, expected)


def test_stream_resumes_exactly_once_and_equals_batch_ingest(spark, tmp_path, sf001):
    """The landed feed arrives as several files; the stream is stopped after
    the first files and restarted after the rest arrive."""
    feed = jobs.bar_feed(spark, sf001)
    landing = tmp_path / "landing"
    parts = feed.randomSplit([1.0, 1.0, 1.0], seed=3)
    parts[0].coalesce(1).write.parquet(str(landing / "part0"))
    store = jobs.store_with_core(spark, sf001, "stream-test")
    universe = ing.load_universe(store, jobs.asset_feed(spark, sf001))

    def land(i):
        # Move one written part file into the landing folder.
        src = next((landing / f"part{i}").glob("*.parquet"))
        src.rename(landing / f"arrival-{i}.parquet")

    land(0)
    first = ingest_bar_stream(spark, store, str(landing / "arrival-*.parquet"), universe)
    assert len(first.batches) == 1
    for i in (1, 2):
        parts[i].coalesce(1).write.parquet(str(landing / f"part{i}"))
        land(i)
    final = ingest_bar_stream(spark, store, str(landing / "arrival-*.parquet"), universe,
                              max_files_per_trigger=1)
    assert len(final.batches) == 2
    expected = duckdb_result(sf001, oracle_sql.queries()["ingest_bars_stream"])
    assert_same_rows(spark_result(final.inserted), expected)


def test_universe_is_written_once(spark, store):
    assets = jobs.asset_feed(spark, f"{data_root()}/sf0.01")
    first = ing.load_universe(store, assets).count()
    assert ing.load_universe(store, assets.limit(0)).count() == first
    assert ing.load_universe(store, assets.limit(0), overwrite=True).count() == 0


def test_streamed_book_equals_the_book_of_the_refreshed_table(spark, tmp_path, sf001):
    from factorframe.plans import strategies
    from factorframe.operators.panel import load_returns
    from factorframe.streaming.bars import reversal_book_stream

    feed = jobs.bar_feed(spark, sf001)
    landing = tmp_path / "landing"
    for i, part in enumerate(feed.randomSplit([1.0, 1.0], seed=5)):
        part.coalesce(1).write.parquet(str(landing / f"part{i}"))
        src = next((landing / f"part{i}").glob("*.parquet"))
        src.rename(landing / f"arrival-{i}.parquet")
    store = jobs.store_with_core(spark, sf001, "stream-book-test")
    universe = ing.load_universe(store, jobs.asset_feed(spark, sf001))
    book = reversal_book_stream(spark, store, str(landing / "arrival-*.parquet"), universe,
                                max_files_per_trigger=1, refresh_every=1)
    expected = strategies.strategy_book(load_returns(store.read_table("bars_daily", BAR_SCHEMA)),
                                        "reversal", "daily")
    assert_same_rows(spark_result(book), spark_result(expected))
    assert_same_rows(spark_result(book), duckdb_result(sf001, oracle_sql.queries()["reversal_daily_stream"]))


def as_folders(spark, data_dir, target):
    """The tables of ``data_dir``, with the landed bars as a folder of several files."""
    target.mkdir()
    for path in pathlib.Path(data_dir).glob("*.parquet"):
        if path.name != "bar_feed.parquet":
            (target / path.name).symlink_to(path)
    jobs.bar_feed(spark, data_dir).repartition(3).write.parquet(str(target / "bar_feed.parquet"))
    return str(target)


def test_streams_read_a_landed_table_stored_as_a_folder(spark, tmp_path, sf001):
    folder = as_folders(spark, sf001, tmp_path / "tables")
    expected = duckdb_result(sf001, oracle_sql.queries()["ingest_bars_stream"])
    assert len(expected) > 0
    assert_same_rows(spark_result(jobs.ingest_bars_stream(spark, folder)), expected)


def test_retry_after_the_append_reports_the_stored_rows(spark, sf001, monkeypatch):
    store = jobs.store_with_core(spark, sf001, "retry-test")
    universe = ing.load_universe(store, jobs.asset_feed(spark, sf001))
    landed = jobs.bar_feed(spark, sf001)

    def stop(name):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store, "archive", stop)
        ing.ingest_bars(store, landed, universe, "daily")
    stored = store.read_table("bars_daily").count()
    retried = ing.ingest_bars(store, landed, universe, "daily")
    assert retried.inserted_count == retried.inserted.count() > 0
    assert store.read_table("bars_daily").count() == stored
    assert ing.ingest_bars(store, landed, universe, "daily").inserted_count == 0


def test_book_is_caught_up_after_a_stop_before_its_refresh(spark, tmp_path, sf001):
    from factorframe.streaming.bars import reversal_book_stream

    landing = tmp_path / "landing"
    jobs.bar_feed(spark, sf001).coalesce(1).write.parquet(str(landing))
    store = jobs.store_with_core(spark, sf001, "stopped-book-test")
    universe = ing.load_universe(store, jobs.asset_feed(spark, sf001))
    (tmp_path / "empty").mkdir()
    reversal_book_stream(spark, store, str(tmp_path / "empty"), universe, name="earlier")
    ingest_bar_stream(spark, store, str(landing), universe, name="reversal")  # commits rows, refreshes no book
    book = reversal_book_stream(spark, store, str(landing), universe)
    assert_same_rows(spark_result(book), duckdb_result(sf001, oracle_sql.queries()["reversal_daily_stream"]))


def test_a_refresh_recomputes_only_months_that_late_bars_can_change(spark, store, tmp_path, sf001):
    from factorframe.operators.panel import load_returns
    from factorframe.plans import strategies
    from factorframe.streaming.bars import BOOK_TABLE, reversal_book_stream

    landing, bars = tmp_path / "landing", jobs.bar_feed(spark, sf001)
    universe = ing.load_universe(store, jobs.asset_feed(spark, sf001))

    def arrive(rows):
        rows.coalesce(1).write.mode("append").parquet(str(landing))
        book = reversal_book_stream(spark, store, str(landing), universe)
        return book, {str(p): p.stat().st_mtime_ns for p in pathlib.Path(store.root, BOOK_TABLE).rglob("part-*")}

    # The bars of one ticker's last months come late, after everything else.
    late = bars.where("timestamp >= '2024-10-05' and symbol < 'F'")
    _, before = arrive(bars.exceptAll(late))
    book, after = arrive(late)
    assert late.count() > 0 and after != before
    kept = {f for f in before if f.split("month=")[1] < "2024-10"}
    assert kept and {f: before[f] for f in kept} == {f: t for f, t in after.items() if f.split("month=")[1] < "2024-10"}
    expected = strategies.strategy_book(load_returns(store.read_table("bars_daily", BAR_SCHEMA)), "reversal", "daily")
    assert_same_rows(spark_result(book), spark_result(expected))
