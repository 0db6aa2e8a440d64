"""Replacing stored bars by the vendor's final ones."""

from __future__ import annotations

import datetime as dt
import pathlib

import pytest
from test_ingest import _universe

from factorframe.schemas import BAR_SCHEMA, LANDED_BAR_SCHEMA
from factorframe.sources import redownload as rd

NAN = float("nan")


def bar(ticker, month, day, close, volume=1.0, trade_count=1.0, vwap=1.0):
    return (ticker, dt.date(2024, month, day), 1.0, 2.0, 1.0, close, volume, trade_count, vwap)


def landed(spark, bars):
    rows = [(b[0], dt.datetime.combine(b[1], dt.time(5), dt.timezone.utc), *b[2:]) for b in bars]
    return spark.createDataFrame(rows, LANDED_BAR_SCHEMA)


STORED = [bar("A", 1, 2, 10.0), bar("A", 1, 2, 10.0), bar(None, 1, 2, 3.0), bar("A", 2, 1, 11.0), bar("B", 3, 1, NAN)]
# A day's bar is sent as it grows; one key is new, one was stored twice, one is as stored.
BATCH = [bar("A", 1, 2, 12.0, 5.0), bar("A", 1, 2, 99.0, 4.0), bar("A", 1, 2, 98.0, NAN), bar("A", 1, 2, 97.0, None),
         bar("A", 1, 3, 13.0, 5.0, None), bar("A", 1, 3, 14.0, 5.0, NAN), bar("B", 3, 1, NAN), bar("Z", 1, 2, 1.0)]


def contents(spark, path):
    return sorted(map(str, (tuple(row)[:9] for row in rd.read_monthly_table(spark, path).collect())))


def files(path):
    return {str(p): p.stat().st_mtime_ns for p in pathlib.Path(path).rglob("month=*/part-*")}


@pytest.fixture()
def table(spark, tmp_path):
    path = str(tmp_path / "bars")
    rd.create_monthly_table(path, spark.createDataFrame(STORED, BAR_SCHEMA))
    return path


EXPECTED = sorted(map(str, [bar("A", 1, 2, 12.0, 5.0), bar("A", 1, 3, 14.0, 5.0, NAN), *STORED[2:]]))


def test_final_bars_replace_all_copies_and_other_rows_stay(spark, store, table):
    before = files(table)
    universe = _universe(spark, ["A", "B"])
    result = rd.redownload_bars(store, table, landed(spark, BATCH), universe)
    assert (result.replaced, result.added) == (1, 1)
    assert contents(spark, table) == EXPECTED
    after = files(table)
    # Only January has changes; the other months' files are the same ones.
    assert {f for f in before if "2024-01" not in f} == {f for f in after if "2024-01" not in f}
    again = rd.redownload_bars(store, table, landed(spark, BATCH[::-1]), universe)
    assert (again.replaced, again.added) == (0, 0) and files(table) == after


def test_a_run_stopped_while_months_are_replaced_is_finished(spark, store, table, monkeypatch):
    universe, write = _universe(spark, ["A", "B"]), rd.write_months

    def stop_halfway(bars, path, replace):
        # As a stopped commit leaves it: the old month is gone, the new one not yet there.
        write(bars.where("ticker = 'A' AND day(date) = 3"), path, replace)
        raise KeyboardInterrupt

    monkeypatch.setattr(rd, "write_months", stop_halfway)
    with pytest.raises(KeyboardInterrupt):
        rd.redownload_bars(store, table, landed(spark, BATCH), universe)
    assert contents(spark, table) != EXPECTED
    monkeypatch.setattr(rd, "write_months", write)
    result = rd.redownload_bars(store, table, landed(spark, BATCH), universe)
    assert (result.replaced, result.added) == (1, 1)
    assert contents(spark, table) == EXPECTED


def test_an_empty_download_changes_nothing(spark, store, table):
    before = files(table)
    result = rd.redownload_bars(store, table, landed(spark, BATCH).limit(0), _universe(spark, ["A"]))
    assert (result.replaced, result.added) == (0, 0) and files(table) == before
