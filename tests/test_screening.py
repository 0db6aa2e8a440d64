"""Screening landed bars: one sound bar per day is stored, broken ones are set aside, none is lost from sight."""

from __future__ import annotations

import pytest
from test_ingest import _universe
from test_redownload import NAN, bar, landed

from factorframe.schemas import BAR_SCHEMA
from factorframe.sources import screening
from factorframe.sources.screening import store_screened_bars

# Made-up bars: low is 1 and high is 2, so a close of 3 is broken.
BATCH = [bar("A", 1, 2, 1.5, 5.0), bar("A", 1, 2, 1.5, 5.0), bar("A", 1, 2, 1.2, 4.0), bar("A", 1, 2, 3.0, 9.0),
         bar("A", 1, 3, NAN), bar("A", 1, 3, NAN), bar("A", 1, 4, 1.1), bar("B", 1, 2, 2.0, None), bar("B", 1, 2, 2.0, NAN),
         bar("Z", 1, 2, 1.0)]
STATUS = {("A", 2, 1.5): (2, "stored"), ("A", 2, 1.2): (1, "superseded"), ("A", 2, 3.0): (1, "broken"),
          ("A", 3, "nan"): (2, "broken"), ("A", 4, 1.1): (1, "known")}


def found(result):
    return {(r.ticker, r.date.day, "nan" if r.close != r.close else r.close): (r.n_copies, r.status)
            for r in result.bars.where("ticker = 'A'").collect()}


@pytest.fixture()
def stored(spark, store):
    store.write_table("bars_daily", spark.createDataFrame([bar("A", 1, 4, 1.9), bar("A", 1, 4, 1.9)], BAR_SCHEMA))
    return store


def test_each_landed_bar_is_accounted_for(spark, stored):
    universe = _universe(spark, ["A", "B"])
    result = store_screened_bars(stored, landed(spark, BATCH), universe)
    assert found(result) == STATUS
    assert result.counts == {"broken": 2, "known": 1, "superseded": 2, "stored": 2}
    # Of two bars of B, that with a NaN volume is more final than that without one.
    assert [r.volume != r.volume for r in result.bars.where("ticker = 'B' and status = 'stored'").collect()] == [True]
    assert stored.read_table("bars_daily").count() == 4 and stored.read_table("quarantine_daily").count() == 2
    again = store_screened_bars(stored, landed(spark, BATCH[::-1]), universe)
    assert again.counts == {"broken": 2, "known": 5, "superseded": 0, "stored": 0}
    assert stored.read_table("bars_daily").count() == 4 and stored.read_table("quarantine_daily").count() == 2


def test_a_stopped_run_is_finished_with_the_same_result(spark, stored, monkeypatch):
    universe, archive = _universe(spark, ["A", "B"]), stored.archive

    def stop(name):
        raise KeyboardInterrupt

    monkeypatch.setattr(stored, "archive", stop)
    with pytest.raises(KeyboardInterrupt):
        store_screened_bars(stored, landed(spark, BATCH), universe)
    monkeypatch.setattr(stored, "archive", archive)
    assert found(store_screened_bars(stored, landed(spark, BATCH), universe)) == STATUS
    assert stored.read_table("bars_daily").count() == 4


def test_an_empty_batch_stores_nothing(spark, stored):
    result = store_screened_bars(stored, landed(spark, BATCH).limit(0), _universe(spark, ["A"]))
    assert set(result.counts.values()) == {0} and result.bars.isEmpty()
    assert screening.screen_bars(stored.read_table("bars_daily"), stored.read_table("bars_daily").limit(0)).count() == 1
