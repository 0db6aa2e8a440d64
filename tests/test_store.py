"""The named table store: create-once, overwrite, typed empty tables, appends."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from factorframe.schemas import BAR_SCHEMA
from factorframe.sources.store import SchemaMismatchError, TableNotFoundError

# A repeated row, a null and a NaN, as stored bars have them.
TRADES = "ticker string, volume long, close double"
ROWS = [("KLMN", 1200, 10.5), ("KLMN", 1200, 10.5), ("QRST", None, 11.25), ("WXYZ", 40, float("nan"))]
EXTRA = ("NEWT", 75, 3.5)


def _shown(rows):
    return sorted(repr(tuple(row)) for row in rows)


def _rows(df):
    return _shown(df.collect())


def test_write_then_read_round_trip(spark, store):
    assert store.write_table("t", spark.createDataFrame(ROWS, TRADES))
    assert _rows(store.read_table("t")) == _shown(ROWS)
    assert store.read_table("t").schema.simpleString() == "struct<ticker:string,volume:bigint,close:double>"


def test_existing_table_is_left_alone_unless_overwrite(spark, store):
    store.write_table("t", spark.createDataFrame(ROWS, TRADES))
    assert not store.write_table("t", spark.createDataFrame([EXTRA], TRADES))
    assert _rows(store.read_table("t")) == _shown(ROWS)
    assert store.write_table("t", spark.createDataFrame([EXTRA], TRADES), overwrite=True)
    assert _rows(store.read_table("t")) == _shown([EXTRA])


def test_empty_data_gives_a_typed_empty_table(spark, store):
    store.write_table("bars", spark.createDataFrame([], BAR_SCHEMA))
    empty = store.read_table("bars")
    assert empty.count() == 0 and empty.schema.simpleString() == BAR_SCHEMA.simpleString()
    store.create_empty("other", BAR_SCHEMA)
    assert store.read_table("other", BAR_SCHEMA).count() == 0


def test_missing_table_is_an_error(store):
    with pytest.raises(TableNotFoundError):
        store.read_table("nope")


def test_data_without_schema_is_an_error(store):
    with pytest.raises(TypeError):
        store.write_table("t", None)


def test_append_keeps_duplicates(spark, store):
    store.write_table("t", spark.createDataFrame(ROWS, TRADES))
    store.append_rows("t", spark.createDataFrame(ROWS[:1] * 2, TRADES))
    assert _rows(store.read_table("t")) == _shown(ROWS + ROWS[:1] * 2)


@pytest.mark.parametrize("ddl", ["ticker string, close double, volume long", "ticker string, volume int, close double",
                                 "ticker string, volume long", "ticker string, volume long, price double"])
def test_append_rejects_other_schemas_and_leaves_table_unchanged(spark, store, ddl):
    store.write_table("t", spark.createDataFrame(ROWS, TRADES))
    bad = spark.createDataFrame([], ddl)
    with pytest.raises(SchemaMismatchError):
        store.append_rows("t", bad)
    assert _rows(store.read_table("t")) == _shown(ROWS)


def test_append_with_a_committed_segment_id_is_skipped(spark, store):
    store.write_table("t", spark.createDataFrame(ROWS, TRADES))
    assert store.append_rows("t", spark.createDataFrame([EXTRA], TRADES), segment="x") == "x"
    assert store.append_rows("t", spark.createDataFrame([EXTRA], TRADES), segment="x") is None
    assert _rows(store.read_table("t")).count(repr(EXTRA)) == 1


def test_unfinished_writes_are_invisible(spark, store):
    store.write_table("t", spark.createDataFrame(ROWS, TRADES))
    # A crashed append leaves a hidden pending folder with rows in it.
    spark.createDataFrame([EXTRA], TRADES).write.parquet(f"{store.path('t')}/_pending-crashed")
    assert _rows(store.read_table("t")) == _shown(ROWS)


def test_adopted_files_are_read_in_place(spark, store, tmp_path):
    src = str(tmp_path / "given.parquet")
    spark.createDataFrame([("A", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)],
                          BAR_SCHEMA).write.parquet(src)
    store.adopt("bars", [src], BAR_SCHEMA)
    assert store.read_table("bars").count() == 1
    store.append_rows("bars", store.read_table("bars"))
    assert store.read_table("bars").count() == 2
    assert not any(name.startswith("seg-") for name in os.listdir(src))


def test_archive_moves_the_table(spark, store):
    store.write_table("t", spark.createDataFrame(ROWS, TRADES))
    path = store.archive("t")
    assert not store.exists("t") and "_archive" in path
    assert _rows(spark.read.parquet(f"{path}/seg-*")) == _rows(spark.createDataFrame(ROWS, TRADES))


def test_daily_and_monthly_cleans_are_kept_apart(spark, store):
    from conftest import data_root

    from factorframe.plans import jobs, prices

    raw = jobs.price_history(spark, f"{data_root()}/sf0.01")
    daily = prices.clean_prices(store, raw, "daily")
    monthly = prices.clean_prices(store, raw, "monthly")
    assert "volume" in daily.columns and "volume" not in monthly.columns
    assert monthly.count() < daily.count()
    # A second call reuses the stored clean of the same interval.
    assert prices.clean_prices(store, raw.limit(0), "daily").count() == daily.count()
    with pytest.raises(ValueError):
        prices.clean_prices(store, raw, "weekly")


def test_clustered_append_keeps_rows_and_sorts_each_file(spark, store, tmp_path):
    import pyarrow.parquet as pq

    store.write_table("t", spark.createDataFrame([], TRADES))
    given = [("C", 1, 1.0), ("A", 2, 2.0), ("B", 3, 3.0), ("A", 4, 4.0)]
    seg = store.append_rows("t", spark.createDataFrame(given, TRADES).coalesce(1), cluster_by=("ticker", "volume"))
    assert _rows(store.read_table("t")) == _shown(given)
    files = [f for f in os.listdir(f"{store.path('t')}/seg-{seg}") if f.endswith(".parquet")]
    assert pq.read_table(f"{store.path('t')}/seg-{seg}/{files[0]}").column("volume").to_pylist() == [2, 4, 3, 1]


def test_adopted_table_partitioned_by_a_column_is_read_whole(spark, store, tmp_path):
    given = [("A", 5, 2.0), ("B", 5, 3.0), ("C", 6, 4.0)]
    rows = spark.createDataFrame(given, TRADES)
    rows.write.partitionBy("volume").parquet(str(tmp_path / "by_volume"))
    store.adopt("t", [str(tmp_path / "by_volume")], rows.schema)
    store.append_rows("t", spark.createDataFrame([EXTRA], TRADES))
    assert _rows(store.read_table("t")) == _shown([*given, EXTRA])


@pytest.mark.parametrize("step", ["_write_text", "_rename"])
def test_overwrite_stopped_part_way_leaves_the_old_table(spark, store, monkeypatch, step):
    store.write_table("t", spark.createDataFrame(ROWS, TRADES))
    before = store.read_table("t")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store, step, stop)
        store.write_table("t", spark.createDataFrame([EXTRA], TRADES), overwrite=True)
    assert _rows(store.read_table("t")) == _shown(ROWS)
    store.write_table("t", spark.createDataFrame([EXTRA], TRADES), overwrite=True)
    assert _rows(store.read_table("t")) == _shown([EXTRA])
    assert _rows(before) == _shown(ROWS)


def test_notes_are_replaced_whole(store):
    assert store.note("progress") is None
    for lines in (["a", "b"], [], ["c"]):
        store.save_note("progress", lines)
        assert store.note("progress") == lines


def test_a_version_installed_meanwhile_is_not_overwritten(spark, store, monkeypatch):
    store.write_table("t", spark.createDataFrame(ROWS, TRADES))
    seen = store._list(f"{store.root}/t")
    store.write_table("t", spark.createDataFrame([EXTRA], TRADES), overwrite=True)
    late = type(store)(spark, store.root)
    monkeypatch.setattr(late, "_list", lambda path: seen)  # as read before the other writer was done
    with pytest.raises(OSError):
        late.write_table("t", spark.createDataFrame(ROWS, TRADES), overwrite=True)
    assert _rows(store.read_table("t")) == _shown([EXTRA])
