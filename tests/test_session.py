"""Session settings and where jobs keep their tables."""

from __future__ import annotations

from factorframe.session import checkpoint_root, configure, job_store


def test_configure_pins_utc_and_sizes_shuffles(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        counts = []
        for size in (1, 100 * 1024**3, 10 * 1024**4, 100 * 1024**4, 1):
            configure(spark, input_bytes=size)
            counts.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        assert counts == [int(before), 512, 20_000, 51_200, 51_200]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_job_stores_are_fresh_and_under_the_checkpoint_folder(spark):
    a, b = job_store(spark, "job"), job_store(spark, "job")
    assert a.root != b.root
    assert a.root.startswith(checkpoint_root(spark))


def test_command_line_runs_a_job_and_writes_parquet(spark, tmp_path, sf0001):
    from factorframe.__main__ import job_names, main

    assert "backtest_momentum" in job_names() and "core_bars" not in job_names()
    out = str(tmp_path / "pnl")
    assert main(["backtest_momentum", sf0001, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns[:2] == ["date", "weighted_ret_mean"]
