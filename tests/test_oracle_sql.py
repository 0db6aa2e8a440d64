"""Every job against its oracle SQL on DuckDB, on two table sets."""

from __future__ import annotations

import pytest
from conftest import data_root, odd_dir
from frames import assert_same_rows, duckdb_result, spark_result

from factorframe.plans import jobs, oracle_sql

NAMES = sorted(n for n in oracle_sql.queries() if hasattr(jobs, n))
ORDERED = {"sort_panel"}


def _dirs():
    dirs = ["sf0.01"]
    if odd_dir():
        dirs.append("odd")
    return dirs


@pytest.mark.parametrize("tables", _dirs())
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_oracle_sql(spark, name, tables):
    data_dir = f"{data_root()}/{tables}"
    got = spark_result(getattr(jobs, name)(spark, data_dir))
    expected = duckdb_result(data_dir, oracle_sql.queries()[name])
    assert_same_rows(got, expected, ordered=name in ORDERED)


def test_every_oracle_sql_has_a_job():
    missing = [n for n in oracle_sql.queries() if not hasattr(jobs, n)]
    # The interrupted-ingest check prepares its inputs outside the library.
    assert missing == ["ingest_bars_rerun"]
