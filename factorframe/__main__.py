"""Run one job over a folder of tables and write its result as Parquet.

    python -m factorframe JOB DATA_DIR OUTPUT [--overwrite]
    spark-submit --py-files factorframe.zip factorframe/__main__.py JOB DATA_DIR OUTPUT

JOB is a function of ``factorframe.plans.jobs`` taking (spark, data_dir),
e.g. backtest_momentum or ingest_bars_daily; ``--list`` prints them. The
session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings passed to spark-submit apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from factorframe.plans import jobs
from factorframe.session import configure

# Helpers of the jobs module that are not jobs themselves.
_NOT_JOBS = {"table_path", "store_with_core", "refreshed_daily_bars", "daily_panel", "monthly_panel",
             "monthly_bars", "core_bars", "bar_feed", "month_bar_feed", "asset_feed", "price_history",
             "wide_prices", "custom_weights"}


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in _NOT_JOBS:
            names.append(name)
    return sorted(names)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path``, in any store that Spark reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="factorframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--overwrite", action="store_true", help="replace OUTPUT if it exists")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("JOB, DATA_DIR and OUTPUT are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"factorframe-{args.job}").getOrCreate()
    configure(spark, input_bytes=folder_bytes(spark, args.data_dir))
    result = getattr(jobs, args.job)(spark, args.data_dir)
    result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
