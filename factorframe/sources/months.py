"""Parquet tables with one folder per month, of which single months can be replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_month(rows: DataFrame) -> DataFrame:
    """Add ``month``, the first day of the month of ``date``."""
    return rows.withColumn("month", F.trunc("date", "month"))


def write_months(rows: DataFrame, path: str, replace: bool = False) -> None:
    """Write rows that have a ``month`` to a new table or, with ``replace``, in place of the months they have.

    Other months' files are left as they are. A run stopped while months are
    replaced must be repeated: some may be missing until then.
    """
    # Months are dealt out whole where they are small and split where they are large.
    dealt = rows.hint("rebalance", F.col("month")).sortWithinPartitions("month", "date", "ticker")
    dealt.write.mode("overwrite" if replace else "errorifexists").option(
        "partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def read_months(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table's rows; ``month`` comes last, and a filter on it leaves other folders unread."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("month", T.DateType())])).parquet(path)
