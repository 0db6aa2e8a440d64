"""Tables written part-way through a job, in the folder all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from factorframe.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of this run alone under the session's checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run wrote when the session's JVM ends.

    Results still to be computed may read it until then.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)


def written(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, store it as Parquet and return the stored table.

    Later stages read the table, so losing an executor never repeats the work
    before it.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)
