"""Session settings the library relies on, and where jobs keep their state.

Jobs that write (ingest, cached clean tables, stream progress) keep their
tables under the session's checkpoint folder, ``spark.checkpoint.dir``, which
on a cluster names shared storage that survives the loss of any executor.
A local session that has none gets one under its warehouse folder; on a
cluster the setting is required.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from factorframe.sources.store import TableStore

# Settings a session must have for the library's results to be right or fast.
REQUIRED_CONF = {
    # Calendar dates of bar instants are computed in UTC; pinning the session
    # zone as well keeps displayed timestamps consistent with them.
    "spark.sql.session.timeZone": "UTC",
}

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Target bytes of one shuffle partition when sizing from the input; AQE
# coalesces smaller ones at run time. Beyond MANY_PARTITIONS they grow to the
# larger size first, because the driver tracks every map task against each.
SHUFFLE_PARTITION_BYTES = 200 * 1024**2
LARGE_PARTITION_BYTES = 2 * 1024**3
MANY_PARTITIONS = 20_000


def configure(spark: SparkSession, input_bytes: int | None = None) -> SparkSession:
    """Apply the library's session settings (idempotent).

    With ``input_bytes``, the size of the bar history a job reads, the
    initial shuffle partition count is set so that the largest shuffle (the
    (ticker, date) cleaning aggregate, about the size of its input) gets
    partitions of 200 MB to 2 GB, never fewer than the session already has.
    """
    for key, value in {**RECOMMENDED_CONF, **REQUIRED_CONF}.items():
        spark.conf.set(key, value)
    if input_bytes:
        current = int(spark.conf.get("spark.sql.shuffle.partitions"))
        wanted = max(min(-(-int(input_bytes) // SHUFFLE_PARTITION_BYTES), MANY_PARTITIONS),
                     -(-int(input_bytes) // LARGE_PARTITION_BYTES))
        spark.conf.set("spark.sql.shuffle.partitions", str(max(current, wanted)))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; one under the warehouse when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_factorframe_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return str(root).rstrip("/")


def job_store(spark: SparkSession, job: str) -> TableStore:
    """A fresh table store for one run of ``job`` under the checkpoint folder."""
    return TableStore(spark, f"{checkpoint_root(spark)}/factorframe/{job}-{uuid.uuid4().hex}")
