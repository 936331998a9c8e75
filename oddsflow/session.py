"""Session settings and scratch locations shared by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: epoch arithmetic and date formatting are in
# UTC; a JSON object that repeats a member name is still an object (the last
# value wins), as in the JSON grammar; adaptive execution picks broadcast
# joins from measured sizes and splits skewed join partitions (one market may
# carry a large share of ticks).  Landed batches lie in folders of their own: a
# few tasks list many folders each, as every task costs time and answers the driver.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

# Size to which adaptive execution joins small shuffle partitions.  Ticks shrink to some
# 20 bytes each on disk, so Spark's 64 MB would be millions of rows for one task to sort.
PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
PARTITION_BYTES = "16m"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to a running session.  A partition size
    that the session already names stays."""
    if spark.conf.get(PARTITION_SIZE, None) is None:
        spark.conf.set(PARTITION_SIZE, PARTITION_BYTES)
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from ``spark.checkpoint.dir`` or the SparkContext checkpoint
    directory.  Jobs that persist intermediate tables write below it, so the
    folder must be on storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs "
            "that write work tables"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/oddsflow/{purpose}-{uuid.uuid4().hex}"
