"""Session settings and shared storage locations.

Every job in this package reads and writes timestamps as UTC, so the session
time zone is pinned before any plan is built.  Jobs that write intermediate or
output tables place them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC wall clock, adaptive execution with
# skew-join splitting and partition coalescing.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Rows of the logs take over twenty times the bytes of their Parquet files once a task sorts or hashes them.
# Smaller splits, and shuffles that start with many partitions for adaptive execution to merge, keep what a task
# holds the same however large the tables are.  So does splitting the rows of a very common join key, such as the
# plays of a hit, as soon as they outgrow a usual partition.  A task that writes to a few folders keeps a file open
# in each, so it needn't sort its rows by folder first.  Values that the user set stay.
TASK_SIZES = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400",
}

# Joins that repeat the same rows very often fill files with long runs of equal and consecutive values, and with
# sequences of thousands of values that come again and again.  Only pages that hold a sequence many times store it
# in few bytes, so pages end at 2 MB and not at a number of rows.  Every open file takes the size of a page in memory.
COMPACT_FILES = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.writer.version": "v2",
    "parquet.page.size": str(2 << 20),
    "parquet.page.row.count.limit": str(100_000_000),
}


def _set_missing(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def use_defaults(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs depend on and return the session."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    _set_missing(spark, TASK_SIZES)
    return spark


def compact_files(spark: SparkSession) -> SparkSession:
    """Have the session write compact Parquet files, unless the user chose otherwise, and return it."""
    _set_missing(spark, COMPACT_FILES)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Taken from ``spark.checkpoint.dir``, else from the checkpoint folder set on
    the SparkContext.  On a cluster one of them must be set (it names shared
    storage every executor can reach).  Only a local-mode session with neither
    gets a fresh folder of its own, as in tests; it is set on the context
    (``spark.checkpoint.dir`` cannot change once the session runs), so later
    calls find the same folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name shared storage on a cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-ckpt-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """Path of a new folder under the shared checkpoint folder for one run; writers create it."""
    return f"{checkpoint_root(spark)}/starforge/{name}-{uuid.uuid4().hex[:12]}"


def default_partitions(spark: SparkSession) -> int:
    """Partition or bucket count for written tables: the shuffle width."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
