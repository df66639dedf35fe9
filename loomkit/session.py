"""Session-level helpers: where a job may write intermediate results."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are designed for: adaptive execution sizes
# shuffle partitions from measured data and splits skewed join partitions,
# and the RocksDB state store keeps stream state larger than executor memory
# on local disk.  The command-line runner applies them; callers who build
# their own session can pass them to ``SparkSession.builder.config``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def shared_work_dir(spark: SparkSession) -> str:
    """Return the folder every executor can read, for checkpoints and saved
    intermediate tables.

    This is the session's checkpoint folder (``spark.checkpoint.dir``).  Only
    a local-mode session without one gets a fresh temporary folder, because
    there the local disk is the whole cluster; on a cluster an unset folder is
    an error, since a machine-local path would not survive a lost executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="loomkit-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def remove_dir(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller itself made with :func:`fresh_dir` or
    wrote in this run, on whichever file system it lies."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path under :func:`shared_work_dir`."""
    return f"{shared_work_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
