"""Parquet tables, one file or folder per table inside a tables folder."""

from __future__ import annotations

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Callers select the columns they need right after this, so Parquet column
    pruning and filter pushdown reach the scan.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread ``df`` over all cores when its scan has fewer partitions than
    the cluster has cores, as happens with small or unsplittable files, so
    CPU-heavy row work (tokenizing, regex parsing) runs in parallel.

    Large inputs already scan as many partitions and pass through unchanged;
    for small ones the extra round-robin shuffle is cheap, and Spark sorts
    rows before it so a retried task sends them to the same partitions."""
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except PySparkNotImplementedError:
        # Spark Connect sessions expose neither; leave the scan as it is.
        return df
    return df.repartition(cores) if partitions < cores else df
