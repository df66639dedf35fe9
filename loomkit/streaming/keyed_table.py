"""A table in which each micro-batch replaces the rows whose keys it brings.

Rows lie in parts, by an expression over their key, such as the hour of a window.  A
batch rewrites only the parts that its rows fall in, each into a new folder, and then
writes a manifest that names the folder of every part.  Readers follow the newest
manifest, so they see all of a batch or nothing, and read each row once however often
it has changed.

A batch that runs again after a failure starts from the manifest before its own, and
ends with the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loomkit.session import remove_dir

BATCH_COLUMN = "batch_id"
MANIFEST = "part bigint, batch_id bigint"


def complete_batches(spark: SparkSession, folder: str) -> dict[int, str]:
    """The folders ``batch_id=<n>`` of finished micro-batches, known by the marker that
    Spark leaves once a write has finished."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{BATCH_COLUMN}=*/_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker) or []
    folders = [status.getPath().getParent() for status in found]
    return {int(folder.getName().split("=")[1]): folder.toString() for folder in folders}


class KeyedTable:
    """The table in ``folder``; ``part`` is SQL over its columns that gives a whole number."""

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], part: str):
        self.spark, self.folder, self.keys, self.part = spark, folder.rstrip("/"), keys, part
        # What this object wrote and may delete again once nothing refers to it.
        self._parts: set[tuple[int, int]] = set()
        self._manifests: list[int] = []

    def parts(self, before: int | None = None) -> dict[int, int]:
        """The batch that wrote each part last, by the newest manifest, or the newest
        of those ``before`` a batch.  One entry per part."""
        batches = complete_batches(self.spark, f"{self.folder}/manifests")
        known = [n for n in batches if before is None or n < before]
        return dict(self.spark.read.schema(MANIFEST).parquet(batches[max(known)]).collect()) if known else {}

    def _path(self, part: int, batch_id: int) -> str:
        return f"{self.folder}/rows/{BATCH_COLUMN}={batch_id}/_part={part}"

    def read(self, schema: StructType | str, parts: dict[int, int] | None = None) -> DataFrame:
        """The rows of the table, or of some of its parts."""
        parts = self.parts() if parts is None else parts
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self._path(*entry) for entry in parts.items()])

    def replace(self, changes: DataFrame, batch_id: int) -> None:
        """Put ``changes``, at most one row per key, in the place of rows with their keys."""
        changes = changes.withColumn("_part", F.expr(self.part)).persist()
        try:
            touched = [r[0] for r in changes.select("_part").distinct().collect()]
            before = self.parts(before=batch_id)
            if not touched and before:
                return
            columns = [c for c in changes.columns if c != "_part"]
            old = self.read(changes.select(*columns).schema, {p: before[p] for p in touched if p in before})
            same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in self.keys]
            kept = old.alias("old").join(changes.select(*self.keys).alias("new"), same, "left_anti")
            rows = kept.withColumn("_part", F.expr(self.part)).unionByName(changes)
            target = f"{self.folder}/rows/{BATCH_COLUMN}={batch_id}"
            if touched:
                rows.write.mode("overwrite").partitionBy("_part").parquet(target)
        finally:
            changes.unpersist()
        now = before | dict.fromkeys(touched, batch_id)
        manifest = self.spark.createDataFrame(list(now.items()), MANIFEST).coalesce(1)
        manifest.write.mode("overwrite").parquet(f"{self.folder}/manifests/{BATCH_COLUMN}={batch_id}")
        self._parts |= {(part, batch_id) for part in touched}
        self._manifests.append(batch_id)
        self._forget(set(before.items()) | set(now.items()))

    def _forget(self, used: set[tuple[int, int]]) -> None:
        """Delete what this object wrote and neither of the last two manifests names.  The
        one before the newest stays for readers that have just opened it, and for a batch
        that runs again."""
        for part, batch_id in self._parts - used:
            remove_dir(self.spark, self._path(part, batch_id))
        self._parts &= used
        for batch_id in self._manifests[:-2]:
            remove_dir(self.spark, f"{self.folder}/manifests/{BATCH_COLUMN}={batch_id}")
        self._manifests = self._manifests[-2:]


def start_replacing(
    result: DataFrame, name: str, out_dir: str, checkpoint_dir: str, keys: list[str], part: str, available_now: bool = True
) -> StreamingQuery:
    """Run ``result`` in update mode into a :class:`KeyedTable`: each micro-batch replaces
    the rows that changed."""
    table = KeyedTable(result.sparkSession, out_dir, keys, part)
    writer = result.writeStream.outputMode("update").queryName(name).option("checkpointLocation", checkpoint_dir)
    writer = writer.foreachBatch(table.replace)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
