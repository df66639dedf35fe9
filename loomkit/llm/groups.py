"""Comparing rows within groups, whatever the size of a group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_large_groups(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Replace the ``group`` (bigint) of groups of more than ``limit`` rows by
    cells that together hold every pair of the group's rows.

    Such a group is dealt into parts by a hash of ``key``, and each cell gets
    one or two parts, so a row is repeated once per part and no cell outgrows a
    task.  ``side`` is 0 or 1 in a cell of two parts and null elsewhere: a pair
    on one side also meets in the cell of its own part."""
    large = rows.groupBy("group").count().where(F.col("count") > limit)
    large = large.select("group", F.ceil(F.col("count") * 2 / limit).cast("int").alias("_parts"))
    dealt = rows.join(large, "group", "left")
    part = F.pmod(F.xxhash64(key), F.col("_parts")).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("_parts") - 1),
        lambda other: F.struct(
            F.xxhash64("group", F.least(part, other), F.greatest(part, other)).alias("group"),
            F.when(part != other, (part > other).cast("int")).alias("side"),
        ),
    )
    whole = F.array(F.struct(F.col("group"), F.lit(None).cast("int").alias("side")))
    cell = F.explode(F.when(F.col("_parts").isNull(), whole).otherwise(cells))
    return dealt.withColumn("_cell", cell).select(
        *[c for c in rows.columns if c != "group"], F.col("_cell.group").alias("group"), F.col("_cell.side").alias("side")
    )


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows, the last excepted, that never cut a
    group, from a partition sorted by ``group``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size < rows:
            continue
        table = pa.Table.from_batches(held)
        group = table["group"].to_numpy()
        cut = int(np.searchsorted(group, group[-1]))
        if cut:
            yield table.slice(0, cut)
        held, size = table.slice(cut).to_batches(), len(group) - cut
    if size:
        yield pa.Table.from_batches(held)


class Forest:
    """Union-find over the rows of a block; keeps the links that join two
    trees, so a group of n linked rows gives n - 1 links."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        apart = self.root[left] != self.root[right]
        if not apart.any():
            return
        root = self.root
        for a, b in zip(left[apart].tolist(), right[apart].tolist()):
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        while not np.array_equal(up := root[root], root):
            root = up
        self.root = root

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Rows that hang below another, and the roots above them."""
        below = np.flatnonzero(self.root != np.arange(len(self.root)))
        return below, self.root[below]
