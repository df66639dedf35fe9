"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again by a random direction, near the
median of a sample.  Vectors close to a split go to both sides, so near ones are
rarely parted, and several trees make it rarer still.  Vectors are compared
within the leaves only, all with all, and a link counts when the cosine in
double precision reaches the threshold.

"Close to a split" is measured by how far apart a linked pair lies, not by how
crowded a node is.  A node of near copies is so narrow that most of it would go
to both sides; it stays whole, and all its pairs are compared.

Equal vectors are one vector with a count.  A pair may meet in many leaves; it
counts in the first that both share, which each leaf can tell by itself, so links
are counted without listing pairs.

Only the splits come from a bounded sample; every vector is indexed.

Defined results: vectors that are null, empty, zero, or hold a null or
non-finite component, link with nothing.  Vectors of different lengths never link;
each length has trees of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.groups import Forest, split_large_groups, whole_groups
from loomkit.llm.training import draw
from loomkit.operators.components import connected_components
from loomkit.sources.tables import read_table

TREES = 6
LEAF_ROWS = 300

# Share of a node's vectors, on either side of its split, that go to both sides at least.
SPILL = 0.07

# The band of vectors that go to both sides, in typical distances of a pair at the
# threshold.  All trees together then part 1 in 200 such pairs, of 64 components each, at
# 12 levels; a band of 1 parts none and copies each vector twice as often.
BAND = 0.7

# A node with a larger share of vectors so close to its split that a pair at the
# threshold may lie across stays whole: with a share s on both sides, its two halves
# would have (1 + s)^2 / 2 times its pairs, which is no fewer from here on.
LARGEST_SPILL = 2**0.5 - 1

# Vectors that the splits are fitted on: so many a leaf, and so many in all, at most.
SAMPLE_PER_LEAF = 24
LARGEST_SAMPLE = 100_000

# Vectors compared all with all in one task, at most.
LARGEST_GROUP = 6_000


@dataclass
class Tree:
    """A full binary tree in level order: node i splits into 2i + 1 and 2i + 2
    by ``directions[i]``; projections from ``low`` on go to the second child,
    those up to ``high`` to the first.  Nodes that are not ``split`` are leaves."""

    directions: np.ndarray
    low: np.ndarray
    high: np.ndarray
    split: np.ndarray
    levels: int

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every leaf of every vector, as row numbers and leaf numbers."""
        row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        for _ in range(self.levels):
            inner = self.split[node]
            ended_row, ended_node, row, node = row[~inner], node[~inner], row[inner], node[inner]
            place = np.einsum("ij,ij->i", vectors[row], self.directions[node])
            first, second = place <= self.high[node], place >= self.low[node]
            node = np.concatenate([ended_node, 2 * node[first] + 1, 2 * node[second] + 2])
            row = np.concatenate([ended_row, row[first], row[second]])
        return row, node


def grow_tree(sample: np.ndarray, levels: int, random: np.random.Generator, threshold: float) -> Tree:
    """Split the sample in halves by random directions, up to ``levels`` times.
    How wide a band goes to both sides depends on how far a pair at the threshold
    typically lies apart along a direction.  A node that got no sample is a leaf."""
    nodes = (1 << levels) - 1
    directions = random.normal(size=(nodes, sample.shape[1])).astype(np.float32)
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    low, high, split = np.zeros(nodes, np.float32), np.zeros(nodes, np.float32), np.zeros(nodes, bool)
    reach = np.sqrt(2 * max(0.0, 1 - threshold) / sample.shape[1]) / 2
    members = {0: np.arange(len(sample))}
    for node in range(nodes):
        own = members.pop(node, ())
        if not len(own):
            continue
        place = sample[own] @ directions[node]
        least, middle, most = np.quantile(place, [0.5 - SPILL, 0.5, 0.5 + SPILL])
        low[node], high[node] = min(least, middle - BAND * reach), max(most, middle + BAND * reach)
        split[node] = np.mean(np.abs(place - middle) <= reach) < LARGEST_SPILL
        if split[node]:
            members[2 * node + 1], members[2 * node + 2] = own[place <= middle], own[place > middle]
    return Tree(directions, low, high, split, levels)


def grow_trees(vectors: DataFrame, width: int, total: int, threshold: float) -> list[Tree]:
    """Trees for the vectors of one length.  A single leaf holds them if they are few."""
    levels = max(0, int(np.ceil(np.log2(max(1, min(total / LEAF_ROWS, LARGEST_SAMPLE / SAMPLE_PER_LEAF))))))
    random = np.random.default_rng(0)
    if not levels:
        return [grow_tree(np.zeros((0, width), np.float32), 0, random, threshold)]
    size = min(total, SAMPLE_PER_LEAF << levels, LARGEST_SAMPLE)
    sample = _matrix(draw(vectors.where(F.size("vector") == width), "id", size).select("vector").toArrow()["vector"])
    return [grow_tree(sample.astype(np.float32), levels, random, threshold) for _ in range(TREES)]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equally long vectors as rows of length one."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    # Scaled first, so that squares neither overflow nor vanish.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _links_in_group(table: pa.Table, threshold: float) -> tuple[np.ndarray, Forest]:
    """For each vector of a leaf, or a cell of one, the links that count here,
    copies included; and the trees that these links form."""
    unit = _matrix(table["vector"])
    copies = table["copies"].to_numpy()
    side = table["side"].to_numpy()  # NaN where a group is whole
    leaf = table["leaf"][0].as_py()
    homes = table["homes"].combine_chunks()
    home, owner = homes.flatten().to_numpy(), np.repeat(np.arange(len(unit)), np.diff(homes.offsets.to_numpy()))
    # One bit for each leaf before this one that some vector here also lies in.
    earlier = home < leaf
    names, bit = np.unique(home[earlier], return_inverse=True)
    shared = np.zeros((len(unit), len(names)), bool)
    shared[owner[earlier], bit] = True
    shared = np.packbits(shared, axis=1)
    links, forest = np.zeros(len(unit), np.int64), Forest(len(unit))
    block = max(1, 4_000_000 // len(unit))
    single = unit.astype(np.float32)
    for at in range(0, len(unit), block):
        left, right = np.nonzero(single[at : at + block] @ single.T >= threshold - 1e-5)
        left += at
        kept = (left < right) & ~(side[left] == side[right])
        left, right = left[kept], right[kept]
        for part in range(0, len(left), 100_000):
            i, j = left[part : part + 100_000], right[part : part + 100_000]
            new = ~(shared[i] & shared[j]).any(axis=1)
            i, j = i[new], j[new]
            close = np.einsum("ij,ij->i", unit[i], unit[j]) >= threshold
            i, j = i[close], j[close]
            forest.join(i, j)
            links += np.bincount(i, copies[j], len(unit)).astype(np.int64)
            links += np.bincount(j, copies[i], len(unit)).astype(np.int64)
    return links, forest


def link_vectors(vectors: DataFrame, threshold: float) -> DataFrame:
    """``(id, neighbour, links)`` of distinct vectors (``id``, ``vector``,
    ``copies``): rows whose ``links`` add up to an id's links to other vectors,
    and whose ``neighbour`` connect what is linked."""
    schema = "id bigint, neighbour bigint, links bigint"
    spark = vectors.sparkSession
    totals = dict(vectors.groupBy(F.size("vector")).count().collect())
    if not totals:
        return spark.createDataFrame([], schema)
    forests = spark.sparkContext.broadcast(
        {width: (i * TREES, grow_trees(vectors, width, n, threshold)) for i, (width, n) in enumerate(sorted(totals.items()))}
    )

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(pa.compute.list_value_length(batch["vector"]))
            for width in np.unique(sizes):
                own = batch.filter(pa.array(sizes == width))
                unit = _matrix(own["vector"]).astype(np.float32)
                first, trees = forests.value[width]
                found = [tree.leaves(unit) for tree in trees]
                row = np.concatenate([rows for rows, _ in found])
                leaf = np.concatenate([leaves + (number << 32) for number, (_, leaves) in enumerate(found, first)])
                order = np.argsort(row, kind="stable")
                offsets = np.r_[0, np.cumsum(np.bincount(row, minlength=len(unit)))].astype(np.int32)
                homes = pa.ListArray.from_arrays(pa.array(offsets), pa.array(leaf[order]))
                yield pa.RecordBatch.from_arrays([*own.columns, homes], [*own.schema.names, "homes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 1):
            ids, group = table["id"].to_numpy(), table["group"].to_numpy()
            starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            for first, end in zip(starts, np.r_[starts[1:], len(group)]):
                links, forest = _links_in_group(table.slice(first, end - first), threshold)
                told = np.flatnonzero((links > 0) | (forest.root != np.arange(end - first)))
                columns = [ids[first + told], ids[first + forest.root[told]], links[told]]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["id", "neighbour", "links"])

    routed = vectors.select("id", "vector", "copies").mapInArrow(route, "id bigint, vector array<float>, copies bigint, homes array<bigint>")
    placed = routed.withColumn("leaf", F.explode("homes")).withColumn("group", F.col("leaf"))
    cells = split_large_groups(placed, "id", LARGEST_GROUP)
    return cells.repartition("group").sortWithinPartitions("group").mapInArrow(compare, schema)


def near_duplicate_vectors(
    embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.9
) -> DataFrame:
    """One row per vector: ``key``, ``n_links`` (other vectors linked with it),
    ``component_id`` (the smallest key it reaches over links) and ``kept``."""
    rows = embeddings.select(F.col(key).alias("id"), F.col(vector).cast("array<float>").alias("vector"))
    # NaN is greater than infinity, so one bound on the size excludes both.
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    usable = F.coalesce(sound & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = rows.where("vector IS NOT NULL").groupBy("vector")
    distinct = distinct.agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    links = link_vectors(distinct, threshold).checkpoint()
    components = connected_components(links.select(F.col("id").alias("src"), F.col("neighbour").alias("dst")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = distinct.join(counts, "id", "left").join(components, "id", "left")
    found = found.select("vector", "copies", "links", F.coalesce("component_id", "id").alias("component_id"))
    # Vectors that link with nothing need no partner in the join.
    return rows.join(found, "vector", "left").select(
        F.col("id").alias(key),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's links and group at a cosine of 0.9."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
