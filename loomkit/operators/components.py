"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Links that one task contracts at a time (about 100 MB of working memory).
BLOCK_LINKS = 1_000_000


def contract(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same vertices as ``u`` with ``v`` do, as stars:
    every vertex but the smallest of each component, with that smallest one."""
    names, place = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = place[: len(u)], place[len(u) :]
    root = np.arange(len(names))
    while (apart := root[a] != root[b]).any():
        a, b = root[a[apart]], root[b[apart]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root = up
    below = np.flatnonzero(root != np.arange(len(names)))
    return names[below], names[root[below]]


def _contract_blocks(links: DataFrame, block_links: int) -> DataFrame:
    """:func:`contract` on every block of at most about ``block_links`` links."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= block_links:
                yield stars(held)
                held, size = [], 0
        if size:
            yield stars(held)

    def stars(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        u, v = contract(table["u"].to_numpy(), table["v"].to_numpy())
        return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])

    count = links.count()
    return links.coalesce(max(1, -(-count // block_links))).mapInArrow(blocks, "u bigint, v bigint")


def _are_stars(links: DataFrame) -> bool:
    """Whether every vertex either has one smaller partner or only larger ones."""
    ends = links.select(F.col("u").alias("id"), F.lit(1).alias("up"))
    ends = ends.unionByName(links.select(F.col("v").alias("id"), F.lit(0).alias("up")))
    seen = ends.groupBy("id").agg(F.sum("up").alias("up"), F.count(F.lit(1)).alias("partners"))
    return seen.where("up > 0 AND partners > 1").isEmpty()


def _toward_minimum(links: DataFrame) -> DataFrame:
    """Every ``(u, v)`` of ``links`` with the least of ``u`` and all of its
    partners as ``least``.  The minimum combines before the shuffle, and the
    join back is one that adaptive execution splits when a hub is in it."""
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    return links.join(least.select("u", F.least("u", "least").alias("least")), "u")


def connected_components(
    edges: DataFrame, src: str = "src", dst: str = "dst", block_links: int = BLOCK_LINKS
) -> DataFrame:
    """``(id, component_id)`` of every vertex (bigint) that has an edge to
    another one; the component's id is its smallest vertex.

    Blocks of links are first contracted to stars, each in one task.  What
    several blocks share is then joined by two rewirings in turn until only stars
    are left: each vertex hands its larger partners to the smallest vertex it
    knows, then its smaller partners and itself.  The number of rounds grows with
    the logarithm of a component's size.  Every round is checkpointed.  Null ends
    and self-links are ignored."""
    a, b = F.col(src).cast("bigint"), F.col(dst).cast("bigint")
    links = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    links = _contract_blocks(links, block_links).checkpoint()
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        hung = _toward_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        near = _toward_minimum(hung)
        links = (
            near.select(F.col("v").alias("u"), F.col("least").alias("v"))
            .unionByName(near.select("u", F.col("least").alias("v")))
            .where("u != v")
            .distinct()
            .checkpoint()
        )
    ends = links.select(F.col("v").alias("id")).distinct().select("id", F.col("id").alias("component_id"))
    return links.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(ends)
