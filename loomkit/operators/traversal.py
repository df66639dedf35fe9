"""Breadth-first search over a directed edge table.

The search runs one Spark job per round.  The edge table is written once to
the session's checkpoint folder as a table bucketed on ``(src, salt)``, where
the salt is a hash of ``dst``: a hub vertex's edges are spread over
``EDGE_SALTS`` buckets instead of one.  Each round joins the frontier to it, so
only the frontier moves: broadcast while it is small, otherwise copied once per
salt and shuffled into the edge table's buckets, which are never shuffled.
Every round's result is checkpointed to the same folder, which cuts the
lineage and lets a lost executor's work be re-read instead of recomputed from
the first round.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.session import fresh_dir, remove_dir, shared_work_dir

# A frontier of at most this many vertices is broadcast to the edge scan.
FRONTIER_BROADCAST_ROWS = 200_000

# Partitions one vertex's out-edges are spread over.
EDGE_SALTS = 32


def edge_multiset(adjacency: DataFrame, src: str = "hero_id", neighbors: str = "neighbors") -> DataFrame:
    """``(src, dst, mult)``: each written edge once, with how often it is
    written over all lines."""
    return (
        adjacency.where(F.col(src).isNotNull())
        .select(F.col(src).alias("src"), F.explode(neighbors).alias("dst"))
        .where(F.col("dst").isNotNull())
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("mult"))
    )


@dataclass
class SearchResult:
    """Outcome of a search: the reached vertices with their least distance,
    and, when a target was given, the round that hit it and how many edges
    reached it in that round."""

    levels: DataFrame
    hit_distance: int | None = None
    hits: int | None = None


def breadth_first(
    spark: SparkSession,
    edges: DataFrame,
    source,
    max_depth: int = 10,
    target=None,
    source_exists: bool = True,
) -> SearchResult:
    """Search from ``source`` along ``edges`` (``src``, ``dst``, ``mult``).

    Round r expands the vertices first reached in round r - 1.  With a
    ``target``, a round stops the search when some frontier edge reaches it,
    counting those edges with their multiplicity whether the target was seen
    before or not; the source itself is found only through a cycle.  The
    search also stops when no new vertex is reached or after ``max_depth``
    rounds.  ``levels`` holds ``(id, distance)`` of every vertex reached in
    the rounds that ran to completion, the source at distance 0.
    """
    shared_work_dir(spark)
    empty = spark.createDataFrame([], "id bigint, distance int")
    if not source_exists:
        return SearchResult(levels=empty)

    table = f"loomkit_edges_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = fresh_dir(spark, "edges")
    (
        edges.select("src", "dst", "mult", F.pmod(F.xxhash64("dst"), F.lit(EDGE_SALTS)).alias("salt"))
        # Dealt like the buckets, so that each bucket is written by one task as one file.
        .repartition(buckets, "src", "salt")
        .write.bucketBy(buckets, "src", "salt")
        .option("path", folder)
        .saveAsTable(table)
    )
    try:
        return _search(spark, spark.table(table), source, max_depth, target)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        remove_dir(spark, folder)


def _search(spark: SparkSession, graph: DataFrame, source, max_depth: int, target) -> SearchResult:
    frontier = spark.range(1).select(F.lit(source).cast("bigint").alias("id"))
    frontier_rows = 1
    levels = [frontier.withColumn("distance", F.lit(0))]
    visited = frontier

    for depth in range(1, max_depth + 1):
        if frontier_rows <= FRONTIER_BROADCAST_ROWS:
            side = F.broadcast(frontier)
            on = graph.src == side.id
        else:
            salts = F.sequence(F.lit(0).cast("bigint"), F.lit(EDGE_SALTS - 1).cast("bigint"))
            side = frontier.select("id", F.explode(salts).alias("s"))
            on = (graph.src == side.id) & (graph.salt == side.s)
        seen = visited.select(F.col("id").alias("dst"), F.lit(True).alias("seen"))
        # One job per round: every vertex reached, its edge count from the
        # frontier, and whether an earlier round reached it already.
        reached = (
            graph.join(side, on)
            .groupBy("dst")
            .agg(F.sum("mult").alias("mult"))
            .join(seen, "dst", "left")
            .checkpoint()
        )
        # One small job over the checkpoint: edges into the target, new vertices.
        stats = reached.agg(
            F.sum(F.when(F.col("dst") == F.lit(target), F.col("mult"))).alias("hits"),
            F.count(F.when(F.col("seen").isNull(), F.lit(1))).alias("fresh"),
        ).first()
        if target is not None and stats["hits"] is not None:
            return SearchResult(levels=_union(levels), hit_distance=depth, hits=int(stats["hits"]))
        fresh = reached.where(F.col("seen").isNull()).select(F.col("dst").alias("id"))
        frontier_rows = stats["fresh"]
        if frontier_rows == 0:
            break
        levels.append(fresh.withColumn("distance", F.lit(depth)))
        visited = visited.unionByName(fresh)
        frontier = fresh
    return SearchResult(levels=_union(levels))


def _union(levels: list[DataFrame]) -> DataFrame:
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out.select(F.col("id").cast("bigint"), F.col("distance").cast("int"))
