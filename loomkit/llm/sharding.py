"""Sharding of a corpus into parts of nearly equal size, for parallel readers.

Documents are ranged by a hash of their text, so equal texts lie together.  A
sample of keys, drawn with chances in proportion to size, gives the splitters:
its quantiles cut the corpus into many ranges of about equal bytes.  A text
whose copies alone overfill a range is taken out as a unit of its own, and
subdivided when the copies would overfill a whole shard.  Ranges and units are
then dealt out by their true sizes, largest first, to the shard with the least.

The driver sees only the sampled keys and one sum per range, both bounded by
the number of ranges; all work on rows is built-in Spark expressions.

Defined results: a null text counts as empty; a document weighs one byte more
than its text, so empty ones spread too; equal texts share a shard unless they
would fill more than one.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.sources.tables import read_table

RANGES_PER_SHARD = 128
SAMPLES_PER_RANGE = 8

# Rows ranked in one window partition, on average, before ranges get finer.
ROWS_PER_RANGE = 5_000_000

# Rows that are always ranked in one window partition.
LEAST_ROWS = 1_000

LARGEST_KEY = (1 << 63) - 1


def sample_splitters(rows: DataFrame, ranges: int, total_bytes: int) -> list[int]:
    """Keys that cut ``rows`` into about ``ranges`` ranges of equal size.

    A row is drawn when ``-ln(u) / size`` is small enough, which happens with a
    chance in proportion to its size, so the sample has its intended length
    whatever the corpus holds; u comes from a hash, so a retried task draws the
    same rows."""
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "key", F.lit(1)), 11) + F.lit(1)) / F.lit(float(1 << 53))
    drawn = rows.where(-F.log(uniform) / F.col("size") <= ranges * SAMPLES_PER_RANGE / max(1, total_bytes))
    keys = sorted(r["key"] for r in drawn.select("key").collect())
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []


def range_of(key: Column, splitters: list[int]) -> Column:
    """How many splitters are at most ``key``, by binary search."""
    steps = [1 << i for i in reversed(range(len(splitters).bit_length()))]
    padded = splitters + [LARGEST_KEY] * (2 * (steps or [1])[0] - len(splitters))
    # One constant instead of an expression per splitter keeps the plan small.
    bounds = F.split(F.lit(",".join(map(str, padded))), ",").cast("array<bigint>")
    return F.aggregate(
        F.array(*map(F.lit, steps)) if steps else F.array().cast("array<int>"),
        F.lit(0),
        lambda at, step: at + F.when(F.get(bounds, at + step - 1) <= key, step).otherwise(0),
    )


def deal_out(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of each ``(unit, size)``: the largest first, each to the shard
    that holds the least so far."""
    load, shard_of = [(0, shard) for shard in range(shards)], {}
    for size, unit in sorted(((size, unit) for unit, size in sizes), reverse=True):
        total, shard = heapq.heappop(load)
        shard_of[unit] = shard
        heapq.heappush(load, (total + size, shard))
    return shard_of


def shard_by_size(documents: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard``
    and ``slot``, its place in the shard, counted from 0 without gaps."""
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    ).checkpoint()
    total = rows.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")).first()
    ranges = max(shards * RANGES_PER_SHARD, total["rows"] // ROWS_PER_RANGE)
    splitters = sample_splitters(rows, ranges, total["bytes"])

    # Texts whose copies overfill a range: fewer than there are ranges.
    share = total["bytes"] / ranges
    heavy = rows.groupBy("key").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("copies"))
    heavy = heavy.where((F.col("bytes") > share) & (F.col("copies") > 1)).collect()
    units, first = [], len(splitters) + 1
    for text_group in heavy:
        parts = -int(-text_group["bytes"] // share) if text_group["bytes"] > total["bytes"] / shards else 1
        units.append((text_group["key"], first, parts))
        first += parts
    heavy_units = spark.createDataFrame(units, "key bigint, first_unit int, parts int")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    placed = rows.join(F.broadcast(heavy_units), "key", "left").withColumn(
        "unit", F.coalesce(F.col("first_unit") + part, range_of(F.col("key"), splitters))
    )

    sums = placed.groupBy("unit").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()
    shard_of = deal_out([(u["unit"], u["bytes"]) for u in sums], shards)
    # Many short texts can share a unit, so one with more rows than its share is
    # ranked in blocks.  There are fewer of these than ranges.
    most = max(LEAST_ROWS, 2 * total["rows"] // ranges)
    crowded = [(u["unit"], -(-u["rows"] // most)) for u in sums if u["rows"] > most]
    crowded = spark.createDataFrame(crowded, "unit int, blocks int")
    block = F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("blocks")).cast("int"), F.lit(0))
    placed = placed.join(F.broadcast(crowded), "unit", "left").withColumn("block", block)
    counts = {(u["unit"], 0): u["rows"] for u in sums if u["rows"] <= most}
    counts |= {(unit, at): n for unit, at, n in placed.where("blocks > 0").groupBy("unit", "block").count().collect()}
    starts, filled = [], [0] * shards
    for (unit, at), n in sorted(counts.items()):
        shard = shard_of[unit]
        starts.append((unit, at, shard, filled[shard]))
        filled[shard] += n
    places = spark.createDataFrame(starts, "unit int, block int, shard int, first_slot bigint")
    rank = F.row_number().over(Window.partitionBy("unit", "block").orderBy("key", "doc_id"))
    return (
        placed.withColumn("rank", rank)
        .join(F.broadcast(places), ["unit", "block"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - 1).alias("slot"))
    )


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    sharded = shard_by_size(read_table(spark, tables_dir, "documents").select("doc_id", "text"), 8)
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
