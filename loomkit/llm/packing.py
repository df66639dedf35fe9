"""Packing of tokenized documents into training sequences of fixed length.

Every document is cut into full windows and one rest shorter than a window.
The rests are packed by minimum bin slack: a window takes the longest rest still
unplaced, then a subset-sum over the multiset of remaining lengths finds the
combination that comes closest to filling it, and the combination's counts are
read back from the steps of the sum.  The multiset is a histogram with at most
one entry per length, whatever the number of documents, and a combination
repeats for as long as its lengths last.  So the plan is made once on the
driver from at most ``capacity`` counts, and documents find their places in it
by their rank among the rests of equal length.

Defined results: a null text counts as empty and still yields the end id; rows
that repeat are packed like any other; an empty table yields no pieces.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.llm.bpe import WORD_PATTERN, Bpe, load_bpe, tokenizer_path
from loomkit.sources.tables import read_table, spread_small_scan

# Documents ranked in one window partition, on average.
ROWS_PER_BLOCK = 50_000

PLAN_SCHEMA = "rest int, first_rank bigint, end_rank bigint, copies int, first_sequence bigint, first_offset int"


def best_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths whose sum comes closest to ``room``
    without passing it, as length -> how many.

    Bit s of a step's set says that sum s can be reached with the lengths up to
    that step."""
    steps, reach, mask = [], 1, (1 << room + 1) - 1
    for length in sorted((n for n in counts if n <= room and counts[n]), reverse=True):
        steps.append((length, reach))
        left, batch = min(counts[length], room // length), 1
        while left:  # batches of 1, 2, 4, ... cover every count up to the limit
            batch = min(batch, left)
            reach |= reach << batch * length & mask
            left -= batch
            batch *= 2
    total, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


def plan_windows(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` rests of each length, as rows of
    ``PLAN_SCHEMA``: the rests of one length ranked from ``first_rank`` to
    ``end_rank`` go ``copies`` at a time into consecutive sequences."""
    counts, placed = {n: c for n, c in counts.items() if c}, dict.fromkeys(counts, 0)
    plan, sequence = [], 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        window = best_fill(counts, capacity - longest)
        counts[longest] += 1
        window[longest] = window.get(longest, 0) + 1
        repeats, offset = min(counts[n] // k for n, k in window.items()), 0
        for length, copies in sorted(window.items(), reverse=True):
            end = placed[length] + repeats * copies
            plan.append((length, placed[length], end, copies, sequence, offset))
            placed[length], offset = end, offset + copies * length
            counts[length] -= repeats * copies
            if not counts[length]:
                del counts[length]
        sequence += repeats
    return plan


def pack(documents: DataFrame, tokens: str = "doc_tokens", key: str = "doc_id", capacity: int = 1024) -> DataFrame:
    """Places for documents of ``tokens`` ids each, at least one.

    Adds to every row ``full_windows`` (how many windows it fills alone),
    ``full_sequence`` (the sequence of the first of these, the others follow),
    and ``rest_sequence`` and ``rest_offset`` (where its rest lies, null when it
    has none).  ``documents`` is read several times, so it should be stored."""
    spark = documents.sparkSession
    size = F.col(tokens)
    classed = documents.withColumns(
        {"_rest": (size % capacity).cast("int"), "full_windows": F.floor(size / capacity)}
    )
    totals = classed.groupBy("_rest").agg(F.count(F.lit(1)).alias("rows"), F.sum("full_windows").alias("full"))
    classes = {r["_rest"]: r for r in totals.collect()}  # at most `capacity` rows
    rows = sum(r["rows"] for r in classes.values())
    plan = plan_windows({rest: r["rows"] for rest, r in classes.items() if rest}, capacity)
    sequences = max((first + (end - start) // copies for _, start, end, copies, first, _ in plan), default=0)
    bases, base = [], sequences
    for rest, r in sorted(classes.items()):
        bases.append((rest, base))
        base += r["full"]

    # Ranks within a length, block by block, so that a length which a third of
    # the documents share is ranked by many tasks.
    blocks = max(1, -(-rows // ROWS_PER_BLOCK))
    blocked = classed.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(blocks)))
    before = Window.partitionBy("_rest", "_block").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("_rest").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = {"_rank": F.count(F.lit(1)), "_full": F.sum("full_windows")}
    ranked = blocked.withColumns({name: F.coalesce(x.over(before), F.lit(0)) for name, x in sums.items()})
    starts = blocked.groupBy("_rest", "_block").agg(*[x.alias(name) for name, x in sums.items()])
    starts = starts.select(
        "_rest", "_block", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_start") for n in sums]
    )
    placed = ranked.join(starts, ["_rest", "_block"]).withColumn("_rank", F.col("_rank") + F.col("_rank_start"))
    first_full = spark.createDataFrame(bases, "_rest int, _first_full bigint")
    places = spark.createDataFrame(plan, PLAN_SCHEMA)
    here = (F.col("_rest") == places["rest"]) & F.col("_rank").between(places["first_rank"], places["end_rank"] - 1)
    nth = F.col("_rank") - F.col("first_rank")
    placed = placed.join(F.broadcast(first_full), "_rest").join(F.broadcast(places), here, "left")
    return placed.select(
        *documents.columns,
        "full_windows",
        (F.col("_first_full") + F.col("_full_start") + F.col("_full")).alias("full_sequence"),
        (F.col("first_sequence") + F.floor(nth / F.col("copies"))).alias("rest_sequence"),
        (F.col("first_offset") + nth % F.col("copies") * F.col("_rest")).alias("rest_offset"),
    )


@lru_cache(maxsize=2)
def _encoding(definition: bytes) -> tiktoken.Encoding:
    """A compiled encoder with a tokenizer file's vocabulary and its ids."""
    bpe = Bpe(definition)
    ranks = {data: i for i, data in bpe.token_bytes.items() if i not in bpe.special.values()}
    return tiktoken.Encoding("packing", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=bpe.special)


def _token_ids(text: str, definition: bytes) -> np.ndarray:
    try:
        return _encoding(definition).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        # The compiled encoder gives up on a million blanks in a row.
        return np.frombuffer(next(load_bpe(definition).encode([text])), "<u4")


def window_digests(spark: SparkSession, text: Column | str, tokenizer: str, capacity: int, end_id: int) -> Column:
    """Number of ids of each text with ``end_id`` after it, and the CRC-32 of
    its ids (four bytes each, little-endian) in each window of ``capacity``."""
    with open(tokenizer, "rb") as file:
        definition = spark.sparkContext.broadcast(file.read())
    kind = pa.struct([("tokens", pa.int64()), ("crcs", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<tokens: bigint, crcs: array<bigint>>")
    def digests(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            ids = np.append(_token_ids(text.as_py() or "", definition.value), end_id).astype("<u4")
            crcs = [zlib.crc32(ids[at : at + capacity]) for at in range(0, len(ids), capacity)]
            found.append({"tokens": len(ids), "crcs": crcs})
        return pa.array(found, kind)

    return digests(text)


def pack_texts(
    documents: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 0
) -> DataFrame:
    """Pack all texts; one row per piece: ``doc_id``, ``start`` (its document's
    ids before it), ``length``, ``ids_crc32``, ``doc_tokens`` (the document's
    ids with the end id), ``sequence_id`` and ``offset`` (where it lies)."""
    digests = window_digests(documents.sparkSession, "text", tokenizer or tokenizer_path(), capacity, end_id)
    tokenized = documents.select("doc_id", digests.alias("d")).select(
        "doc_id", F.col("d.tokens").alias("doc_tokens"), F.col("d.crcs").alias("crcs")
    )
    placed = pack(tokenized.checkpoint(), capacity=capacity)
    pieces = placed.select("*", F.posexplode("crcs").alias("nth", "ids_crc32"))
    start, full = F.col("nth") * F.lit(capacity).cast("bigint"), F.col("nth") < F.col("full_windows")
    return pieces.select(
        "doc_id",
        start.alias("start"),
        F.least(F.lit(capacity), F.col("doc_tokens") - start).cast("bigint").alias("length"),
        "ids_crc32",
        "doc_tokens",
        F.when(full, F.col("full_sequence") + F.col("nth")).otherwise(F.col("rest_sequence")).alias("sequence_id"),
        F.when(full, F.lit(0)).otherwise(F.col("rest_offset")).cast("bigint").alias("offset"),
    )


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 ids."""
    return pack_texts(spread_small_scan(read_table(spark, tables_dir, "documents").select("doc_id", "text")))
