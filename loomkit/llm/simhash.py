"""Near-duplicate detection on SimHash fingerprints.

A document's 64-bit fingerprint has a bit set where over half of the hashes of
its word shingles have it.  Two fingerprints link when they differ in few bits.

Candidates share part of the fingerprint: cut into blocks, two fingerprints
within the radius agree in all but that many blocks, so a group for each choice
of agreeing blocks loses no pair.  Within the groups, distances are counted bit
by bit instead of pair by pair: bit planes lie vertically, 64 rows to a machine
word, each row is compared with the one k places below, and carry-save counters
add up the differing bits of all 64 pairs at once.  Words in which every pair
has passed the radius are abandoned.

Defined results: case is ignored for A to Z only; words end at ASCII white
space; a text with fewer words than a shingle has is one shingle; a text
without words, or null, has fingerprint zero and links like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.groups import Forest, split_large_groups, whole_groups
from loomkit.operators.components import connected_components
from loomkit.sources.tables import read_table, spread_small_scan

HASH_SEED = 42

# Distinct fingerprints compared all with all in one task, at most.
LARGEST_GROUP = 20_000
BLOCK_ROWS = 200_000

# Fingerprints in a group, on average, that make shorter keys too coarse.
USUAL_GROUP = 64


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """64-bit hashes of the runs of ``words`` words of a text, repeats included."""
    found = text.encode().lower().split()
    if not found:
        return np.empty(0, "<u8")
    runs = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    return np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(HASH_SEED)), "<u8")


def majority_bits(hashes: np.ndarray) -> int:
    """The bits that over half of the hashes have."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at : at + (1 << 15)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: str, words: int = 3):
    """Column of signed 64-bit fingerprints of a text column."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([majority_bits(shingle_hashes(t.as_py() or "", words)) for t in texts], pa.int64())

    return fingerprints(text)


def close_pairs(values: np.ndarray, group: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one group whose values differ in at most ``radius``
    bits, in parts.  ``group`` holds equal values next to each other."""
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, len(group)])
    # Largest groups first, so that the rows with a partner k below are a prefix.
    by_size = np.argsort(-sizes, kind="stable")
    sizes, starts = sizes[by_size], starts[by_size]
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(group)) - np.repeat(first, sizes)
    row = np.repeat(starts, sizes) + place
    after = np.repeat(sizes, sizes) - place  # rows of the group from here on
    words = -(-len(row) // 64)
    bits = np.zeros((64, (words + 1) * 64), np.uint8)
    bits[:, : len(row)] = np.unpackbits(values[row].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    planes = np.zeros((64, 2 * words + 2), "<u8")
    planes[:, : words + 1] = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    counters = max(1, int(radius).bit_length())
    preset = (1 << counters) - 1 - radius  # counters then overflow just past the radius
    full = ~np.uint64(0)
    for k in range(1, int(sizes[0]) if len(sizes) else 0):
        rows = int(sizes[sizes > k].sum())
        past = np.zeros(-(-rows // 64) * 64, np.uint8)
        past[:rows] = after[:rows] > k
        past = ~np.packbits(past, bitorder="little").view("<u8")
        at, (skip, shift) = np.flatnonzero(past != full), divmod(k, 64)
        past = past[at]
        count = [np.full(len(at), full if preset >> i & 1 else 0, "<u8") for i in range(counters)]
        for b, plane in enumerate(planes):
            below = plane[at + skip] >> np.uint64(shift)
            if shift:
                below |= plane[at + skip + 1] << np.uint64(64 - shift)
            carry = plane[at] ^ below
            for i in range(counters):
                count[i], carry = count[i] ^ carry, count[i] & carry
            past |= carry
            if b % 8 == 7:
                live = past != full
                if not live.all():
                    at, past, count = at[live], past[live], [c[live] for c in count]
                if not len(at):
                    break
        if len(at):
            near = np.unpackbits((~past).view(np.uint8), bitorder="little").reshape(-1, 64)
            word, bit = np.nonzero(near)
            i = at[word] * 64 + bit
            yield row[i], row[i + k]


def _key_blocks(distinct: int, radius: int) -> tuple[int, int]:
    """Blocks to cut a fingerprint into, and how many of them make a key: the
    fewest keys whose groups stay small for this many fingerprints."""
    blocks = radius + 1
    while distinct >> (64 * (blocks - radius) // blocks) > USUAL_GROUP and blocks < 16:
        blocks += 1
    return blocks, blocks - radius


def near_links(values: DataFrame, radius: int) -> DataFrame:
    """Links ``(src, dst)`` that connect exactly the ``id`` whose distinct
    ``fingerprint`` are joined by steps of at most ``radius`` bits."""
    blocks, agree = _key_blocks(values.count(), radius)
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen) for chosen in combinations(range(blocks), agree)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    rows = split_large_groups(values.select("id", "fingerprint", F.explode(keys).alias("group")), "id", LARGEST_GROUP)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, BLOCK_ROWS):
            ids, forest = table["id"].to_numpy(), Forest(table.num_rows)
            for left, right in close_pairs(table["fingerprint"].to_numpy(), table["group"].to_numpy(), radius):
                forest.join(left, right)
            below, above = forest.links()
            yield pa.RecordBatch.from_arrays([pa.array(ids[below]), pa.array(ids[above])], ["src", "dst"])

    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "src bigint, dst bigint")


def near_duplicates(documents: DataFrame, key: str = "doc_id", words: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (bigint) and
    ``component_id``, the smallest key it reaches over links."""
    prints = documents.select(F.col(key).alias("id"), fingerprint("text", words).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("id")).checkpoint()
    components = connected_components(near_links(distinct, radius))
    found = distinct.join(components, "id", "left").select(
        "fingerprint", F.coalesce("component_id", "id").alias("component_id")
    )
    return prints.join(found, "fingerprint").select(F.col("id").alias(key), "fingerprint", "component_id")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    documents = spread_small_scan(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    found = near_duplicates(documents)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
