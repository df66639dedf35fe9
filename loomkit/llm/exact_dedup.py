"""Exact duplicate removal by merging sorted runs of text digests.

Each partition sorts the digests of its own texts into a run with one entry per
distinct text: the identifier that stays and the number of copies.  Partitions
then exchange runs as in a binomial tree, several at a time: in each round the
partitions that differ in one digit of their number share out their entries by
the same digit of the digest, and each merges what it gets into one run.  After
the last round a digest lies in one partition only.

A text never meets more than one entry of itself per run, so a text that makes
up a third of all rows weighs no more than any other, and only digests move,
never texts.

Defined results: a null text counts as an empty one; case is ignored for the
letters A to Z only; a null identifier stays only where its group has no other;
rows that repeat identifier and text all carry the same verdict.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from loomkit.sources.tables import read_table, spread_small_scan

# Runs merged at once in a round, at most.
FAN_IN = 16

DIGEST_TYPE = StructType().add("digest", BinaryType()).add("proof", LongType())
RUN_SCHEMA = "digest binary, proof bigint, id bigint, copies bigint, part int"


@F.arrow_udf(DIGEST_TYPE)
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text with A-Z in lower case, and an independent 64-bit
    hash that proves two equal digests to come from equal texts."""
    digests, proofs = [], np.empty(len(texts), "<u8")
    for i, text in enumerate(pc.fill_null(texts, "").cast(pa.binary())):
        folded = text.as_py().lower()
        digests.append(hashlib.sha256(folded).digest())
        proofs[i] = xxhash.xxh64_intdigest(folded)
    return pa.StructArray.from_arrays([pa.array(digests, pa.binary()), pa.array(proofs.view("<i8"))], ["digest", "proof"])


def _merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for each digest of a partition sorted by digest, proof and
    identifier: the first identifier, with the copies added up."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        if not table.num_rows:
            continue
        rows = table.to_batches()[0]
        new = np.ones(rows.num_rows, bool)
        for i, name in enumerate(("digest", "proof")):
            differs = pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy(zero_copy_only=False)
            new[1:] = differs | new[1:] if i else differs
        starts = np.flatnonzero(new)
        merged = rows.take(pa.array(starts))
        copies = pa.array(np.add.reduceat(rows["copies"].to_numpy(), starts))
        at = merged.schema.get_field_index("copies")
        # The same field, as batches join only where it may be null in both or neither.
        merged = merged.set_column(at, merged.schema.field(at), copies)
        held = merged.slice(merged.num_rows - 1)
        yield merged.slice(0, merged.num_rows - 1)
    if held is not None:
        yield held


def _merged(runs: DataFrame) -> DataFrame:
    ordered = runs.sortWithinPartitions("digest", "proof", F.asc_nulls_last("id"))
    return ordered.mapInArrow(_merge_sorted, RUN_SCHEMA)


def merge_runs(entries: DataFrame, partitions: int) -> DataFrame:
    """Merge ``entries`` (``RUN_SCHEMA``, ``part`` their partition's number) in
    rounds until each digest has one entry, with the smallest id."""
    rounds = 1
    while FAN_IN**rounds < partitions:
        rounds += 1
    base = max(2, round(partitions ** (1 / rounds)))
    size = base**rounds
    goal = F.pmod(F.xxhash64("digest"), F.lit(size)).cast("int")
    runs = _merged(entries.withColumn("part", F.col("part") % size))
    for step in (base**i for i in range(rounds)):
        digit = lambda number: F.floor(number / step).cast("int") % base
        part = F.col("part") + (digit(goal) - digit(F.col("part"))) * step
        runs = _merged(runs.withColumn("part", part).repartitionById(size, "part"))
    return runs


def mark_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per document: ``key``, ``keep_id`` (the document of its group
    that stays: the one with the ``"smallest"`` or ``"largest"`` key),
    ``group_size``, ``kept`` and ``digest``."""
    spark = documents.sparkSession
    digests = (
        documents.select(F.col(key).cast("bigint").alias("doc"), text_digest(text).alias("d"))
        .select("doc", "d.digest", "d.proof", F.spark_partition_id().alias("part"))
        .checkpoint()
    )
    # Complements reverse the order of integers without overflow.
    order = {"smallest": F.col("doc"), "largest": F.bitwise_not("doc")}[keep]
    entries = digests.select("digest", "proof", order.alias("id"), F.lit(1).cast("bigint").alias("copies"), "part")
    winners = merge_runs(entries, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keep_id = {"smallest": F.col("id"), "largest": F.bitwise_not("id")}[keep]
    return digests.join(winners.select("digest", "proof", "id", "copies"), ["digest", "proof"]).select(
        F.col("doc").alias(key),
        keep_id.alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.col("doc").eqNullSafe(keep_id).alias("kept"),
        "digest",
    )


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, the latest one."""
    documents = spread_small_scan(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    marked = mark_duplicates(documents, keep="largest")
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
