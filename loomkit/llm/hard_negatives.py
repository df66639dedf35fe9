"""Hard negatives: rows that look almost like an anchor's positives but carry
another label.

Scores are inner products of whole numbers, so they are exact and rank alike
everywhere.  Few are computed in full.  Every vector is turned by one fixed
rotation and stored as one bit per component, with the alignment: the cosine
between the vector and the corners of the cube that its bits name.  Counting the
bits an anchor shares with a code estimates a score, and as what the code leaves
out is at right angles to it, the Cauchy-Schwarz inequality bounds how far off the
estimate can be.  This bound is no guess, so a row is skipped only when it cannot
be among those asked for; the others are scored.

Anchors are taken in blocks of bounded size.  Each block is sent to all tasks,
every task keeps the best rows of its partition for each anchor, and these
are merged by a shuffle that holds a few rows per anchor and task.

Defined results: rows with a null id, label or vector, an empty vector, or a null
or non-finite component take no part.  Vectors of different lengths are never
compared.  A row is no positive of a row with its own id.  Anchors that repeat an
id each get their result.  Scores outside a bigint count as its largest or
smallest value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkit.session import fresh_dir, shared_work_dir
from loomkit.sources.tables import spread_small_scan

# Memory for the vectors of one block of anchors.
BLOCK_BYTES = 32_000_000

# Bits for each component of an anchor; rows have one.
ANCHOR_BITS = 6

# Pairs of an anchor and a row whose codes are compared at a time, and pairs scored at a time.
COMPARED, SCORED = 250_000, 50_000

# Where one in so many pairs must be scored, scoring all of them at once is faster.
MANY = 20

LARGEST = 2**63 - 1

FOUND = "anchor bigint, place int, id bigint, score bigint"
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


@lru_cache(maxsize=4)
def rotation(width: int) -> np.ndarray:
    """One fixed rotation for vectors of a length."""
    return np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """The last axis as bits of 64-bit words."""
    words = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 8), np.uint8)
    packed = np.packbits(bits, axis=-1)
    words[..., : packed.shape[-1]] = packed
    return words.view(np.uint64)


def _turned(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths, and the vectors at length one after the rotation."""
    length = np.linalg.norm(vectors, axis=1)
    return length, vectors @ rotation(vectors.shape[1]) / np.maximum(length, 1e-300)[:, None]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code, length and alignment of each vector."""
    length, turned = _turned(vectors)
    return _packed(turned > 0), length, np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


@dataclass
class Anchors:
    """Anchors with vectors of one length; ``place`` is their position in the block.
    A turned anchor is ``base + step * k`` with small whole numbers k, of which
    ``planes`` holds one bit each, and an ``error`` of this length."""

    place: np.ndarray
    id: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    length: np.ndarray
    planes: np.ndarray
    base: np.ndarray
    step: np.ndarray
    total: np.ndarray
    size: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, place: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Anchors:
        length, turned = _turned(vectors)
        base = turned.min(axis=1)
        step = np.maximum(turned.max(axis=1) - base, 1e-12) / (2**ANCHOR_BITS - 1)
        k = np.rint((turned - base[:, None]) / step[:, None]).astype(np.uint8)
        near = base[:, None] + step[:, None] * k
        planes = _packed(np.stack([k >> bit & 1 for bit in range(ANCHOR_BITS)], axis=1))
        norm = lambda rows: np.linalg.norm(rows, axis=1)
        return cls(place, ids, labels, vectors, length, planes, base, step, near.sum(axis=1), norm(near), norm(turned - near))

    def take(self, rows: np.ndarray | slice) -> Anchors:
        return Anchors(*[getattr(self, field.name)[rows] for field in fields(self)])


def score_bounds(anchors: Anchors, code: np.ndarray, length: np.ndarray, alignment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers that the scores of all anchors with all rows lie between."""
    width = anchors.vector.shape[1]
    shared = np.zeros((len(anchors.id), len(code)))
    for word in range(code.shape[1]):
        for bit in range(ANCHOR_BITS):
            shared += np.bitwise_count(anchors.planes[:, bit, word, None] & code[None, :, word]) * float(1 << bit)
    ones = np.bitwise_count(code).sum(axis=1)
    column = lambda values: values[:, None]
    # The anchor's inner product with the code, a vector of length one.
    along = 2 * (column(anchors.step) * shared + column(anchors.base) * ones) - column(anchors.total)
    along /= np.sqrt(width)
    across = np.sqrt(np.maximum(column(anchors.size) ** 2 - along**2, 0)) * np.sqrt(np.maximum(1 - alignment**2, 0))
    scale = column(anchors.length) * length
    middle, reach = scale * (alignment * along), scale * (across + column(anchors.error) + 1e-7) + 1
    return np.clip(middle - reach, -LARGEST, LARGEST), np.clip(middle + reach, -LARGEST, LARGEST)


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, row by row."""
    score = np.zeros(len(left), np.int64)
    small = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1) < 2**52
    score[small] = np.einsum("ij,ij->i", left[small], right[small])
    for i in np.flatnonzero(~small):  # doubles would round these
        whole = sum(int(x) * int(y) for x, y in zip(left[i], right[i]))
        score[i] = max(-LARGEST, min(LARGEST, whole))
    return score


class Best:
    """The best ``size`` rows of every group: higher scores first, ties by smaller id."""

    def __init__(self, groups: int, size: int):
        self.size = size
        self.held = np.zeros(groups, np.int64)
        self.ids, self.scores = np.zeros((2, groups, size), np.int64)
        # What a row must reach to enter a group; low while there is room.
        self.floor = np.full(groups, -LARGEST, np.int64)

    def rows(self, groups: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group, id and score of the rows held, of all groups or some."""
        held = np.arange(self.size) < self.held[groups][:, None]
        numbers = np.arange(len(self.held))[groups]
        return np.repeat(numbers, self.held[groups]), self.ids[groups][held], self.scores[groups][held]

    def add(self, group: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        if not len(group):
            return
        # Only groups that get new rows are sorted again.
        group, ids, score = (np.r_[a, b] for a, b in zip(self.rows(np.unique(group)), (group, ids, score)))
        order = np.lexsort((ids, -score, group))
        group, ids, score = group[order], ids[order], score[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        best = rank < self.size
        group, rank = group[best], rank[best]
        self.ids[group, rank], self.scores[group, rank] = ids[best], score[best]
        np.maximum.at(self.held, group, rank + 1)
        last = rank == self.size - 1
        self.floor[group[last]] = score[best][last]


def _vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of each length, with their row numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    sizes = np.asarray(pa.compute.list_value_length(column))
    starts = np.cumsum(sizes) - sizes
    for width in np.unique(sizes):
        rows = np.flatnonzero(sizes == width)
        yield rows, flat[starts[rows, None] + np.arange(width)].astype(np.float64)


def _scan(
    coded: DataFrame, anchors: list[Anchors], search: Callable[[Best, Anchors, np.ndarray, np.ndarray, tuple], None], best: tuple[int, int], wanted: int
) -> DataFrame:
    """Apply ``search`` to every batch of rows and merge what the tasks found: the
    ``wanted`` best rows of every anchor and place, as ``FOUND`` and ``rank``."""
    sent = coded.sparkSession.sparkContext.broadcast({a.vector.shape[1]: a for a in anchors})
    groups, places = best

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Best(groups * places, wanted)
        for batch in batches:
            ids, labels = batch["id"].to_numpy(), batch["label"].to_numpy()
            length, alignment = batch["length"].to_numpy(), batch["alignment"].to_numpy()
            for rows, vectors in _vectors(batch["vector"]):
                if vectors.shape[1] in sent.value:
                    code = np.frombuffer(b"".join(batch["code"].take(pa.array(rows)).to_pylist()), np.uint64)
                    codes = code.reshape(len(rows), -1), length[rows], alignment[rows]
                    search(found, sent.value[vectors.shape[1]], ids[rows], labels[rows], (vectors, *codes))
        group, ids, score = found.rows()
        columns = [group // places, (group % places).astype(np.int32), ids, score]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor", "place", "id", "score"])

    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    ranked = coded.mapInArrow(run, FOUND).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= wanted)


class Bounds:
    """Numbers that the scores of anchors with one batch of rows lie between.

    The codes give them, until they leave so many pairs to score that scoring
    all pairs of the batch at once is faster; then they are the scores."""

    def __init__(self, vectors: np.ndarray, *codes: np.ndarray):
        self.vectors, self.codes, self.scored = vectors, codes, None

    def score_all(self, anchors: Anchors) -> np.ndarray | None:
        """Scores of all pairs, or none where they could be rounded."""
        if self.scored is None:
            self.longest = np.linalg.norm(self.vectors, axis=1).max(initial=0)
            self.scored = {np.float64: self.vectors.T}
        # No sum of products passes this; single precision holds whole numbers up to 2^24.
        largest = anchors.length.max(initial=0) * self.longest
        if not largest < 2**52:
            return None
        kind = np.float32 if largest < 2**23 else np.float64
        if kind not in self.scored:
            self.scored[kind] = self.vectors.T.astype(kind)
        return anchors.vector.astype(kind) @ self.scored[kind]

    def of(self, anchors: Anchors) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """Lower and upper bounds, and the scores themselves where they are known."""
        scores = None if self.scored is None else self.score_all(anchors)
        return (*score_bounds(anchors, *self.codes), None) if scores is None else (scores, scores, scores)

    def score(self, anchors: Anchors, likely: np.ndarray, scores: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Anchor, row and score of the pairs marked in ``likely``."""
        left, right = np.nonzero(likely)
        if scores is None and len(left) * MANY > likely.size:
            scores = self.score_all(anchors)
        for at in range(0, len(left), SCORED):
            i, j = left[at : at + SCORED], right[at : at + SCORED]
            yield i, j, exact_scores(anchors.vector[i], self.vectors[j]) if scores is None else scores[i, j].astype(np.int64)


def _offer(found: Best, groups: np.ndarray, ids: np.ndarray, score: np.ndarray, kept: np.ndarray | bool = True) -> None:
    kept = kept & (score >= found.floor[groups])
    found.add(groups[kept], ids[kept], score[kept])


def _chunks(anchors: Anchors, rows: int) -> Iterator[Anchors]:
    step = max(1, COMPARED // max(1, rows))
    for at in range(0, len(anchors.id), step):
        yield anchors.take(slice(at, at + step))


def _find_positives(wanted: int) -> Callable:
    """The search for the best other rows of an anchor's own label."""

    def search(found: Best, anchors: Anchors, ids: np.ndarray, labels: np.ndarray, coded: tuple) -> None:
        for label in np.intersect1d(labels, anchors.label):
            own = labels == label
            own_ids, bounds = ids[own], Bounds(*[part[own] for part in coded])
            for chunk in _chunks(anchors.take(anchors.label == label), len(own_ids)):
                low, high, scores = bounds.of(chunk)
                other = chunk.id[:, None] != own_ids
                floor = found.floor[chunk.place].astype(low.dtype)
                if len(own_ids) > wanted:  # so many rows score at least this much
                    sure = np.partition(np.where(other, low, -np.inf), -wanted, axis=1)[:, -wanted]
                    floor = np.fmax(floor, sure)
                # Written so that a bound that is no number keeps its row.
                likely = other & ~(high < floor[:, None])
                for i, j, score in bounds.score(chunk, likely, scores):
                    _offer(found, chunk.place[i], own_ids[j], score)

    return search


def _find_negatives(least: np.ndarray, most: np.ndarray) -> Callable:
    """The search for the best rows of other labels, for each anchor and positive
    with a score between ``least`` and ``most``."""
    places = least.shape[1]

    def search(found: Best, anchors: Anchors, ids: np.ndarray, labels: np.ndarray, coded: tuple) -> None:
        bounds = Bounds(*coded)
        for chunk in _chunks(anchors, len(ids)):
            low, high, scores = bounds.of(chunk)
            from_, to = least[chunk.place], most[chunk.place]
            floor = np.maximum(from_, found.floor.reshape(-1, places)[chunk.place])
            open_ = from_ <= to
            floor = np.where(open_, floor, LARGEST).min(axis=1).astype(low.dtype)
            top = np.where(open_, to, -LARGEST).max(axis=1).astype(low.dtype)
            likely = (chunk.label[:, None] != labels) & ~(high < floor[:, None]) & ~(low > top[:, None])
            likely &= open_.any(axis=1)[:, None]
            for i, j, score in bounds.score(chunk, likely, scores):
                for place in range(places):
                    within = (from_[i, place] <= score) & (score <= to[i, place])
                    _offer(found, chunk.place[i] * places + place, ids[j], score, within)

    return search


def _with_codes(rows: DataFrame) -> DataFrame:
    """Add each vector's code, length and alignment, and store the table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, size = np.empty(batch.num_rows, object), np.zeros((2, batch.num_rows))
            for at, vectors in _vectors(batch["vector"]):
                words, *size[:, at] = encode(vectors)
                code[at] = [row.tobytes() for row in words]
            columns = [*batch.columns, pa.array(code, pa.binary()), pa.array(size[0]), pa.array(size[1])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "code", "length", "alignment"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(run, f"{kinds}, code binary, length double, alignment double").checkpoint()


def whole_numbers(vector: Column | str, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down, as doubles."""
    floor = lambda x: F.floor(x.cast("double") * scale).cast("double")
    # A bigint cannot hold the floor of larger ones, which are whole already.
    return F.transform(vector, lambda x: F.when(F.abs(x) < 2.0**53 / scale, floor(x)).otherwise(x.cast("double") * scale))


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """For rows ``(id, label, vector)``, with whole numbers as components, and each anchor
    among them: its ``positives`` best rows of the same label, and for each of these the
    ``negatives`` best rows of other labels that score at most as high as the positive and at
    least ``least_percent`` of it, as ``RESULT``."""
    spark = vectors.sparkSession
    shared_work_dir(spark)
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))) & (F.size("vector") > 0)
    rows = vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & sound)
    marked = rows.select(
        F.col("id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"), "vector", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")
    )
    coded = _with_codes(marked)
    anchors = coded.where("is_anchor").select("id", "label", "vector")
    size = anchors.agg(F.sum(F.size("vector") * F.lit(8).cast("bigint"))).first()[0] or 0
    blocks, folder = -(-size // BLOCK_BYTES), fresh_dir(spark, "hard-negatives")
    spark.createDataFrame([], RESULT).write.parquet(folder)
    for block in range(blocks):
        table = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not table.num_rows:
            continue
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        column = table["vector"].combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        sent = [Anchors.of(at, ids[at], labels[at], rows) for at, rows in _vectors(column)]
        best = _scan(coded, sent, _find_positives(positives), (len(ids), 1), positives).toArrow()
        at = best["anchor"].to_numpy(), best["rank"].to_numpy() - 1
        most = np.full((len(ids), positives), -LARGEST)
        most[at] = best["score"].to_numpy()
        least = np.full_like(most, LARGEST)
        least[at] = [-(-score * least_percent // 100) for score in best["score"].to_pylist()]
        chosen = spark.createDataFrame(
            pa.table({"anchor": at[0], "place": at[1], "anchor_id": ids[at[0]], "positive_id": best["id"], "positive_score": best["score"]})
        )
        found = _scan(coded, sent, _find_negatives(least, most), (len(ids), positives), negatives)
        found = found.withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        # One row for each anchor of the block and positive.
        result = found.join(F.broadcast(chosen), ["anchor", "place"])
        result.select(*[part.split()[0] for part in RESULT.split(", ")]).write.mode("append").parquet(folder)
    return spark.read.schema(RESULT).parquet(folder)


def mine_embeddings(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every row whose ``vec_id`` is divisible by 100."""
    rows = embeddings.select(F.col("vec_id").alias("id"), "label", whole_numbers("embedding").alias("vector"))
    return hard_negatives(spread_small_scan(rows), F.col("id") % 100 == 0)
