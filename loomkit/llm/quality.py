"""Document quality from a line-by-line reading.

A linear-chain conditional random field marks every line good or bad from its
own features and those of the lines around it, and from the verdicts next to
it.  Forward and backward sums over all verdicts give each line's chance of
being good; a document's score is their average, weighted by line length.

Only whole documents are labelled, so in training each line has the label of
its document.

Defined results: lines without a visible character are skipped; a text without
any other line, or null, scores 0; without documents of both labels to learn
from, every other text scores 0.5.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.training import is_held_out, labelled_texts
from loomkit.sources.tables import read_table, spread_small_scan

# The training sample: so many documents a label at most, longer ones only where a label has too few.
PER_LABEL = 1_500
LONGEST_TEXT = 20_000

# Lines that training reads in a row; longer documents are read in parts.
LONGEST_CHAIN = 2_000

# Kinds of characters, as counted per line; letters outside Latin-1 are "other".
LOWER, UPPER, DIGIT, SPACE, STOP, SYMBOL, OTHER = range(7)


def _kind(character: str) -> int:
    if character.isalpha():
        return UPPER if character.isupper() else LOWER
    if character.isdigit():
        return DIGIT
    if character.isspace():
        return SPACE
    return STOP if character in ".,;:'\"-()?" else SYMBOL


KINDS = np.array([*(_kind(chr(c)) for c in range(256)), OTHER], np.int64)


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each line with a visible character, and the
    lines' lengths.  The first features describe the line itself, and the same
    follow for the line before and the line after it."""
    lines = [line for line in text.splitlines() if line and not line.isspace()]
    if not lines:
        return np.empty((0, 0)), np.empty(0)
    sizes = np.array([len(line) for line in lines])
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
    owner = np.repeat(np.arange(len(lines)), sizes)
    kinds = np.bincount(owner * 7 + KINDS[np.minimum(codes, 256)], minlength=7 * len(lines)).reshape(-1, 7)
    seen, counts = Counter(lines), []
    for line in lines:
        words = line.split()
        repeated = sum(map(eq, words, words[1:]))
        counts.append((len(words), len(set(words)), repeated, seen[line]))
    words, distinct, repeated, copies = np.array(counts, float).T
    inked = np.maximum(sizes - kinds[:, SPACE], 1)
    own = np.column_stack(
        [
            np.log1p(sizes) / 5,
            kinds[:, [UPPER, DIGIT, STOP, SYMBOL, OTHER]] / inked[:, None],
            inked / words / 10,
            distinct / words,
            1 - distinct / np.maximum(words, 20),
            repeated / words,
            copies > 1,
            words < 3,
        ]
    )
    edge = np.zeros((1, own.shape[1]))
    before, after = np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])
    return np.hstack([own, before, after, np.ones((len(own), 1))]), sizes.astype(float)


def good_chances(score: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Chance of each line to be good.  ``score`` is what a line's features say
    for good, ``moves[a, b]`` what speaks for verdict b after a."""
    good, jump = np.exp(np.clip(score, -30, 30)).tolist(), np.exp(moves)
    (bb, bg), (gb, gg) = jump.tolist()
    ahead, behind = [good[0]], [1.0]  # odds of good against bad on either side
    for odds in good[1:]:
        last = ahead[-1]
        ahead.append(odds * (bg + last * gg) / (bb + last * gb))
    for odds in reversed(good[1:]):
        last = odds * behind[-1]
        behind.append((gb + last * gg) / (bb + last * bg))
    odds = np.array(ahead) * np.array(behind[::-1])
    return odds / (1 + odds)


@dataclass
class QualityModel:
    weights: np.ndarray | None
    moves: np.ndarray

    def score(self, text: str | None) -> float:
        rows, sizes = line_features(text or "")
        if not len(sizes):
            return 0.0
        if self.weights is None:
            return 0.5
        return float(good_chances(rows @ self.weights, self.moves) @ sizes / sizes.sum())


def fit(texts: list[str], labels: np.ndarray, rounds: int = 150, rate: float = 0.1) -> QualityModel:
    """Maximise the likelihood of the labels over all documents at once.  Both
    labels weigh the same, and so do long and short documents."""
    found = [line_features(text)[0] for text in texts]
    kept = [i for i, rows in enumerate(found) if len(rows)]
    verdicts = np.asarray(labels, float)[kept]
    moves = np.zeros((2, 2))
    if len(set(verdicts.tolist())) < 2:
        return QualityModel(None, moves)
    parts = [(found[i][at : at + LONGEST_CHAIN], i) for i in kept for at in range(0, len(found[i]), LONGEST_CHAIN)]
    parts.sort(key=lambda part: -len(part[0]))
    chains, document = [chain for chain, _ in parts], [i for _, i in parts]
    truth, whole = np.asarray(labels, float)[document], np.array([len(found[i]) for i in document])
    lengths = np.array([len(chain) for chain in chains])
    steps, count = int(lengths[0]), len(chains)
    # Chains side by side, longest first: step t has a prefix of them.
    rows = np.concatenate(chains)
    place = np.full((steps, count), -1)
    for i, first in enumerate(np.cumsum(lengths) - lengths):
        place[: lengths[i], i] = np.arange(first, first + lengths[i])
    alive = [int((lengths > t).sum()) for t in range(steps)]
    share = 1 / 2 / np.where(truth == 1, (verdicts == 1).sum(), (verdicts == 0).sum()) / whole
    target, importance = np.repeat(truth, lengths), np.repeat(share, lengths)
    weights = np.zeros(rows.shape[1])
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (weights, moves)]
    for step in range(1, rounds + 1):
        local = np.stack([np.zeros(len(rows)), np.clip(rows @ weights, -30, 30)], axis=1)
        local = np.exp(local - local.max(1, keepdims=True))
        jump = np.exp(moves)
        ahead, behind = np.empty_like(local), np.ones_like(local)
        for t in range(steps):
            at = place[t, : alive[t]]
            ahead[at] = local[at] * (ahead[place[t - 1, : alive[t]]] @ jump if t else 1)
            ahead[at] /= ahead[at].sum(1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(steps - 1, 0, -1):
            at, before = place[t, : alive[t]], place[t - 1, : alive[t]]
            pull = local[at] * behind[at]
            joint = ahead[before][:, :, None] * jump * pull[:, None, :]
            joint /= joint.sum((1, 2), keepdims=True)
            label = truth[: alive[t]].astype(int)
            np.add.at(joint, (np.arange(len(at)), label, label), -1)
            pairs += (joint * share[: alive[t], None, None]).sum(0)
            behind[before] = pull @ jump.T
            behind[before] /= behind[before].sum(1, keepdims=True)
        chance = ahead * behind
        error = (chance[:, 1] / chance.sum(1) - target) * importance
        for i, (parameter, gradient) in enumerate(((weights, rows.T @ error), (moves, pairs))):
            gradient = gradient + 1e-4 * parameter
            mean, square = state[i]
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            parameter -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return QualityModel(weights, moves)


def train_quality_model(documents: DataFrame, labels: DataFrame, key: str = "doc_id") -> QualityModel:
    """Fit on a bounded sample of the labelled documents not held out."""
    sample = labelled_texts(documents, labels, key, "quality", PER_LABEL, LONGEST_TEXT)
    rows = sorted(sample.collect(), key=lambda r: (r[key], r["text"]))
    return fit([r["text"] for r in rows], np.array([r["quality"] for r in rows]))


def quality(spark: SparkSession, text: Column | str, model: QualityModel) -> Column:
    """Column with the chance that each text is good."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(text.as_py()) for text in texts], pa.float64())

    return score(text)


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good text, and the verdict at 0.5."""
    documents = spread_small_scan(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    model = train_quality_model(documents, read_table(spark, tables_dir, "labels"))
    return documents.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), quality(spark, "text", model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
