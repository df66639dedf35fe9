"""Toxicity scores from subword embeddings.

A word is the average of the vectors of its character n-grams, a passage the
average of its words, and a linear softmax over that average tells whether the
passage is toxic.  Vectors and softmax are trained together.  A misspelt or
inflected word that training never saw shares most n-grams, and so its vector,
with the words it comes from.

Only whole documents are labelled, and one insult in a long text would vanish in
its average.  So a document counts as its most toxic passages do: a soft maximum
over passages gives its score, and training finds the passages by itself.

Defined results: a text without words, or null, scores 0; without documents of
both labels to learn from every text does.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from operator import ne

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.training import is_held_out, labelled_texts
from loomkit.sources.tables import read_table, spread_small_scan

BUCKETS = 1 << 16
DIMENSIONS = 4
NGRAMS = (3, 4, 5)
PASSAGE_WORDS = 12

# The training sample: so many documents a label at most, longer ones only where a label has too few.
PER_LABEL = 1_200
LONGEST_TEXT = 6_000

# A worker forgets the words it has scored beyond this number.
MAX_CACHED_WORDS = 400_000
MIXER = np.uint32(0x9E3779B1)
WORDS = regex.compile(r"[\w']+")


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every character n-gram of the words, each marked at both ends,
    and the index of the word it belongs to."""
    marked = [f"<{word}>" for word in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), "<u4")
    owner = np.repeat(np.arange(len(words)), [len(m) for m in marked])
    buckets, owners = [], []
    mixed = codes.copy()
    for n in range(2, max(NGRAMS) + 1):
        mixed = (mixed[:-1] ^ mixed[:-1] >> np.uint32(13)) * MIXER + codes[n - 1 :]
        if n in NGRAMS:
            whole = owner[: len(mixed)] == owner[n - 1 :]
            spread = (mixed[whole] ^ mixed[whole] >> np.uint32(15)) * MIXER
            buckets.append(spread >> np.uint32(16))
            owners.append(owner[: len(mixed)][whole])
    return np.concatenate(buckets), np.concatenate(owners)


def passage_starts(words: int) -> np.ndarray:
    """First words of the passages of a text; a short rest joins the last one."""
    return np.arange(max(1, words // PASSAGE_WORDS)) * PASSAGE_WORDS


def is_new(words: list[str]) -> np.ndarray:
    """Whether each word differs from the one before it.  A word repeated over
    and over counts once, or it would be all that a passage is judged by."""
    return np.array([True, *map(ne, words[1:], words)])


@dataclass
class ToxicityModel:
    """``weights`` has each bucket's share in the difference of the two softmax
    scores: its vector times the softmax, which is linear."""

    weights: np.ndarray | None
    bias: float = 0.0
    known: dict[str, float] = field(default_factory=dict)

    def learn(self, words: list[str]) -> None:
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        buckets, owner = subwords(words)
        sums = np.bincount(owner, self.weights[buckets], len(words)) / np.bincount(owner, minlength=len(words))
        self.known.update(zip(words, sums.tolist()))

    def scores(self, texts: list[str | None]) -> list[float]:
        if self.weights is None:
            return [0.0] * len(texts)
        scores = []
        for at in range(0, len(texts), 512):
            found = [WORDS.findall((text or "").lower()) for text in texts[at : at + 512]]
            new = [word for word in set().union(*found) if word not in self.known]
            if new:
                self.learn(new)
                # Words the cache has just forgotten.
                if new := [word for word in set().union(*found) if word not in self.known]:
                    self.learn(new)
            for words in found:
                if not words:
                    scores.append(0.0)
                    continue
                values = np.fromiter(map(self.known.__getitem__, words), float, len(words)) * is_new(words)
                starts = passage_starts(len(words))
                means = np.add.reduceat(values, starts) / np.diff(np.r_[starts, len(words)])
                scores.append(float(1 / (1 + np.exp(-np.clip(soft_maximum(means) + self.bias, -30, 30)))))
        return scores


def soft_maximum(values: np.ndarray) -> float:
    """Mean of the values, weighted by their exponentials: near the largest
    where it stands out, the plain mean where all are alike."""
    raised = np.exp(values - values.max())
    return float(values @ raised / raised.sum())


def fit(texts: list[str], labels: np.ndarray, rounds: int = 60, rate: float = 0.5) -> ToxicityModel:
    """Train vectors and softmax jointly by Adam on all texts at once."""
    found = [WORDS.findall(text.lower()) for text in texts]
    kept = [i for i, words in enumerate(found) if words]
    found, labels = [found[i] for i in kept], np.asarray(labels, float)[kept]
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(None)
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*found)))}
    bucket, owner = subwords(list(vocabulary))
    used, bucket = np.unique(bucket, return_inverse=True)
    word = np.concatenate([[vocabulary[w] for w in words] for words in found])
    starts = [passage_starts(len(words)) for words in found]
    lengths = np.concatenate([np.diff(np.r_[s, len(words)]) for s, words in zip(starts, found)])
    passage, document = np.repeat(np.arange(len(lengths)), lengths), np.repeat(np.arange(len(found)), [len(s) for s in starts])
    new = np.concatenate([is_new(words) for words in found])
    first = np.r_[0, np.cumsum([len(s) for s in starts])[:-1]]
    share_of_word = 1 / np.bincount(owner, minlength=len(vocabulary))
    classes = np.array([(labels == 0).sum(), (labels == 1).sum()])
    importance = len(labels) / 2 / classes[labels.astype(int)]

    def averaged(values: np.ndarray) -> np.ndarray:
        """A value per bucket, averaged over words and then passages."""
        of_word = np.bincount(owner, values[bucket], len(vocabulary)) * share_of_word
        return np.bincount(passage, of_word[word] * new, len(lengths)) / lengths

    def spread(values: np.ndarray) -> np.ndarray:
        """The transpose of :func:`averaged`."""
        of_word = np.bincount(word, (values / lengths)[passage] * new, len(vocabulary)) * share_of_word
        return np.bincount(bucket, of_word[owner], len(used))

    random = np.random.default_rng(0)
    parameters = [random.normal(0, 0.1, (len(used), DIMENSIONS)), random.normal(0, 1, (DIMENSIONS, 2)), np.zeros(2)]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in parameters]
    for step in range(1, rounds + 1):
        vectors, output, bias = parameters
        # Averages are linear, so the two softmax scores are taken per bucket first.
        direction = output[:, 1] - output[:, 0]
        score = averaged(vectors @ direction)
        top = np.maximum.reduceat(score, first)
        raised = np.exp(score - top[document])
        attention = raised / np.add.reduceat(raised, first)[document]
        toxic = 1 / (1 + np.exp(-np.clip(np.add.reduceat(attention * score, first) + bias[1] - bias[0], -30, 30)))
        error = (toxic - labels) * importance / len(labels)
        at_bucket = spread(attention * error[document])
        along = vectors.T @ at_bucket
        gradients = [
            np.outer(at_bucket, direction),
            np.stack([-along, along], axis=1) + 1e-4 * output,
            np.array([-error.sum(), error.sum()]),
        ]
        for i, gradient in enumerate(gradients):
            mean, square = moments[i]
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            scale = np.sqrt(square / (1 - 0.99**step))
            scale += 0.1 * scale.max() + 1e-12  # n-grams of few documents move little
            parameters[i] = parameters[i] - rate * mean / (1 - 0.9**step) / scale
    vectors, output, bias = parameters
    weights = np.zeros(BUCKETS)
    weights[used] = vectors @ (output[:, 1] - output[:, 0])
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def train_toxicity_model(documents: DataFrame, labels: DataFrame, key: str = "doc_id") -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents not held out."""
    sample = labelled_texts(documents, labels, key, "toxic", PER_LABEL, LONGEST_TEXT)
    rows = sorted(sample.collect(), key=lambda r: (r[key], r["text"]))
    return fit([r["text"] for r in rows], np.array([r["toxic"] for r in rows])) if rows else ToxicityModel(None)


def toxicity(spark: SparkSession, text: Column | str, model: ToxicityModel) -> Column:
    """Column with the chance that each text is toxic."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts.to_pylist()), pa.float64())

    return score(text)


def document_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, and the verdict at 0.7."""
    documents = spread_small_scan(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    model = train_toxicity_model(documents, read_table(spark, tables_dir, "labels"))
    return documents.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), toxicity(spark, "text", model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
