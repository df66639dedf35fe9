"""Language identification by sparse multinomial logistic regression.

A text is described by the TF-IDF of its character n-grams, hashed into a fixed
number of features.  The weights are fitted online by the
follow-the-regularised-leader rule, whose elastic-net penalty leaves most of
them zero, and a temperature fitted on documents apart turns the scores into
probabilities.

The weights come from a bounded sample of labelled documents; document
frequencies are counted over every labelled document that is not held out.

Defined results: a text without a letter, or null, has the language ``und`` and
score 0; without any labelled document every text has.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.training import is_held_out, labelled_sample
from loomkit.sources.tables import read_table, spread_small_scan

UNKNOWN = "und"
FEATURE_BITS = 14
FEATURES = 1 << FEATURE_BITS

# The training sample: so many documents a language at most, and so many in all, which
# take 64 KB each on the driver.
PER_LANGUAGE = 600
LARGEST_SAMPLE = 6_000

# Odd multipliers that mix up to three neighbouring characters into a feature.
MIXERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
BLOCK = 1 << 18


def ngram_counts(text: str) -> np.ndarray:
    """How often each feature occurs among a text's one to three character n-grams."""
    counts = np.zeros(FEATURES)
    codes = np.frombuffer(text.lower().encode("utf-32-le"), "<u4")
    for at in range(0, len(codes), BLOCK):
        block, mixed = codes[at : at + BLOCK + 2], np.uint32(0)
        for n in range(min(3, len(block))):
            mixed = (mixed[:-1] if n else 0) + (block[n:] + np.uint32(n + 1)) * MIXERS[n]
            spread = (mixed ^ mixed >> np.uint32(15)) * MIXERS[0] >> np.uint32(32 - FEATURE_BITS)
            # The two characters after a block only complete n-grams that begin in it.
            counts += np.bincount(spread[: BLOCK], minlength=FEATURES)
    return counts


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> np.ndarray:
        """TF-IDF rows of length one."""
        rows = np.log1p(counts) * self.idf
        return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return softmax((features @ self.weights + self.bias) / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        chances = self.probabilities(self.features(ngram_counts(text)))
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(-1, keepdims=True))
    return raised / raised.sum(-1, keepdims=True)


def fit_ftrl(
    rows: np.ndarray, labels: np.ndarray, classes: int, passes: int = 6, batch: int = 16,
    rate: float = 2.0, smoothing: float = 1.0, l1: float = 0.002, l2: float = 0.01,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of a multinomial logistic regression.

    Keeps, for each weight, the sum of its gradients less what the steps so far
    account for, and the sum of their squares; the weight that minimises the
    penalised sum follows from these two, and is exactly zero below ``l1``.
    Rows with a negative label are left out."""
    shape = (rows.shape[1] + 1, classes)
    pull, squares, order = np.zeros(shape), np.zeros(shape), np.random.default_rng(0)

    def weights() -> np.ndarray:
        penalty = np.full((shape[0], 1), l1)
        penalty[-1] = 0
        shrunk = np.sign(pull) * penalty - pull
        return np.where(np.abs(pull) > penalty, shrunk / ((smoothing + np.sqrt(squares)) / rate + l2), 0)

    used = np.flatnonzero(labels >= 0)
    for _ in range(passes):
        for chosen in np.array_split(order.permutation(used), max(1, len(used) // batch)):
            now, x = weights(), np.hstack([rows[chosen], np.ones((len(chosen), 1), rows.dtype)])
            gradient = x.T @ (softmax(x @ now) - np.eye(classes)[labels[chosen]]) / len(chosen)
            step = (np.sqrt(squares + gradient**2) - np.sqrt(squares)) / rate
            pull += gradient - step * now
            squares += gradient**2
    return weights()[:-1], weights()[-1]


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are likeliest."""
    choices = np.geomspace(0.02, 20, 120)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).sum() for t in choices]
    return float(choices[int(np.argmin(loss))])


def document_frequencies(documents: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each feature occurs, and how many there are.
    Tasks add up their own documents and return one row per feature."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(FEATURES + 1, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                found[:-1] += ngram_counts(text.as_py()) > 0
                total += 1
        found[-1] = total
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(found)], ["feature", "documents"])

    counted = documents.where(F.col("text").isNotNull()).select("text").mapInArrow(count, "feature bigint, documents bigint")
    sums = np.zeros(FEATURES + 1, np.int64)
    for row in counted.groupBy("feature").agg(F.sum("documents").alias("documents")).collect():
        sums[row["feature"]] = row["documents"]
    return sums[:-1], int(sums[-1])


def sampled_counts(documents: DataFrame, key: str) -> list[tuple[str, bytes]]:
    """Language and packed :func:`ngram_counts` of a bounded sample of labelled
    documents.  Tasks count, so a text of any length reaches the driver as small."""

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        counts = (ngram_counts(text.as_py()).astype("<u4") for text in texts)
        return pa.array([zlib.compress(count.tobytes(), 1) for count in counts], pa.binary())

    lettered = documents.where(F.col("text").rlike(r"\p{L}"))
    languages = documents.where(F.col("lang").isNotNull()).select("lang").distinct().count()
    sample = labelled_sample(lettered, key, "lang", max(1, min(PER_LANGUAGE, LARGEST_SAMPLE // max(1, languages))))
    rows = lettered.select(key, "text").join(F.broadcast(sample), key).select(key, "lang", packed("text").alias("counts"))
    return [(r["lang"], bytes(r["counts"])) for r in sorted(rows.collect(), key=lambda r: (r[key], r["counts"]))]


def train_language_model(documents: DataFrame, key: str = "doc_id") -> LanguageModel:
    """Fit on ``text`` and ``lang`` of the documents that are not held out."""
    rows = sampled_counts(documents, key)
    languages = sorted({lang for lang, _ in rows})
    if not rows:
        return LanguageModel([], np.ones(FEATURES), np.zeros((FEATURES, 0)), np.zeros(0))
    frequency, total = document_frequencies(documents.where(F.col("lang").isNotNull() & ~is_held_out(key)))
    model = LanguageModel(languages, np.log((1 + total) / (1 + frequency)) + 0.1, np.zeros((FEATURES, 1)), np.zeros(1))
    features = np.empty((len(rows), FEATURES), np.float32)
    for i, (_, counts) in enumerate(rows):
        features[i] = model.features(np.frombuffer(zlib.decompress(counts), "<u4").astype(float))
    labels = np.array([languages.index(lang) for lang, _ in rows])
    apart = np.random.default_rng(1).random(len(rows)) < 0.2 if len(rows) >= 50 else np.zeros(len(rows), bool)
    model.weights, model.bias = fit_ftrl(features, np.where(apart, -1, labels), len(languages))
    if apart.any():
        model.temperature = fit_temperature(features[apart] @ model.weights + model.bias, labels[apart])
    return model


def predict_language(spark: SparkSession, text: Column | str, model: LanguageModel) -> Column:
    """Column of ``struct<lang, score>``."""
    shared = spark.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = (shared.value.predict(text.as_py()) for text in texts)
        return pa.array([{"lang": lang, "score": score} for lang, score in found], kind)

    return predict(text)


def identify_languages(documents: DataFrame, training: DataFrame | None = None, key: str = "doc_id") -> DataFrame:
    """``documents`` with ``language`` (struct of ``lang`` and ``score``) by a
    model trained on ``training``, or on the documents themselves."""
    model = train_language_model(documents if training is None else training, key)
    return documents.withColumn("language", predict_language(documents.sparkSession, "text", model))


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, as its text alone tells it."""
    documents = spread_small_scan(read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang"))
    return identify_languages(documents).select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )
