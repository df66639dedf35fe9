"""Bounded samples that classifiers and other models are fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkit.session import shared_work_dir

# Characters of a label's texts beyond the usual length, in all.
LONGER_TEXTS = 6_000_000


def is_held_out(key: Column | str) -> Column:
    """Whether a document is kept back from training, to measure a model on:
    one in three, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def chance(key: Column | str) -> Column:
    """A number from 0 to 1 that depends on the key alone."""
    return F.shiftrightunsigned(F.xxhash64(key), 11) / F.lit(float(1 << 53))


def draw(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, the same ones on every run.  The table is thinned
    to little more than that first, so tasks do not each pass on ``size`` rows."""
    share = (size + 5 * size**0.5 + 10) / max(1, rows.count())
    return rows.where(chance(key) <= share).orderBy(F.xxhash64(key), key).limit(size)


def labelled_sample(labels: DataFrame, key: str, label: str, per_class: int, *others: str) -> DataFrame:
    """``(key, label, *others)`` of at most ``per_class`` rows of each label that are
    not held out, the same ones on every run.

    Every class is thinned to about twice its share before it is ranked, so
    the class that most rows have is not sorted as a whole."""
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull() & ~is_held_out(key))
    known = known.select(key, label, *others)
    classes = known.groupBy(label).count()
    thinned = known.join(F.broadcast(classes), label).where(chance(key) * F.col("count") <= 2 * per_class + 100)
    rank = F.row_number().over(Window.partitionBy(label).orderBy(F.xxhash64(key), key))
    return thinned.withColumn("_rank", rank).where(F.col("_rank") <= per_class).select(key, label, *others)


def labelled_texts(
    documents: DataFrame, labels: DataFrame, key: str, label: str, per_class: int, longest: int
) -> DataFrame:
    """``(key, text, label)`` of at most ``per_class`` documents of each label
    that are not held out and have a visible character.

    Texts of at most ``longest`` characters are drawn first.  A label with too
    few of them also gets its shortest longer texts, up to ``LONGER_TEXTS``
    characters in all, and one at least if it has no other."""
    shared_work_dir(documents.sparkSession)
    size = F.length("text").alias("_size")
    texts = documents.where(F.col("text").rlike(r"\S")).select(key, "text", size)
    known = labels.where(F.col(label).isNotNull() & ~is_held_out(key)).select(key, label)
    sized = known.join(texts.select(key, "_size"), key).checkpoint()
    short = F.col("_size") <= longest
    sample = labelled_sample(sized.where(short), key, label, per_class, "_size")
    for value, drawn, others in sized.groupBy(label).agg(F.count_if(short), F.count_if(~short)).collect():
        if drawn < per_class and others:
            order = ["_size", F.xxhash64(key), F.col(key)]
            longer = sized.where(~short & (F.col(label) == value)).orderBy(*order).limit(per_class - drawn)
            so_far = F.sum("_size").over(Window.partitionBy(label).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
            fits = F.col("_so_far") <= LONGER_TEXTS
            if not drawn:
                fits |= F.col("_so_far") == F.col("_size")
            sample = sample.unionByName(longer.withColumn("_so_far", so_far).where(fits).drop("_so_far"))
    # The sample is bounded, so it is sent to the texts and not the other way round.
    return texts.join(F.broadcast(sample), [key, "_size"]).select(key, "text", label)
