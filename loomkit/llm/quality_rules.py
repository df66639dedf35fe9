"""Quality rules whose limits follow the corpus instead of being fixed.

What is odd in one source is usual in another: forum posts have short words and
many symbols, legal texts repeat themselves.  So documents are measured, quantile
sketches summarise each measure per language and source, and a document is dropped
when it lies far outside what its own group is like.  Sketches of groups merge, so a
group with few documents takes the limits of its language, or those of all.

A few rules hold everywhere: see :func:`base_failed`.  Documents they drop are no
example for others and stay out of the sketches.

Defined results: a null text counts as empty; documents with a null language or source
form groups like any other; rows are judged one by one, so repeated ones agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators.lookup import broadcast_if_small
from loomkit.session import shared_work_dir
from loomkit.sources.tables import read_table, spread_small_scan

WHITE_SPACE, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

# What groups are compared by, with the difference that is still no sign of poor text
# where all documents of a group are alike.
RATES = {
    "chars_per_word": ("try_divide(word_chars, n_words)", 0.5),
    "symbols_per_word": ("try_divide(n_symbols, n_words)", 0.1),
    "duplicate_lines": ("try_divide(n_dup_lines, n_lines)", 0.5),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", 0.3),
}

# How far beyond the middle half of a group, in widths of this half, a document may lie.
REACH = 3.0

# Documents that a group needs for limits of its own.
LEAST_DOCUMENTS = 100

# Items a sketch keeps; the ranks of its quantiles are then off by about 0.4 %.
SKETCH_ITEMS = 800

# Groups whose limits are sent to every task; with more, they are joined by a shuffle.
MOST_SENT = 50_000


def repeated_words(words: list[bytes]) -> int:
    """Words in runs of three that the text has twice or more."""
    if len(words) < 4:
        return 0
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    pair = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, run, count = np.unique(pair[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again, inside = count[run] > 1, np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift : len(words) - 2 + shift] |= again
    return int(inside.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """``COUNTS`` of a text: words between ASCII white space, their characters, symbols,
    lines with a word, those equal to an earlier one, and words in repeated runs."""
    text = text or ""
    data = text.encode()
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    inked = len(text) - sum(map(text.count, WHITE_SPACE))
    symbols = sum(map(text.count, SYMBOLS))
    return len(words), inked, symbols, len(lines), len(lines) - len(set(lines)), repeated_words(words)


def measured(text: Column | str) -> Column:
    """:func:`text_counts` as a column."""

    @F.arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in COUNTS)}>")
    def count(texts: pa.Array) -> pa.Array:
        rows = np.array([text_counts(text.as_py()) for text in texts], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], COUNTS)

    return count(text)


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of them in repeated runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _limits(sketch: Column, slack: float) -> Column:
    """The range that documents like those in a sketch lie in."""
    quarters = [F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for rank in (0.25, 0.75)]
    width = REACH * (quarters[1] - quarters[0]) + slack
    return F.struct((quarters[0] - width).alias("least"), (quarters[1] + width).alias("most"))


def group_limits(measures: DataFrame, *levels: str) -> DataFrame:
    """A range for each of ``RATES`` in every group of ``levels``, from the narrowest
    enclosing group with enough documents; a level less encloses more."""
    sketches = measures.groupBy(*levels).agg(
        F.count(F.lit(1)).alias("documents"),
        *[F.kll_sketch_agg_double(F.expr(rate), SKETCH_ITEMS).alias(name) for name, (rate, _) in RATES.items()],
    )
    sketches = sketches.checkpoint()
    found = sketches.select(*levels, F.when(F.col("documents") >= LEAST_DOCUMENTS, F.struct(*RATES)).alias("_0"))
    for dropped in range(1, len(levels) + 1):
        kept = levels[: len(levels) - dropped]
        merged = sketches.groupBy(*[F.col(c).alias(f"_{c}") for c in kept]).agg(
            F.sum("documents").alias("documents"), *[F.kll_merge_agg_double(name, SKETCH_ITEMS).alias(name) for name in RATES]
        )
        enough = (F.col("documents") >= LEAST_DOCUMENTS) | F.lit(not kept)
        merged = merged.select(*[f"_{c}" for c in kept], F.when(enough, F.struct(*RATES)).alias(f"_{dropped}"))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in kept]
        # Without levels this is the one row that sums up all groups.
        found = found.join(merged, same, "left") if same else found.join(F.broadcast(merged))
    chosen = found.select(*levels, F.coalesce(*[f"_{i}" for i in range(len(levels) + 1)]).alias("chosen"))
    return chosen.select(*levels, *[_limits(F.col(f"chosen.{name}"), slack).alias(name) for name, (_, slack) in RATES.items()])


def apply_quality_rules(documents: DataFrame, key: str = "doc_id", text: str = "text", levels: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``(key, *COUNTS, base_failed, kept)`` of every document, judged within its group of ``levels``."""
    shared_work_dir(documents.sparkSession)
    groups = [f"_group_{i}" for i in range(len(levels))]
    rows = documents.select(F.col(key).alias("_key"), *[F.col(c).alias(g) for c, g in zip(levels, groups)], measured(text).alias("m"))
    rows = rows.select("_key", *groups, "m.*").withColumn("base_failed", base_failed()).checkpoint()
    limits = group_limits(rows.where("NOT base_failed"), *groups)
    limits = limits.withColumnsRenamed({g: f"{g}_" for g in groups})
    same = [F.col(g).eqNullSafe(F.col(f"{g}_")) for g in groups]
    usual = F.lit(True)
    for name, (rate, _) in RATES.items():
        usual &= F.col("base_failed") | F.expr(rate).between(F.col(f"{name}.least"), F.col(f"{name}.most"))
    judged = rows.join(broadcast_if_small(limits, MOST_SENT), same, "left")
    return judged.select(F.col("_key").alias(key), *COUNTS, "base_failed", (~F.col("base_failed") & usual).alias("kept"))


def document_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document measures, and whether it is kept."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return apply_quality_rules(spread_small_scan(documents)).drop("n_lines")
