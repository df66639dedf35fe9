"""Word frequencies over ``book_lines``.

Two tokenizers are offered.  The Unicode one lower-cases with full Unicode
case mapping and keeps letters and numbers of every script; the ASCII one
treats any non-ASCII character as a separator.  Counting is an explode
followed by a grouped count, so hot words such as "the" are combined on every
partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.text import ascii_tokens, strip_non_ascii, unicode_tokens
from loomkit.sources.tables import read_table, spread_small_scan

# log2 of the register count of the distinct-word sketch (relative error
# about 1.04 / 2**8, i.e. 0.4 %).
DISTINCT_LG_CONFIG_K = 16


def load_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_small_scan(read_table(spark, tables_dir, "book_lines").select("text"))


def unicode_words(lines: DataFrame, col: str = "text") -> DataFrame:
    """One row per Unicode word occurrence, in a ``word`` column."""
    return lines.select(F.explode(unicode_tokens(col)).alias("word")).where(F.col("word") != "")


def ascii_words(lines: DataFrame, col: str = "text") -> DataFrame:
    """One row per ASCII word occurrence, lower-cased, in a ``word`` column."""
    return (
        lines.select(F.explode(ascii_tokens(col)).alias("word"))
        .where(F.col("word") != "")
        .select(F.lower("word").alias("word"))
    )


def word_count_unicode(lines: DataFrame, col: str = "text") -> DataFrame:
    """Count per distinct Unicode word, compared by exact code points."""
    return unicode_words(lines, col).groupBy("word").count()


def word_count(lines: DataFrame, col: str = "text") -> DataFrame:
    """Unicode word counts labelled with their ASCII characters only.

    Labels are stripped after counting and never merged, so two words may
    share a label; words with an empty label are dropped."""
    counted = word_count_unicode(lines, col)
    return counted.select(strip_non_ascii("word").alias("word"), "count").where(
        F.col("word") != ""
    )


def word_count_sorted(lines: DataFrame, col: str = "text") -> DataFrame:
    """:func:`word_count` from least to most frequent."""
    return word_count(lines, col).orderBy("count", "word")


def word_count_ascii(lines: DataFrame, col: str = "text") -> DataFrame:
    """Count per lower-cased ASCII word, least frequent first."""
    return ascii_words(lines, col).groupBy("word").count().orderBy("count", "word")


def book_token_total(lines: DataFrame, col: str = "text") -> DataFrame:
    """Total ASCII words and distinct ASCII words, from the grouped counts."""
    counted = ascii_words(lines, col).groupBy("word").count()
    return counted.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_tokens"),
        F.count(F.lit(1)).alias("distinct_words"),
    )


def word_count_distinct_approx(
    lines: DataFrame, col: str = "text", lg_config_k: int = DISTINCT_LG_CONFIG_K
) -> DataFrame:
    """Estimated distinct ASCII words and the exact total.  Each partition
    builds one HyperLogLog sketch and the sketches are merged, so words are
    never shuffled; the sketch is exact for small vocabularies."""
    return ascii_words(lines, col).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_config_k))
        .cast("double")
        .alias("distinct_words_estimate"),
        F.count(F.lit(1)).alias("total_tokens"),
    )


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``word, count``: Unicode words, labels stripped to ASCII after counting (labels may repeat)."""
    return word_count(load_text(spark, tables_dir))


def word_count_unicode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``word, count``: Unicode words kept whole."""
    return word_count_unicode(load_text(spark, tables_dir))


def word_count_sorted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns the ``word, count`` rows of ``word_count_job``, least frequent first."""
    return word_count_sorted(load_text(spark, tables_dir))


def word_count_ascii_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``word, count``: lower-cased ASCII words, least frequent first."""
    return word_count_ascii(load_text(spark, tables_dir))


def book_token_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``total_tokens, distinct_words`` of the ASCII words."""
    return book_token_total(load_text(spark, tables_dir))


def word_count_distinct_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``distinct_words_estimate, total_tokens`` from a merged sketch."""
    return word_count_distinct_approx(load_text(spark, tables_dir))


# DuckDB statements of the ASCII results, over views named after the tables.

WORD_COUNT_ASCII_SQL = """
SELECT lower(w) AS word, count(*) AS count
FROM (SELECT unnest(string_split_regex(text, '[^A-Za-z0-9_]+')) AS w FROM book_lines)
WHERE w <> '' GROUP BY 1
"""

BOOK_TOKEN_TOTAL_SQL = f"""
SELECT CAST(sum(count) AS BIGINT) AS total_tokens, count(*) AS distinct_words
FROM ({WORD_COUNT_ASCII_SQL})
"""
