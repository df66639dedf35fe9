"""Words that set each book apart from the others, for search and tagging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.text import unicode_tokens
from loomkit.operators.ranking import top_k_per_group
from loomkit.sources.tables import read_table, spread_small_scan


def book_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest words of every book, as
    ``(book_id, rank, word, count, num_books, weight)``.

    A word weighs its count in the book times ``ln((N + 1) / (num_books + 1))``,
    with N the books that have any word and num_books those that have this one.
    Ties go to the higher count, then to the first word by code points.  A book
    without words has no rows."""
    counts = (
        lines.select("book_id", F.explode(unicode_tokens("text")).alias("word"))
        .where(F.col("word") != "")
        .groupBy("book_id", "word")
        .count()
    )
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("num_books"))
    books = counts.select(F.count_distinct("book_id")).scalar()
    weighed = counts.join(spread, "word").withColumn(
        "weight", F.round(F.col("count") * F.log((books + 1) / (F.col("num_books") + 1)), 6)
    )
    ranked = top_k_per_group(weighed, ["book_id"], [F.desc("weight"), F.desc("count"), F.asc("word")], k)
    return ranked.select("book_id", F.col("rank").cast("int"), "word", "count", "num_books", "weight")


def book_keywords_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Returns ``book_id, rank, word, count, num_books, weight``: the 10 words that set each book apart."""
    return book_keywords(spread_small_scan(read_table(spark, tables_dir, "book_lines").select("book_id", "text")), k)
