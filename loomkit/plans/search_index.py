"""A search index of books: where each word stands in each book.

The index is saved sorted by word, so a search reads only the parts of files whose
range of words holds one that it looks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.functions.text import unicode_tokens
from loomkit.session import fresh_dir
from loomkit.sources.tables import read_table, spread_small_scan

# Line numbers of a book that are counted through in one task.
LINES_PER_BLOCK = 20_000


def first_positions(lines: DataFrame) -> DataFrame:
    """``(line_id, before)``: how many words of its book stand before each line, from
    ``(book_id, line_no, line_id, n)``.  A long book is counted in blocks of lines."""
    blocks = lines.withColumn("block", F.floor(F.col("line_no") / LINES_PER_BLOCK))
    earlier = Window.partitionBy("book_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.groupBy("book_id", "block").agg(F.sum("n").alias("n"))
    starts = starts.select("book_id", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    above = Window.partitionBy("book_id", "block").orderBy("line_no", "line_id").rowsBetween(Window.unboundedPreceding, -1)
    inside = blocks.withColumn("inside", F.coalesce(F.sum("n").over(above), F.lit(0)))
    return inside.join(starts, ["book_id", "block"]).select("line_id", (F.col("start") + F.col("inside")).alias("before"))


def word_positions(lines: DataFrame) -> DataFrame:
    """``(word, book_id, count, positions)`` for every word of every book.  Words are
    numbered from 1 through the lines of a book, whatever stands between them."""
    words = lines.select("line_id", "book_id", "line_no", F.filter(unicode_tokens("text"), lambda w: w != "").alias("words"))
    places = first_positions(words.select("book_id", "line_no", "line_id", F.size("words").cast("bigint").alias("n")))
    standing = words.join(places, "line_id").select("book_id", "before", F.posexplode("words").alias("nth", "word"))
    position = F.col("before") + F.col("nth") + 1
    found = standing.groupBy("word", "book_id").agg(F.sort_array(F.collect_list(position)).alias("positions"))
    return found.select("word", "book_id", F.size("positions").cast("bigint").alias("count"), "positions")


def save_index(index: DataFrame, folder: str) -> None:
    """Write an index into a new folder, sorted by word."""
    index.repartitionByRange("word", "book_id").sortWithinPartitions("word", "book_id").write.parquet(folder)


def find_phrase(index: DataFrame, phrase: str) -> DataFrame:
    """``(book_id, position)`` of every place where the words of ``phrase`` follow each
    other, from a saved index alone; position is that of the first word."""
    spark = index.sparkSession
    words = spark.range(1).select(F.filter(unicode_tokens(F.lit(phrase)), lambda w: w != "")).first()[0]
    if not words:
        return index.select("book_id", F.lit(0).cast("bigint").alias("position")).limit(0)
    # The filter on literal words reaches the scan, which skips what lies outside their range.
    known = index.where(F.col("word").isin(*words))
    asked = spark.createDataFrame(list(enumerate(words)), "nth int, word string")
    starts = known.join(F.broadcast(asked), "word").select("book_id", F.explode("positions").alias("at"), "nth")
    starts = starts.groupBy("book_id", (F.col("at") - F.col("nth")).alias("position")).count()
    return starts.where(F.col("count") == len(words)).select("book_id", "position")


def book_search_index_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Returns ``word, book_id, count, positions`` as saved in ``out_dir``, or in a new folder of the work folder."""
    lines = read_table(spark, tables_dir, "book_lines").select("line_id", "book_id", "line_no", "text")
    folder = out_dir or fresh_dir(spark, "search-index")
    save_index(word_positions(spread_small_scan(lines)), folder)
    return spark.read.parquet(folder)
