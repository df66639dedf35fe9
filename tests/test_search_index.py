import random

import pytest
import regex
from pyspark.sql import functions as F

from loomkit.plans import search_index
from loomkit.plans.words import word_count_unicode

SCHEMA = "line_id bigint, book_id bigint, line_no int, text string"


@pytest.mark.parametrize("block", [3, 20_000])
def test_positions_and_phrases_equal_plain_python(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(search_index, "LINES_PER_BLOCK", block)
    rng = random.Random(4)
    words = ["The", "the", "cat", "sat", "É", "on", "½", "--", "", "don't", "the\tcat"]
    rows = [(i, i % 3, rng.randrange(9), " ".join(rng.choices(words, k=rng.randrange(0, 9)))) for i in range(80)]
    search_index.save_index(search_index.word_positions(spark.createDataFrame(rows, SCHEMA).repartition(5)), f"{scratch}/index")
    index = spark.read.parquet(f"{scratch}/index")
    books, expected = {}, {}
    for _, book, _, text in sorted(rows, key=lambda r: (r[2], r[0])):
        books.setdefault(book, []).extend(regex.findall(r"[\p{L}\p{N}_]+", text.lower()))
    for book, own in books.items():
        for at, word in enumerate(own, 1):
            expected.setdefault((word, book), []).append(at)
    assert {(r.word, r.book_id): r.positions for r in index.collect()} == expected
    for phrase in ("the cat", "The CAT, sat", "the the", "don't", "cat", "no such words", "--"):
        asked = regex.findall(r"[\p{L}\p{N}_]+", phrase.lower())
        places = {(b, i + 1) for b, own in books.items() for i in range(len(own)) if asked and own[i : i + len(asked)] == asked}
        assert {tuple(r) for r in search_index.find_phrase(index, phrase).collect()} == places


def test_index_holds_every_word_of_every_book(spark, sf001):
    index = search_index.book_search_index_job(spark, sf001).cache()
    counts = index.groupBy("word").agg(F.sum("count").alias("count"))
    words = word_count_unicode(spark.read.parquet(f"{sf001}/book_lines.parquet"))
    assert counts.exceptAll(words).count() == 0 == words.exceptAll(counts).count()
    places = index.select("book_id", F.explode("positions").alias("at")).groupBy("book_id")
    places = places.agg(F.count("at").alias("n"), F.countDistinct("at").alias("distinct"), F.max("at").alias("last"), F.min("at").alias("first"))
    assert places.where("n != distinct OR n != last OR first != 1").count() == 0
