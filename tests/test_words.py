import os
from collections import Counter

import regex

from loomkit.plans import words


def _lines(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "text string")


SAMPLE = "Café caf it's 日本"


def test_word_count_strips_labels_after_counting(spark):
    got = sorted(tuple(r) for r in words.word_count(_lines(spark, [SAMPLE])).collect())
    assert got == [("caf", 1), ("caf", 1), ("it", 1), ("s", 1)]


def test_word_count_unicode_keeps_words_whole(spark):
    got = sorted(tuple(r) for r in words.word_count_unicode(_lines(spark, [SAMPLE])).collect())
    assert got == sorted([("café", 1), ("caf", 1), ("it", 1), ("s", 1), ("日本", 1)])


def test_word_count_ascii_lowercases_and_merges(spark):
    got = [tuple(r) for r in words.word_count_ascii(_lines(spark, [SAMPLE, "The the THE"])).collect()]
    assert got == [("it", 1), ("s", 1), ("caf", 2), ("the", 3)]


def test_unicode_case_mapping_and_separators(spark):
    # dotted capital I lower-cases to i plus a combining dot, which separates;
    # sharp s stays; fractions and superscripts are numbers; hyphens split.
    got = dict(words.word_count_unicode(_lines(spark, ["İstanbul STRASSE ß ½ x² well-known snake_case"])).collect())
    assert got == {"i": 1, "stanbul": 1, "strasse": 1, "ß": 1, "½": 1, "x²": 1, "well": 1, "known": 1, "snake_case": 1}


def test_token_totals_and_sorted_order(spark):
    df = _lines(spark, ["a b a", "", "   ", "B c!"])
    assert tuple(words.book_token_total(df).first()) == (5, 3)
    counts = [r["count"] for r in words.word_count_sorted(df).collect()]
    assert counts == sorted(counts)


def test_distinct_estimate_within_five_percent(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(50)) for i in range(400)]
    row = words.word_count_distinct_approx(_lines(spark, texts)).first()
    assert row.total_tokens == 20000
    assert abs(row.distinct_words_estimate - 20000) / 20000 < 0.05


def _python_unicode_counts(texts):
    c = Counter()
    for t in texts:
        for w in regex.split(r"[^\p{L}\p{N}_]+", t.lower()):
            if w:
                c[w] += 1
    return c


def test_unicode_counts_match_python_on_book_lines(spark, data_root):
    path = os.path.join(data_root, "sf0.01", "book_lines.parquet")
    lines = spark.read.parquet(path).select("text")
    texts = [r.text for r in lines.collect()]
    want = _python_unicode_counts(texts)
    got = dict(words.word_count_unicode(lines).collect())
    assert got == dict(want)
    stripped = sorted(
        (regex.sub(r"[^\x00-\x7F]", "", w), n) for w, n in want.items() if regex.sub(r"[^\x00-\x7F]", "", w)
    )
    assert sorted(tuple(r) for r in words.word_count(lines).collect()) == stripped


def test_token_total_of_no_words_is_zero(spark):
    assert tuple(words.book_token_total(_lines(spark, ["", "..."])).first()) == (0, 0)
