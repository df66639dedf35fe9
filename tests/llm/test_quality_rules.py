"""Measures against plain counting, and limits that follow the group."""

import os
import random
import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from loomkit.llm import quality_rules as rules

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words int, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(runs)
    repeated = {i + j for i, run in enumerate(runs) if seen[run] > 1 for j in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(repeated)


@given(st.lists(st.sampled_from(["a", "b", "é#", "\x85", " |", " ", "  ", "\n", "\t", "\x1c", "\v"])).map("".join))
def test_counts(text):
    assert rules.text_counts(text) == plain_counts(text)


def test_limits_follow_language_and_source(spark):
    # Texts made up for this test.
    rng = random.Random(0)
    prose = lambda symbols: " ".join(rng.choice("abcdefghij") * rng.randrange(2, 9) + "#" * (rng.random() < symbols) for _ in range(120))
    rows = [(i, prose(0.0), "en", "news", 0, "") for i in range(150)]
    rows += [(200 + i, prose(0.6), "en", "code", 0, "") for i in range(150)]
    rows += [(400 + i, prose(0.0), None, "news", 0, "") for i in range(5)]
    rows += [(500, prose(0.6), "en", "news", 0, ""), (501, prose(0.6), None, "new", 0, ""), (502, None, None, None, 0, ""), (503, "few words", "en", "news", 0, "")]
    found = {r.doc_id: r for r in rules.apply_quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    assert {i for i, r in found.items() if not r.kept} == {500, 502, 503}
    assert {i for i, r in found.items() if r.base_failed} == {502, 503}
    assert rules.apply_quality_rules(spark.createDataFrame([], SCHEMA)).count() == 0


def test_poor_documents_go_and_good_ones_stay(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = rules.document_rules_job(spark, tables).join(labels, "doc_id").where("NOT base_failed").collect()
    good = [r.kept for r in rows if r.quality == 1]
    poor = [r.kept for r in rows if r.quality == 0]
    assert sum(good) > 0.995 * len(good) and sum(poor) < 0.02 * len(poor)
