"""Properties that hold whatever the input looks like or how it is split."""

import math
import random
from collections import Counter

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loomkit.plans import  words

# Characters from long-standing Unicode blocks: Latin with accents, Greek,
# Cyrillic, CJK, digits, fractions and superscripts, combining marks,
# apostrophes, hyphens, underscores and whitespace.
ALPHABET = (
    "abcxyzABCXYZ0129_ '-.,!\t"
    "éèüöçñÉÜÇßİıſ"
    "αβγΣσςΩ"
    "жзиЖЗИ"
    "日本語中文"
    "½¾²³"
    "́̈"
)


def python_unicode_counts(texts):
    counts = Counter()
    for text in texts:
        for word in regex.split(r"[^\p{L}\p{N}_]+", text.lower()):
            if word:
                counts[word] += 1
    return counts


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=60), min_size=1, max_size=8))
def test_unicode_tokenizer_matches_python(spark, texts):
    lines = spark.createDataFrame([(t,) for t in texts], "text string")
    assert dict(words.word_count_unicode(lines).collect()) == dict(python_unicode_counts(texts))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _close_rows(a, b):
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float):
                assert math.isclose(x, y, rel_tol=1e-12)
            else:
                assert x == y
