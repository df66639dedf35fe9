from collections import Counter

import pandas as pd
import regex

from loomkit.operators.custom import flat_map_batches, map_values
from loomkit.plans import words


def test_flat_map_batches_equals_native_tokenizer(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/book_lines.parquet").select("text")

    def tokens(batch: pd.DataFrame) -> pd.DataFrame:
        out = [w for text in batch["text"] for w in regex.split(r"[^\p{L}\p{N}_]+", text.lower()) if w]
        return pd.DataFrame({"word": out}, dtype=object)

    python_words = flat_map_batches(lines, tokens, "word string")
    got = Counter(dict(python_words.groupBy("word").count().collect()))
    want = Counter(dict(words.word_count_unicode(lines).collect()))
    assert got == want


def test_map_values_with_a_dictionary(spark):
    codes = {"TMIN": "minimum", "TMAX": "maximum"}
    df = spark.createDataFrame([("TMIN",), ("PRCP",), (None,), ("TMAX",)], "element string")
    named = df.select(map_values("element", lambda s: s.map(codes), "string").alias("name"))
    assert [r.name for r in named.collect()] == ["minimum", None, None, "maximum"]
