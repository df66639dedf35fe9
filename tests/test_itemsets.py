import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from loomkit.operators.itemsets import frequent_sets


@pytest.mark.parametrize("least", [1, 4, 9])
def test_every_set_is_found_once_with_its_parts(spark, least):
    rng = random.Random(least)
    baskets = [[f"item {i}" for i in range(9) if i == 7 or rng.random() < 0.6 / (1 + i % 4)] for _ in range(40)]
    # A customer who has everything, one who has nothing, and many who have the same.
    baskets += [[f"item {i}" for i in range(9)], [], *[["item 2", "item 5", "item 7"]] * 5]
    held = lambda items: sum(set(items) <= set(basket) for basket in baskets)
    found = frequent_sets(spark.createDataFrame(list(enumerate(baskets)), "basket int, items array<string>"), least).collect()
    expected = {c: n for size in range(1, 10) for c in combinations([f"item {i}" for i in range(9)], size) if (n := held(c)) >= least}
    assert {tuple(sorted(r["items"])): r.baskets for r in found} == expected
    assert len(found) == len(expected) > 0
    for row in found:
        assert row.without == [held(set(row["items"]) - {item}) for item in row["items"][1:]]


def test_no_set_in_enough_baskets(spark):
    few = spark.createDataFrame([(1, [1, 2]), (2, [3])], "basket int, items array<bigint>")
    assert frequent_sets(few, 2).count() == 0
    assert frequent_sets(few.where(F.lit(False)), 1).count() == 0
