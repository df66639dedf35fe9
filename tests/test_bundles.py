import random
from itertools import combinations

import pytest

from loomkit.plans.bundles import purchase_bundles

SCHEMA = "customer_id bigint, item_id bigint, amount int"


@pytest.mark.parametrize("support", [3, 7, 12])
def test_equals_counting_every_set(spark, support):
    rng = random.Random(support)
    rows = [(c, item, 1) for c in range(30) for item in range(8) if rng.random() < 0.3 + 0.5 * (item < 4)]
    rows += [*rows[:20], (99, 1, None), (None, 2, 1), (98, None, 1)]
    baskets = {}
    for customer, item, _ in rows:
        if customer is not None and item is not None:
            baskets.setdefault(customer, set()).add(item)
    bought = lambda items: sum(set(items) <= basket for basket in baskets.values())
    expected = {}
    for size in range(2, 9):
        for items in combinations(range(8), size):
            if (n := bought(items)) > support:
                for item in items:
                    owned = tuple(i for i in items if i != item)
                    confidence = n / bought(owned)
                    expected[owned, item] = (n, round(confidence, 9), round(confidence / (bought([item]) / len(baskets)), 9))
    found = purchase_bundles(spark.createDataFrame(rows, SCHEMA), support).collect()
    assert {(tuple(r.owned_items), r.offered_item): (r.customers, round(r.confidence, 9), round(r.lift, 9)) for r in found} == expected
    assert len(found) == len(expected) > 0


def test_fewer_customers_than_needed(spark):
    assert purchase_bundles(spark.createDataFrame([(1, 1, 1), (1, 2, 1)], SCHEMA), 5).count() == 0
    assert purchase_bundles(spark.createDataFrame([], SCHEMA), 5).count() == 0


def test_purchases_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([(c, i, 1) for c in range(10) for i in range(4)], SCHEMA)
    assert purchase_bundles(rows.mapInArrow(counted, SCHEMA), 5).count() == 4 * (2**3 - 1)
    assert read.value == 40
