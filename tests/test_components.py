"""Connected components against a plain union of sets."""

import random

import numpy as np
import pytest

from loomkit.operators.components import connected_components, contract


def smallest_reachable(links):
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {x: top(x) for x in parent}


def some_links(seed):
    """A chain in random order, a star around its largest vertex, loose pairs."""
    chain = [(i, i + 1) for i in range(40)]
    star = [(199, i) for i in range(100, 199)]
    pairs = [(i, i + 300) for i in range(300, 320)]
    links = chain + star + pairs + chain[:5]
    random.Random(seed).shuffle(links)
    return links


def test_contraction_gives_stars():
    for seed in range(20):
        links = some_links(seed)
        u, v = contract(*np.array(links).T)
        want = smallest_reachable(links)
        assert dict(zip(u.tolist(), v.tolist())) == {x: least for x, least in want.items() if x != least}


@pytest.mark.parametrize("block_links", [7, 1_000_000])
def test_blocks_of_any_size_give_the_same_components(spark, block_links):
    links = some_links(1)
    edges = spark.createDataFrame([*links, (5, 5), (None, 3)], "src bigint, dst bigint").repartition(5)
    found = connected_components(edges, block_links=block_links).collect()
    assert len(found) == len({r.id for r in found})
    assert {r.id: r.component_id for r in found} == smallest_reachable(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([(1, 1)], "src bigint, dst bigint")).count() == 0
