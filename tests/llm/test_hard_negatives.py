"""Hard negatives against a search through all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomkit.llm import hard_negatives as mining

SCHEMA = "id bigint, label int, vector array<double>, score string"


def brute_force(rows, positives=5, negatives=5):
    sound = [
        (i, label, v) for i, label, v, _ in rows
        if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v)
    ]
    clip = lambda score: max(-mining.LARGEST, min(mining.LARGEST, score))
    dot = lambda a, b: clip(sum(int(x) * int(y) for x, y in zip(a, b)))
    found = []
    for i, label, v in (row for row in sound if row[0] % 10 == 0):
        scored = sorted((-dot(v, w), j, other) for j, other, w in sound if len(w) == len(v))
        own = [(-s, j) for s, j, other in scored if other == label and j != i][:positives]
        for high, positive in own:
            near = [(-s, j) for s, j, other in scored if other != label and 80 * high <= -100 * s <= 100 * high]
            found += [(i, positive, n, j, high, s) for n, (s, j) in enumerate(near[:negatives], 1)]
    return sorted(found)


def odd_rows():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 20))
    vectors = np.floor(256 * (centres[rng.integers(0, 12, 400)] + 0.4 * rng.normal(size=(400, 20))))
    rows = [(i, int(rng.integers(0, 4)), v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(1000 + i, i % 3, vectors[0].tolist(), "copy") for i in range(60)]
    rows += [(2000 + i, i % 2, np.floor(90 * rng.normal(size=3)).tolist(), "short") for i in range(40)]
    rows += [(3000 + i, i % 2, [x * 2.0**40 for x in vectors[i].tolist()], "large") for i in range(20)]
    rows += [(4000, None, [1.0] * 20, None), (4010, 1, None, None), (4020, 1, [], None), (4030, 1, [None] * 20, None)]
    return rows + [(4040, 1, [float("nan")] * 20, None), (4050, 1, [0.0] * 20, None), (None, 1, [1.0] * 20, None)]


@pytest.mark.parametrize("block_bytes", [mining.BLOCK_BYTES, 2_000])
def test_equals_all_pairs(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(mining, "BLOCK_BYTES", block_bytes)
    rows = odd_rows()
    if block_bytes < mining.BLOCK_BYTES:
        rows = [row for row in rows if row[0] is None or row[0] < 200]
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("id") % 10 == 0)
    expected = brute_force(rows)
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == expected


def test_bounds_hold_and_exclude_most_distant_rows():
    rng = np.random.default_rng(0)
    anchors = np.floor(256 * rng.normal(size=(30, 64)))
    rows = np.vstack([anchors + np.floor(60 * rng.normal(size=anchors.shape)), np.floor(256 * rng.normal(size=(970, 64)))])
    known = mining.Anchors.of(np.arange(30), np.arange(30), np.zeros(30), anchors)
    low, high = mining.score_bounds(known, *mining.encode(rows))
    score = anchors @ rows.T
    assert (low <= score).all() and (score <= high).all()
    likely = high >= 0.8 * np.diag(score)[:, None]
    assert likely[np.arange(30), np.arange(30)].all() and likely.mean() < 0.2


def test_components_become_whole_numbers(spark):
    rows = spark.createDataFrame([([0.5, -0.001, 1e30, None],)], "v array<float>")
    assert rows.select(mining.whole_numbers("v")).first()[0] == [128.0, -1.0, float(np.float32(1e30)) * 256, None]


def test_no_rows(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 10 == 0).count() == 0


def test_new_rows_sort_only_their_own_groups(monkeypatch):
    best, groups = mining.Best(1000, 3), np.repeat(np.arange(1000), 3)
    best.add(groups, np.arange(3000), np.arange(3000))
    sizes, lexsort = [], np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: sizes.append(len(keys[0])) or lexsort(keys))
    best.add(np.array([7, 7]), np.array([5, 4000]), np.array([22, 9000]))
    assert sizes == [5]
    group, ids, score = best.rows()
    assert group.tolist() == groups.tolist() and best.floor[7] == 22
    assert ids[21:24].tolist() == [4000, 23, 5] and score[21:24].tolist() == [9000, 23, 22]
