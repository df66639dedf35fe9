"""Folds against plain Python over the same rows."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loomkit.operators import fold as folding
from loomkit.operators.fold import Fold, fold_by_key
from loomkit.plans import spells


@pytest.mark.parametrize("fan_in", [2, 32])
def test_equals_plain_fold_with_a_hot_key(spark, monkeypatch, fan_in):
    monkeypatch.setattr(folding, "FAN_IN", fan_in)
    rng = random.Random(1)
    rows = [("hot" if i % 3 == 0 else rng.choice([None, "a", "b", f"k{i % 50}"]), i % 2, rng.randrange(4000)) for i in range(6000)]
    table = spark.createDataFrame(rows, "name string, side int, day bigint").repartition(23)
    found = {(r.name, r.side): (r.days, r.first, r.last) for r in fold_by_key(table, ["name", "side"], spells.LONGEST_RUN).collect()}
    days = {}
    for name, side, day in rows:
        days.setdefault((name, side), set()).add(day)
    expected = {}
    for key, own in days.items():
        runs = []
        for day in sorted(own):
            if runs and runs[-1][-1] == day - 1:
                runs[-1].append(day)
            else:
                runs.append([day])
        best = max(runs, key=len)
        expected[key] = (len(best), best[0], best[-1])
    assert found == expected


def test_state_of_any_kind_and_keys_without_a_row(spark):
    words = Fold(
        start=set,
        add=lambda seen, rows: seen | set(rows["word"].to_pylist()),
        merge=lambda a, b: a | b,
        finish=lambda seen: (sorted(seen), len(seen)) if len(seen) > 1 else None,
        schema="words array<string>, n int",
    )
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (1, "a"), (2, "c")], "k int, word string").repartition(3)
    assert [tuple(r) for r in fold_by_key(rows, ["k"], words).collect()] == [(1, ["a", "b"], 2)]
    assert fold_by_key(rows.limit(0), ["k"], words).count() == 0


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 5))))
def test_joined_ranges_hold_the_same_numbers(pairs):
    ranges = np.array([(a, a + n) for a, n in pairs], np.int64).reshape(-1, 2)
    joined = spells.joined_ranges(ranges)
    numbers = lambda rows: {x for a, b in rows.tolist() for x in range(a, b + 1)}
    assert numbers(joined) == numbers(ranges)
    assert all(a[1] + 1 < b[0] for a, b in zip(joined.tolist(), joined[1:].tolist()))


def test_spells_end_at_gaps_and_cross_months(spark):
    rows = [("A", "PRCP", d, v, q) for d, v, q in [
        (20230130, 0, None), (20230131, 9, None), (20230201, 0, None), (20230202, 10, None), (20230203, 0, None),
        (20230204, 0, "X"), (20230229, 0, None), (20230205, None, None), (20230130, 0, None),
    ]] + [("B", "TMIN", 20231231, -1, None), ("B", "TMIN", 20240101, 0, None), ("B", "TMAX", 20230701, 251, None)]
    readings = spark.createDataFrame(rows, "station_id string, element string, obs_date int, value int, q_flag string")
    assert sorted(map(tuple, spells.longest_spells(readings).collect())) == [
        ("A", "dry", 3, 20230130, 20230201), ("B", "frost", 1, 20231231, 20231231), ("B", "summer", 1, 20230701, 20230701),
    ]
