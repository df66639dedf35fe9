"""Rows replaced by key, against a dictionary."""

import os
import random

from loomkit.streaming.keyed_table import KeyedTable

SCHEMA = "hour bigint, name string, count bigint"


def _table(spark, folder):
    return KeyedTable(spark, folder, ["hour", "name"], "hour DIV 4")


def _rows(table):
    return {(r.hour, r.name): r["count"] for r in table.read(SCHEMA).collect()}


def test_equals_a_dictionary_after_every_batch(spark, scratch):
    rng, expected, table = random.Random(0), {}, _table(spark, scratch)
    assert _rows(table) == {}
    for batch in range(6):
        if batch == 3:  # as after a stop
            table = _table(spark, scratch)
        now = batch * 3
        changes = {(rng.randrange(max(0, now - 3), now + 3), rng.choice(["a", "b", None])): batch * 100 + i for i in range(8)}
        rows = spark.createDataFrame([(*key, count) for key, count in changes.items()], SCHEMA)
        before = table.parts()
        table.replace(rows, batch)
        expected |= changes
        assert _rows(table) == expected
        assert {p for p, n in table.parts().items() if n == batch} == {hour // 4 for hour, _ in changes}
        assert all(table.parts()[p] == n for p, n in before.items() if p not in {hour // 4 for hour, _ in changes})
    table.replace(rows.limit(0), 6)
    assert _rows(table) == expected


def test_batch_that_runs_again_gives_the_same_table(spark, scratch):
    first = spark.createDataFrame([(1, "a", 1), (9, "b", 1)], SCHEMA)
    second = spark.createDataFrame([(1, "a", 2), (2, "c", 1)], SCHEMA)
    table = _table(spark, scratch)
    table.replace(first, 0)
    table.replace(second, 1)
    expected = _rows(table)
    # Once with all written, once as if it had stopped before the manifest was complete.
    _table(spark, scratch).replace(second, 1)
    assert _rows(table) == expected == {(1, "a"): 2, (2, "c"): 1, (9, "b"): 1}
    os.remove(f"{scratch}/manifests/batch_id=1/_SUCCESS")
    assert _rows(table) == {(1, "a"): 1, (9, "b"): 1}
    _table(spark, scratch).replace(second, 1)
    assert _rows(table) == expected


def test_old_versions_are_deleted_by_their_writer(spark, scratch):
    table = _table(spark, scratch)
    for batch in range(5):
        table.replace(spark.createDataFrame([(1, "a", batch)], SCHEMA), batch)
    kept = [n for n in os.listdir(f"{scratch}/rows") if os.path.exists(f"{scratch}/rows/{n}/_part=0")]
    assert sorted(kept) == ["batch_id=3", "batch_id=4"] and _rows(table) == {(1, "a"): 4}
