"""Summaries of a key's rows by a rule of the caller's own.

For what no built-in aggregate computes, a :class:`Fold` says how a summary starts,
takes in rows, merges with another and finishes.  Each partition first folds its own
rows, so what is shuffled is one state per key and partition.  States then merge in
rounds of at most ``FAN_IN``: a key that holds a third of all rows is folded by all
tasks and merged by many, never gathered in one.

Rows are sorted by key within a partition, which spills to disk, so a task holds one
key's state at a time, whatever the number of keys.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loomkit.session import shared_work_dir

# States of one key that a task merges in one round.
FAN_IN = 32


@dataclass(frozen=True)
class Fold:
    """A mergeable summary.  Merging must give the same result in any order.

    ``add`` gets the key's next rows as an Arrow batch, so it can work on whole
    columns; ``finish`` returns one value per column of ``schema``, or None for a key
    that gets no row."""

    start: Callable[[], Any]
    add: Callable[[Any, pa.RecordBatch], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Sequence[Any] | None]
    schema: str


def _by_key(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Neighbouring rows of equal keys, batch by batch."""
    for batch in batches:
        values = list(zip(*[batch[k].to_pylist() for k in keys]))
        starts = [i for i in range(len(values)) if i == 0 or values[i] != values[i - 1]]
        for first, end in zip(starts, [*starts[1:], len(values)]):
            yield values[first], batch.slice(first, end - first)


def fold_by_key(rows: DataFrame, keys: list[str], fold: Fold) -> DataFrame:
    """``keys`` and the columns of ``fold.schema`` for every key of ``rows``.  Keys may
    be null, but floating-point numbers are no keys."""
    spark = rows.sparkSession
    shared_work_dir(spark)
    kinds = StructType([rows.schema[k] for k in keys])
    stated = StructType([*kinds, *StructType.fromDDL("_part int, _state binary")])

    def folded(batches: Iterator[pa.RecordBatch], take: Callable, done: Callable, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """One row for each key that ``done`` gives values for."""
        key, state, found = None, None, []
        for new, part in _by_key(batches, keys):
            if new != key:
                if key is not None and (values := done(state)) is not None:
                    found.append((*key, *values))
                if len(found) >= 1000:
                    yield _batch(found, schema)
                    found = []
                key, state = new, None
            state = take(state, part)
        if key is not None and (values := done(state)) is not None:
            found.append((*key, *values))
        yield _batch(found, schema)

    def add(state: tuple | None, part: pa.RecordBatch) -> tuple:
        number = part["_part"][0].as_py()
        return number, fold.add(state[1] if state else fold.start(), part)

    def merge(state: tuple | None, part: pa.RecordBatch) -> tuple:
        number = part["_part"][0].as_py()
        for data in part["_state"]:
            other = pickle.loads(data.as_py())
            state = (number, fold.merge(state[1], other) if state else other)
        return state

    def keep(state: tuple) -> tuple[int, bytes]:
        return state[0], pickle.dumps(state[1])

    between = to_arrow_schema(stated)
    ordered = rows.withColumn("_part", F.spark_partition_id()).sortWithinPartitions(*keys)
    states = ordered.mapInArrow(lambda b: folded(b, add, keep, between), stated).checkpoint()
    while (states.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0) > FAN_IN:
        dealt = states.withColumn("_part", F.floor(F.col("_part") / FAN_IN).cast("int"))
        dealt = dealt.repartition(*keys, "_part").sortWithinPartitions("_part", *keys)
        # Runs of one key and part lie together; another part of the key starts anew.
        states = dealt.mapInArrow(lambda b: _each_part(b, lambda p: folded(p, merge, keep, between)), stated).checkpoint()
    result = StructType([*kinds, *StructType.fromDDL(fold.schema)])
    last = to_arrow_schema(result)
    whole = states.repartition(*keys).sortWithinPartitions(*keys)
    return whole.mapInArrow(lambda b: folded(b, merge, lambda state: fold.finish(state[1]), last), result)


def _each_part(batches: Iterator[pa.RecordBatch], run: Callable) -> Iterator[pa.RecordBatch]:
    """Apply ``run`` to the rows of each ``_part`` on their own."""
    pending = _by_key(batches, ["_part"])
    item = next(pending, None)
    while item is not None:
        part = item[0]

        def own() -> Iterator[pa.RecordBatch]:
            nonlocal item
            while item is not None and item[0] == part:
                yield item[1]
                item = next(pending, None)

        yield from run(own())


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
