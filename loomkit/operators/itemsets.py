"""Sets of items that occur together in many baskets.

A set is counted where its rarest item is: items are dealt to groups, and a group gets
each basket that holds one of its items, cut after the last of them, with the most common
items first.  So a common item brings many but short baskets, which are mostly alike and
counted once, and a rare item brings few.  No set with too few baskets is ever listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.operators.lookup import broadcast_if_small

# At most this many common items, of 16 bytes each, are broadcast; more go through a shuffle join.
COMMON_ITEMS_BROADCAST_ROWS = 100_000


def _grown(has: np.ndarray, weights: np.ndarray, items: np.ndarray, rest: tuple, least: int) -> Iterator[tuple[tuple, int]]:
    """Each set of ``rest`` and one or more of ``items`` that at least ``least`` baskets hold.

    ``has`` tells which of the items each basket with all of ``rest`` holds."""
    together = (has * weights[:, None]).T @ has
    for i, more in enumerate(np.triu(together >= least, 1)):
        found = (*rest, int(items[i]))
        yield found, int(together[i, i])
        if more.any():
            inside = has[:, i] > 0
            yield from _grown(has[inside][:, more], weights[inside], items[more], found, least)


def _sets_by_last(start: np.ndarray, item: np.ndarray, own: np.ndarray, weights: np.ndarray, least: int) -> Iterator[dict[tuple, int]]:
    """For each item marked as ``own``, the baskets of all sets of it and items before it.

    ``item`` has the items of one basket after the other, which begin at ``start``."""
    basket = np.repeat(np.arange(len(weights)), np.diff(start))
    # Single precision is exact below 2^24.
    weights = weights.astype(np.float32 if weights.sum() < 2**24 else np.float64)
    ends = np.flatnonzero(own)
    ends = ends[np.argsort(item[ends], kind="stable")]
    for at in np.split(ends, np.flatnonzero(np.diff(item[ends])) + 1):
        last, held = (int(item[at[0]]),), weights[basket[at]]
        before = at - start[basket[at]]
        row = np.repeat(np.arange(len(at)), before)
        other = item[np.arange(len(row)) + np.repeat(at - np.cumsum(before), before)]
        common = np.flatnonzero(np.bincount(other, held[row]) >= least)
        kept = np.isin(other, common)
        has = np.zeros((len(at), len(common)), weights.dtype)
        has[row[kept], np.searchsorted(common, other[kept])] = 1
        yield {last: int(held.sum())} | dict(_grown(has, held, common, last, least))


def frequent_sets(baskets: DataFrame, least: int) -> DataFrame:
    """``(items, baskets, without)`` for every set of items that at least ``least`` baskets
    hold in full.  ``without`` has, for each item but the first, how many baskets hold all others.

    ``baskets`` has a ``basket`` and its ``items``, each once.  It is read twice."""
    spark, kind = baskets.sparkSession, baskets.schema["items"].dataType.simpleString()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def mine(table: pa.Table) -> pa.Table:
        items, own = (table[name].combine_chunks() for name in ("items", "own"))
        named = items.flatten().dictionary_encode()
        sets, counts, without = [], [], []
        start, item = items.offsets.to_numpy(), named.indices.to_numpy()
        for found in _sets_by_last(start, item, own.flatten().to_numpy(zero_copy_only=False), table["count"].to_numpy(), least):
            sets += found
            counts += found.values()
            without += [[found[each[:i] + each[i + 1 :]] for i in range(1, len(each))] for each in found]
        ends = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
        members = pa.ListArray.from_arrays(ends, named.dictionary.take(pa.array(np.concatenate(sets))))
        return pa.table({"items": members, "baskets": pa.array(counts, pa.int64()), "without": pa.array(without, pa.list_(pa.int64()))})

    each = baskets.select("basket", F.explode("items").alias("item"))
    common = each.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).checkpoint()
    kept = each.join(broadcast_if_small(common, COMMON_ITEMS_BROADCAST_ROWS), "item")
    ordered = kept.groupBy("basket").agg(F.sort_array(F.collect_list(F.struct("n", "item")), asc=False)["item"].alias("items"))
    group_of = lambda item: F.pmod(F.xxhash64(item), F.lit(tasks)).cast("int")
    groups = F.transform("items", group_of)
    dealt = ordered.select("items", groups.alias("groups"), F.explode(F.array_distinct(groups)).alias("group"))
    last = F.size("items") + 1 - F.array_position(F.reverse("groups"), F.col("group"))
    cut = dealt.select("group", F.slice("items", F.lit(1), last.cast("int")).alias("items"))
    # A set number, as adaptive execution would join tasks by their few bytes.
    alike = cut.repartitionById(tasks, "group").groupBy("group", "items").count()
    alike = alike.withColumn("own", F.transform("items", lambda item: group_of(item) == F.col("group")))
    return alike.groupBy("group").applyInArrow(mine, f"items {kind}, baskets bigint, without array<bigint>")
