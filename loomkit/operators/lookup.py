"""Attaching attributes of a dimension table to keyed results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast after an explicit check.
DEFAULT_BROADCAST_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.  Runs a job that stops
    counting after ``max_rows + 1`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most
    ``max_rows`` rows; otherwise return it unchanged so Spark plans a shuffle
    join (and adaptive execution may still broadcast it at run time)."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def attach_to_few(
    few: DataFrame,
    dim: DataFrame,
    key: str,
    columns: Sequence[str],
) -> DataFrame:
    """Left-join ``columns`` of ``dim`` onto ``few``, a result with a known
    small number of rows (a top-k list, one looked-up id).

    The keys of ``few`` are broadcast into a semi-join, so ``dim`` is scanned
    once and never shuffled; the few matching dimension rows are then
    broadcast back.  Rows of ``few`` without a match keep nulls.  ``dim`` must
    hold each key at most once for the result to keep the row count of ``few``.
    """
    wanted = few.select(key).distinct()
    matched = dim.select(key, *columns).join(F.broadcast(wanted), key, "left_semi")
    return few.join(F.broadcast(matched), key, "left")


def lookup_by_key(dim: DataFrame, key: str, value, columns: Sequence[str]) -> DataFrame:
    """The rows of ``dim`` whose ``key`` equals ``value``, with ``columns``.
    The equality is pushed to the scan as a filter."""
    return dim.where(F.col(key) == F.lit(value)).select(key, *columns)
