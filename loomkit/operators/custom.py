"""Extension points for a user's own Python logic, run in Arrow batches.

Built-in column functions are always preferred: they stay in the JVM and
inside generated code.  When logic cannot be written with them, these wrap it
so that it still runs distributed, one Arrow batch of rows at a time, never
one Python call per row and never one call per whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def flat_map_batches(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``fn`` to every batch of rows of ``df``; each call returns any
    number of output rows with ``schema`` (a row may yield none or many).

    Batches stay inside their partition, so the work is spread exactly as the
    input is and nothing is shuffled."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def map_values(col: Column | str, fn: Callable[[pd.Series], pd.Series], return_type: DataType | str) -> Column:
    """A column computed by ``fn`` from batches of ``col``'s values, e.g. a
    lookup in a small Python dictionary captured by ``fn``."""
    udf = F.pandas_udf(fn, return_type)
    return udf(F.col(col) if isinstance(col, str) else col)
