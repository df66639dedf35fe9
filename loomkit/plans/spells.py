"""Longest spells of dry, frosty and summer days at each weather station.

No built-in aggregate finds the longest run of days in readings that come in any
order, so the rule is a fold: its state is a set of day ranges, which merge where they
touch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators.fold import Fold, fold_by_key
from loomkit.plans.weather import rejected_reading
from loomkit.sources.tables import read_table

# Element, comparison and bound, in the unit of the readings, that make a day count.
SPELLS = {"dry": "element = 'PRCP' AND value < 10", "frost": "element = 'TMIN' AND value < 0", "summer": "element = 'TMAX' AND value > 250"}


def joined_ranges(ranges: np.ndarray) -> np.ndarray:
    """Ranges ``(first, last)`` of whole numbers as the fewest that hold the same numbers, ascending."""
    if not len(ranges):
        return ranges
    first, last = ranges[np.argsort(ranges[:, 0], kind="stable")].T
    reached = np.maximum.accumulate(last)
    starts = np.flatnonzero(np.r_[True, first[1:] > reached[:-1] + 1])
    return np.column_stack([first[starts], reached[np.r_[starts[1:], len(first)] - 1]])


def _add_days(ranges: np.ndarray, rows: pa.RecordBatch) -> np.ndarray:
    days = rows["day"].to_numpy()
    return joined_ranges(np.vstack([ranges, np.column_stack([days, days])]))


def _longest(ranges: np.ndarray) -> tuple[int, int, int]:
    """Length, first and last number of the longest range, the first of equally long ones."""
    length = ranges[:, 1] - ranges[:, 0] + 1
    best = int(np.argmax(length))
    return int(length[best]), int(ranges[best, 0]), int(ranges[best, 1])


# The longest run of consecutive numbers in a column ``day``.
LONGEST_RUN = Fold(
    start=lambda: np.empty((0, 2), np.int64),
    add=_add_days,
    merge=lambda a, b: joined_ranges(np.vstack([a, b])),
    finish=_longest,
    schema="days bigint, first bigint, last bigint",
)


def day_number(obs_date: Column | str) -> Column:
    """Days since 1970 of a date written as yyyymmdd; null if there is no such day."""
    return F.unix_date(F.try_to_date(F.lpad(F.col(obs_date).cast("string"), 8, "0"), "yyyyMMdd"))


def as_yyyymmdd(day: Column | str) -> Column:
    """The opposite of :func:`day_number`."""
    return F.date_format(F.date_from_unix_date(F.col(day).cast("int")), "yyyyMMdd").cast("int")


def longest_spells(readings: DataFrame) -> DataFrame:
    """``(station_id, spell, days, first_date, last_date)``: the longest run of consecutive
    days of each kind in ``SPELLS``, from sound readings; the earliest of equally long ones."""
    spell = F.coalesce(*[F.when(F.expr(rule), name) for name, rule in SPELLS.items()])
    days = readings.where(~rejected_reading()).select("station_id", spell.alias("spell"), day_number("obs_date").cast("bigint").alias("day"))
    found = fold_by_key(days.where("spell IS NOT NULL AND day IS NOT NULL"), ["station_id", "spell"], LONGEST_RUN)
    return found.select("station_id", "spell", "days", as_yyyymmdd("first").alias("first_date"), as_yyyymmdd("last").alias("last_date"))


def weather_longest_spells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``station_id, spell, days, first_date, last_date``: each station's longest dry, frost and summer spell."""
    return longest_spells(read_table(spark, tables_dir, "weather_readings"))


LONGEST_SPELLS_SQL = """
WITH marked AS (
  SELECT DISTINCT station_id, try_strptime(CAST(obs_date AS VARCHAR), '%Y%m%d')::DATE AS day,
    CASE WHEN element = 'PRCP' AND value < 10 THEN 'dry' WHEN element = 'TMIN' AND value < 0 THEN 'frost'
         WHEN element = 'TMAX' AND value > 250 THEN 'summer' END AS spell
  FROM weather_readings WHERE value IS NOT NULL AND q_flag IS NULL),
runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY station_id, spell ORDER BY day) AS INT) AS run
  FROM marked WHERE spell IS NOT NULL AND day IS NOT NULL),
lengths AS (
  SELECT station_id, spell, count(*) AS days, min(day) AS first_day, max(day) AS last_day
  FROM runs GROUP BY station_id, spell, run)
SELECT station_id, spell, days, CAST(strftime(first_day, '%Y%m%d') AS INT), CAST(strftime(last_day, '%Y%m%d') AS INT)
FROM lengths QUALIFY row_number() OVER (PARTITION BY station_id, spell ORDER BY days DESC, first_day) = 1
"""
