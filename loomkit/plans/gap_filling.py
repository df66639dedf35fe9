"""Estimates for the daily highs and lows that stations failed to report.

A missing temperature is taken from how far the station was from its own mean on the
days around it, nearer days counting for more, and, where it has few of these, from how
far all stations were from theirs.  The weight of a day falls in a straight line with its
distance, so plain sums over a range of days give the weighted ones, and no
day is paired with another.

The readings of some days of each month are held back and estimated like missing ones,
which shows how good the estimates are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.functions.numeric import tenths_celsius_to_fahrenheit
from loomkit.plans.spells import as_yyyymmdd, day_number
from loomkit.plans.weather import TMAX, TMIN, rejected_reading
from loomkit.sources.tables import read_table

# What makes readings a series, which one task reads in order of its days.
SERIES = ("station_id", "element")

# Days of the month whose readings are held back.
HELD_OUT_DAYS = (5, 15, 25)

# Days on either side that an estimate looks at; the weight reaches zero beyond.
REACH = 30

# How much the other stations count, in readings of the same day at the station itself.
OTHERS = 1.0


def weighted_sum(value: Column, *group: str) -> Column:
    """Sum of ``value`` over the days around each row, nearer ones counting for more."""
    around = lambda first, last: Window.partitionBy(*group).orderBy("day").rangeBetween(first, last)
    total = F.lit(0.0)
    # 1 - |day - other| / (REACH + 1) on each side, as sums that do not mix the two days.
    for first, last, sign in ((-REACH, 0, 1), (1, REACH, -1)):
        plain = F.coalesce(F.sum(value).over(around(first, last)), F.lit(0.0))
        by_day = F.coalesce(F.sum(value * F.col("day")).over(around(first, last)), F.lit(0.0))
        total += plain - sign * (F.col("day") * plain - by_day) / (REACH + 1)
    return total


def daily_temperatures(readings: DataFrame) -> DataFrame:
    """``(station_id, element, day, value, held_out)`` for every day from a station's first
    to its last sound reading of an element; ``value`` is null where there is none."""
    sound = readings.where(~rejected_reading() & F.col("element").isin(TMIN, TMAX))
    # A set number, as adaptive execution would join tasks by their few bytes.
    tasks = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = sound.select(*SERIES, day_number("obs_date").alias("date"), "value").repartition(tasks, *SERIES)
    once = dealt.where("station_id IS NOT NULL AND date IS NOT NULL").groupBy(*SERIES, "date").agg(F.min("value").alias("value"))
    # Each reading stands for itself and for the days without one that follow it.
    following = F.lead("date").over(Window.partitionBy(*SERIES).orderBy("date"))
    until = once.withColumn("until", F.coalesce(following - 1, "date"))
    days = until.select("*", F.explode(F.sequence("date", "until")).alias("day"))
    days = days.select(*SERIES, "day", F.when(F.col("day") == F.col("date"), F.col("value")).alias("value"))
    held = F.dayofmonth(F.date_from_unix_date("day")).isin(*HELD_OUT_DAYS) & F.col("value").isNotNull()
    return days.withColumn("held_out", held)


def fill_gaps(readings: DataFrame) -> DataFrame:
    """``(station_id, element, obs_date, reading_f, estimate_f)`` for every day without a
    reading, and for those held back, with their reading."""
    known = F.when(~F.col("held_out"), F.col("value")).cast("double")
    days = daily_temperatures(readings).withColumn("known", known)
    means = days.groupBy("element").agg(F.avg("known").alias("usual"))
    # One row per element; without any known reading, zero degrees stand in.
    days = days.join(F.broadcast(means), "element")
    station = F.avg("known").over(Window.partitionBy(*SERIES))
    days = days.withColumn("mean", F.coalesce(station, "usual", F.lit(0.0))).withColumn("off", F.col("known") - F.col("mean"))
    everywhere = days.groupBy("element", "day").agg(F.sum("off").alias("off"), F.count("off").cast("double").alias("n"))
    others = F.coalesce(F.try_divide(weighted_sum(F.col("off"), "element"), weighted_sum(F.col("n"), "element")), F.lit(0.0))
    everywhere = everywhere.select("element", "day", others.alias("others"))
    own = weighted_sum(F.col("off"), *SERIES).alias("own")
    weight = weighted_sum(F.col("off").isNotNull().cast("double"), *SERIES).alias("weight")
    wanted = days.select("*", own, weight).where("known IS NULL").join(everywhere, ["element", "day"])
    estimate = F.col("mean") + (F.col("own") + OTHERS * F.col("others")) / (F.col("weight") + OTHERS)
    return wanted.select(
        *SERIES,
        as_yyyymmdd("day").alias("obs_date"),
        tenths_celsius_to_fahrenheit(F.col("value")).alias("reading_f"),
        tenths_celsius_to_fahrenheit(estimate).alias("estimate_f"),
    )


def weather_gap_filling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``station_id, element, obs_date, reading_f, estimate_f`` for daily highs and lows that are missing or held back."""
    return fill_gaps(read_table(spark, tables_dir, "weather_readings"))
