"""Per-station temperature extremes from daily ``weather_readings``.

Readings are tenths of a degree Celsius; results are degrees Fahrenheit
rounded to two places.  Aggregates run on the raw integers and the conversion
is applied to one value per station, which is exact because it is increasing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.numeric import format_fixed, tenths_celsius_to_fahrenheit
from loomkit.session import fresh_dir
from loomkit.sources.tables import read_table

# Element codes of daily minimum and maximum temperature.
TMIN = "TMIN"
TMAX = "TMAX"
REPORT_TEMPLATE = "%s\t%.2fF"


def load_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_readings").select(
        "station_id", "element", "value"
    )


def _fahrenheit(col: Column) -> Column:
    return F.round(tenths_celsius_to_fahrenheit(col), 2)


def station_extreme(readings: DataFrame, kind: str, element: str | None) -> DataFrame:
    """The least (``kind="min"``) or greatest (``"max"``) value per station as
    ``temperature_f``, over readings whose element contains ``element``
    (case-sensitive), or over every element when ``element`` is None."""
    rows = readings.where(F.col("value").isNotNull())
    if element is not None:
        rows = rows.where(F.col("element").contains(element))
    agg = F.min("value") if kind == "min" else F.max("value")
    return rows.groupBy("station_id").agg(_fahrenheit(agg).alias("temperature_f"))


def min_temperature(readings: DataFrame) -> DataFrame:
    return station_extreme(readings, "min", TMIN)


def max_temperature(readings: DataFrame) -> DataFrame:
    return station_extreme(readings, "max", TMAX)


def min_reading_any_measure(readings: DataFrame) -> DataFrame:
    """The least reading of any element per station, converted as if it were
    a temperature, ascending."""
    return station_extreme(readings, "min", None).orderBy("temperature_f", "station_id")


def temperature_report(extremes: DataFrame) -> DataFrame:
    """``station_id<TAB>temperature with two decimals and F`` per station."""
    return extremes.select(
        "station_id",
        format_fixed(REPORT_TEMPLATE, F.col("station_id"), F.col("temperature_f")).alias("line"),
    )


def station_temperature_extremes(readings: DataFrame) -> DataFrame:
    """Lowest minimum and highest maximum per station in one aggregation."""
    element = F.col("element")
    is_min = element.contains(TMIN)
    is_max = element.contains(TMAX)
    return (
        readings.where(F.col("value").isNotNull() & (is_min | is_max))
        .groupBy("station_id")
        .agg(
            _fahrenheit(F.min(F.when(is_min, F.col("value")))).alias("min_f"),
            _fahrenheit(F.max(F.when(is_max, F.col("value")))).alias("max_f"),
        )
    )


def rejected_reading() -> Column:
    """Whether a reading has no value or failed a check."""
    return F.col("value").isNull() | F.col("q_flag").isNotNull()


def monthly_climate(readings: DataFrame) -> DataFrame:
    """Per station and month: days with a reading, mean high and low in
    Fahrenheit, and precipitation in mm, from sound readings.  A reading sent
    again counts once."""
    elements = {"TMAX": "mean_high_f", "TMIN": "mean_low_f"}
    value = lambda element: F.when(F.col("element") == element, F.col("value"))
    sound = readings.where(~rejected_reading() & F.col("element").isin(*elements, "PRCP"))
    once = sound.groupBy("station_id", "obs_date", "element").agg(F.min("value").alias("value"))
    # Days come together first, so that counting them needs no distinct.
    daily = once.groupBy("station_id", "obs_date").agg(*[F.min(value(e)).alias(e) for e in (*elements, "PRCP")])
    return daily.groupBy("station_id", F.floor(F.col("obs_date") / 100).cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        *[F.avg(F.col(e) * 0.1 * 1.8 + 32).alias(name) for e, name in elements.items()],
        (F.sum("PRCP") / 10).alias("precipitation_mm"),
    )


def monthly_climate_job(spark: SparkSession, tables_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """The monthly climate table; rejected readings go unchanged to a table of
    their own in ``rejected_dir``, or in a new folder of the work folder."""
    readings = read_table(spark, tables_dir, "weather_readings")
    readings.where(rejected_reading()).write.parquet(rejected_dir or fresh_dir(spark, "rejected-readings"))
    return monthly_climate(readings)


MONTHLY_CLIMATE_SQL = """
WITH sound AS (
  SELECT DISTINCT station_id, obs_date, element, value FROM weather_readings
  WHERE value IS NOT NULL AND q_flag IS NULL AND element IN ('TMAX', 'TMIN', 'PRCP')
)
SELECT station_id, CAST(obs_date // 100 AS INT) AS month, count(DISTINCT obs_date) AS days,
  avg(value * 0.1 * 1.8 + 32) FILTER (element = 'TMAX') AS mean_high_f,
  avg(value * 0.1 * 1.8 + 32) FILTER (element = 'TMIN') AS mean_low_f,
  sum(value) FILTER (element = 'PRCP') / 10.0 AS precipitation_mm
FROM sound GROUP BY ALL
"""


def min_temperature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``station_id, temperature_f``: the lowest TMIN reading per station in °F."""
    return min_temperature(load_readings(spark, tables_dir))


def max_temperature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``station_id, temperature_f``: the highest TMAX reading per station in °F."""
    return max_temperature(load_readings(spark, tables_dir))


def min_reading_any_measure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``station_id, temperature_f``: lowest reading of any element, converted as a temperature."""
    return min_reading_any_measure(load_readings(spark, tables_dir))


def min_temperature_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``station_id, line``: ``station<TAB>-5.08F`` lines of each station's lowest TMIN."""
    return temperature_report(min_temperature(load_readings(spark, tables_dir)))


def max_temperature_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``station_id, line``: ``station<TAB>88.16F`` lines of each station's highest TMAX."""
    return temperature_report(max_temperature(load_readings(spark, tables_dir)))


def station_temperature_extremes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``station_id, min_f, max_f`` in one pass."""
    return station_temperature_extremes(load_readings(spark, tables_dir))


# DuckDB statements of the same results, over views named after the tables.
# Readings are integers, so v * 18 / 100 + 32 is exact and needs no rounding.

MIN_TEMPERATURE_SQL = """
SELECT station_id, (min(value) * 18 + 3200) / 100.0 AS temperature_f
FROM weather_readings WHERE contains(element, 'TMIN') AND value IS NOT NULL GROUP BY station_id
"""

MAX_TEMPERATURE_SQL = """
SELECT station_id, (max(value) * 18 + 3200) / 100.0 AS temperature_f
FROM weather_readings WHERE contains(element, 'TMAX') AND value IS NOT NULL GROUP BY station_id
"""

MIN_READING_ANY_MEASURE_SQL = """
SELECT station_id, (min(value) * 18 + 3200) / 100.0 AS temperature_f
FROM weather_readings WHERE value IS NOT NULL GROUP BY station_id
"""

MIN_TEMPERATURE_REPORT_SQL = f"""
SELECT station_id, printf('%s\t%.2fF', station_id, temperature_f) AS line
FROM ({MIN_TEMPERATURE_SQL})
"""

MAX_TEMPERATURE_REPORT_SQL = f"""
SELECT station_id, printf('%s\t%.2fF', station_id, temperature_f) AS line
FROM ({MAX_TEMPERATURE_SQL})
"""

STATION_TEMPERATURE_EXTREMES_SQL = """
SELECT station_id,
       (min(value) FILTER (WHERE contains(element, 'TMIN')) * 18 + 3200) / 100.0 AS min_f,
       (max(value) FILTER (WHERE contains(element, 'TMAX')) * 18 + 3200) / 100.0 AS max_f
FROM weather_readings
WHERE value IS NOT NULL AND (contains(element, 'TMIN') OR contains(element, 'TMAX'))
GROUP BY station_id
"""
