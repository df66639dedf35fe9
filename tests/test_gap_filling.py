import math

import numpy as np
from pyspark.sql import functions as F

from loomkit.plans import gap_filling
from loomkit.plans.gap_filling import REACH, fill_gaps

SCHEMA = "station_id string, element string, obs_date int, value int, q_flag string"


def test_weights_fall_with_distance(spark):
    rows = [(1, 0, 2.0), (1, 10, 3.0), (1, 10 + REACH, 5.0), (2, 11, 100.0), (1, 12, None)]
    table = spark.createDataFrame(rows, "k int, day int, v double")
    found = {(r.k, r.day): r.s for r in table.select("k", "day", gap_filling.weighted_sum(F.col("v"), "k").alias("s")).collect()}
    for key, day, _ in rows:
        weighted = [v * max(0, 1 - abs(day - d) / (REACH + 1)) for k, d, v in rows if k == key and v is not None]
        assert math.isclose(found[key, day], sum(weighted))


def test_every_gap_has_an_estimate(spark):
    rows = [("A", "TMAX", d, v, None) for d, v in [(20230130, 100), (20230202, 100), (20230205, 130), (20230228, 100), (20230230, 999)]]
    rows += [("A", "TMAX", 20230201, 900, "X"), ("A", "TMAX", 20230130, 100, None), ("A", "PRCP", 20230131, 5, None)]
    rows += [("B", "TMIN", 20230315, -10, None), ("C", "TMAX", 20230101, None, None), ("D", "TMIN", 20230316, 40, None), ("E", "TMAX", 20230115, 70, None)]
    found = {(r.station_id, r.element, r.obs_date): r for r in fill_gaps(spark.createDataFrame(rows, SCHEMA)).collect()}
    february = {("A", "TMAX", d) for d in range(20230201, 20230229)} - {("A", "TMAX", 20230202), ("A", "TMAX", 20230228)}
    assert found.keys() == february | {("A", "TMAX", 20230131), ("B", "TMIN", 20230315), ("E", "TMAX", 20230115)}
    assert all(math.isclose(found[key].estimate_f, 50.0) for key in found if key[0] == "A")
    readings = {key: r.reading_f for key, r in found.items() if r.reading_f is not None}
    assert {key: round(f, 6) for key, f in readings.items()} == {
        ("A", "TMAX", 20230205): 55.4, ("B", "TMIN", 20230315): 30.2, ("E", "TMAX", 20230115): 44.6,
    }
    assert math.isclose(found["B", "TMIN", 20230315].estimate_f, 39.2) and math.isclose(found["E", "TMAX", 20230115].estimate_f, 50.0)
    assert fill_gaps(spark.createDataFrame([], SCHEMA)).count() == 0


def test_stations_are_spread_over_tasks(spark):
    rows = [(f"S{i}", "TMAX", day, i, None) for i in range(100) for day in (20230101, 20230103)]
    days = gap_filling.daily_temperatures(spark.createDataFrame(rows, SCHEMA))
    per_task = days.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) == int(spark.conf.get("spark.sql.shuffle.partitions")) and sum(r["count"] for r in per_task) == 300


def test_far_better_than_the_mean_of_the_station(spark, data_root):
    held = gap_filling.weather_gap_filling_job(spark, f"{data_root}/sf0.1").where("reading_f IS NOT NULL").toPandas()
    readings = spark.read.parquet(f"{data_root}/sf0.1/weather_readings.parquet").where("value IS NOT NULL AND q_flag IS NULL")
    others = readings.where(~(F.col("obs_date") % 100).isin(5, 15, 25)).groupBy("station_id", "element").agg(F.avg(F.col("value") * 0.18 + 32).alias("mean"))
    compared = held.merge(others.toPandas(), on=["station_id", "element"])
    error = lambda estimate: np.sqrt(np.mean((compared[estimate] - compared["reading_f"]) ** 2))
    assert len(held) > 1000 and error("estimate_f") < 0.5 * error("mean")
