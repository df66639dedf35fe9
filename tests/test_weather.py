from loomkit.plans import weather

SCHEMA = "station_id string, element string, value int"


def _readings(spark):
    return spark.createDataFrame(
        [
            ("A", "TMIN", 50),
            ("A", "TMIN", 100),
            ("A", "TMAX", 200),
            ("A", "PRCP", 0),
            ("A", "TMIN", 50),  # repeated reading
            ("B", "TMAX", -206),
            ("B", "TMIN", None),
            ("C", "PRCP", 3),
            ("D", "tmin", -500),  # lower case is not TMIN
        ],
        SCHEMA,
    )


def test_min_max_and_any_measure(spark):
    df = _readings(spark)
    assert {r.station_id: r.temperature_f for r in weather.min_temperature(df).collect()} == {"A": 41.0}
    assert {r.station_id: r.temperature_f for r in weather.max_temperature(df).collect()} == {
        "A": 68.0,
        "B": -5.08,
    }
    any_measure = [tuple(r) for r in weather.min_reading_any_measure(df).collect()]
    assert any_measure == [("D", -58.0), ("B", -5.08), ("A", 32.0), ("C", 32.54)]


def test_report_lines(spark):
    lines = {r.station_id: r.line for r in weather.temperature_report(weather.max_temperature(_readings(spark))).collect()}
    assert lines == {"A": "A\t68.00F", "B": "B\t-5.08F"}


def test_extremes_in_one_pass(spark):
    got = {r.station_id: (r.min_f, r.max_f) for r in weather.station_temperature_extremes(_readings(spark)).collect()}
    assert got == {"A": (41.0, 68.0), "B": (None, -5.08)}


def test_conversion_matches_exact_arithmetic_over_a_range(spark):
    rows = [("S%d" % v, "TMIN", v) for v in range(-700, 701, 7)]
    got = {r.station_id: r.temperature_f for r in weather.min_temperature(spark.createDataFrame(rows, SCHEMA)).collect()}
    for name, _, v in rows:
        assert got[name] == (v * 18 + 3200) / 100


def test_monthly_climate_keeps_rejected_readings_apart(spark, scratch):
    schema = "station_id string, obs_date int, element string, value int, q_flag string, s_flag string"
    rows = [
        ("A", 20230101, "TMAX", 100, None, "s"), ("A", 20230101, "TMAX", 100, None, "s"), ("A", 20230102, "TMAX", 200, None, "s"),
        ("A", 20230102, "TMIN", 0, None, "s"), ("A", 20230103, "PRCP", 25, None, "s"), ("A", 20230104, "SNWD", 9, None, "s"),
        ("A", 20230105, "TMAX", 900, "X", "s"), ("A", 20230106, "TMIN", None, None, "s"), ("A", 20230201, "PRCP", 5, None, "s"),
    ]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/weather_readings.parquet")
    found = weather.monthly_climate_job(spark, scratch, f"{scratch}/rejected").orderBy("month").collect()
    assert [tuple(r) for r in found] == [("A", 202301, 3, 59.0, 32.0, 2.5), ("A", 202302, 1, None, None, 0.5)]
    rejected = spark.read.parquet(f"{scratch}/rejected")
    assert rejected.columns == [c.split()[0] for c in schema.split(", ")]
    assert sorted(map(tuple, rejected.collect())) == [rows[6], rows[7]]
