import json

from pyspark.sql import functions as F

from loomkit.plans import clean_log

# Made-up log lines for the test.
A, B = ('10.0.0.1 - - [04/Mar/2024:10:00:0%d +0000] "GET /a HTTP/1.1" 200 1' % i for i in (1, 2))
JUNK, NO_STATUS = "junk", '10.0.0.1 - - [04/Mar/2024:10:00:00 +0000] "GET /a'


def test_repeats_go_and_equal_requests_stay(spark, scratch):
    rows = [
        ("s1/f1", 1, "10:00", A), ("s1/f1", 2, "10:00", A), ("s1/f1", 3, "10:00", B), ("s1/f1", 4, "10:00", JUNK),
        ("s1/f2", 1, "10:05", A), ("s1/f2", 2, "10:05", A), ("s1/f2", 3, "10:05", A), ("s1/f2", 4, "10:05", NO_STATUS),
        ("s2/f1", 7, "10:00", A), ("f0", 1, "10:00", A), ("f1", 1, "10:00", A), ("s1/f1", 3, "10:00", B), ("s1/f1", 9, "10:00", None),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, time string, line string")
    lines = lines.select("file_name", "line_no", F.to_timestamp(F.concat(F.lit("2024-03-04 "), "time")).alias("arrived_at"), "line")
    counts = clean_log.clean_access_log(lines.repartition(3), f"{scratch}/requests", f"{scratch}/damaged")
    kept = {(r.file_name, r.line_no) for r in spark.read.parquet(f"{scratch}/requests").collect()}
    assert kept == {("s1/f1", 1), ("s1/f1", 2), ("s1/f1", 3), ("s1/f2", 3), ("s2/f1", 7), ("f0", 1)}
    assert (counts.kept, counts.sent_again, counts.damaged) == (6, 4, 3)
    damaged = spark.read.parquet(f"{scratch}/damaged")
    assert damaged.columns == lines.columns and {r.line for r in damaged.collect()} == {JUNK, NO_STATUS, None}


def test_counts_add_up_to_the_lines_read(spark, sf001, scratch):
    clean = clean_log.access_log_clean_job(spark, sf001, scratch + "/out")
    report = json.loads(spark.read.text(f"{scratch}/out/counts").first()[0])
    assert sum(report.values()) == spark.read.parquet(f"{sf001}/access_lines.parquet").count()
    assert clean.count() == report["kept"] > 0 and report["sent_again"] > 0 and report["damaged"] > 0
