import os
import time

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from loomkit.plans import access_log
from loomkit.streaming import logs

# Made-up access-log files for the test: four files of a few lines each.
FILES = {
    "a.log": [
        '10.0.0.1 - - [01/Jan/2024:00:00:10 -0000] "GET /a HTTP/1.1" 200 12',
        '10.0.0.2 - - [01/Jan/2024:00:00:11 -0000] "GET /b HTTP/1.1" 404 7',
    ],
    "b.log": [
        '10.0.0.1 - - [01/Jan/2024:00:00:25 -0000] "GET /a HTTP/1.1" 200 12',
        "garbage",
        "",
    ],
    "c.log": [
        '10.0.0.3 - - [01/Jan/2024:00:01:00 +0100] "POST /c HTTP/1.1" 500 1',
        '10.0.0.3 - - [31/Dec/2023:21:00:00 -0000] "GET /late HTTP/1.1" 200 -',
    ],
    "d.log": ['10.0.0.4 - - [01/Jan/2024:00:02:00 -0000] "GET /a HTTP/1.1" 200 3'],
}


_CLOCK = [time.time() - 3600]


def _write_files(folder, names):
    """Write the files with modification times one second apart, in order."""
    os.makedirs(folder, exist_ok=True)
    for name in names:
        path = os.path.join(folder, name)
        with open(path, "w") as fh:
            fh.write("\n".join(FILES[name]) + "\n")
        _CLOCK[0] += 1
        os.utime(path, (_CLOCK[0], _CLOCK[0]))


def _all_lines(spark):
    rows = [(line,) for name in sorted(FILES) for line in FILES[name]]
    return spark.createDataFrame(rows, "line string")


def _ordered(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def _batch_status(spark):
    parsed = access_log.parse_access_log(_all_lines(spark), keep=())
    return _ordered(parsed.groupBy("status").count().collect())


def test_status_counts_stream_equals_batch(spark, scratch):
    incoming = f"{scratch}/in"
    _write_files(incoming, sorted(FILES))
    stream = logs.text_line_stream(spark, incoming, max_files_per_trigger=1)
    got = logs.run_status_counts(spark, stream, f"{scratch}/out", f"{scratch}/ckpt")
    assert _ordered(got.collect()) == _batch_status(spark)


def test_status_counts_resume_without_double_counting(spark, scratch):
    incoming = f"{scratch}/in"
    _write_files(incoming, ["a.log", "b.log"])
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    logs.run_status_counts(spark, logs.text_line_stream(spark, incoming, 1), out, ckpt)
    _write_files(incoming, ["c.log", "d.log"])
    got = logs.run_status_counts(spark, logs.text_line_stream(spark, incoming, 1), out, ckpt)
    assert _ordered(got.collect()) == _batch_status(spark)


def test_log_to_table_exactly_once_across_restart(spark, scratch):
    incoming = f"{scratch}/in"
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _write_files(incoming, ["a.log", "b.log"])
    logs.run_log_to_table(spark, logs.text_line_stream(spark, incoming, 1), out, ckpt, keep=())
    _write_files(incoming, ["c.log", "d.log"])
    table = logs.run_log_to_table(spark, logs.text_line_stream(spark, incoming, 1), out, ckpt, keep=())
    batch = access_log.parse_access_log(_all_lines(spark), keep=())
    assert _ordered(table.collect()) == _ordered(batch.collect())


def test_event_time_windows_keep_late_lines(spark, scratch):
    incoming = f"{scratch}/in"
    _write_files(incoming, sorted(FILES))
    got = logs.run_top_urls_event_time(spark, logs.text_line_stream(spark, incoming, 2), f"{scratch}/out", f"{scratch}/ckpt")
    parsed = access_log.parse_with_event_time(_all_lines(spark), keep=())
    want = access_log.windowed_endpoint_counts(parsed, "event_time")
    assert _ordered(got.collect()) == _ordered(want.collect())
    timed = parsed.where(F.col("event_time").isNotNull()).count()
    assert got.agg(F.sum("count")).first()[0] == 3 * timed
    assert got.where(F.col("endpoint") == "/late").count() == 3


def test_processing_time_windows_and_stamps(spark, scratch):
    incoming = f"{scratch}/in"
    _write_files(incoming, sorted(FILES))
    got = logs.run_top_urls(spark, logs.text_line_stream(spark, incoming, 2), f"{scratch}/out", f"{scratch}/ckpt")
    total = sum(len(v) for v in FILES.values())
    assert got.agg(F.sum("count")).first()[0] == 3 * total
    stamped = logs.run_processing_stamp(
        spark, logs.text_line_stream(spark, incoming, 2), f"{scratch}/out2", f"{scratch}/ckpt2", keep=()
    )
    assert stamped.where(F.col("processed_at").isNotNull()).count() == total


def test_watermark_drops_lines_later_than_delay(spark, scratch):
    incoming = f"{scratch}/in"
    # The late file arrives after two batches have advanced the watermark:
    # Spark drops rows older than the previous batch's watermark.
    _write_files(incoming, ["a.log", "d.log", "c.log"])
    got = logs.run_watermarked_top_urls(
        spark, logs.text_line_stream(spark, incoming, 1), f"{scratch}/out", f"{scratch}/ckpt", delay="1 minute"
    )
    endpoints = {r.endpoint for r in got.collect()}
    assert "/late" not in endpoints
    assert "/a" in endpoints


def test_empty_folder_gives_empty_results(spark, scratch):
    incoming = f"{scratch}/in"
    os.makedirs(incoming)
    counts = logs.run_status_counts(spark, logs.text_line_stream(spark, incoming), f"{scratch}/o1", f"{scratch}/c1")
    assert counts.count() == 0 and counts.columns == ["status", "count"]
    table = logs.run_log_to_table(spark, logs.text_line_stream(spark, incoming), f"{scratch}/o2", f"{scratch}/c2", keep=())
    assert table.count() == 0 and "endpoint" in table.columns


def test_only_complete_snapshots_are_read(spark, scratch):
    for batch in (2, 10, 11):
        spark.range(batch).write.parquet(f"{scratch}/batch_id={batch}")
    os.remove(f"{scratch}/batch_id=11/_SUCCESS")
    assert logs.latest_snapshot(spark, scratch).count() == 10
    with pytest.raises(FileNotFoundError):
        logs.latest_snapshot(spark, f"{scratch}/elsewhere")


def test_running_stream_counts_files_as_they_land(spark, scratch):
    incoming = f"{scratch}/in"
    _write_files(incoming, ["a.log"])
    query = logs.start_log_stream(
        spark, "status_counts", incoming, f"{scratch}/out", f"{scratch}/ckpt", name="landing", keep_running=True
    )
    try:
        query.processAllAvailable()
        before = logs.latest_snapshot(spark, f"{scratch}/out").agg(F.sum("count")).first()[0]
        _write_files(incoming, ["d.log"])
        query.processAllAvailable()
        assert query.isActive and query.name == "landing"
    finally:
        query.stop()
    after = logs.latest_snapshot(spark, f"{scratch}/out").agg(F.sum("count")).first()[0]
    assert (before, after) == (len(FILES["a.log"]), len(FILES["a.log"]) + len(FILES["d.log"]))


def test_updates_replace_rows_and_keep_open_windows(spark, scratch):
    def land(part, *lines):
        rows = [(part, i, *line) for i, line in enumerate(lines)]
        table = spark.createDataFrame(rows, "file_name string, line_no int, arrived string, line string")
        table.withColumn("arrived_at", F.to_timestamp("arrived")).write.mode("append").parquet(f"{scratch}/in")
        stream = logs.table_line_stream(spark, f"{scratch}/in", "arrived_at timestamp, line string")
        return logs.run_top_urls_update(spark, stream, f"{scratch}/out", f"{scratch}/ckpt", delay="1 hour")

    def line(time, path):
        return f'10.0.0.1 - - [04/Mar/2024:{time} +0000] "GET {path} HTTP/1.1" 200 1'

    day = "2024-03-04"
    land("a", (f"{day} 10:00:00", line("09:59:55", "/a")), (f"{day} 10:00:00", line("10:00:01", "/future")))
    rows = land(
        "b", (f"{day} 10:30:00", line("09:59:56", "/a")), (f"{day} 11:30:00", line("10:29:59", "/late")), (f"{day} 11:30:00", "junk")
    ).collect()
    assert {(r.endpoint, r["count"]) for r in rows} == {("/a", 2)} and len(rows) == 3


def test_time_of_each_line_is_parsed_once(spark, scratch, capsys):
    _write_files(f"{scratch}/in", sorted(FILES))
    query = logs.start_log_stream(spark, "top_urls_update", f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt")
    logs.run(query)
    capsys.readouterr()
    query.explain()
    plan = capsys.readouterr().out
    assert "EventTimeWatermark" in plan
    assert plan.count("gettimestamp(") == 1


def test_future_lines_do_not_close_windows(spark, scratch):
    # Made-up lines; the first shows a time ten days after its arrival.
    lines = [("01/Jan/2024:00:10:00", "2023-12-22 00:00:00"), ("22/Dec/2023:00:01:00", "2023-12-22 00:02:00"), (None, "2023-12-22 00:03:00")]
    for shown, arrived in lines:
        line = f'10.0.0.1 - - [{shown} -0000] "GET /a HTTP/1.1" 200 1' if shown else None
        row = spark.createDataFrame([(line, arrived)], "line string, arrived_at string")
        row.select("line", F.col("arrived_at").cast("timestamp")).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = logs.table_line_stream(spark, f"{scratch}/in", "line string, arrived_at timestamp")
        found = logs.run_top_urls_update(spark, stream, f"{scratch}/out", f"{scratch}/ckpt", delay="1 hour")
    assert sorted((str(r.window_start), r.endpoint, r["count"]) for r in found.collect()) == [
        ("2023-12-22 00:00:40", "/a", 1),
        ("2023-12-22 00:00:50", "/a", 1),
        ("2023-12-22 00:01:00", "/a", 1),
    ]


def test_output_of_no_stream_is_an_error(spark, scratch):
    with pytest.raises(AnalysisException):
        logs.read_output(spark, f"{scratch}/elsewhere", spark.range(1).schema)


@pytest.mark.parametrize("job", sorted(logs.LOG_STREAMS))
def test_every_log_stream_processes_the_files_present(spark, scratch, job):
    _write_files(f"{scratch}/in", ["a.log", "b.log"])
    logs.run(logs.start_log_stream(spark, job, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"))
    assert os.listdir(f"{scratch}/out")
    if job == "top_urls_event_time":
        got = logs.latest_snapshot(spark, f"{scratch}/out")
        assert got.agg(F.sum("count")).first()[0] == 9
    if job == "access_log_to_table":
        assert spark.read.parquet(f"{scratch}/out").count() == 5
