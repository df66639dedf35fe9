from datetime import datetime

import pytest

from loomkit.plans import access_log

# Made-up log lines for the test.
BASE = '10.0.0.1 - - [01/Jan/2024:00:00:10 -0000] "GET /a HTTP/1.1" 200 12'


def _lines(spark, lines):
    return spark.createDataFrame(
        [("f", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no bigint, line string"
    )


def _parse_one(spark, line):
    row = access_log.parse_access_log(_lines(spark, [line])).first()
    return tuple(row)[2:]


@pytest.mark.parametrize(
    "line,expected",
    [
        (BASE, ("10.0.0.1", "01/Jan/2024:00:00:10 -0000", "GET", "/a", "HTTP/1.1", 200, 12)),
        (BASE[:-2] + "-", ("10.0.0.1", "01/Jan/2024:00:00:10 -0000", "GET", "/a", "HTTP/1.1", 200, None)),
        (BASE.replace('"GET /a HTTP/1.1"', '"GET /a"'), ("10.0.0.1", "01/Jan/2024:00:00:10 -0000", "GET", "/a", "", 200, 12)),
        (BASE.replace("-0000", "+0100"), ("10.0.0.1", "", "GET", "/a", "HTTP/1.1", 200, 12)),
        (BASE.replace("10.0.0.1", "localhost"), ("", "01/Jan/2024:00:00:10 -0000", "GET", "/a", "HTTP/1.1", 200, 12)),
        ("garbage", ("", "", "", "", "", None, None)),
        (BASE + "\r", ("10.0.0.1", "01/Jan/2024:00:00:10 -0000", "GET", "/a", "HTTP/1.1", 200, 12)),
        (BASE[:-2] + "99999999999", ("10.0.0.1", "01/Jan/2024:00:00:10 -0000", "GET", "/a", "HTTP/1.1", 200, None)),
        (BASE.replace("/a", "/A?q=%20x"), ("10.0.0.1", "01/Jan/2024:00:00:10 -0000", "GET", "/A?q=%20x", "HTTP/1.1", 200, 12)),
    ],
)
def test_parse_fields(spark, line, expected):
    assert _parse_one(spark, line) == expected


def test_event_time_applies_offsets(spark):
    lines = [
        "x [04/Mar/2024:01:00:00 +0100] y",
        "x [03/Mar/2024:19:00:00 -0500] y",
        "x [31/Feb/2024:00:00:00 -0000] y",
        "no time here",
    ]
    got = [r.event_time for r in access_log.access_log_event_time(_lines(spark, lines)).orderBy("line_no").collect()]
    assert got == [datetime(2024, 3, 4, 0, 0), datetime(2024, 3, 4, 0, 0), None, None]


def test_sliding_windows_hold_each_line_three_times(spark):
    parsed = access_log.parse_with_event_time(_lines(spark, [BASE, BASE.replace("/a", "/b"), "junk"]))
    counts = access_log.windowed_endpoint_counts(parsed, "event_time")
    rows = sorted((r.window_start, r.endpoint, r["count"]) for r in counts.collect())
    starts = sorted({r[0] for r in rows})
    assert starts == [datetime(2023, 12, 31, 23, 59, 50), datetime(2024, 1, 1, 0, 0), datetime(2024, 1, 1, 0, 0, 10)]
    assert sum(r[2] for r in rows) == 6


def test_endpoint_counts_sum_to_lines(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/access_lines.parquet")
    counts = access_log.endpoint_request_counts(access_log.parse_access_log(lines))
    assert counts.agg({"count": "sum"}).first()[0] == lines.count()


def test_distinct_hosts_estimate_close_to_exact(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/access_lines.parquet")
    parsed = access_log.parse_with_event_time(lines)
    est = access_log.distinct_hosts_per_window(parsed)
    from pyspark.sql import functions as F

    timed = parsed.where(F.col("event_time").isNotNull() & (F.col("host") != ""))
    true = (
        timed.groupBy(F.window("event_time", "30 seconds", "10 seconds").start.alias("window_start"))
        .agg(F.count_distinct("host").alias("n"), F.count(F.lit(1)).alias("exact_lines"))
    )
    joined = est.join(true, "window_start").collect()
    assert len(joined) == est.count() == true.count()
    for r in joined:
        assert abs(r.hosts_estimate - r.n) <= 0.05 * r.n
        assert r.lines == r.exact_lines


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from pyspark.sql import functions as F

    lines = spark.read.parquet(f"{sf001}/access_lines.parquet")

    def fingerprint():
        parsed = access_log.parse_with_event_time(lines, keep=())
        windows = access_log.windowed_endpoint_counts(parsed, "event_time")
        hosts = access_log.distinct_hosts_per_window(parsed)
        return (
            sorted(r[0] for r in parsed.select(F.unix_micros("event_time")).collect() if r[0] is not None),
            sorted(map(tuple, windows.select(F.unix_micros("window_start"), "endpoint", "count").collect()), key=repr),
            sorted(map(tuple, hosts.select(F.unix_micros("window_start"), "lines").collect())),
        )

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = fingerprint()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert fingerprint() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


_RE_ALPHABET = 'ab.1/"- \t[]:+'


def _python_groups(line):
    import re

    # The plain patterns whose groups the library's linear-time forms must give.
    host_pattern, request_pattern = r"(^\S+\.[\S+\.]+\S+)\s", r"\"(\S+)\s(\S+)\s*(\S*)\""
    host = re.search(host_pattern, line, re.ASCII)
    request = re.search(request_pattern, line, re.ASCII)
    return (
        host.group(1) if host else "",
        *(request.groups() if request else ("", "", "")),
    )


def test_linear_host_and_request_equal_the_patterns(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from loomkit.functions.access_log import host_field, request_fields

    # Made-up fragments of log lines for the test.
    @settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(st.text(alphabet=_RE_ALPHABET, max_size=24), min_size=1, max_size=40))
    def check(lines):
        df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, line string")
        line = df["line"]
        got = df.select("i", host_field(line), *request_fields(line)).orderBy("i").collect()
        assert [tuple(r)[1:] for r in got] == [_python_groups(t) for t in lines]

    check()


def test_long_junk_lines_parse_quickly(spark):
    import time

    # Made-up junk lines: long dotted tokens without whitespace, and an
    # unterminated request with a very long endpoint.
    lines = ["a." * 20000, 'h - - [x] "GET /' + "a" * 20000 + " HTTP/1.1 200 5"]
    start = time.perf_counter()
    rows = access_log.parse_access_log(_lines(spark, lines)).collect()
    assert time.perf_counter() - start < 30
    assert rows[0].host == ""
    # No closing quote anywhere: the request pattern does not match.
    assert (rows[1].method, rows[1].endpoint, rows[1].protocol) == ("", "", "")


@pytest.mark.parametrize(
    "line,expected",
    [
        ("[12/abc/2024:00:00:00 +0000] [12/Mar/2024:00:00:00 +0000]", datetime(2024, 3, 12)),
        ("[12/Mar/2024:20:00:00 +1900]", datetime(2024, 3, 12, 1)),
        ("[12/Mar/2024:20:00:00 -0575]", datetime(2024, 3, 13, 2, 15)),
        ("[31/Feb/2024:20:00:00 -0000]", None),
    ],
)
def test_event_time_takes_named_months_and_any_offset(spark, line, expected):
    found = access_log.access_log_event_time(_lines(spark, [line])).selectExpr("CAST(event_time AS STRING)").first()[0]
    assert found == (expected and str(expected))
