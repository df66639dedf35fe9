"""Web access-log analytics on a batch of log lines.

The same column expressions serve the streaming jobs in
``loomkit.streaming.logs``, so a batch run over a folder and a stream over the
same files agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.access_log import event_time, log_fields
from loomkit.sources.tables import read_table, spread_small_scan

WINDOW_SECONDS = 30
SLIDE_SECONDS = 10
WINDOW_LENGTH = f"{WINDOW_SECONDS} seconds"
WINDOW_SLIDE = f"{SLIDE_SECONDS} seconds"
# log2 of the sketch's register count for distinct-host estimates.
HOSTS_LG_CONFIG_K = 14
KEY_COLUMNS = ("file_name", "line_no")


def load_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_small_scan(read_table(spark, tables_dir, "access_lines"))


def parse_access_log(lines: DataFrame, line: str = "line", keep=KEY_COLUMNS) -> DataFrame:
    """Every line with its seven log fields; no line is dropped."""
    return lines.select(*keep, *log_fields(F.col(line)))


def access_log_event_time(lines: DataFrame, line: str = "line", keep=KEY_COLUMNS) -> DataFrame:
    """Every line with the UTC instant it records, or null."""
    return lines.select(*keep, event_time(F.col(line)).alias("event_time"))


def endpoint_request_counts(parsed: DataFrame) -> DataFrame:
    """Requests per exact endpoint string, the empty endpoint included."""
    return parsed.groupBy("endpoint").count()


def sliding_window(time: Column, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> Column:
    """Windows ``[s, s + length)`` for every ``s`` a whole multiple of
    ``slide`` since the epoch; a row belongs to every window covering it."""
    return F.window(time, length, slide)


def _bucket_windows(bucket: Column, length_seconds: int, slide_seconds: int) -> Column:
    """Start times of the windows covering a slide-aligned bucket: the bucket
    start and the ``length / slide - 1`` slide steps before it."""
    if length_seconds % slide_seconds:
        raise ValueError("window length must be a whole number of slides")
    steps = F.sequence(F.lit(0), F.lit(length_seconds // slide_seconds - 1))
    return F.transform(
        steps,
        lambda i: F.timestamp_micros(F.unix_micros(bucket) - i * (slide_seconds * 1_000_000)),
    )


def endpoint_bucket_counts(parsed: DataFrame, time_col: str, slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """``(bucket, endpoint, n)``: lines per slide-sized piece of time; rows with
    a null time are left out."""
    return (
        parsed.where(F.col(time_col).isNotNull())
        .groupBy(F.window(F.col(time_col), f"{slide_seconds} seconds").start.alias("bucket"), "endpoint")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def windows_of_buckets(
    buckets: DataFrame, length_seconds: int = WINDOW_SECONDS, slide_seconds: int = SLIDE_SECONDS
) -> DataFrame:
    """Counts per (sliding window, endpoint) from :func:`endpoint_bucket_counts`:
    each bucket feeds the ``length / slide`` windows covering it."""
    return (
        buckets.select(
            F.explode(_bucket_windows(F.col("bucket"), length_seconds, slide_seconds)).alias("window_start"),
            "endpoint",
            "n",
        )
        .groupBy("window_start", "endpoint")
        .agg(F.sum("n").alias("count"))
        .select(
            "window_start",
            (F.col("window_start") + F.expr(f"INTERVAL {length_seconds} SECONDS")).alias("window_end"),
            "endpoint",
            "count",
        )
    )


def windowed_endpoint_counts(
    parsed: DataFrame,
    time_col: str,
    length_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
) -> DataFrame:
    """Lines per (sliding window, endpoint) on ``time_col``, counted per bucket
    first, so that no line is copied per window."""
    return windows_of_buckets(endpoint_bucket_counts(parsed, time_col, slide_seconds), length_seconds, slide_seconds)


def distinct_hosts_per_window(
    parsed_timed: DataFrame,
    length_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
    lg_config_k: int = HOSTS_LG_CONFIG_K,
) -> DataFrame:
    """Estimated distinct hosts and exact line count per sliding event-time
    window, over lines with an event time and a host.

    One HyperLogLog sketch is built per slide-sized bucket (partially on each
    input partition); a window's estimate is the union of the sketches of the
    buckets it covers.  The sketch keeps small host sets exactly and has a
    relative error near 1.04 / sqrt(2^lg_config_k) for large ones."""
    per_bucket = (
        parsed_timed.where(F.col("event_time").isNotNull() & (F.col("host") != ""))
        .groupBy(F.window("event_time", f"{slide_seconds} seconds").start.alias("bucket"))
        .agg(
            F.hll_sketch_agg("host", lg_config_k).alias("sketch"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    return (
        per_bucket.select(
            F.explode(_bucket_windows(F.col("bucket"), length_seconds, slide_seconds)).alias("window_start"),
            "sketch",
            "n",
        )
        .groupBy("window_start")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("hosts_estimate"),
            F.sum("n").alias("lines"),
        )
        .select(
            "window_start",
            (F.col("window_start") + F.expr(f"INTERVAL {length_seconds} SECONDS")).alias("window_end"),
            "hosts_estimate",
            "lines",
        )
    )


def parse_with_event_time(lines: DataFrame, line: str = "line", keep=KEY_COLUMNS) -> DataFrame:
    """Parsed fields plus ``event_time`` in one projection."""
    return lines.select(
        *keep, *log_fields(F.col(line)), event_time(F.col(line)).alias("event_time")
    )


def parse_access_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``file_name, line_no, host, timestamp, method, endpoint, protocol, status, content_size``."""
    return parse_access_log(load_access_lines(spark, tables_dir))


def access_log_event_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``file_name, line_no, event_time`` (UTC instant of the bracketed time)."""
    return access_log_event_time(load_access_lines(spark, tables_dir))


def endpoint_request_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``endpoint, count`` over the whole log."""
    return endpoint_request_counts(
        parse_access_log(load_access_lines(spark, tables_dir), keep=())
    )


def distinct_hosts_per_window_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``window_start, window_end, hosts_estimate, lines`` per 30 s window sliding by 10 s."""
    return distinct_hosts_per_window(
        parse_with_event_time(load_access_lines(spark, tables_dir), keep=())
    )


def top_urls_event_time_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding-window endpoint counts on event time over the whole table, the
    batch form of the event-time stream."""
    parsed = parse_with_event_time(load_access_lines(spark, tables_dir), keep=())
    return windowed_endpoint_counts(parsed, "event_time")


# DuckDB statements of the same results, over views named after the tables.
# RE2 has no Java line-terminator rule for ``$`` and no vertical tab in
# ``\s``, so the patterns spell both out.

_WS = r"[ \t\n\x0B\f\r]"
_NWS = r"[^ \t\n\x0B\f\r]"
_END = r"(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$"
_PARSED_SQL_COLUMNS = f"""
       regexp_extract(line, '(^{_NWS}+\\.(?:{_NWS}|[+.])+{_NWS}+){_WS}', 1) AS host,
       regexp_extract(line, '\\[(\\d{{2}}/\\w{{3}}/\\d{{4}}:\\d{{2}}:\\d{{2}}:\\d{{2}} -\\d{{4}})]', 1) AS timestamp,
       regexp_extract(line, '"({_NWS}+){_WS}({_NWS}+){_WS}*({_NWS}*)"', 1) AS method,
       regexp_extract(line, '"({_NWS}+){_WS}({_NWS}+){_WS}*({_NWS}*)"', 2) AS endpoint,
       regexp_extract(line, '"({_NWS}+){_WS}({_NWS}+){_WS}*({_NWS}*)"', 3) AS protocol,
       TRY_CAST(regexp_extract(line, '{_WS}(\\d{{3}}){_WS}', 1) AS INTEGER) AS status,
       TRY_CAST(regexp_extract(line, '{_WS}(\\d+){_END}', 1) AS INTEGER) AS content_size"""

PARSE_ACCESS_LOG_SQL = f"""
SELECT file_name, line_no,{_PARSED_SQL_COLUMNS}
FROM access_lines
"""

ENDPOINT_REQUEST_COUNTS_SQL = f"""
SELECT endpoint, count(*) AS count FROM ({PARSE_ACCESS_LOG_SQL}) GROUP BY endpoint
"""

STATUS_COUNTS_SQL = f"""
SELECT status, count(*) AS count FROM ({PARSE_ACCESS_LOG_SQL}) GROUP BY status
"""

ACCESS_LOG_EVENT_TIME_SQL = """
SELECT file_name, line_no,
       CAST(try_strptime(nullif(regexp_extract(line,
           '\\[(\\d{2}/\\w{3}/\\d{4}:\\d{2}:\\d{2}:\\d{2} [+-]\\d{4})\\]', 1), ''),
           '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMPTZ) AS event_time
FROM access_lines
"""

_TIMED_SQL = f"""
SELECT {_PARSED_SQL_COLUMNS.strip()},
       CAST(try_strptime(nullif(regexp_extract(line,
           '\\[(\\d{{2}}/\\w{{3}}/\\d{{4}}:\\d{{2}}:\\d{{2}}:\\d{{2}} [+-]\\d{{4}})\\]', 1), ''),
           '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMPTZ) AS event_time,
       arrived_at
FROM access_lines
"""

# Each row falls in the windows starting at its 10-second bucket and the two
# buckets before it.
_THREE_WINDOWS_SQL = """
CROSS JOIN (VALUES (0), (1), (2)) AS k(k)
"""


def _window_counts_sql(time_col: str, condition: str = "true") -> str:
    return f"""
WITH t AS ({_TIMED_SQL}),
w AS (
  SELECT time_bucket(INTERVAL 10 SECOND, {time_col}) - k * INTERVAL 10 SECOND AS window_start, endpoint
  FROM t {_THREE_WINDOWS_SQL} WHERE {time_col} IS NOT NULL AND {condition})
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, endpoint, count(*) AS count
FROM w GROUP BY window_start, endpoint
"""


TOP_URLS_ARRIVAL_TIME_SQL = _window_counts_sql("arrived_at")
TOP_URLS_EVENT_TIME_SQL = _window_counts_sql("event_time")
TOP_URLS_TIMELY_SQL = _window_counts_sql("event_time", "arrived_at - event_time BETWEEN INTERVAL 0 HOUR AND INTERVAL 6 HOUR")

DISTINCT_HOSTS_PER_WINDOW_SQL = f"""
WITH t AS ({_TIMED_SQL}),
w AS (
  SELECT time_bucket(INTERVAL 10 SECOND, event_time) - k * INTERVAL 10 SECOND AS window_start, host
  FROM t {_THREE_WINDOWS_SQL} WHERE event_time IS NOT NULL AND host <> '')
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end,
       CAST(count(DISTINCT host) AS DOUBLE) AS hosts_estimate, count(*) AS lines
FROM w GROUP BY window_start
"""
