"""Visits of client hosts to a web site, from its access log.

A visit is a run of one host's requests with no pause longer than the allowed
gap.  A busy host may have sent a large share of all lines, so a host is never
ordered as a whole: runs are found hour by hour first, and only their start and
end times, at most a few an hour, are then joined up over the hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.plans.access_log import (
    ACCESS_LOG_EVENT_TIME_SQL,
    PARSE_ACCESS_LOG_SQL,
    load_access_lines,
    parse_with_event_time,
)

GAP_SECONDS = 30 * 60


def _run_start(time: Column, before: Column, order: Window, gap_seconds: int) -> Column:
    """The start of the run that a row belongs to: the latest time so far that
    comes first or more than the gap after ``before``."""
    pause = F.unix_micros(time) - F.unix_micros(before)
    opens = pause.isNull() | (pause > gap_seconds * 1_000_000)
    return F.max(F.when(opens, time)).over(order)


def host_visits(parsed_timed: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``(host, visit_start, visit_end, requests, endpoints, errors)`` of every
    visit, whatever the order of the lines.

    Lines without a host or an event time are left out; a line exactly
    ``gap_seconds`` after the one before still belongs to its visit.  Errors
    are requests with status 400 or above."""
    requests = (
        parsed_timed.where((F.col("host") != "") & F.col("event_time").isNotNull())
        .groupBy("host", F.date_trunc("hour", "event_time").alias("hour"), "event_time", "endpoint")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 400).alias("errors"))
    )
    in_hour = Window.partitionBy("host", "hour").orderBy("event_time")
    pieces = (
        requests.withColumn("before", F.lag("event_time").over(in_hour))
        .withColumn("run_start", _run_start(F.col("event_time"), F.col("before"), in_hour, gap_seconds))
        .groupBy("host", "run_start", "endpoint")
        .agg(
            F.max("event_time").alias("run_end"),
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
        )
    )
    of_host = Window.partitionBy("host").orderBy("run_start")
    runs = (
        pieces.groupBy("host", "run_start")
        .agg(F.max("run_end").alias("run_end"))
        .withColumn("before", F.lag("run_end").over(of_host))
        .select(
            "host",
            "run_start",
            _run_start(F.col("run_start"), F.col("before"), of_host, gap_seconds).alias("visit_start"),
        )
    )
    return (
        pieces.join(runs, ["host", "run_start"])
        .groupBy("host", "visit_start", "endpoint")
        .agg(
            F.max("run_end").alias("visit_end"),
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
        )
        .groupBy("host", "visit_start")
        .agg(
            F.max("visit_end").alias("visit_end"),
            F.sum("requests").alias("requests"),
            F.count(F.lit(1)).alias("endpoints"),
            F.sum("errors").alias("errors"),
        )
    )


def access_log_visits_job(spark: SparkSession, tables_dir: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Returns ``host, visit_start, visit_end, requests, endpoints, errors``: one row per visit of a client host."""
    return host_visits(parse_with_event_time(load_access_lines(spark, tables_dir), keep=()), gap_seconds)


# DuckDB statement of the same result, over a view named after the table.

ACCESS_LOG_VISITS_SQL = f"""
WITH fields AS ({PARSE_ACCESS_LOG_SQL}),
times AS (SELECT DISTINCT file_name, line_no, event_time FROM ({ACCESS_LOG_EVENT_TIME_SQL})),
lines AS (
  SELECT host, event_time, endpoint, status FROM fields JOIN times USING (file_name, line_no)
  WHERE host <> '' AND event_time IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN event_time - lag(event_time) OVER (PARTITION BY host ORDER BY event_time)
                      <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM lines),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY host ORDER BY event_time) AS visit FROM marked)
SELECT host, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS requests,
       count(DISTINCT endpoint) AS endpoints, count(*) FILTER (status >= 400) AS errors
FROM numbered GROUP BY host, visit
"""
