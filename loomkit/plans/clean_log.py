"""One clean table of requests from raw access logs.

Servers repeat lines in their next file, and some lines arrive damaged.  Damaged lines
are set aside as they came; of lines sent again, the first to arrive stays.  Equal
requests within one file are no repeats: the second of two equal lines is matched with
the second in another file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.functions.access_log import event_time, log_fields
from loomkit.plans.access_log import ACCESS_LOG_EVENT_TIME_SQL, KEY_COLUMNS, PARSE_ACCESS_LOG_SQL, load_access_lines
from loomkit.session import fresh_dir

REQUEST_COLUMNS = [*KEY_COLUMNS, "event_time", "host", "method", "endpoint", "protocol", "status", "content_size"]


@dataclass(frozen=True)
class LineCounts:
    """Where the lines of a log went; together these are all its lines."""

    kept: int
    sent_again: int
    damaged: int


def is_damaged(line: Column | str = "line") -> Column:
    """Whether a line lacks a time or a status."""
    fields = {"status": log_fields(F.col(line))[-2], "time": event_time(F.col(line))}
    return fields["status"].isNull() | fields["time"].isNull()


def server(file_name: Column | str = "file_name") -> Column:
    """The folder of a log file; empty if it names none."""
    name = F.col(file_name)
    return F.left(name, F.greatest(F.length(name) - F.length(F.substring_index(name, "/", -1)) - 1, F.lit(0)))


def first_sent(lines: DataFrame) -> DataFrame:
    """The lines without those that a server sent again, parsed as ``REQUEST_COLUMNS``.

    The text itself is not shuffled: a digest of it tells equal lines apart."""
    parsed = lines.select(
        "*", *log_fields(F.col("line")), event_time(F.col("line")).alias("event_time"), F.sha2("line", 256).alias("_text"), server().alias("_server")
    )
    # A row given twice has one place in its file, so it counts as sent again.
    nth = F.dense_rank().over(Window.partitionBy("file_name", "_text").orderBy("line_no"))
    order = Window.partitionBy("_server", "_text", "_nth").orderBy("arrived_at", "file_name")
    numbered = parsed.select(*REQUEST_COLUMNS, "arrived_at", "_server", "_text", nth.alias("_nth"))
    return numbered.withColumn("_copy", F.row_number().over(order)).where(F.col("_copy") == 1).select(*REQUEST_COLUMNS)


def clean_access_log(lines: DataFrame, clean_dir: str, damaged_dir: str) -> LineCounts:
    """Write the clean requests and the damaged lines, each to a new folder, and count
    the lines while they are written."""
    written = {name: Observation() for name in ("damaged", "sound", "kept")}
    count = F.count(F.lit(1)).alias("lines")
    damaged = F.coalesce(is_damaged(), F.lit(True))
    lines.where(damaged).observe(written["damaged"], count).write.parquet(damaged_dir)
    sound = lines.where(~damaged).observe(written["sound"], count)
    first_sent(sound).observe(written["kept"], count).write.parquet(clean_dir)
    lines_in = {name: observation.get["lines"] for name, observation in written.items()}
    return LineCounts(lines_in["kept"], lines_in["sound"] - lines_in["kept"], lines_in["damaged"])


def access_log_clean_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Returns the clean requests, ``file_name, line_no, event_time, host, method, endpoint, protocol, status, content_size``.

    Writes ``requests``, ``damaged`` and ``counts`` into ``out_dir``, or into a new folder of the work folder."""
    out = (out_dir or fresh_dir(spark, "clean-log")).rstrip("/")
    counts = clean_access_log(load_access_lines(spark, tables_dir), f"{out}/requests", f"{out}/damaged")
    report = spark.createDataFrame([(counts.kept, counts.sent_again, counts.damaged)], "kept bigint, sent_again bigint, damaged bigint")
    report.write.json(f"{out}/counts")
    return spark.read.parquet(f"{out}/requests")


CLEAN_LOG_SQL = f"""
WITH fields AS (SELECT DISTINCT * FROM ({PARSE_ACCESS_LOG_SQL})),
times AS (SELECT DISTINCT * FROM ({ACCESS_LOG_EVENT_TIME_SQL})),
sound AS (
  SELECT * FROM (SELECT DISTINCT file_name, line_no, line, arrived_at FROM access_lines)
  JOIN fields USING (file_name, line_no) JOIN times USING (file_name, line_no)
  WHERE status IS NOT NULL AND event_time IS NOT NULL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, line ORDER BY line_no) AS nth,
    CASE WHEN contains(file_name, '/') THEN left(file_name, length(file_name) - strpos(reverse(file_name), '/')) ELSE '' END AS server
  FROM sound)
SELECT file_name, line_no, event_time, host, method, endpoint, protocol, status, content_size FROM numbered
QUALIFY row_number() OVER (PARTITION BY server, line, nth ORDER BY arrived_at, file_name) = 1
"""
