"""Streaming access-log jobs.

A job reads files as they land in a watched folder, parses them with the same
expressions as the batch jobs and keeps its progress in a checkpoint folder,
so a stopped query resumes where it left off without reading a file twice.
Results go to folders rather than to the driver: complete-mode tables are
written as one snapshot per micro-batch, append-mode results through the
exactly-once file sink.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loomkit.functions.access_log import event_time, log_fields
from loomkit.plans.access_log import (
    WINDOW_LENGTH,
    WINDOW_SLIDE,
    endpoint_bucket_counts,
    sliding_window,
    windows_of_buckets,
)
from loomkit.session import remove_dir
from loomkit.streaming.keyed_table import BATCH_COLUMN, KeyedTable, complete_batches, start_replacing

WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, endpoint string, count bigint"

# How window counts lie in a table whose rows are replaced: a late line changes windows of
# one or two hours, so little is written anew.
WINDOW_TABLE = {"keys": ["window_start", "window_end", "endpoint"], "part": "unix_timestamp(window_start) DIV 3600"}


def text_line_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    line_sep: str | None = None,
) -> DataFrame:
    """Lines of text files arriving in ``folder``, as a ``line`` column.

    By default a line ends at a newline, a carriage return or both;
    ``line_sep="\\n"`` ends lines at newlines only, keeping a carriage return
    before the newline as part of the line."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return reader.text(folder).withColumnRenamed("value", "line")


def table_line_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows of Parquet files arriving in ``folder`` with a known schema, for
    log lines shipped with their file name, position and arrival time."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def parsed_stream(lines: DataFrame, keep=()) -> DataFrame:
    """Parsed log fields of a line stream, plus ``event_time``."""
    return lines.select(*keep, *log_fields(F.col("line")), event_time(F.col("line")).alias("event_time"))


def status_counts(parsed: DataFrame) -> DataFrame:
    """Running request count per HTTP status (null status included)."""
    return parsed.groupBy("status").count()


def with_processing_time(df: DataFrame, name: str = "processed_at") -> DataFrame:
    """Stamp every row with the start time of the micro-batch processing it."""
    return df.withColumn(name, F.current_timestamp())


def running_bucket_counts(parsed: DataFrame, time_col: str | None = None) -> DataFrame:
    """Lines per endpoint and slide-sized piece of time, from which
    :func:`windows_of_buckets` makes the sliding windows: state holds each count once
    rather than once per window.  Without ``time_col`` the time is that of the
    micro-batch that processes a line."""
    if time_col is None:
        parsed = with_processing_time(parsed, "processing_time")
        time_col = "processing_time"
    return endpoint_bucket_counts(parsed, time_col)


def top_endpoints(counts: DataFrame) -> DataFrame:
    """Window counts ordered by count, largest first."""
    return counts.orderBy(F.desc("count"), "window_start", "endpoint")


def watermarked_endpoint_counts(
    parsed: DataFrame,
    delay: str = "10 minutes",
    length: str = WINDOW_LENGTH,
    slide: str = WINDOW_SLIDE,
) -> DataFrame:
    """Event-time window counts with bounded state.

    The watermark trails the latest event time seen by ``delay``.  A window
    is final, emitted and forgotten once the watermark passes its end, and
    lines whose windows ended before the previous micro-batch's watermark are
    dropped, so state never grows with the length of the stream."""
    # Filtered after the watermark, so that the time is not parsed for the filter again.
    timed = parsed.withWatermark("event_time", delay).where(F.col("event_time").isNotNull())
    return (
        timed.groupBy(sliding_window(F.col("event_time"), length, slide).alias("w"), "endpoint")
        .count()
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "endpoint",
            "count",
        )
    )


def top_windows(buckets: DataFrame) -> DataFrame:
    """The sliding windows of bucket counts, largest counts first."""
    return top_endpoints(windows_of_buckets(buckets))


def timely_endpoint_counts(parsed: DataFrame, delay: str = "6 hours") -> DataFrame:
    """Event-time window counts of the lines that arrived within ``delay`` of
    the time they record, by their ``arrived_at``; lines from the future and
    without a time are left out.  In order of arrival none of the counted lines
    can fall behind the watermark, so state is bounded and counts are exact."""
    timely = F.expr(f"arrived_at BETWEEN event_time AND event_time + INTERVAL {delay}")
    return watermarked_endpoint_counts(parsed.withColumn("event_time", F.when(timely, F.col("event_time"))), delay)


def start_snapshots(
    result: DataFrame,
    name: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    shape: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Run ``result`` in complete mode; each micro-batch writes the whole
    table, or what ``shape`` makes of it, as a new snapshot folder ``out_dir/batch_id=<n>``.  A replayed batch
    overwrites its own snapshot, so the output is exact after a restart.  Of the
    snapshots of one run, only the last two are kept."""

    written: list[str] = []

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id}"
        (shape(batch) if shape else batch).write.mode("overwrite").parquet(folder)
        # The one before stays for readers that have just opened it.
        written.append(folder)
        while len(written) > 2:
            remove_dir(batch.sparkSession, written.pop(0))

    writer = (
        result.writeStream.outputMode("complete")
        .queryName(name)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_snapshot)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_append(
    result: DataFrame,
    name: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Run ``result`` in append mode into the Parquet folder ``out_dir``.
    The file sink commits each batch once, so readers of ``out_dir`` see
    every row exactly once even after a restart."""
    writer = (
        result.writeStream.outputMode("append")
        .queryName(name)
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_output(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """The Parquet rows a query wrote to ``out_dir``: none before its first
    micro-batch, and an error where no query has been started."""
    return spark.read.schema(schema).parquet(out_dir)


def latest_snapshot(spark: SparkSession, out_dir: str, schema: StructType | str | None = None) -> DataFrame:
    """The newest complete snapshot written by :func:`start_snapshots`; with
    ``schema``, an empty table of it when there is none yet."""
    batches = complete_batches(spark, out_dir)
    if batches:
        return spark.read.parquet(batches[max(batches)])
    if schema is None:
        raise FileNotFoundError(f"no complete snapshot in {out_dir}")
    return spark.createDataFrame([], schema)


def run(query: StreamingQuery) -> None:
    """Wait for a query started with the available-now trigger to process
    every file present at its start, then raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Complete jobs: start a query over a line stream, wait for the files present
# at its start, and return the result as written to its output folder.


def run_status_counts(spark: SparkSession, lines: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Running count per status over a line stream."""
    counts = status_counts(parsed_stream(lines))
    run(start_snapshots(counts, "status_counts", out_dir, checkpoint_dir))
    return latest_snapshot(spark, out_dir, counts.schema)


def run_top_urls(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    time_col: str | None = None,
) -> DataFrame:
    """Sliding-window endpoint counts, largest first on every trigger, on
    ``time_col`` or on processing time."""
    parsed = parsed_stream(lines, keep=[time_col] if time_col and time_col != "event_time" else [])
    run(start_snapshots(running_bucket_counts(parsed, time_col), "top_urls", out_dir, checkpoint_dir, shape=top_windows))
    return top_endpoints(latest_snapshot(spark, out_dir, WINDOW_SCHEMA))


def run_top_urls_event_time(spark: SparkSession, lines: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Sliding-window endpoint counts on the time each line records; every
    window is kept, so late lines still count."""
    counts = running_bucket_counts(parsed_stream(lines), "event_time")
    run(start_snapshots(counts, "top_urls_event_time", out_dir, checkpoint_dir, shape=windows_of_buckets))
    return latest_snapshot(spark, out_dir, WINDOW_SCHEMA)


def run_watermarked_top_urls(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    delay: str = "10 minutes",
) -> DataFrame:
    """Event-time window counts with bounded state, appended to ``out_dir``
    as windows close.  Windows still open when the input ends are not in it."""
    counts = watermarked_endpoint_counts(parsed_stream(lines), delay)
    run(start_append(counts, "top_urls_watermarked", out_dir, checkpoint_dir))
    return read_output(spark, out_dir, counts.schema)


def run_top_urls_update(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    delay: str = "6 hours",
) -> DataFrame:
    """Event-time window counts with bounded state, of which each micro-batch
    replaces those that changed; windows still open are included.  ``lines``
    carry their ``arrived_at`` and come in its order."""
    counts = timely_endpoint_counts(parsed_stream(lines, keep=["arrived_at"]), delay)
    run(start_replacing(counts, "top_urls_update", out_dir, checkpoint_dir, **WINDOW_TABLE))
    return KeyedTable(spark, out_dir, **WINDOW_TABLE).read(counts.schema)


def run_log_to_table(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    keep=("file_name", "line_no"),
) -> DataFrame:
    """Parse arriving lines and append the records to the Parquet folder
    ``out_dir``, each line exactly once."""
    records = lines.select(*keep, *log_fields(F.col("line")))
    run(start_append(records, "access_log_table", out_dir, checkpoint_dir))
    return read_output(spark, out_dir, records.schema)


def run_processing_stamp(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    keep=("file_name", "line_no"),
) -> DataFrame:
    """Append every arriving line with the time of the micro-batch that
    processed it."""
    stamped = with_processing_time(lines.select(*keep, "line"))
    run(start_append(stamped, "processing_stamp", out_dir, checkpoint_dir))
    return read_output(spark, out_dir, stamped.schema)


def start_log_stream(
    spark: SparkSession,
    job: str,
    in_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    name: str | None = None,
    keep_running: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start one of :data:`LOG_STREAMS` over the text log files that land in
    ``in_dir``; a file's modification time counts as its arrival.  The query
    stops after the files present, or with ``keep_running`` when told to."""
    build, start = LOG_STREAMS[job]
    lines = text_line_stream(spark, in_dir, max_files_per_trigger)
    lines = lines.select("line", F.col("_metadata.file_modification_time").alias("arrived_at"))
    result = build(parsed_stream(lines, keep=["arrived_at"]))
    return start(result, name or job, out_dir, checkpoint_dir, available_now=not keep_running)


# What each stream makes of the parsed lines, and how it delivers that.
LOG_STREAMS = {
    "status_counts": (status_counts, start_snapshots),
    "top_urls": (running_bucket_counts, partial(start_snapshots, shape=top_windows)),
    "top_urls_event_time": (
        partial(running_bucket_counts, time_col="event_time"),
        partial(start_snapshots, shape=windows_of_buckets),
    ),
    "top_urls_watermarked": (watermarked_endpoint_counts, start_append),
    "top_urls_update": (timely_endpoint_counts, partial(start_replacing, **WINDOW_TABLE)),
    "access_log_to_table": (lambda parsed: parsed, start_append),
}
