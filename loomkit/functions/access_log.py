"""Common Log Format field extraction.

Each field is one capture group of the first match of its own pattern, so a
line that breaks one field still yields the others.  Patterns run in the JVM
with Java regex semantics: ``\\s`` and ``\\w`` are ASCII classes and ``$`` also
matches before one final line terminator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field patterns of the access-log parser, as capture groups:
# bracketed time (negative offsets only, kept as text), status, response size.
TIME_PATTERN = r"\[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} -\d{4})]"
STATUS_PATTERN = r"\s(\d{3})\s"
SIZE_PATTERN = r"\s(\d+)$"

# Host (needs a dot) and request line (method, endpoint, protocol), in forms that
# take linear time and give the groups of (^\S+\.[\S+\.]+\S+)\s and "(\S+)\s(\S+)\s*(\S*)".
# The host group holds only non-whitespace, starts the line and must be
# followed by whitespace, so it is the first token when a dot sits in it with
# at least one character before and two after.  In the request, the method and
# the token after one whitespace character are whole tokens (possessive); the
# protocol then either ends at the last quote of the following token or, when
# that token has no quote, the endpoint ends at the last quote of its own
# token and the protocol is empty: the two alternatives, in that order.
FIRST_TOKEN_PATTERN = r"^(\S++)\s"
REQUEST_LINEAR_PATTERN = r"\"(\S++)\s(?:(\S++)\s++(\S*)\"|(\S+)\")"

# A bracketed time with either offset sign, and the layout that reads it.
EVENT_TIME_PATTERN = (
    r"\[\d{2}/(?i:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\]"
)
EVENT_TIME_LAYOUT = "dd/MMM/yyyy:HH:mm:ss Z"

LOG_FIELDS = (
    "host",
    "timestamp",
    "method",
    "endpoint",
    "protocol",
    "status",
    "content_size",
)


def host_field(line: Column) -> Column:
    """Group 1 of ``HOST_PATTERN``, in time linear in the line's length."""
    first = F.regexp_extract(line, FIRST_TOKEN_PATTERN, 1)
    inner = F.substring(first, F.lit(2), F.length(first) - 3)
    return F.when(inner.contains("."), first).otherwise(F.lit(""))


def request_fields(line: Column) -> list[Column]:
    """Groups 1-3 of ``REQUEST_PATTERN`` (method, endpoint, protocol), in time
    linear in the length of the tokens after each quote."""
    endpoint_whole = F.regexp_extract(line, REQUEST_LINEAR_PATTERN, 2)
    whole = endpoint_whole != F.lit("")
    return [
        F.regexp_extract(line, REQUEST_LINEAR_PATTERN, 1).alias("method"),
        F.when(whole, endpoint_whole)
        .otherwise(F.regexp_extract(line, REQUEST_LINEAR_PATTERN, 4))
        .alias("endpoint"),
        F.when(whole, F.regexp_extract(line, REQUEST_LINEAR_PATTERN, 3))
        .otherwise(F.lit(""))
        .alias("protocol"),
    ]


def log_fields(line: Column) -> list[Column]:
    """The seven parsed fields of a log line.

    Missed text fields are empty strings; a missed number, or one too large
    for INT, is null.  Host and request use the linear-time forms of their
    patterns, so a long junk line cannot stall a task in backtracking.
    """
    return [
        host_field(line).alias("host"),
        F.regexp_extract(line, TIME_PATTERN, 1).alias("timestamp"),
        *request_fields(line),
        F.regexp_extract(line, STATUS_PATTERN, 1).try_cast("int").alias("status"),
        F.regexp_extract(line, SIZE_PATTERN, 1).try_cast("int").alias("content_size"),
    ]


def event_time(line: Column) -> Column:
    """The UTC instant of the first bracketed ``[dd/Mon/yyyy:HH:mm:ss +hhmm]``
    time in the line (either offset sign), or null when there is none or it is
    not a valid date."""
    # Every part of the bracketed time has its fixed place, so one match is enough.
    found = F.regexp_extract(line, EVENT_TIME_PATTERN, 0)
    time, sign, hours, minutes = (F.substring(found, *place) for place in ((2, 20), (23, 1), (24, 2), (26, 2)))
    shown = F.try_to_timestamp(F.concat(F.nullif(time, F.lit("")), F.lit(" +0000")), F.lit(EVENT_TIME_LAYOUT))
    # The offset is taken off as a number: any four digits count, also those
    # that no time zone has.
    offset = F.concat(sign, hours).try_cast("int") * 60 + F.concat(sign, minutes).try_cast("int")
    return F.timestamp_seconds(F.unix_seconds(shown) - 60 * offset)
