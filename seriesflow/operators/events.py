"""User event lines: ``user_id:<id>;<yyyy-MM-dd HH:mm:ss>;<event>``.

Exporting builds the line from a typed event; ingesting splits a line back
into ``user_id, ts, event`` or names the first reason it is rejected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.timestamps import lenient_timestamp

DEFAULT_START = dt.datetime(2015, 5, 1, 0, 0, 0)
# Event time = start + (seq + 10) minutes.
MINUTES_AFTER_SEQ = 10
# Characters trimmed from both ends of each field of an ingested line.
FIELD_TRIM = " \t\r\n"
USER_PATTERN = r"^user_id:-?[0-9]+\z"

NOT_UTF8 = "not utf-8"
FIELD_COUNT = "field count"
BAD_USER = "bad user"
BAD_TIMESTAMP = "bad timestamp"


def event_time(seq: Column, start: dt.datetime = DEFAULT_START) -> Column:
    """``start`` plus ``seq + 10`` minutes, zone-free."""
    seconds = (seq.cast("bigint") + MINUTES_AFTER_SEQ) * 60
    minutes = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))
    # Built from text, so the start does not depend on any time zone.
    start_ntz = F.lit(start.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return start_ntz + minutes


def format_line(user_id: Column, ts: Column, event: Column) -> Column:
    """The text line of an event; null when any part is null.  Sub-seconds are dropped.

    ``ts`` has no zone; as text it stays as it is, whatever the session's time zone.
    """
    time = F.substring_index(ts.cast("timestamp_ntz").cast("string"), ".", 1)
    return F.concat(F.lit("user_id:"), user_id.cast("string"), F.lit(";"), time, F.lit(";"), event)


def assign_event_times(events: DataFrame, start: dt.datetime = DEFAULT_START) -> DataFrame:
    return events.select("event_id", event_time(F.col("seq"), start).alias("event_time"))


def format_event_lines(events: DataFrame) -> DataFrame:
    return events.select("event_id", format_line(F.col("user_id"), F.col("ts"), F.col("event")).alias("line"))


def event_lines_to_publish(events: DataFrame, start: dt.datetime = DEFAULT_START) -> DataFrame:
    """Lines for the events that can be published (user and event present); time from ``seq``."""
    ok = F.col("user_id").isNotNull() & F.col("event").isNotNull()
    line = format_line(F.col("user_id"), event_time(F.col("seq"), start), F.col("event"))
    return events.withColumn("line", F.when(ok, line)).withColumn(
        "skip_reason",
        F.when(F.col("user_id").isNull(), F.lit("user_id is null")).when(F.col("event").isNull(), F.lit("event is null")),
    )


def line_text(value: Column) -> Column:
    """The value as text, null when it is null or not valid UTF-8."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def timestamp_field(value: Column) -> Column:
    """Text between the first and second ';' of a UTF-8 value; null when there is no second ';'."""
    parts = F.split(line_text(value), ";", -1)
    return F.when(F.size(parts) >= 3, F.get(parts, 1))


def parse_event_lines(messages: DataFrame) -> DataFrame:
    """Adds ``user_id, ts, event`` and ``reason`` (null for an accepted line) to line messages.

    Checks in order: valid UTF-8, exactly three ';'-separated fields, a user
    field ``user_id:<signed 64-bit>``, and a leniently readable timestamp.
    Every field is trimmed of spaces, tabs, CR and LF.
    """
    text = line_text(F.col("value"))
    parts = F.split(text, ";", -1)
    user_field = F.btrim(F.get(parts, 0), F.lit(FIELD_TRIM))
    user_id = F.when(user_field.rlike(USER_PATTERN), F.substr(user_field, F.lit(9)).try_cast("bigint"))
    ts = lenient_timestamp(F.get(parts, 1), FIELD_TRIM)
    event = F.btrim(F.get(parts, 2), F.lit(FIELD_TRIM))
    parsed = messages.withColumns({"_parts": parts, "user_id": user_id, "ts": ts, "event": event})
    reason = (
        F.when(text.isNull(), F.lit(NOT_UTF8))
        .when(F.size("_parts") != 3, F.lit(FIELD_COUNT))
        .when(F.col("user_id").isNull(), F.lit(BAD_USER))
        .when(F.col("ts").isNull(), F.lit(BAD_TIMESTAMP))
    )
    return parsed.withColumn("reason", reason).drop("_parts")
