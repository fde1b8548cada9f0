"""Sessions of user activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = dt.timedelta(minutes=30)
#: Events of one user are first grouped within slices of this length, so that a busy user's events are spread over tasks.
SLICE = dt.timedelta(days=1)


def _micros(time: Column) -> Column:
    """Microseconds since 1970 of a time without a zone, whatever the session's zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time)


def user_sessions(events: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """Groups each user's events into sessions: an event ``gap`` or more after the one before starts a new session.

    ``events`` has ``user_id`` and ``ts``; rows that lack either are left out.  Returns the time of the first and last event of each session
    and its number of events.
    """
    tick = dt.timedelta(microseconds=1)
    if gap <= tick:
        raise ValueError("gap must be longer than a microsecond")
    valid = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select("user_id", "ts")
    # Session windows that touch become one, so they end just before the gap does.
    micros = (gap - tick) // tick
    sliced = valid.withColumn("slice", F.floor(_micros(F.col("ts")) / (SLICE // tick)))
    parts = sliced.groupBy("user_id", "slice", F.session_window("ts", f"{micros} microseconds")).agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("n"))
    # A part lasts from its first event until the gap after its last one, and parts that meet are one session.
    lasting = F.make_interval(secs=((_micros(F.col("last")) - _micros(F.col("first")) + micros) / 1_000_000).cast("decimal(18,6)"))
    parts = parts.select("user_id", "first", "last", "n", lasting.alias("lasting"))
    sessions = parts.groupBy("user_id", F.session_window("first", F.col("lasting")))
    return sessions.agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("events")).drop("session_window")
