"""Jobs that turn tables into topic messages, and the event-line exports they use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators.events import DEFAULT_START, assign_event_times, event_lines_to_publish, format_event_lines
from seriesflow.operators.generate import generate_series
from seriesflow.operators.records import encode_records, valid_staged, validate_records
from seriesflow.plans.common import Run, line_messages, table
from seriesflow.sinks.tables import SegmentedTable
from seriesflow.sinks.topics import TopicSink, publish
from seriesflow.sources.topics import POSITION, distinct_messages

MTM_TARGET = "risk.mtm.published"
LINE_TARGET = "web.user-events.lines"
REPUBLISH_TARGET = "web.user-events.copy"
REJECTS_DDL = "record_id BIGINT, reason STRING"
SKIPPED_DDL = "event_id BIGINT, reason STRING"


def event_times(spark: SparkSession, folder: str, start: dt.datetime = DEFAULT_START) -> DataFrame:
    """Each user event's time derived from its sequence number: start plus (seq + 10) minutes."""
    return assign_event_times(table(spark, folder, "user_events"), start)


def event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each user event as a ``user_id:<id>;<time>;<event>`` text line."""
    return format_event_lines(table(spark, folder, "user_events"))


def publish_mtm_records(spark: SparkSession, folder: str, sink: TopicSink | None = None) -> DataFrame:
    """Encodes valid staged records and publishes one message per record, in record_id order.

    Records loaded twice are published once; records failing validation are
    kept in a rejects table with their reason.  Returns the messages read back.
    """
    run = Run(spark, "publish_mtm_records")
    sink = sink or TopicSink(folder=run.path("topics"))
    # Validation is cheap column work, so each output rescans the records instead of caching them.
    staged = validate_records(table(spark, folder, "mtm_records").dropDuplicates(["record_id"]))
    rejects = SegmentedTable(spark, run.namespace, "record_rejects", REJECTS_DDL, run.warehouse).provision()
    rejects.write_segment(staged.where(F.col("reason").isNotNull()), "publish")
    messages = encode_records(staged.where(F.col("reason").isNull()))
    out = publish(messages.select("key", "value", "record_id"), MTM_TARGET, sink, ["record_id"])
    return out.select("key", "value", "partition", "offset")


def publish_user_event_lines(
    spark: SparkSession, folder: str, start: dt.datetime = DEFAULT_START, sink: TopicSink | None = None
) -> DataFrame:
    """Publishes events as unkeyed text lines with times derived from their sequence numbers.

    Events without a user or an event name are skipped and reported in a
    table with the reason.
    """
    run = Run(spark, "publish_user_event_lines")
    sink = sink or TopicSink(folder=run.path("topics"), partitions=6)
    lines = event_lines_to_publish(table(spark, folder, "user_events"), start)
    skipped = SegmentedTable(spark, run.namespace, "skipped_events", SKIPPED_DDL, run.warehouse).provision()
    skipped.write_segment(
        lines.where(F.col("line").isNull()).select("event_id", F.col("skip_reason").alias("reason")), "publish"
    )
    messages = lines.where(F.col("line").isNotNull()).select(
        F.lit(None).cast("binary").alias("key"), F.col("line").alias("value"), "event_id"
    )
    out = publish(messages, LINE_TARGET, sink, ["event_id"], partition_by="event_id")
    return out.select("key", F.col("value").cast("string").alias("value"))


def republish_lines(
    spark: SparkSession, folder: str, target: str = REPUBLISH_TARGET, sink: TopicSink | None = None
) -> DataFrame:
    """Copies every line message with a value to ``target`` as unkeyed messages.

    Messages of one source partition go to one target partition in offset
    order, so their order is kept.
    """
    run = Run(spark, "republish_lines")
    sink = sink or TopicSink(folder=run.path("topics"), partitions=6)
    source = distinct_messages(line_messages(spark, folder)).where(F.col("value").isNotNull())
    messages = source.select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        *[F.col(c).alias(f"src_{c}") for c in POSITION],
    )
    out = publish(messages, target, sink, ["src_topic", "src_partition", "src_offset"], partition_by="src_partition")
    return out.select("key", "value", "topic")


def generate_load_series(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Reproducible load-test series for every scenario key staged in ``mtm_records``.

    Each valid (job_id, sc) of the staged records gets dates 1..76 with two
    seeded doubles each; the table can then be encoded and published.
    """
    keys = valid_staged(table(spark, folder, "mtm_records")).select("job_id", "sc").distinct()
    return generate_series(keys, seed)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables registered as views under their own
# names.  They state what the jobs above return and are used to test them.

ASSIGN_EVENT_TIMES_SQL = """
SELECT event_id, TIMESTAMP '2015-05-01 00:00:00' + to_minutes(seq + 10) AS event_time FROM user_events
"""

FORMAT_EVENT_LINES_SQL = """
SELECT event_id,
       'user_id:' || CAST(user_id AS VARCHAR) || ';' || strftime(ts, '%Y-%m-%d %H:%M:%S') || ';' || event AS line
FROM user_events
"""


GENERATE_SERIES_SQL = r"""
WITH keys AS (
  SELECT DISTINCT job_id, sc FROM mtm_records
  WHERE job_id IS NOT NULL AND sc IS NOT NULL AND date IS NOT NULL AND mtms IS NOT NULL
    AND len(list_filter(mtms, lambda x: x IS NULL)) = 0),
dated AS (SELECT job_id, sc, unnest(range(1, 77)) AS date FROM keys)
SELECT job_id, sc, CAST(date AS INTEGER) AS date,
       [CAST(CAST('0x' || substr(md5('42:' || job_id || ':' || CAST(sc AS VARCHAR) || ':' || CAST(date AS VARCHAR)
                                     || ':' || CAST(i AS VARCHAR)), 1, 13) AS BIGINT) AS DOUBLE) / 4503599627370496.0
        FOR i IN range(0, 2)] AS mtms
FROM dated
"""
