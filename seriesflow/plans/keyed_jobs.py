"""Batch jobs that build, merge and inspect the keyed MTM table and its side tables.

The keyed table holds the latest rendered vector per scenario key (``sc`` as
signed decimal text).  "Latest" is the greatest ``(timestamp, topic,
partition, offset)`` of a valid message; rows imported from an existing table
rank below any message.
"""

from __future__ import annotations

import contextlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.vectors import parse_vector, render_vector
from seriesflow.operators.messages import decode_messages, decode_values, invalid_messages, invalid_values
from seriesflow.operators.records import encode_records, render_keys, render_vectors, validate_records, valid_staged
from seriesflow.plans.common import Run, latest_valid, mtm_messages, table
from seriesflow.plans.topic_reports import KEYED_WRITER_GROUP
from seriesflow.sinks.tables import (
    KeyedTable,
    SegmentedTable,
    dated_table,
    keyed_rows_from_messages,
    keyed_rows_from_staged,
    quarantine_table,
)
from seriesflow.sources.topics import ENVELOPE, OFFSETS_SCHEMA, POSITION, distinct_messages, from_committed_offsets

STAGED_DDL = "record_id BIGINT, job_id STRING, sc BIGINT, date INT, mtms ARRAY<DOUBLE>, staged_at TIMESTAMP_NTZ"


def _keyed(run: Run) -> KeyedTable:
    return KeyedTable(run.spark, run.namespace, run.warehouse)


def rebuild_keyed_table(spark: SparkSession, folder: str, run: Run | None = None) -> DataFrame:
    """Drops and recreates the keyed table, then fills it from the whole topic history.

    Invalid messages are written to the quarantine table.  The rebuild is one
    segment, so running it again rewrites the same rows.
    """
    run = run or Run(spark, "rebuild_keyed_mtm_table")
    keyed = _keyed(run).provision(reset=True)
    quarantine = quarantine_table(spark, run.namespace, run.warehouse).provision(reset=True)
    # The whole history is not cached to feed both tables: each write reads the scan
    # itself (the quarantine pass only checks validity), which costs CPU but no
    # executor storage proportional to the topic.
    # Replays cannot change the latest row per key; only the rare invalid rows are de-duplicated.
    quarantine.write_segment(distinct_messages(invalid_messages(mtm_messages(spark, folder))), "rebuild")
    keyed.write_segment(keyed_rows_from_messages(latest_valid(spark, folder)), "rebuild")
    return keyed.read()


def merge_topic_into_keyed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts the topic's latest vector per key into the table that ``mtm_latest`` holds.

    Keys the topic never mentions keep their rows unchanged; merging again
    rewrites the same segment and changes nothing.
    """
    run = Run(spark, "merge_topic_into_keyed_table")
    keyed = _keyed(run).provision()
    keyed.import_rows(table(spark, folder, "mtm_latest"))
    keyed.write_segment(keyed_rows_from_messages(latest_valid(spark, folder)), "merge")
    return keyed.read()


def resume_keyed_writer(
    spark: SparkSession, folder: str, group_id: str = KEYED_WRITER_GROUP, run: Run | None = None
) -> DataFrame:
    """Merges only the messages the group has not read yet, then commits its new offsets.

    The group's new position (every partition it had committed, moved past
    what was read) is appended to the run's offset store only after the table
    write succeeded, so a failure re-reads rather than skips messages.  Called
    again with the same ``run``, the job starts from that store and adds to the same table.
    """
    run = run or Run(spark, "resume_keyed_writer")
    store = run.path("consumer_offsets")
    offsets = table(spark, folder, "consumer_offsets").select("group_id", "topic", "partition", "committed_offset")
    with contextlib.suppress(AnalysisException):  # the first run finds no store
        offsets = offsets.unionByName(committed_offsets(spark, store).select(*offsets.columns))
    unread = from_committed_offsets(mtm_messages(spark, folder), offsets, group_id)
    # The end is fixed before the write, so messages that arrive meanwhile are left to the next run.
    ends = run.path(f"read_to-{uuid.uuid4().hex[:8]}")
    unread.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset")).write.parquet(ends)
    read_to = spark.read.parquet(ends)
    unread = unread.join(read_to, ["topic", "partition"]).where(F.col("offset") < F.col("committed_offset")).drop("committed_offset")
    decoded = decode_messages(unread)
    keyed = _keyed(run).provision()
    keyed.import_rows(table(spark, folder, "mtm_latest"))
    keyed.write_segment(keyed_rows_from_messages(decoded.where(F.col("error").isNull())), f"resume-{group_id}-{uuid.uuid4().hex[:8]}")
    # The group's new position: one past the last message read, and the old commit where nothing was read.
    before = offsets.where(F.col("group_id") == group_id).select("topic", "partition", "committed_offset")
    position = before.unionByName(read_to).groupBy("topic", "partition").agg(F.max("committed_offset").alias("committed_offset"))
    position.select(
        F.lit(group_id).alias("group_id"),
        "topic",
        "partition",
        "committed_offset",
        F.current_timestamp().alias("committed_at"),
    ).write.mode("append").parquet(store)
    return keyed.read()


def committed_offsets(spark: SparkSession, path: str) -> DataFrame:
    """The latest commit per group and partition in an offset store."""
    commits = spark.read.schema(OFFSETS_SCHEMA).parquet(path)
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max("committed_offset").alias("committed_offset"), F.max("committed_at").alias("committed_at")
    )


def keyed_table_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What merging the topic would do to each key it mentions: inserted, updated or unchanged."""
    new = keyed_rows_from_messages(latest_valid(spark, folder)).select("sc", F.col("mtms").alias("new_mtms"))
    old = table(spark, folder, "mtm_latest").select("sc", F.col("mtms").alias("old_mtms"), F.lit(True).alias("_had"))
    joined = new.join(old, "sc", "left")
    change = (
        F.when(F.col("_had").isNull(), F.lit("inserted"))
        .when(F.col("old_mtms").eqNullSafe(F.col("new_mtms")), F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    return joined.select("sc", "old_mtms", "new_mtms", change.alias("change"))


def keyed_table_from_records(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the keyed table from valid staged records; the greatest record_id per key wins."""
    run = Run(spark, "keyed_table_from_records")
    keyed = _keyed(run).provision(reset=True)
    keyed.write_segment(keyed_rows_from_staged(valid_staged(table(spark, folder, "mtm_records"))), "records")
    return keyed.read()


def provision_keyed_table(spark: SparkSession, folder: str, reset: bool = False) -> DataFrame:
    """Provisions the keyed table over the rows of ``mtm_latest``; ``reset`` empties it."""
    run = Run(spark, "provision_keyed_table")
    keyed = _keyed(run).provision()
    keyed.import_rows(table(spark, folder, "mtm_latest"))
    keyed.provision(reset=reset)
    return keyed.read()


def parse_rendered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table's text vectors back as arrays of doubles."""
    return table(spark, folder, "mtm_latest").select("sc", parse_vector(F.col("mtms")).alias("mtms"))


def quarantine_bad_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Writes undecodable messages with their bytes and reason to the quarantine table."""
    run = Run(spark, "quarantine_bad_payloads")
    quarantine = quarantine_table(spark, run.namespace, run.warehouse).provision()
    quarantine.write_segment(distinct_messages(invalid_messages(mtm_messages(spark, folder))), "scan")
    return quarantine.rows()


def export_dated_mtms(spark: SparkSession, folder: str, run: Run | None = None) -> DataFrame:
    """Appends every valid value as (date text, rendered vector) to the dated table.

    Only values are decoded; invalid ones are set aside with a reason.  Called
    again with the same ``run``, the job adds to the rows of the earlier export.
    """
    run = run or Run(spark, "export_dated_mtms")
    segment = f"export-{uuid.uuid4().hex[:8]}"
    dated = dated_table(spark, run.namespace, run.warehouse).provision()
    skipped = quarantine_table(spark, run.namespace, run.warehouse, "dated_skipped").provision()
    skipped.write_segment(distinct_messages(invalid_values(mtm_messages(spark, folder))), segment)
    # Replays are removed on the compact raw value bytes; the distinct messages are decoded after that shuffle.
    values = decode_values(distinct_messages(mtm_messages(spark, folder).select(*POSITION, "value")))
    rows = values.where("value_ok").select(
        F.col("date").cast("string").alias("date"), render_vector(F.col("mtms")).alias("mtms")
    )
    dated.write_segment(rows, segment)
    return dated.rows()


def compact_topic_replays(spark: SparkSession, folder: str) -> DataFrame:
    """Writes a copy of the topic dump with one row per message."""
    run = Run(spark, "compact_topic_replays")
    out = run.path("mtm_topic_compacted")
    distinct_messages(mtm_messages(spark, folder)).select(*ENVELOPE).write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- staged records


def validate_staged_records(spark: SparkSession, folder: str, run: Run | None = None) -> DataFrame:
    """The first violated required-field rule of each staged record (null when valid).

    Valid records and rejects, these with their reason, are written to tables of their own.
    """
    run = run or Run(spark, "validate_records")
    checked = validate_records(table(spark, folder, "mtm_records"))
    valid = SegmentedTable(spark, run.namespace, "valid_records", STAGED_DDL, run.warehouse).provision()
    valid.write_segment(checked.where(F.col("reason").isNull()), "validate")
    rejects = SegmentedTable(spark, run.namespace, "record_rejects", f"{STAGED_DDL}, reason string", run.warehouse).provision()
    rejects.write_segment(checked.where(F.col("reason").isNotNull()), "validate")
    return checked.select("record_id", "reason")


def encode_staged_records(spark: SparkSession, folder: str) -> DataFrame:
    """Avro key and value bytes of each staged record."""
    return encode_records(table(spark, folder, "mtm_records")).select("record_id", "key", "value")


def render_staged_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged vector as text, doubles as the JVM prints them, separated by single spaces."""
    return render_vectors(table(spark, folder, "mtm_records"))


def render_staged_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged scenario key as signed decimal text."""
    return render_keys(table(spark, folder, "mtm_records"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables registered as views under their own
# names.  They state what the jobs above return and are used to test them.

COMPACT_TOPIC_REPLAYS_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType FROM mtm_topic
"""

PROVISION_KEYED_TABLE_SQL = """
SELECT sc, mtms FROM mtm_latest
"""

VALIDATE_RECORDS_SQL = """
SELECT record_id,
       CASE WHEN job_id IS NULL THEN 'job_id is null'
            WHEN sc IS NULL THEN 'sc is null'
            WHEN date IS NULL THEN 'date is null'
            WHEN mtms IS NULL THEN 'mtms is null'
            WHEN len(list_filter(mtms, lambda x: x IS NULL)) > 0 THEN 'mtms has a null element'
       END AS reason
FROM mtm_records
"""

RENDER_KEYS_SQL = """
SELECT record_id, CAST(sc AS VARCHAR) AS sc_text FROM mtm_records
"""

PARSE_RENDERED_VECTORS_SQL = r"""
SELECT sc,
       CASE WHEN mtms IS NULL THEN NULL
            WHEN mtms = '' THEN CAST([] AS DOUBLE[])
            WHEN len(list_filter(string_split(mtms, ' '), lambda t: NOT regexp_full_match(
                   t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?Infinity|NaN'))) > 0 THEN NULL
            ELSE list_transform(string_split(mtms, ' '), lambda t: CAST(t AS DOUBLE))
       END AS mtms
FROM mtm_latest
"""
