"""Structured Streaming jobs over topics.

Every job reads a topic as a stream, processes each micro-batch with
``foreachBatch`` and writes one *segment* per batch to its tables (see
:mod:`seriesflow.sinks.tables`).  The checkpoint records which batches are
done; a batch that is replayed after a failure overwrites its own segments,
so restarts neither lose nor repeat rows.  The keyed writer reads its batch
once per table, since decoded vectors take several times the room of the
messages.  Other micro-batches that feed two tables are persisted once replays
are removed, so their messages are read and decoded once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriesflow.operators.events import parse_event_lines
from seriesflow.operators.messages import decode_messages, invalid_messages, quarantined, valid_records
from seriesflow.operators.series import collect_series_per_batch
from seriesflow.sinks.foreach import JsonLinesRowWriter
from seriesflow.sinks.tables import (
    KeyedTable,
    SegmentedTable,
    owner_of,
    segment_name,
)
from seriesflow.sources.topics import POSITION, TopicSource, distinct_messages, stream_topic
from seriesflow.functions.vectors import render_vector

DECODED_DDL = "topic STRING, `partition` INT, `offset` BIGINT, sc BIGINT, date INT, mtms ARRAY<DOUBLE>"
EVENTS_DDL = "topic STRING, `partition` INT, `offset` BIGINT, user_id BIGINT, ts TIMESTAMP_NTZ, event STRING"
ENVELOPE_DDL = (
    "key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
PER_BATCH_DDL = "batch_id BIGINT, sc BIGINT, mtms ARRAY<STRING>, n INT"

log = logging.getLogger("seriesflow.streaming")


def start_batches(
    stream: DataFrame,
    name: str,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    trigger: dict | None,
    mode: str = "append",
) -> StreamingQuery:
    """Starts a named query that hands each micro-batch and its number to ``handle``."""
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode(mode).foreachBatch(handle)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _has_commits(spark: SparkSession, checkpoint: str) -> bool:
    try:
        return spark.read.text(f"{checkpoint}/commits").limit(1).count() > 0
    except AnalysisException:
        return False


def drain(query: StreamingQuery) -> None:
    """Processes everything available now, then stops the query (for batch-style runs)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def start_keyed_table_stream(
    spark: SparkSession,
    source: TopicSource,
    keyed: KeyedTable,
    quarantine: SegmentedTable,
    checkpoint: str,
    name: str = "mtm-keyed-writer",
    trigger: dict | None = None,
    on_invalid: str = "quarantine",
    reset: bool = False,
    starting: str = "earliest",
) -> StreamingQuery:
    """Decodes the MTM topics and upserts the latest vector per scenario key.

    Each batch is reduced to one row per key before it is written, so a
    whole series in one batch costs one row, not one per message.  Invalid
    messages go to ``quarantine`` with their bytes and reason; with
    ``on_invalid="fail"`` a batch holding any of them fails instead, before the
    keyed table is touched.  ``reset`` empties the keyed table first and is
    only accepted with a new checkpoint, since batch numbers restart with one.
    ``starting`` is where a new checkpoint begins reading a Kafka topic:
    ``earliest``, ``latest`` or per-partition offsets such as a consumer
    group's commits (:func:`seriesflow.sources.topics.kafka_starting_offsets`).
    Runs until stopped.
    """
    if on_invalid not in ("quarantine", "fail"):
        raise ValueError(f"on_invalid must be 'quarantine' or 'fail', not {on_invalid!r}")
    if reset and _has_commits(spark, checkpoint):
        raise ValueError("a reset needs a new checkpoint: this one has committed batches")
    keyed.provision(reset=reset)
    quarantine.provision(reset=reset)
    owner = owner_of(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        segment = segment_name(owner, batch_id)
        # Replays cannot change the latest row per key; only quarantined rows are de-duplicated.
        invalid = Observation(f"{name}-{batch_id}-invalid")
        quarantine.write_segment(
            distinct_messages(invalid_messages(batch)).observe(invalid, F.count(F.lit(1)).alias("n")), segment
        )
        if on_invalid == "fail" and invalid.get["n"] > 0:
            raise ValueError(f"{name} batch {batch_id}: {invalid.get['n']} messages cannot be decoded")
        vectors = Observation(f"{name}-{batch_id}-vectors")
        keys = Observation(f"{name}-{batch_id}-keys")
        valid = valid_records(batch).observe(vectors, F.count(F.lit(1)).alias("n"))
        rows = keyed.rows_from_messages(valid).observe(keys, F.count(F.lit(1)).alias("n"))
        keyed.write_segment(rows, segment)
        log.info("%s batch %d: %d vectors for %d keys", name, batch_id, vectors.get["n"], keys.get["n"])

    return start_batches(stream_topic(spark, source, starting), name, checkpoint, handle, trigger)


def start_decoded_records_stream(
    spark: SparkSession,
    source: TopicSource,
    records: SegmentedTable,
    quarantine: SegmentedTable,
    checkpoint: str,
    name: str = "mtm-decoded-records",
    interval: str = "10 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Decodes and flattens messages every ``interval`` of processing time, unless ``trigger`` is given, into a records table."""
    records.provision()
    quarantine.provision()
    owner = owner_of(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        segment = segment_name(owner, batch_id)
        decoded = decode_messages(distinct_messages(batch))
        # Only the quarantine needs a message's bytes, so those of valid ones aren't kept.
        unread = {c: F.when(F.col("error").isNotNull(), F.col(c)) for c in ("key", "value")}
        decoded = decoded.withColumns(unread).drop("timestamp", "timestampType", "job_id").persist()
        try:
            quarantine.write_segment(quarantined(decoded), segment)
            valid = decoded.where(F.col("error").isNull()).select(*POSITION, "sc", "date", "mtms")
            records.write_segment(valid, segment)
        finally:
            decoded.unpersist()

    return start_batches(stream_topic(spark, source), name, checkpoint, handle, trigger or {"processingTime": interval})


def start_line_ingest_stream(
    spark: SparkSession,
    source: TopicSource,
    events: SegmentedTable,
    rejects: SegmentedTable,
    checkpoint: str,
    name: str = "line-ingest",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Parses event lines into a typed table; rejected lines keep their bytes and reason."""
    events.provision()
    rejects.provision()
    owner = owner_of(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        segment = segment_name(owner, batch_id)
        parsed = parse_event_lines(distinct_messages(batch)).persist()
        try:
            bad = parsed.where(F.col("reason").isNotNull()).select(*POSITION, "key", "value", "reason")
            rejects.write_segment(bad, segment)
            good = parsed.where(F.col("reason").isNull()).select(*POSITION, "user_id", "ts", "event")
            events.write_segment(good, segment)
        finally:
            parsed.unpersist()

    return start_batches(stream_topic(spark, source), name, checkpoint, handle, trigger)


def start_topic_copy_stream(
    spark: SparkSession,
    source: TopicSource,
    store: SegmentedTable,
    checkpoint: str,
    name: str = "topic-scan",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Delivers every message with its envelope columns, unchanged, into ``store``."""
    store.provision()
    owner = owner_of(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write_segment(distinct_messages(batch), segment_name(owner, batch_id))

    return start_batches(stream_topic(spark, source), name, checkpoint, handle, trigger)


def start_per_batch_series(
    spark: SparkSession,
    source: TopicSource,
    table: SegmentedTable,
    checkpoint: str,
    name: str = "mtm-per-batch-series",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Lists each scenario key's rendered vectors within every micro-batch, keeping no state."""
    table.provision()
    owner = owner_of(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(distinct_messages(batch))
        valid = decoded.where(F.col("error").isNull()).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        table.write_segment(collect_series_per_batch(valid), segment_name(owner, batch_id))

    return start_batches(stream_topic(spark, source), name, checkpoint, handle, trigger)


def start_foreach_delivery(
    spark: SparkSession,
    source: TopicSource,
    writer: JsonLinesRowWriter,
    checkpoint: str,
    name: str = "mtm-row-writer",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Hands each valid decoded message, with its vector as text, to a row writer."""
    decoded = decode_messages(stream_topic(spark, source))
    rows = decoded.where(F.col("error").isNull()).select(
        *POSITION, "sc", "date", render_vector(F.col("mtms")).alias("mtms")
    )
    query = rows.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreach(writer)
    if trigger:
        query = query.trigger(**trigger)
    return query.start()
