"""Streaming jobs run over the topic dumps until everything available is processed.

Each job starts the named streaming query of :mod:`seriesflow.streaming.pipelines`
with a checkpoint in the run folder, drains it, stops it and returns what its
tables hold.  In production the same queries run until stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators.generate import DATES
from seriesflow.operators.messages import decode_messages
from seriesflow.sinks.foreach import JsonLinesRowWriter
from seriesflow.sinks.tables import KeyedTable, SegmentedTable, quarantine_table
from seriesflow.sources.topics import ENVELOPE, TopicSource, distinct_messages
from seriesflow.plans import topic_reports
from seriesflow.plans.common import Run, late_source, line_source, mtm_source, table
from seriesflow.sinks.keyed_store import FileKeyedStore
from seriesflow.streaming import pipelines as P
from seriesflow.streaming import load, stateful

FOREACH_COLUMNS = ["topic", "partition", "offset", "sc", "date", "mtms"]
FOREACH_SCHEMA = "topic STRING, `partition` INT, `offset` BIGINT, sc BIGINT, date INT, mtms STRING"


def stream_keyed_mtm_table(spark: SparkSession, folder: str, source: TopicSource | None = None) -> DataFrame:
    """Streams the MTM topics into the keyed table of latest vectors per scenario key."""
    run = Run(spark, "stream_keyed_mtm_table")
    keyed = KeyedTable(spark, run.namespace, run.warehouse)
    quarantine = quarantine_table(spark, run.namespace, run.warehouse)
    P.drain(P.start_keyed_table_stream(spark, source or mtm_source(folder), keyed, quarantine, run.path("checkpoint")))
    return keyed.read()


def stream_series_date_table(spark: SparkSession, folder: str, source: TopicSource | None = None) -> DataFrame:
    """Streams the MTM topics into a table keyed by (scenario key, date) that keeps whole series.

    The same stream as the keyed writer, keeping the latest vector of every
    date instead of one per scenario key.
    """
    run = Run(spark, "stream_series_date_table")
    series = KeyedTable(spark, run.namespace, run.warehouse, "series_mtms", by_date=True)
    quarantine = quarantine_table(spark, run.namespace, run.warehouse)
    P.drain(
        P.start_keyed_table_stream(
            spark, source or mtm_source(folder), series, quarantine, run.path("checkpoint"), name="mtm-series-writer"
        )
    )
    return series.read()


def compact_streamed_keyed_table(spark: SparkSession, folder: str, source: TopicSource | None = None) -> DataFrame:
    """Streams the topic into the keyed table in micro-batches, then compacts it into a new table.

    The stream leaves one segment per batch; the compacted table holds the
    same rows in one segment.  Returns the compacted table's contents.
    """
    run = Run(spark, "compact_streamed_keyed_table")
    keyed = KeyedTable(spark, run.namespace, run.warehouse)
    quarantine = quarantine_table(spark, run.namespace, run.warehouse)
    P.drain(P.start_keyed_table_stream(spark, source or mtm_source(folder), keyed, quarantine, run.path("checkpoint")))
    compacted = keyed.compact_into(KeyedTable(spark, run.namespace, run.warehouse, "keyed_mtms_compacted"))
    return compacted.read()


def stream_decoded_records(spark: SparkSession, folder: str, source: TopicSource | None = None) -> DataFrame:
    """Streams decoded, flattened records into a table every 10 seconds of processing time."""
    run = Run(spark, "stream_decoded_records")
    records = SegmentedTable(spark, run.namespace, "mtm_records_decoded", P.DECODED_DDL, run.warehouse)
    quarantine = quarantine_table(spark, run.namespace, run.warehouse)
    P.drain(
        P.start_decoded_records_stream(spark, source or mtm_source(folder), records, quarantine, run.path("checkpoint"))
    )
    return distinct_messages(records.rows())


def ingest_event_lines(spark: SparkSession, folder: str, source: TopicSource | None = None) -> DataFrame:
    """Streams the text event topic into a typed event table, with rejected lines quarantined."""
    run = Run(spark, "ingest_event_lines")
    events = SegmentedTable(spark, run.namespace, "user_events_ingested", P.EVENTS_DDL, run.warehouse)
    rejects = quarantine_table(spark, run.namespace, run.warehouse, "line_rejects")
    P.drain(P.start_line_ingest_stream(spark, source or line_source(folder), events, rejects, run.path("checkpoint")))
    return distinct_messages(events.rows())


def topic_scan(spark: SparkSession, folder: str, source: TopicSource | None = None) -> DataFrame:
    """Streams the MTM topic from the earliest offset and delivers every message once."""
    run = Run(spark, "topic_scan")
    store = SegmentedTable(spark, run.namespace, "mtm_topic_copy", P.ENVELOPE_DDL, run.warehouse)
    P.drain(P.start_topic_copy_stream(spark, source or mtm_source(folder), store, run.path("checkpoint")))
    return distinct_messages(store.rows()).select(*ENVELOPE)


def collect_series_per_batch(spark: SparkSession, folder: str, source: TopicSource | None = None) -> DataFrame:
    """Streams the topic and lists each scenario key's vectors within every micro-batch."""
    run = Run(spark, "collect_series_per_batch")
    out = SegmentedTable(spark, run.namespace, "series_per_batch", P.PER_BATCH_DDL, run.warehouse)
    P.drain(P.start_per_batch_series(spark, source or mtm_source(folder), out, run.path("checkpoint")))
    return out.rows()


def foreach_sink_delivery(spark: SparkSession, folder: str, source: TopicSource | None = None) -> DataFrame:
    """Streams decoded messages to a per-partition row writer and reads its store back."""
    run = Run(spark, "foreach_sink_delivery")
    store = run.path("row_store")
    writer = JsonLinesRowWriter(store, FOREACH_COLUMNS)
    P.drain(P.start_foreach_delivery(spark, source or mtm_source(folder), writer, run.path("checkpoint")))
    stored = spark.read.schema(FOREACH_SCHEMA).json(f"{store}/epoch=*/*.jsonl")
    return distinct_messages(stored).select(*[F.col(c) for c in FOREACH_COLUMNS])


def stream_complete_series(spark: SparkSession, folder: str, source: TopicSource | None = None) -> DataFrame:
    """Streams the MTM topics and writes each job's series for a scenario once all 76 dates have come."""
    run = Run(spark, "stream_complete_series")
    series = SegmentedTable(spark, run.namespace, "complete_series", stateful.SERIES_DDL, run.warehouse)
    P.drain(stateful.start_complete_series_stream(spark, source or mtm_source(folder), series, run.path("checkpoint")))
    return stateful.complete_series(series)


def stream_to_external_store(spark: SparkSession, folder: str, source: TopicSource | None = None) -> DataFrame:
    """Streams the latest vector of each scenario key into a store outside the catalog that holds ``mtm_latest`` before."""
    run = Run(spark, "stream_to_external_store")
    store = FileKeyedStore(spark, run.path("store"))
    store.upsert(table(spark, folder, "mtm_latest"))
    P.drain(stateful.start_store_stream(spark, source or mtm_source(folder), store, run.path("checkpoint")))
    return store.read()


def stream_hourly_traffic(spark: SparkSession, folder: str, sources: Sequence[TopicSource] | None = None) -> DataFrame:
    """Streams all topics and counts their messages and bytes per hour of the messages' own time."""
    run = Run(spark, "stream_hourly_traffic")
    traffic = SegmentedTable(spark, run.namespace, "hourly_traffic", stateful.TRAFFIC_DDL, run.warehouse)
    sources = sources or (mtm_source(folder), late_source(folder), line_source(folder))
    P.drain(stateful.start_traffic_stream(spark, sources, traffic, run.path("checkpoint")))
    return stateful.hourly_traffic(traffic)


LOAD_TARGET = "risk.mtm.load-test"


def stream_load_test(spark: SparkSession, folder: str, topic: str = LOAD_TARGET, rate: int = 20_000, seed: int = 42, run: Run | None = None) -> DataFrame:
    """Sends made-up series for every staged job and scenario to a topic, ``rate`` messages a second, and reads them back decoded.

    Called again with the same ``run``, a test that was stopped goes on where it was.
    """
    run = run or Run(spark, "stream_load_test")
    keys = load.numbered_keys(table(spark, folder, "mtm_records"), run.path("keys"))
    sent = SegmentedTable(spark, run.namespace, "load_topic", P.ENVELOPE_DDL, run.warehouse)
    load.run_until_sent(load.start_load_stream(spark, keys, topic, sent, run.path("checkpoint"), rate, seed), keys.count() * DATES)
    return decode_messages(sent.rows()).select("job_id", "sc", "date", "mtms", "partition", "offset")


# ---------------------------------------------------------------- reference SQL
# DuckDB statement over the input tables registered as views under their own
# names.  It states what the stream above delivers and is used to test it.

TOPIC_SCAN_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType FROM mtm_topic
"""

STREAM_HOURLY_TRAFFIC_SQL = """
SELECT topic, date_trunc('hour', "timestamp") AS hour_start, count(*) AS messages,
       CAST(sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS BIGINT) AS bytes
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM
      (SELECT * FROM mtm_topic UNION ALL SELECT * FROM mtm_late_topic UNION ALL SELECT * FROM line_topic))
GROUP BY ALL
"""

# Accepted event lines, parsed: three ';' fields trimmed of spaces, tabs, CR and LF.
INGEST_EVENT_LINES_SQL = topic_reports.LINES_CTE_SQL + f"""
SELECT topic, "partition", "offset", TRY_CAST(substr(u, 9) AS BIGINT) AS user_id, ts, event FROM (
  SELECT topic, "partition", "offset", u, ({topic_reports.LENIENT_TS_SQL}) AS ts,
         trim(parts[3], ' ' || chr(9) || chr(13) || chr(10)) AS event
  FROM (SELECT *, trim(parts[1], ' ' || chr(9) || chr(13) || chr(10)) AS u,
               {topic_reports.LENIENT_FIELDS_SQL.format(t="trim(parts[2], ' ' || chr(9) || chr(13) || chr(10))")}
        FROM fields
        WHERE line IS NOT NULL AND len(parts) = 3))
WHERE regexp_full_match(u, 'user_id:-?[0-9]+') AND TRY_CAST(substr(u, 9) AS BIGINT) IS NOT NULL AND ts IS NOT NULL
"""
