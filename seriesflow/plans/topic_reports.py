"""Batch jobs that read the MTM and line topic dumps and report on them.

Each function takes a Spark session and the folder holding the tables, and
returns the result as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.timestamps import lenient_timestamp, strict_timestamp
from seriesflow.operators import diagnostics, series
from seriesflow.operators.events import parse_event_lines, timestamp_field
from seriesflow.operators.messages import decode_messages, decode_values, flatten_records, invalid_messages
from seriesflow.plans.common import (
    Run,
    all_valid,
    distinct_valid,
    latest_valid,
    line_messages,
    mtm_messages,
    table,
)
from seriesflow.sinks.tables import quarantine_table
from seriesflow.sources.topics import (
    ENVELOPE,
    POSITION,
    distinct_messages,
    from_committed_offsets,
    start_positions,
    subscribe,
)

DEFAULT_TOPICS = ("risk.mtm.eod", "risk.mtm.intraday")
KEYED_WRITER_GROUP = "mtm-keyed-writer"
SERIES_COLUMNS = ["job_id", "sc", "date", "timestamp"]


# ---------------------------------------------------------------- scans


def project_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Key and value bytes with the position of each delivered row, replays included."""
    return mtm_messages(spark, folder).select("key", "value", *POSITION)


def topic_scan_multi(spark: SparkSession, folder: str, topics: Sequence[str] = DEFAULT_TOPICS) -> DataFrame:
    """All messages of the listed topics, once each, envelope unchanged."""
    return distinct_messages(subscribe(mtm_messages(spark, folder), topics)).select(*ENVELOPE)


def topic_scan_from_offsets(spark: SparkSession, folder: str, group_id: str = KEYED_WRITER_GROUP) -> DataFrame:
    """Messages at or after the group's committed offsets; uncommitted partitions yield nothing."""
    unread = from_committed_offsets(mtm_messages(spark, folder), table(spark, folder, "consumer_offsets"), group_id)
    return distinct_messages(unread).select(*ENVELOPE)


def group_start_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Each consumer group's start position in every partition of the topics it reads, so a restarted stream misses none."""
    seen = mtm_messages(spark, folder).select("topic", "partition").union(line_messages(spark, folder).select("topic", "partition"))
    return start_positions(table(spark, folder, "consumer_offsets"), seen)


# ---------------------------------------------------------------- decoding


def decode_all_messages(spark: SparkSession, folder: str, run: Run | None = None) -> DataFrame:
    """Every delivered row with its decoded fields, or null fields and a reason.

    Invalid messages are also written to a quarantine table, with their bytes and reason.
    """
    run = run or Run(spark, "decode_messages")
    quarantine = quarantine_table(spark, run.namespace, run.warehouse).provision()
    quarantine.write_segment(distinct_messages(invalid_messages(mtm_messages(spark, folder))), "decode")
    decoded = decode_messages(mtm_messages(spark, folder))
    return decoded.select(*POSITION, "job_id", "sc", "date", "mtms", "error")


def flatten_valid_records(spark: SparkSession, folder: str) -> DataFrame:
    """``sc, date, mtms`` of each valid message, once per message."""
    return flatten_records(distinct_valid(spark, folder, ["sc", "date", "mtms"]))


def nonfinite_values(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages whose vector holds NaN or an infinity, with the count of each.

    Counts are taken on every delivered row; replays are removed from the few rows found.
    """
    return distinct_messages(diagnostics.nonfinite_values(all_valid(spark, folder)))


def vector_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per topic and vector length, to spot empty, short and unusually long vectors.

    Only the value is decoded, and replays are removed from (position, length)
    pairs, so no vector crosses the shuffle.
    """
    values = decode_values(mtm_messages(spark, folder).select(*POSITION, "value")).where("value_ok")
    lengths = distinct_messages(values.select(*POSITION, F.size("mtms").alias("length")))
    return diagnostics.vector_length_profile(lengths)


# ---------------------------------------------------------------- series by scenario key


def collect_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every rendered vector of each scenario key in arrival order, equal vectors kept."""
    return series.collect_series(distinct_valid(spark, folder, ["sc", "timestamp", "mtms"]))


def count_written(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages (vectors written) per scenario key."""
    return series.count_written(distinct_valid(spark, folder, ["sc"]))


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Date and vector of the latest valid message of each scenario key."""
    return latest_valid(spark, folder).select("sc", "date", "mtms")


def explode_series(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid message with its 0-based place in its scenario key's arrival order."""
    # Messages are counted without decoding them.
    most_rows = mtm_messages(spark, folder).count()
    return series.explode_series(distinct_valid(spark, folder, ["sc", "timestamp", "mtms"]), most_rows=most_rows)


def latest_per_series_date(spark: SparkSession, folder: str) -> DataFrame:
    """Latest rendered vector per (scenario key, date), for a table that keeps whole series."""
    return series.latest_per_series_date(all_valid(spark, folder))


def hot_scenario_keys(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k scenario keys with the most messages and their share, to expose skew."""
    return diagnostics.hot_scenario_keys(distinct_valid(spark, folder, ["sc"]), k)


def shared_scenario_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Scenario keys sent by several jobs, whose series therefore merge in the keyed table."""
    return diagnostics.shared_scenario_jobs(distinct_valid(spark, folder, ["sc", "job_id"]))


def approx_distinct_scenarios_per_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct scenario keys and jobs per topic, from mergeable sketches."""
    return diagnostics.approx_distinct_per_topic(all_valid(spark, folder))


def approx_mtm_quantiles_per_date(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 1%, 50% and 99% quantiles of the first finite MTM value per date."""
    return diagnostics.approx_first_value_quantiles(distinct_valid(spark, folder, ["date", "mtms"]))


# ---------------------------------------------------------------- topic health


def partition_offset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, messages, replays, offset range and missing offsets of every topic partition."""
    return diagnostics.partition_offset_summary([mtm_messages(spark, folder), line_messages(spark, folder)])


def series_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each job's series per scenario holds every date 1..76 exactly once."""
    report = diagnostics.series_completeness(distinct_valid(spark, folder, SERIES_COLUMNS))
    return report.drop("first_ts", "last_ts")


def job_progress_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Scenarios, messages, time span and complete series of each producing job."""
    return diagnostics.job_progress_summary(distinct_valid(spark, folder, SERIES_COLUMNS))


def out_of_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose date is below a date sent earlier under the same key in their partition."""
    return diagnostics.out_of_order_dates(distinct_valid(spark, folder, ["key", "job_id", "sc", "date"]))


def late_create_times(spark: SparkSession, folder: str) -> DataFrame:
    """Messages created before a lower offset of their partition, with the lag in microseconds."""
    return diagnostics.late_create_times(distinct_messages(mtm_messages(spark, folder).select(*POSITION, "timestamp")))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """End offset and unread messages for every committed consumer-group position."""
    topics = [mtm_messages(spark, folder), line_messages(spark, folder)]
    return diagnostics.consumer_lag(topics, table(spark, folder, "consumer_offsets"))


# ---------------------------------------------------------------- event lines


def _line_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    lines = distinct_messages(line_messages(spark, folder).select(*POSITION, "value"))
    return lines.select(*POSITION, timestamp_field(F.col("value")).alias("ts_text"))


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient reading of each line's timestamp field, trimmed of spaces."""
    return _line_timestamps(spark, folder).withColumn("ts", lenient_timestamp(F.col("ts_text")))


def normalize_timestamps_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Strict reading of each line's timestamp field, untrimmed."""
    return _line_timestamps(spark, folder).withColumn("ts", strict_timestamp(F.col("ts_text")))


def event_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Line messages that ingestion rejects, with the first failed check."""
    parsed = parse_event_lines(distinct_messages(line_messages(spark, folder)))
    return parsed.where(F.col("reason").isNotNull()).select(*POSITION, "reason")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables registered as views under their own
# names.  They state what the jobs above return and are used to test them.

PROJECT_ENVELOPE_SQL = """
SELECT key, value, topic, "partition", "offset" FROM mtm_topic
"""

TOPIC_SCAN_MULTI_SQL = """
SELECT DISTINCT * FROM mtm_topic WHERE topic IN ('risk.mtm.eod', 'risk.mtm.intraday')
"""

TOPIC_SCAN_FROM_OFFSETS_SQL = """
SELECT DISTINCT m.key, m.value, m.topic, m."partition", m."offset", m."timestamp", m.timestampType
FROM mtm_topic m
JOIN (SELECT topic, "partition", max(committed_offset) AS committed
      FROM consumer_offsets WHERE group_id = 'mtm-keyed-writer' GROUP BY topic, "partition") c
  ON m.topic = c.topic AND m."partition" = c."partition"
WHERE m."offset" >= c.committed
"""

PARTITION_OFFSET_SUMMARY_SQL = """
SELECT topic, "partition",
       count(*) AS rows,
       count(DISTINCT "offset") AS messages,
       count(*) - count(DISTINCT "offset") AS replayed,
       min("offset") AS min_offset,
       max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM (SELECT topic, "partition", "offset" FROM mtm_topic
      UNION ALL SELECT topic, "partition", "offset" FROM line_topic)
GROUP BY topic, "partition"
"""

LATE_CREATE_TIMES_SQL = """
SELECT topic, "partition", "offset", "timestamp", epoch_us(prior) - epoch_us("timestamp") AS lag_us
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM mtm_topic))
WHERE "timestamp" < prior
"""

CONSUMER_LAG_SQL = """
WITH pos AS (
  SELECT DISTINCT topic, "partition", "offset" FROM (
    SELECT topic, "partition", "offset" FROM mtm_topic
    UNION ALL SELECT topic, "partition", "offset" FROM line_topic))
SELECT c.group_id, c.topic, c."partition", c.committed_offset,
       (SELECT max(p."offset") + 1 FROM pos p
         WHERE p.topic = c.topic AND p."partition" = c."partition") AS end_offset,
       (SELECT count(*) FROM pos p
         WHERE p.topic = c.topic AND p."partition" = c."partition" AND p."offset" >= c.committed_offset) AS lag
FROM consumer_offsets c
"""

# Lines of the event topic, once per message, with the value as text when it is UTF-8.
LINES_CTE_SQL = """
WITH msgs AS (SELECT DISTINCT topic, "partition", "offset", value FROM line_topic),
lines AS (
  SELECT topic, "partition", "offset",
         CASE WHEN value IS NOT NULL AND TRY(decode(value)) IS NOT NULL THEN decode(value) END AS line
  FROM msgs),
fields AS (SELECT *, string_split(line, ';') AS parts FROM lines)
"""


GROUP_START_POSITIONS_SQL = """
WITH known AS (SELECT topic, "partition" FROM consumer_offsets UNION SELECT topic, "partition" FROM mtm_topic
               UNION SELECT topic, "partition" FROM line_topic),
reads AS (SELECT DISTINCT group_id, topic FROM consumer_offsets)
SELECT r.group_id, r.topic, k."partition", coalesce(max(c.committed_offset), -1) AS start_offset
FROM reads r JOIN known k ON k.topic = r.topic
LEFT JOIN consumer_offsets c ON c.group_id = r.group_id AND c.topic = r.topic AND c."partition" = k."partition"
GROUP BY ALL
"""

NORMALIZE_TIMESTAMPS_STRICT_SQL = LINES_CTE_SQL + """
SELECT topic, "partition", "offset", ts_text,
       CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(replace(ts_text, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
FROM (SELECT *, CASE WHEN len(parts) >= 3 THEN parts[2] END AS ts_text FROM fields)
"""

# The lenient reading of column ``t``: each field's value, added to 1 January.
LENIENT_TS_SQL = """
CASE WHEN p.y <> '' AND TRY_CAST(p.y AS BIGINT) IS NOT NULL AND TRY_CAST(p.mo AS BIGINT) IS NOT NULL AND TRY_CAST(p.d AS BIGINT) IS NOT NULL
  AND TRY_CAST(p.h AS BIGINT) IS NOT NULL AND TRY_CAST(p.mi AS BIGINT) IS NOT NULL AND TRY_CAST(p.s AS BIGINT) IS NOT NULL THEN
  TRY(CAST(make_timestamp(TRY_CAST(p.y AS BIGINT), 1, 1, 0, 0, 0)
           + to_months(TRY_CAST(p.mo AS INTEGER) - 1)
           + to_seconds((TRY_CAST(p.d AS BIGINT) - 1) * 86400 + TRY_CAST(p.h AS BIGINT) * 3600
                        + TRY_CAST(p.mi AS BIGINT) * 60 + TRY_CAST(p.s AS BIGINT)) AS TIMESTAMP))
END
"""
LENIENT_FIELDS_SQL = """regexp_extract({t}, '^([0-9]+)-([0-9]+)-([0-9]+)[ T]([0-9]+):([0-9]+):([0-9]+)',
                          ['y', 'mo', 'd', 'h', 'mi', 's']) AS p"""

NORMALIZE_TIMESTAMPS_SQL = LINES_CTE_SQL + f"""
SELECT topic, "partition", "offset", ts_text, {LENIENT_TS_SQL} AS ts
FROM (SELECT *, {LENIENT_FIELDS_SQL.format(t="trim(ts_text, ' ')")}
      FROM (SELECT *, CASE WHEN len(parts) >= 3 THEN parts[2] END AS ts_text FROM fields))
"""

EVENT_LINE_REJECTS_SQL = LINES_CTE_SQL + f"""
SELECT topic, "partition", "offset", reason FROM (
  SELECT topic, "partition", "offset",
         CASE WHEN line IS NULL THEN 'not utf-8'
              WHEN len(parts) <> 3 THEN 'field count'
              WHEN NOT regexp_full_match(u, 'user_id:-?[0-9]+') OR TRY_CAST(substr(u, 9) AS BIGINT) IS NULL
                THEN 'bad user'
              WHEN ({LENIENT_TS_SQL}) IS NULL THEN 'bad timestamp' END AS reason
  FROM (SELECT *, trim(parts[1], ' ' || chr(9) || chr(13) || chr(10)) AS u,
               {LENIENT_FIELDS_SQL.format(t="trim(parts[2], ' ' || chr(9) || chr(13) || chr(10))")}
        FROM fields))
WHERE reason IS NOT NULL
"""
