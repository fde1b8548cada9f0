"""Reports on the values of series and on user activity, and the upkeep of topics and keyed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.vectors import render_key, render_vector
from seriesflow.operators import exposure, sessions
from seriesflow.operators.messages import decode_messages
from seriesflow.operators.ordered import max_before_within_groups
from seriesflow.operators.records import encode_records, valid_staged
from seriesflow.operators.series import latest_per_key
from seriesflow.plans.common import Run, all_valid, distinct_valid, mtm_source, table
from seriesflow.sinks.tables import SegmentedTable
from seriesflow.sinks.topics import TopicSink, publish
from seriesflow.sources.topics import ARRIVAL, POSITION, TopicSource, read_topic, small_side
from seriesflow.workspace import checkpoint_root

HISTORY_DDL = "sc STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, mtms STRING"
#: A key's values of one day are scanned in one task.
MICROS_A_DAY = 86_400_000_000
REPAIR_TARGET = "risk.mtm.repaired"
SERIES_DATE = ["job_id", "sc", "date"]


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest vector of each job, scenario and date."""
    return latest_per_key(all_valid(spark, folder), SERIES_DATE, ["mtms"])


def exposure_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each job's expected positive exposure and 95 % potential future exposure by date and place in the vector."""
    return exposure.exposure_profile(_latest(spark, folder))


def scenario_moves_from_base(spark: SparkSession, folder: str) -> DataFrame:
    """Each scenario's values minus those of its job's base case, date by date."""
    run = Run(spark, "scenario_moves_from_base")
    # Kept, as both sides of the join read it: the topic is read and decoded once.
    _latest(spark, folder).write.parquet(run.path("latest"))
    return exposure.moves_from_base(spark.read.parquet(run.path("latest")))


def portfolio_value_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """The whole portfolio's 99 % value at risk and expected shortfall by date and place in the vector."""
    run = Run(spark, "portfolio_value_at_risk")
    _latest(spark, folder).write.parquet(run.path("latest"))
    return exposure.value_at_risk(spark.read.parquet(run.path("latest")))


def outlying_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values far outside the range usual for their date, as a broken pricing run leaves them."""
    checkpoint_root(spark)
    return exposure.outlying_values(_latest(spark, folder))


def restated_values(spark: SparkSession, folder: str) -> DataFrame:
    """Series dates that were sent more than once, with their first and latest vector and whether these differ.

    A replayed delivery doesn't count.  NaN equals NaN here, and -0.0 equals 0.0.
    """
    sent = distinct_valid(spark, folder, [*SERIES_DATE, "mtms", "timestamp"])
    vector, order = F.struct("mtms"), F.struct(*ARRIVAL)
    found = sent.groupBy(*SERIES_DATE).agg(F.count("*").alias("messages"), F.min_by(vector, order).alias("a"), F.max_by(vector, order).alias("b")).where("messages > 1")
    found = found.select(*SERIES_DATE, "messages", F.col("a.mtms").alias("first_mtms"), F.col("b.mtms").alias("latest_mtms"))
    differs = F.exists(F.zip_with("first_mtms", "latest_mtms", lambda x, y: ~x.eqNullSafe(y)), lambda x: x)
    return found.withColumn("changed", (F.size("first_mtms") != F.size("latest_mtms")) | differs)


def keyed_table_history(spark: SparkSession, folder: str) -> DataFrame:
    """What the keyed table held for each scenario key and when; rows without an end are what it holds now."""
    run = Run(spark, "keyed_table_history")
    values = latest_per_key(all_valid(spark, folder), ["sc", "timestamp"], ["mtms"], POSITION)
    # Counted back from the latest value, so that the one before in order is the one that follows in time.
    back = values.select("sc", "timestamp", render_vector(F.col("mtms")).alias("mtms"), (-F.unix_micros("timestamp")).alias("back"))
    ends = max_before_within_groups(back, ["sc"], ["back"], "back", "next", integer_tail=True, span=MICROS_A_DAY)
    history = SegmentedTable(spark, run.namespace, "keyed_history", HISTORY_DDL, run.warehouse).provision()
    rows = ends.select(render_key(F.col("sc")).alias("sc"), F.col("timestamp").alias("valid_from"), F.timestamp_micros(-F.col("next")).alias("valid_to"), "mtms")
    history.write_segment(rows, "history")
    return history.rows()


def user_sessions(spark: SparkSession, folder: str, gap: dt.timedelta = sessions.GAP) -> DataFrame:
    """Each user's events grouped into sessions that inactivity separates."""
    return sessions.user_sessions(table(spark, folder, "user_events"), gap)


def repair_topic_gaps(spark: SparkSession, folder: str, source: TopicSource | None = None, sink: TopicSink | None = None) -> DataFrame:
    """Publishes the staged records whose job, scenario and date have no valid message in the topic, in staging order.

    A message counts whatever its vector.  Once the published messages are in the topic that ``source`` reads, another run publishes nothing.
    """
    run = Run(spark, "repair_topic_gaps")
    sink = sink or TopicSink(folder=run.path("topics"))
    records = valid_staged(table(spark, folder, "mtm_records").dropDuplicates(["record_id"]))
    sent = decode_messages(read_topic(spark, source or mtm_source(folder))).where(F.col("error").isNull()).select(*SERIES_DATE)
    # The topic is far larger than the records, so it is first cut down to what they look for.
    wanted = small_side(records.select(*SERIES_DATE).distinct())
    missing = records.join(sent.join(wanted, SERIES_DATE, "left_semi").distinct(), SERIES_DATE, "left_anti")
    out = publish(encode_records(missing).select("key", "value", "record_id"), REPAIR_TARGET, sink, ["record_id"])
    return out.select("key", "value", "partition", "offset")


def keyed_table_size_report(spark: SparkSession, folder: str) -> DataFrame:
    """Segments, stored rows and keys of each keyed table: compaction pays where rows far outnumber keys."""
    stored = table(spark, folder, "keyed_segments")
    # Distinct keys and segments are counted in two steps, so that no task holds those of a whole table.
    keys = stored.groupBy("table_name", "sc").agg(F.count("*").alias("n")).groupBy("table_name").agg(F.sum("n").alias("stored_rows"), F.count("*").alias("keys"))
    segments = stored.select("table_name", "segment").distinct().groupBy("table_name").agg(F.count("*").alias("segments"))
    return segments.join(keys, "table_name").select("table_name", "segments", "stored_rows", "keys")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables under their own names.

KEYED_TABLE_SIZE_REPORT_SQL = """
SELECT table_name, count(DISTINCT segment) AS segments, count(*) AS stored_rows, count(DISTINCT sc) AS keys
FROM keyed_segments GROUP BY table_name
"""

USER_SESSIONS_SQL = """
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events
FROM (SELECT user_id, ts, sum(starts) OVER (PARTITION BY user_id ORDER BY ts) AS nth
      FROM (SELECT user_id, ts, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
            FROM user_events WHERE user_id IS NOT NULL AND ts IS NOT NULL))
GROUP BY user_id, nth
"""
