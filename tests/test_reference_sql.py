"""Jobs compared with DuckDB statements of what they return, on the small and the odd tables."""

import datetime as dt
import math

import duckdb
import pytest

from seriesflow.plans import keyed_jobs, publishing, series_reports, streams, topic_reports

TABLES = ["mtm_topic", "line_topic", "consumer_offsets", "mtm_records", "user_events", "mtm_latest", "mtm_late_topic", "keyed_segments"]

CASES = {
    "project_envelope": (topic_reports.project_envelope, topic_reports.PROJECT_ENVELOPE_SQL),
    "topic_scan_multi": (topic_reports.topic_scan_multi, topic_reports.TOPIC_SCAN_MULTI_SQL),
    "topic_scan_from_offsets": (topic_reports.topic_scan_from_offsets, topic_reports.TOPIC_SCAN_FROM_OFFSETS_SQL),
    "partition_offset_summary": (topic_reports.partition_offset_summary, topic_reports.PARTITION_OFFSET_SUMMARY_SQL),
    "late_create_times": (topic_reports.late_create_times, topic_reports.LATE_CREATE_TIMES_SQL),
    "consumer_lag": (topic_reports.consumer_lag, topic_reports.CONSUMER_LAG_SQL),
    "normalize_timestamps": (topic_reports.normalize_timestamps, topic_reports.NORMALIZE_TIMESTAMPS_SQL),
    "normalize_timestamps_strict": (
        topic_reports.normalize_timestamps_strict,
        topic_reports.NORMALIZE_TIMESTAMPS_STRICT_SQL,
    ),
    "event_line_rejects": (topic_reports.event_line_rejects, topic_reports.EVENT_LINE_REJECTS_SQL),
    "compact_topic_replays": (keyed_jobs.compact_topic_replays, keyed_jobs.COMPACT_TOPIC_REPLAYS_SQL),
    "provision_keyed_table": (keyed_jobs.provision_keyed_table, keyed_jobs.PROVISION_KEYED_TABLE_SQL),
    "validate_records": (keyed_jobs.validate_staged_records, keyed_jobs.VALIDATE_RECORDS_SQL),
    "render_keys": (keyed_jobs.render_staged_keys, keyed_jobs.RENDER_KEYS_SQL),
    "parse_rendered_vectors": (keyed_jobs.parse_rendered_vectors, keyed_jobs.PARSE_RENDERED_VECTORS_SQL),
    "assign_event_times": (publishing.event_times, publishing.ASSIGN_EVENT_TIMES_SQL),
    "format_event_lines": (publishing.event_lines, publishing.FORMAT_EVENT_LINES_SQL),
    "topic_scan": (streams.topic_scan, streams.TOPIC_SCAN_SQL),
    "ingest_event_lines": (streams.ingest_event_lines, streams.INGEST_EVENT_LINES_SQL),
    "stream_hourly_traffic": (streams.stream_hourly_traffic, streams.STREAM_HOURLY_TRAFFIC_SQL),
    "keyed_table_size_report": (series_reports.keyed_table_size_report, series_reports.KEYED_TABLE_SIZE_REPORT_SQL),
    "user_sessions": (series_reports.user_sessions, series_reports.USER_SESSIONS_SQL),
    "generate_series": (publishing.generate_load_series, publishing.GENERATE_SERIES_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("v", v)


def _canonical(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    got = _canonical(job(spark, folder).collect())
    want = _canonical(_duck(folder, sql))
    assert len(got) == len(want)
    assert got == want
