"""Steps beside the returned rows: tables the jobs write, later runs, and inputs made of part files."""

import datetime as dt
import json
import shutil

import pytest
from pyspark.sql import functions as F

from seriesflow.functions.vectors import parse_vector
from seriesflow.operators.diagnostics import approx_distinct_per_topic
from seriesflow.operators.events import event_time, format_line, parse_event_lines
from seriesflow.plans import keyed_jobs, streams, topic_reports
from seriesflow.plans.common import Run, mtm_messages
from seriesflow.sinks.topics import in_send_order
from seriesflow.sources.topics import kafka_starting_offsets

TOPIC_JOBS = [
    topic_reports.count_written, topic_reports.project_envelope, topic_reports.partition_offset_summary,
    topic_reports.consumer_lag, topic_reports.event_line_rejects, keyed_jobs.rebuild_keyed_table, streams.topic_scan,
    streams.ingest_event_lines,
]


@pytest.fixture(scope="module")
def parts(spark, small, tmp_path_factory):
    """The tables with both topic dumps as folders of part files."""
    folder = tmp_path_factory.mktemp("parts")
    for name in ("consumer_offsets", "mtm_latest", "mtm_records"):
        shutil.copy(f"{small}/{name}.parquet", folder)
    for name in ("mtm_topic", "line_topic"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", TOPIC_JOBS, ids=lambda job: job.__name__)
def test_part_files_give_the_same_rows_as_one_file(spark, small, parts, job):
    expected = sorted(map(str, job(spark, small).collect()))
    assert expected
    assert sorted(map(str, job(spark, parts).collect())) == expected


def test_a_missing_dump_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="mtm_topic"):
        mtm_messages(spark, str(tmp_path)).count()
    with pytest.raises(FileNotFoundError):
        streams.topic_scan(spark, str(tmp_path))


def test_rejects_and_quarantine_are_kept(spark, small):
    run = Run(spark, "steps")
    bad = topic_reports.decode_all_messages(spark, small, run).where("error is not null").select("topic", "partition", "offset").distinct()
    kept = keyed_jobs.quarantine_table(spark, run.namespace, run.warehouse).rows()
    assert sorted(map(str, kept.select(*bad.columns).collect())) == sorted(map(str, bad.collect()))
    reasons = keyed_jobs.validate_staged_records(spark, small, run)
    rejects = spark.table(f"{run.namespace}.record_rejects")
    assert rejects.count() == reasons.where("reason is not null").count() > 0
    assert spark.table(f"{run.namespace}.valid_records").count() == reasons.where("reason is null").count()


def test_a_second_export_adds_to_the_first(spark, small):
    run = Run(spark, "exports")
    once = keyed_jobs.export_dated_mtms(spark, small, run).count()
    assert keyed_jobs.export_dated_mtms(spark, small, run).count() == 2 * once


def test_a_second_resume_reads_nothing_new(spark, small):
    run = Run(spark, "resumes")
    first = sorted(map(str, keyed_jobs.resume_keyed_writer(spark, small, run=run).collect()))
    store = keyed_jobs.committed_offsets(spark, run.path("consumer_offsets"))
    before = sorted(map(str, store.drop("committed_at").collect()))
    assert sorted(map(str, keyed_jobs.resume_keyed_writer(spark, small, run=run).collect())) == first
    store = keyed_jobs.committed_offsets(spark, run.path("consumer_offsets"))
    assert sorted(map(str, store.drop("committed_at").collect())) == before


def test_messages_for_kafka_keep_their_order_by_key(spark):
    rows = spark.range(500).select(F.pmod(F.col("id") * 7, F.lit(13)).cast("string").alias("key"), F.col("id").cast("string").alias("value"), (-F.col("id")).alias("n"))
    sent = in_send_order(rows.repartition(5), "t", ["n"]).withColumn("task", F.spark_partition_id()).collect()
    tasks, last = {}, {}
    for r in sent:
        assert tasks.setdefault(bytes(r.key), r.task) == r.task
        assert last.get(bytes(r.key), 10**9) > int(r.value)
        last[bytes(r.key)] = int(r.value)
    assert len(sent) == 500


def test_start_positions_cover_every_partition(spark):
    commits = spark.createDataFrame([("g", "t", i, i) for i in range(1500)] + [("h", "t", 2000, 5), ("h", "u", 0, 1)], "group_id string, topic string, partition int, committed_offset long")
    seen = spark.createDataFrame([("t", 3000), ("v", 1)], "topic string, partition int")
    found = json.loads(kafka_starting_offsets(commits, "g", seen))
    assert found == {"t": {str(i): i for i in range(1500)} | {"2000": -1, "3000": -1}}


def test_values_that_fields_and_zones_must_not_change(spark):
    # Made-up lines: a long zero-padded id and one that is too large once all of it is read.
    lines = spark.createDataFrame([(f"user_id:{'0' * 64}5;2015-05-01 00:00:00;e".encode(),), (f"user_id:{'0' * 40}{'9' * 30};2015-05-01 00:00:00;e".encode(),)], "value binary")
    assert [(r.user_id, r.reason) for r in parse_event_lines(lines).collect()] == [(5, None), (None, "bad user")]
    assert spark.range(1).select(parse_vector(F.lit("1.0\n"))).first()[0] is None
    late = spark.range(1).select(event_time(F.lit(2147483640))).first()[0]
    assert late == dt.datetime(2015, 5, 1) + dt.timedelta(minutes=2147483650)
    jobs = spark.createDataFrame([("t", 1, j) for j in ("a", "", "b", None)], "topic string, sc long, job_id string")
    assert approx_distinct_per_topic(jobs).first().n_jobs == 3
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = F.lit("2015-03-08 02:30:00.5").cast("timestamp_ntz")
        assert spark.range(1).select(format_line(F.lit(1), ts, F.lit("e"))).first()[0] == "user_id:1;2015-03-08 02:30:00;e"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
