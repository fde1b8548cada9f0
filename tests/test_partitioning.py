"""Results do not depend on how the input is split or how many shuffle partitions are used."""

import pytest

from seriesflow.operators import diagnostics, series
from seriesflow.operators.messages import decode_messages
from seriesflow.sources.topics import TopicSource, distinct_messages, read_topic, stream_topic


def _valid(spark, small, parts):
    messages = spark.read.parquet(f"{small}/mtm_topic.parquet").repartition(parts)
    decoded = decode_messages(messages)
    return decoded.where("error is null")


@pytest.mark.parametrize("parts,shuffle", [(1, 1), (3, 5), (7, 16)])
def test_same_results_for_any_partitioning(spark, small, parts, shuffle):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(shuffle))
    try:
        valid = _valid(spark, small, parts)
        latest = sorted((r.sc, r.date, str(r.mtms)) for r in series.latest_per_key(valid).collect())
        counts = sorted(tuple(r) for r in series.count_written(distinct_messages(valid.select("topic", "partition", "offset", "sc"))).collect())
        shared = sorted(tuple(r) for r in diagnostics.shared_scenario_jobs(
            distinct_messages(valid.select("topic", "partition", "offset", "sc", "job_id"))).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    baseline = _valid(spark, small, 2)
    assert latest == sorted((r.sc, r.date, str(r.mtms)) for r in series.latest_per_key(baseline).collect())
    assert counts == sorted(
        tuple(r) for r in series.count_written(distinct_messages(baseline.select("topic", "partition", "offset", "sc"))).collect()
    )
    assert shared == sorted(
        tuple(r) for r in diagnostics.shared_scenario_jobs(
            distinct_messages(baseline.select("topic", "partition", "offset", "sc", "job_id"))).collect()
    )


def test_kafka_sources_are_wired_to_the_kafka_connector(spark):
    # Made-up broker address; no connection is attempted without the connector.
    source = TopicSource(kafka={"kafka.bootstrap.servers": "broker.invalid:9092"}, topics=("risk.mtm.eod",))
    with pytest.raises(Exception, match="(?i)kafka"):
        read_topic(spark, source).schema
    with pytest.raises(Exception, match="(?i)kafka"):
        stream_topic(spark, source).schema


def test_commits_become_kafka_starting_offsets(spark):
    import json

    from seriesflow.sources.topics import kafka_starting_offsets

    commits = spark.createDataFrame(
        [("g", "t1", 0, 5), ("g", "t1", 0, 7), ("g", "t1", 1, 3), ("g", "t2", 0, 9), ("other", "t1", 2, 1)],
        "group_id string, topic string, partition int, committed_offset bigint",
    )
    assert json.loads(kafka_starting_offsets(commits, "g")) == {"t1": {"0": 7, "1": 3, "2": -1}, "t2": {"0": 9}}


def test_large_commit_tables_are_joined_not_broadcast(spark):
    from pyspark.sql import functions as F

    from seriesflow.sources.topics import small_side

    table = spark.range(10).withColumn("k", F.col("id") % 3)
    big = spark.range(100).withColumn("k", F.col("id") % 3)
    broadcast_plan = big.join(small_side(table, max_rows=100), "k")._jdf.queryExecution().optimizedPlan().toString()
    joined_plan = big.join(small_side(table, max_rows=5), "k")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in broadcast_plan.lower()
    assert "broadcast" not in joined_plan.lower()


def test_kafka_sink_is_wired_to_the_kafka_connector(spark):
    from pyspark.sql import functions as F

    from seriesflow.sinks.topics import TopicSink, publish

    # Made-up broker address; the write stops at the missing connector.
    sink = TopicSink(kafka={"kafka.bootstrap.servers": "broker.invalid:9092"})
    rows = spark.range(3).select(F.col("id").cast("string").cast("binary").alias("key"), F.col("id").alias("n"))
    with pytest.raises(Exception, match="(?i)kafka"):
        publish(rows.withColumn("value", F.col("key")), "t", sink, ["n"])
