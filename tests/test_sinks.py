"""Publishing to an offline topic and the segmented tables."""

from pyspark.sql import functions as F

from seriesflow.sinks.foreach import arrow_uri
from seriesflow.sinks.tables import KeyedTable, SegmentedTable
from seriesflow.sinks.topics import TopicSink, publish


def test_offsets_continue_after_existing_messages(spark, tmp_path):
    sink = TopicSink(folder=str(tmp_path / "topics"), partitions=3)
    rows = spark.range(40).select(F.col("id").cast("string").cast("binary").alias("key"), F.col("id").alias("n"))
    rows = rows.withColumn("value", F.col("key"))
    publish(rows, "t", sink, ["n"])
    out = publish(rows.withColumn("n", F.col("n") + 100), "t", sink, ["n"]).collect()
    assert len(out) == 80
    for p in {m.partition for m in out}:
        offsets = sorted(m.offset for m in out if m.partition == p)
        assert offsets == list(range(len(offsets)))
    by_key = {}
    for m in out:
        by_key.setdefault(bytes(m.key), set()).add(m.partition)
    assert all(len(v) == 1 for v in by_key.values())


def test_segments_replace_only_themselves(spark, tmp_path):
    table = SegmentedTable(spark, "seg_test", "t", "k STRING, v BIGINT", str(tmp_path / "wh")).provision()
    table.write_segment(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint"), "s1")
    table.write_segment(spark.createDataFrame([("c", 3)], "k string, v bigint"), "s2")
    table.write_segment(spark.createDataFrame([("a", 9)], "k string, v bigint"), "s1")
    assert sorted(tuple(r) for r in table.rows().collect()) == [("a", 9), ("c", 3)]
    table.provision(reset=True)
    assert table.rows().count() == 0


def test_keyed_table_keeps_the_latest_order_and_imported_rows(spark, tmp_path):
    import datetime as dt

    keyed = KeyedTable(spark, "keyed_test", str(tmp_path / "wh")).provision()
    keyed.import_rows(spark.createDataFrame([("1", "old"), ("2", None), ("3", "kept")], "sc string, mtms string"))
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    schema = "sc string, mtms string, o_rank int, o_ts timestamp, o_topic string, o_partition int, o_offset bigint"
    late = spark.createDataFrame([("1", "b", 1, t0 + dt.timedelta(hours=1), "x", 0, 5)], schema)
    early = spark.createDataFrame([("1", "a", 1, t0, "x", 0, 9), ("2", "new", 1, t0, "x", 0, 1)], schema)
    keyed.write_segment(late, "b0")
    keyed.write_segment(early, "b1")
    assert {r.sc: r.mtms for r in keyed.read().collect()} == {"1": "b", "2": "new", "3": "kept"}


def test_stores_named_as_hadoop_does_reach_arrow():
    assert [arrow_uri(x) for x in ("s3a://bucket/a", "s3://bucket/a", "/data/a", "file:/a")] == ["s3://bucket/a", "s3://bucket/a", "/data/a", "file:/a"]
