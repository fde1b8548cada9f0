"""Publishing rows as topic messages.

With Kafka options the rows go to the broker through Spark's Kafka sink, which
assigns partitions by key and offsets as it appends.  Offline, a topic is a
folder of Parquet files with the envelope columns, and the same guarantees
are computed here: equal keys share a partition, and offsets rise within a
partition in the caller's order, continuing after any messages already there.
A failed write raises, so a failed send fails the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators.ordered import positions_within_groups
from seriesflow.sources.topics import ENVELOPE, ENVELOPE_SCHEMA

CREATE_TIME = 0


@dataclass(frozen=True)
class TopicSink:
    """Where messages go: a Parquet folder per topic, or a broker given by ``kafka.*`` options."""

    folder: str | None = None
    partitions: int = 12
    kafka: Mapping[str, str] = field(default_factory=dict)

    def path(self, topic: str) -> str:
        return f"{self.folder.rstrip('/')}/{topic}"


def _end_offsets(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        existing = spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
    except AnalysisException:
        return None
    return existing.groupBy("partition").agg((F.max("offset") + 1).alias("_start"))


def in_send_order(rows: DataFrame, topic: str, order: Sequence[str], partition_by: str = "key") -> DataFrame:
    """``key``, ``value`` and ``topic`` of ``rows`` as a Kafka writer sends them: equal keys in one task, in send order."""
    ordered = rows.repartition(F.col(partition_by)).sortWithinPartitions(*order)
    return ordered.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit(topic).alias("topic"))


def publish(
    rows: DataFrame,
    topic: str,
    sink: TopicSink,
    order: Sequence[str],
    partition_by: str = "key",
) -> DataFrame:
    """Publishes ``key`` (binary or null) and ``value`` columns of ``rows`` to ``topic``.

    ``order`` gives the send order; its last column must be an integer unique
    within the leading ones (a record id, an offset).  Rows are spread over partitions by a hash
    of ``partition_by`` (the key by default), so equal keys share a partition.
    Returns the messages as written, with their envelope columns.
    """
    spark = rows.sparkSession
    value = F.col("value").cast("binary")
    if sink.kafka:
        out = in_send_order(rows, topic, order, partition_by)
        # Every replica acknowledges, a send is retried three times, and one that still fails fails the job.
        producer = {"kafka.acks": "all", "kafka.retries": "3", "kafka.request.timeout.ms": "30000", **sink.kafka}
        out.write.format("kafka").options(**producer).save()
        # The broker assigns the other columns; a caller that needs them reads the topic.
        unknown = {f.name: F.lit(None).cast(f.dataType) for f in ENVELOPE_SCHEMA.fields if f.name not in out.columns}
        return out.withColumns(unknown).select(*ENVELOPE)
    keyed = rows.withColumn("partition", F.pmod(F.xxhash64(F.col(partition_by)), F.lit(sink.partitions)).cast("int"))
    # The last order column is an integer unique in send order, so chunks are cut arithmetically.
    placed = positions_within_groups(keyed, ["partition"], list(order), "_pos", integer_tail=True)
    path = sink.path(topic)
    starts = _end_offsets(spark, path)
    offset = F.col("_pos").cast("bigint")
    if starts is not None:
        # One row per partition of the topic: bounded by the partition count.
        placed = placed.join(F.broadcast(starts), "partition", "left")
        offset = offset + F.coalesce(F.col("_start"), F.lit(0))
    out = placed.select(
        F.col("key").cast("binary").alias("key"),
        value.alias("value"),
        F.lit(topic).alias("topic"),
        "partition",
        offset.alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(CREATE_TIME).alias("timestampType"),
    )
    out.write.mode("append").parquet(path)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path).select(*ENVELOPE)
