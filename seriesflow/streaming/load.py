"""Load tests: made-up series sent to a topic at a steady rate."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriesflow.operators.generate import DATES, generate_series
from seriesflow.operators.ordered import positions_within_groups
from seriesflow.operators.records import encode_records
from seriesflow.sinks.tables import SegmentedTable, owner_of, segment_name
from seriesflow.sources.topics import ENVELOPE
from seriesflow.streaming.pipelines import start_batches


def numbered_keys(records: DataFrame, path: str) -> DataFrame:
    """The distinct ``job_id`` and ``sc`` of ``records``, numbered from 0 as ``key``.

    They are written to ``path`` once and read from there by later runs, so that a restarted test sends the same series.
    """
    spark = records.sparkSession
    try:
        return spark.read.schema("job_id STRING, sc BIGINT, key BIGINT").parquet(path)
    except AnalysisException:
        keys = records.where("job_id is not null and sc is not null").select("job_id", "sc").distinct()
        positions_within_groups(keys.withColumn("all", F.lit(0)), ["all"], ["job_id", "sc"], "key").drop("all").write.parquet(path)
        return numbered_keys(records, path)


def start_load_stream(
    spark: SparkSession,
    keys: DataFrame,
    topic: str,
    table: SegmentedTable,
    checkpoint: str,
    rate: int,
    seed: int = 42,
    partitions: int = 12,
    name: str = "mtm-load-test",
) -> StreamingQuery:
    """Sends ``rate`` messages of made-up series each second to ``table``, an offline topic with the columns of Kafka's source.

    Message ``n`` is a fixed date of a fixed series with values that only the seed, the series and the date decide, and ``n`` is its offset.  A batch that runs again after a
    failure replaces its own messages, so stopping and restarting loses, repeats and changes none.  ``keys`` comes from :func:`numbered_keys`.
    """
    table.provision()
    owner = owner_of(checkpoint)
    clock = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rate).load()

    def handle(batch: DataFrame, batch_id: int) -> None:
        low, high = batch.agg(F.min("value"), F.max("value")).first()
        if low is None:
            return
        due = keys.where(F.col("key").between(low // DATES, high // DATES))
        number = F.col("key") * DATES + F.col("date") - 1
        series = generate_series(due.withColumnRenamed("key", "number"), seed, keep=["number"]).withColumnRenamed("number", "key")
        series = series.withColumn("offset", number).where(F.col("offset").between(low, high)).drop("key")
        messages = encode_records(series).select(
            "key", "value", F.lit(topic).alias("topic"), F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"), "offset",
            F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        )
        table.write_segment(messages.select(*ENVELOPE), segment_name(owner, batch_id))

    return start_batches(clock, name, checkpoint, handle, {"processingTime": "1 second"})


def run_until_sent(query: StreamingQuery, messages: int) -> None:
    """Waits until a load test has sent so many messages, then stops it between two batches."""
    try:
        while not query.awaitTermination(0.1):
            done = query.lastProgress
            # The offset comes as text, written differently by Spark's versions.
            if done and not query.status["isTriggerActive"] and int(re.search(r"offset\D+(\d+)", str(done["sources"][0]["endOffset"]))[1]) >= messages:
                break
    finally:
        query.stop()
