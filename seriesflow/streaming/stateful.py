"""Streaming jobs that remember earlier micro-batches in Spark's state store.

State is kept beside the checkpoint, so a job that is stopped anywhere and started again goes on as if it had never stopped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import and_
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from seriesflow.functions.vectors import render_key, render_vector
from seriesflow.operators.messages import decode_messages, decode_values, keyed_valid_messages
from seriesflow.sinks.keyed_store import ConnectorKeyedStore, FileKeyedStore
from seriesflow.sinks.tables import SEGMENT, SegmentedTable, owner_of, segment_name
from seriesflow.sources.topics import ARRIVAL, TopicSource, stream_topic
from seriesflow.streaming.pipelines import start_batches

#: A whole series has every date from 1 to this one.
LAST_DATE = 76
SERIES_DDL = "job_id STRING, sc BIGINT, mtms ARRAY<STRING>"
TRAFFIC_DDL = "topic STRING, hour_start TIMESTAMP, messages BIGINT, bytes BIGINT"
#: Offsets whose messages are remembered together, one bit each.
OFFSETS = 32_768


def start_complete_series_stream(
    spark: SparkSession,
    source: TopicSource,
    table: SegmentedTable,
    checkpoint: str,
    name: str = "mtm-complete-series",
    trigger: dict | None = None,
    last_date: int = LAST_DATE,
) -> StreamingQuery:
    """Holds each job's series for a scenario back until all of its dates have come, then writes it as one row.

    The state of a series is the latest vector of each date, so replays and the order of arrival don't matter.  A date that is sent again for
    a complete series writes the whole series again.  :func:`complete_series` reads the table.
    """
    table.provision()
    owner = owner_of(checkpoint)
    dates = range(1, last_date + 1)
    messages = decode_messages(stream_topic(spark, source)).where(F.col("error").isNull() & F.col("date").between(1, last_date))
    # Text compares and renders the same in every batch; doubles in state would lose -0.0 and NaN payloads.
    messages = messages.select("job_id", "sc", "date", F.struct(*ARRIVAL, render_vector(F.col("mtms")).alias("mtms")).alias("sent"))
    series = messages.groupBy("job_id", "sc").agg(*[F.max(F.when(F.col("date") == d, F.col("sent"))).alias(f"d{d}") for d in dates])
    whole = series.where(reduce(and_, [F.col(f"d{d}").isNotNull() for d in dates]))
    rows = whole.select("job_id", "sc", F.array(*[F.col(f"d{d}.mtms") for d in dates]).alias("mtms"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write_segment(batch, segment_name(owner, batch_id))

    return start_batches(rows, name, checkpoint, handle, trigger, "update")


def complete_series(table: SegmentedTable) -> DataFrame:
    """The whole series written by :func:`start_complete_series_stream`, each as it was written last."""
    return table.stored().groupBy("job_id", "sc").agg(F.max_by("mtms", SEGMENT).alias("mtms"))


def start_store_stream(
    spark: SparkSession,
    source: TopicSource,
    store: FileKeyedStore | ConnectorKeyedStore,
    checkpoint: str,
    name: str = "mtm-store-writer",
    trigger: dict | None = None,
    starting: str = "earliest",
) -> StreamingQuery:
    """Upserts the latest vector of each scenario key into a store outside the catalog.

    The state holds the latest message of each key over all batches, so the store needs no notion of order: what is written last is
    right, and a batch that is sent again after a failure changes nothing.  Values stay bytes in the state and
    only those written are decoded.  A write that fails stops the query with its error.  Runs until stopped.
    """
    valid = keyed_valid_messages(stream_topic(spark, source, starting))
    latest = valid.groupBy("sc").agg(F.max_by("value", F.struct(*ARRIVAL)).alias("value"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = decode_values(batch)
        store.upsert(rows.select(render_key(F.col("sc")).alias("sc"), render_vector(F.col("mtms")).alias("mtms")))

    return start_batches(latest, name, checkpoint, handle, trigger, "update")


def count_new(key: tuple[Any, ...], frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Messages and bytes per hour among the offsets that weren't seen before; the state has a bit for each offset of the range."""
    seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)) if state.exists else np.zeros(OFFSETS, np.uint8)
    counted = []
    for frame in frames:
        place = frame["place"].to_numpy()
        first = np.unique(place, return_index=True)[1]
        first = first[seen[place[first]] == 0]
        seen[place[first]] = 1
        counted.append(frame.iloc[first])
    state.update((np.packbits(seen).tobytes(),))
    hours = pd.concat(counted).groupby("hour")["bytes"].agg(["count", "sum"]).reset_index()
    yield pd.DataFrame({"topic": key[0], "hour": hours["hour"], "messages": hours["count"], "bytes": hours["sum"]})


def start_traffic_stream(
    spark: SparkSession,
    sources: Sequence[TopicSource],
    table: SegmentedTable,
    checkpoint: str,
    name: str = "topic-traffic",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Counts messages and bytes of all ``sources`` per topic and hour of their timestamp.

    Late messages count in their own hour however late they are, as there is no watermark.  A replayed message counts once: the state remembers the
    offsets seen, in one bit each, for ranges of ``OFFSETS`` offsets of a partition, which also spreads busy partitions over tasks.
    Each batch adds its counts to the table, and :func:`hourly_traffic` sums them.
    """
    table.provision()
    owner = owner_of(checkpoint)
    messages = reduce(DataFrame.unionByName, [stream_topic(spark, s) for s in sources])
    size = lambda c: F.coalesce(F.octet_length(c), F.lit(0))
    narrow = messages.select(
        "topic", "partition", F.expr(f"offset div {OFFSETS}").alias("range"), (F.col("offset") % OFFSETS).cast("int").alias("place"),
        F.floor(F.unix_seconds("timestamp") / 3600).alias("hour"), (size("key") + size("value")).cast("long").alias("bytes"),
    )
    counts = narrow.groupBy("topic", "partition", "range").applyInPandasWithState(
        count_new, "topic string, hour long, messages long, bytes long", "seen binary", "update", GroupStateTimeout.NoTimeout
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        summed = batch.groupBy("topic", "hour").agg(F.sum("messages").alias("messages"), F.sum("bytes").alias("bytes"))
        table.write_segment(summed.withColumn("hour_start", F.timestamp_seconds(F.col("hour") * 3600)), segment_name(owner, batch_id))

    return start_batches(counts, name, checkpoint, handle, trigger, "update")


def hourly_traffic(table: SegmentedTable) -> DataFrame:
    """Messages and bytes per topic and hour over all batches of :func:`start_traffic_stream`."""
    return table.rows().groupBy("topic", "hour_start").agg(F.sum("messages").alias("messages"), F.sum("bytes").alias("bytes"))
