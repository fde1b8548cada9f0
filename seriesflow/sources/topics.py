"""Topics as tables and streams.

A topic is read either from Kafka or from a Parquet dump with the Kafka
source's columns (the *envelope*).  Both give the same seven columns, so every
operator downstream works on either.  Replayed deliveries of one message share
``(topic, partition, offset)`` and are identical rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)
ENVELOPE = [f.name for f in ENVELOPE_SCHEMA.fields]
POSITION = ["topic", "partition", "offset"]
# "Later" for messages: create time first, then position.
ARRIVAL = ["timestamp", "topic", "partition", "offset"]

OFFSETS_SCHEMA = "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp"


@dataclass(frozen=True)
class TopicSource:
    """Where a topic's messages come from.

    ``path`` is a folder holding a Parquet dump (``glob`` picks its files or the folder of its part files);
    ``kafka`` holds ``kafka.*`` options for a broker.  ``topics`` narrows the
    subscription; ``None`` keeps every topic of the dump.
    """

    path: str | None = None
    glob: str | None = None
    topics: tuple[str, ...] | None = None
    kafka: Mapping[str, str] = field(default_factory=dict)
    # Cap a micro-batch (files of a dump, or offsets of a Kafka topic) so a stream started on
    # a large backlog works through it in bounded batches rather than one batch holding everything.
    max_files_per_trigger: int | None = None
    max_bytes_per_trigger: int | None = 16 << 30
    max_offsets_per_trigger: int | None = 50_000_000

    @property
    def is_kafka(self) -> bool:
        return bool(self.kafka)


def dump_source(folder: str, name: str, topics: Iterable[str] | None = None, **kw) -> TopicSource:
    """Source for the Parquet dump ``<folder>/<name>.parquet``, a file or a folder of part files."""
    return TopicSource(path=folder, glob=f"{name}.parquet", topics=tuple(topics) if topics else None, **kw)


def read_topic(spark: SparkSession, source: TopicSource) -> DataFrame:
    """All messages of a topic as a batch table with the envelope columns."""
    if source.is_kafka:
        reader = spark.read.format("kafka").options(**source.kafka)
        reader = reader.option("subscribe", ",".join(source.topics or ()))
        reader = reader.option("startingOffsets", "earliest").option("endingOffsets", "latest")
        return reader.load().select(*ENVELOPE)
    path = f"{source.path.rstrip('/')}/{source.glob}" if source.glob else source.path
    return subscribe(spark.read.schema(ENVELOPE_SCHEMA).parquet(path), source.topics)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, which may hold wildcards, names folders rather than files; an error if it names nothing."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = where.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(where)
    if not found:
        raise FileNotFoundError(path)
    return found[0].isDirectory()


def stream_topic(spark: SparkSession, source: TopicSource, starting: str = "earliest") -> DataFrame:
    """A topic as an unbounded stream with the envelope columns, from ``starting``."""
    if source.is_kafka:
        reader = spark.readStream.format("kafka").options(**source.kafka)
        reader = reader.option("subscribe", ",".join(source.topics or ()))
        reader = reader.option("startingOffsets", starting).option("failOnDataLoss", "true")
        if source.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", source.max_offsets_per_trigger)
        return reader.load().select(*ENVELOPE)
    reader, path = spark.readStream.schema(ENVELOPE_SCHEMA), source.path
    if source.glob and _is_folder(spark, inside := f"{path.rstrip('/')}/{source.glob}"):
        path = inside
    elif source.glob:  # a stream can't name a single file, only filter its folder
        reader = reader.option("pathGlobFilter", source.glob)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
    elif source.max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", source.max_bytes_per_trigger)
    return subscribe(reader.parquet(path), source.topics)


def subscribe(messages: DataFrame, topics: Iterable[str] | None) -> DataFrame:
    """Messages of the listed topics only (exact names); the filter reaches the Parquet scan."""
    if topics is None:
        return messages
    return messages.where(F.col("topic").isin(list(topics)))


def _has_floats(data_type: DataType) -> bool:
    if isinstance(data_type, (FloatType, DoubleType)):
        return True
    if isinstance(data_type, StructType):
        return any(_has_floats(f.dataType) for f in data_type.fields)
    if isinstance(data_type, ArrayType):
        return _has_floats(data_type.elementType)
    if isinstance(data_type, MapType):
        return _has_floats(data_type.keyType) or _has_floats(data_type.valueType)
    return False


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message: replayed deliveries share a position and are identical rows.

    Because copies are identical, a plain ``distinct`` removes them: it plans
    as a hash aggregate on all columns, merging copies map-side before the
    shuffle, so a heavily replayed message cannot skew a task.  Rows holding
    floating-point values are instead reduced by position, since grouping on
    doubles would normalise -0.0 and NaN payloads.
    """
    if any(_has_floats(f.dataType) for f in messages.schema.fields):
        return messages.dropDuplicates(POSITION)
    return messages.distinct()


# Largest commit table broadcast to a topic scan; beyond it the join is left to the planner.
MAX_BROADCAST_COMMITS = 1_000_000


def small_side(table: DataFrame, max_rows: int = MAX_BROADCAST_COMMITS) -> DataFrame:
    """``table`` marked for broadcast when a count shows it has at most ``max_rows`` rows.

    Counting a commit table is cheap; a larger table than expected is joined
    by the planner's own choice (a shuffled join) instead of being broadcast.
    """
    return F.broadcast(table) if table.count() <= max_rows else table


def from_committed_offsets(messages: DataFrame, offsets: DataFrame, group_id: str) -> DataFrame:
    """Messages at or after the group's committed offset of their partition.

    Partitions the group never committed start at the latest position, so
    none of their messages are kept.  The group's smallest commit goes to the scan,
    where Parquet skips row groups that end before it; a join with the commits does the rest.
    """
    commits = (
        offsets.where(F.col("group_id") == group_id)
        .groupBy("topic", "partition")
        .agg(F.max("committed_offset").alias("_committed"))
    )
    least = commits.agg(F.min("_committed")).first()[0]
    if least is None:
        return messages.where(F.lit(False))
    kept = messages.where(F.col("offset") >= least).join(commits, ["topic", "partition"], "inner")
    return kept.where(F.col("offset") >= F.col("_committed")).select(*messages.columns)


# Kafka's mark for a partition's latest position.
LATEST = -1


def start_positions(offsets: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Where each group starts in every partition of the topics it has commits for.

    That is its commit or, without one, the latest position (-1).  Partitions are
    those of any group's commits and of ``seen`` (``topic``, ``partition``).
    """
    known = offsets.select("topic", "partition")
    known = (known.unionByName(seen.select("topic", "partition").distinct()) if seen is not None else known).distinct()
    commits = offsets.groupBy("group_id", "topic", "partition").agg(F.max("committed_offset").alias("start_offset"))
    every = offsets.select("group_id", "topic").distinct().join(known, "topic")
    found = every.join(commits, ["group_id", "topic", "partition"], "left")
    return found.select("group_id", "topic", "partition", F.coalesce("start_offset", F.lit(LATEST).cast("bigint")).alias("start_offset"))


def kafka_starting_offsets(offsets: DataFrame, group_id: str, seen: DataFrame | None = None) -> str:
    """The group's start positions as a Kafka ``startingOffsets`` value (JSON of topic, partition and offset).

    Kafka sources want every subscribed partition listed; ``seen`` names those that no group has committed.
    """
    positions: dict[str, dict[str, int]] = {}
    for row in start_positions(offsets, seen).where(F.col("group_id") == group_id).toLocalIterator():
        positions.setdefault(row["topic"], {})[str(row["partition"])] = row["start_offset"]
    return json.dumps(positions)
