"""Shared inputs of the jobs: the tables of a data folder and a place to write."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators.messages import decode_messages, decode_values, keyed_valid_messages
from seriesflow.operators.series import latest_per_key
from seriesflow.sources.topics import ARRIVAL, POSITION, TopicSource, distinct_messages, dump_source, read_topic
from seriesflow.workspace import configure, run_folder, table_path

MTM_TOPIC = "mtm_topic"
LATE_TOPIC = "mtm_late_topic"
LINE_TOPIC = "line_topic"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def mtm_source(folder: str, **kw) -> TopicSource:
    return dump_source(folder, MTM_TOPIC, **kw)


def late_source(folder: str, **kw) -> TopicSource:
    return dump_source(folder, LATE_TOPIC, **kw)


def line_source(folder: str, **kw) -> TopicSource:
    return dump_source(folder, LINE_TOPIC, **kw)


def mtm_messages(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_topic(spark, mtm_source(folder))


def line_messages(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_topic(spark, line_source(folder))


def distinct_valid(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """Valid decoded MTM messages with ``columns`` and their position, one row per message.

    Without vectors, messages are decoded where they are read and replays are
    removed on the narrow decoded rows.  Vectors of doubles cannot be compared
    bit for bit by grouping, so with ``mtms`` replays are removed on the raw
    bytes first and the distinct messages are decoded after that shuffle.
    """
    wanted = [*POSITION, *[c for c in columns if c not in POSITION]]
    if "mtms" in columns:
        decoded = decode_messages(distinct_messages(mtm_messages(spark, folder)))
        return decoded.where(F.col("error").isNull()).select(*wanted)
    decoded = decode_messages(mtm_messages(spark, folder))
    return distinct_messages(decoded.where(F.col("error").isNull()).select(*wanted))


def all_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Valid decoded MTM messages, replays included: for results that replays cannot change."""
    decoded = decode_messages(mtm_messages(spark, folder))
    return decoded.where(F.col("error").isNull()).drop("error", "key", "value")


def latest_valid(spark: SparkSession, folder: str) -> DataFrame:
    """The latest valid MTM message of each scenario key, decoded.

    Values travel as the bytes they came in, and only those of the latest messages are decoded.
    """
    messages = keyed_valid_messages(mtm_messages(spark, folder))
    return decode_values(latest_per_key(messages, values=["value", *ARRIVAL])).drop("value", "value_ok")


class Run:
    """A folder and catalog namespace of its own for one run of a job."""

    def __init__(self, spark: SparkSession, job: str):
        configure(spark)
        self.spark = spark
        self.folder = run_folder(spark, job)
        self.namespace = f"{job}_{uuid.uuid4().hex[:8]}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    @property
    def warehouse(self) -> str:
        return self.path("warehouse")
