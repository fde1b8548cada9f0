"""Catalog tables written in segments, and the keyed MTM table built on them.

A *segmented* table is a Parquet table partitioned by ``segment``.  Each write
replaces exactly one segment (``INSERT OVERWRITE ... PARTITION``), so writing the same
batch again, after a retry, replay or restart, leaves the table unchanged,
and the cost of a write follows the batch, not the table.

The keyed table keeps the latest rendered vector per scenario key.  Every row
also stores the arrival order of the message it came from; reading the table
keeps, for each key, the row with the greatest order across all segments.
Because "latest" is a maximum, the table is the same however the input was cut
into batches, in whatever order batches were written and however often.
Keys that no segment mentions keep the rows they were imported with.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.vectors import render_key, render_vector
from seriesflow.sources.topics import ARRIVAL

SEGMENT = "segment"
ORDER_FIELDS = ["o_rank", "o_ts", "o_topic", "o_partition", "o_offset"]
KEYED_DDL = (
    "sc STRING, mtms STRING, o_rank INT, o_ts TIMESTAMP, o_topic STRING, o_partition INT, o_offset BIGINT"
)
SERIES_DDL = (
    "sc STRING, date INT, mtms STRING, o_rank INT, o_ts TIMESTAMP, o_topic STRING, o_partition INT, o_offset BIGINT"
)
DATED_DDL = "date STRING, mtms STRING"
QUARANTINE_DDL = "topic STRING, `partition` INT, `offset` BIGINT, key BINARY, value BINARY, reason STRING"
# Order rank of rows imported from an existing table: below anything read from a topic.
IMPORTED_RANK = 0
MESSAGE_RANK = 1

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
_SEGMENT_NAME = re.compile(r"^[A-Za-z0-9_.-]+$")


def _quoted(path: str) -> str:
    """A path as a Spark SQL string literal."""
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def segment_name(owner: str, batch_id: int) -> str:
    """Segment of one batch of one writer; ``owner`` is stable across restarts of the writer."""
    return f"{owner}-{batch_id:012d}"


def owner_of(checkpoint: str) -> str:
    """A stable writer name derived from its checkpoint location."""
    return "w" + hashlib.sha1(checkpoint.encode()).hexdigest()[:12]


class SegmentedTable:
    """A catalog table partitioned by segment; see the module notes."""

    def __init__(self, spark: SparkSession, namespace: str, table: str, columns_ddl: str, location: str):
        self.spark = spark
        self.namespace = _check_name(namespace)
        self.table = _check_name(table)
        self.columns_ddl = columns_ddl
        self.location = location.rstrip("/")

    @property
    def name(self) -> str:
        return f"{self.namespace}.{self.table}"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.spark.table(self.name).schema.fields if f.name != SEGMENT]

    @property
    def path(self) -> str:
        """Folder of the table's files."""
        return f"{self.location}/{self.table}"

    def _has_files(self) -> bool:
        try:
            self.spark.read.schema(f"{self.columns_ddl}, {SEGMENT} STRING").parquet(self.path)
        except AnalysisException:
            return False
        return True

    def provision(self, reset: bool = False) -> SegmentedTable:
        """Creates the namespace and the table if absent; with ``reset``, drops the table first.

        A table missing from the catalog but present in its folder (a session
        catalog lost with a restarted driver) is attached again with its data.
        A reset drops only a table known to the catalog; it never deletes a
        folder left by an earlier application.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.namespace} LOCATION {_quoted(self.location)}")
        known = self.spark.catalog.tableExists(self.name)
        if reset and known:
            self.spark.sql(f"DROP TABLE {self.name}")
            known = False
        if known:
            return self
        columns = f"({self.columns_ddl}, {SEGMENT} STRING) USING parquet PARTITIONED BY ({SEGMENT})"
        if self._has_files():
            if reset:
                raise RuntimeError(f"{self.path} holds a table from an earlier application; reset it under a new location")
            self.spark.sql(f"CREATE TABLE {self.name} {columns} LOCATION {_quoted(self.path)}")
            self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
        else:
            self.spark.sql(f"CREATE TABLE {self.name} {columns}")
        return self

    def write_segment(self, rows: DataFrame, segment: str) -> None:
        """Replaces one segment with ``rows`` (columns by name); other segments are untouched."""
        if not _SEGMENT_NAME.match(segment):
            raise ValueError(f"bad segment name: {segment!r}")
        # A micro-batch belongs to its own session; the view and the insert must use it.
        session = rows.sparkSession
        view = f"_segment_{uuid.uuid4().hex}"
        columns = self.columns
        rows.select(*columns).createOrReplaceTempView(view)
        try:
            session.sql(
                f"INSERT OVERWRITE TABLE {self.name} PARTITION ({SEGMENT} = '{segment}') "
                f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM {view}"
            )
        finally:
            session.catalog.dropTempView(view)

    def stored(self) -> DataFrame:
        """The table as stored, re-listed so that segments rewritten by other sessions are seen."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def rows(self) -> DataFrame:
        """Every stored row, without the segment column."""
        return self.stored().drop(SEGMENT)


class KeyedTable(SegmentedTable):
    """The keyed MTM table: ``sc STRING`` (primary key) and ``mtms STRING``.

    With ``by_date`` the key is ``(sc, date)``, so the table keeps the latest
    vector of every date of a series rather than one vector per scenario.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, location: str, table: str = "keyed_mtms", by_date: bool = False
    ):
        super().__init__(spark, namespace, table, SERIES_DDL if by_date else KEYED_DDL, location)
        self.keys = ["sc", "date"] if by_date else ["sc"]

    def read(self) -> DataFrame:
        """One row per key: the stored row with the greatest arrival order."""
        return self.latest_rows().select(*self.keys, "mtms")

    def latest_rows(self) -> DataFrame:
        """The greatest stored row per key, with its order columns."""
        order = F.struct(*ORDER_FIELDS)
        latest = self.stored().groupBy(*self.keys).agg(F.max_by(F.struct("mtms", *ORDER_FIELDS), order).alias("_v"))
        return latest.select(*self.keys, "_v.*")

    def rows_from_messages(self, records: DataFrame) -> DataFrame:
        """This table's rows for decoded valid messages: the latest vector per key and its order."""
        return keyed_rows_from_messages(records, self.keys)

    def compact_into(self, target: KeyedTable, segment: str = "compacted") -> KeyedTable:
        """Writes this table's current contents, order columns included, as one segment of ``target``.

        A long-running writer leaves one segment per batch and every read
        scans them all; readers switched to the compacted table scan one
        segment per key instead.  Nothing is deleted: the source table stays
        as it is until its owner drops it.  ``target`` should be a new table;
        writers that continue into it keep their ordering guarantees, since
        the order columns are carried over.
        """
        target.provision()
        target.write_segment(self.latest_rows(), segment)
        return target

    def import_rows(self, table: DataFrame, segment: str = "imported") -> None:
        """Loads existing ``sc, mtms`` rows; any message for a key later replaces them."""
        self.write_segment(imported_rows(table), segment)


def imported_rows(table: DataFrame) -> DataFrame:
    nulls = {
        "o_rank": F.lit(IMPORTED_RANK),
        "o_ts": F.lit(None).cast("timestamp"),
        "o_topic": F.lit(None).cast("string"),
        "o_partition": F.lit(None).cast("int"),
        "o_offset": F.lit(None).cast("bigint"),
    }
    return table.select("sc", "mtms", *[c.alias(n) for n, c in nulls.items()])


def keyed_rows_from_messages(records: DataFrame, keys: Sequence[str] = ("sc",)) -> DataFrame:
    """One keyed-table row per key from decoded valid messages: its latest vector and that order.

    ``keys`` is ``sc`` or ``sc, date``.  ``max_by`` is combined map-side, so a
    hot key costs one row per partition in the shuffle; replayed copies cannot
    change the maximum.
    """
    latest = records.groupBy(*keys).agg(
        F.max_by(F.struct("mtms", *ARRIVAL), F.struct(*ARRIVAL)).alias("_v")
    )
    return latest.select(
        render_key(F.col("sc")).alias("sc"),
        *[F.col(k) for k in keys if k != "sc"],
        render_vector(F.col("_v.mtms")).alias("mtms"),
        F.lit(MESSAGE_RANK).alias("o_rank"),
        F.col("_v.timestamp").alias("o_ts"),
        F.col("_v.topic").alias("o_topic"),
        F.col("_v.partition").alias("o_partition"),
        F.col("_v.offset").alias("o_offset"),
    )


def keyed_rows_from_staged(records: DataFrame) -> DataFrame:
    """One keyed-table row per sc from valid staged records: the greatest record_id wins."""
    latest = records.groupBy("sc").agg(F.max_by(F.struct("mtms", "record_id"), F.col("record_id")).alias("_v"))
    return latest.select(
        render_key(F.col("sc")).alias("sc"),
        render_vector(F.col("_v.mtms")).alias("mtms"),
        F.lit(MESSAGE_RANK).alias("o_rank"),
        F.lit(None).cast("timestamp").alias("o_ts"),
        F.lit(None).cast("string").alias("o_topic"),
        F.lit(None).cast("int").alias("o_partition"),
        F.col("_v.record_id").alias("o_offset"),
    )


def quarantine_table(spark: SparkSession, namespace: str, location: str, table: str = "quarantine") -> SegmentedTable:
    return SegmentedTable(spark, namespace, table, QUARANTINE_DDL, location)


def dated_table(spark: SparkSession, namespace: str, location: str, table: str = "dated_mtms") -> SegmentedTable:
    return SegmentedTable(spark, namespace, table, DATED_DDL, location)
