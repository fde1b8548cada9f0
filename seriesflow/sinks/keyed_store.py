"""Keyed stores outside the Spark catalog: one vector as text per scenario key, replaced by each upsert.

A store is anything with ``upsert(rows)`` for rows of ``sc`` and ``mtms``.  Upserts must be repeatable: after a failure a stream
sends its last batch again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_DDL = "sc STRING, mtms STRING"


class FileKeyedStore:
    """A keyed store made of Parquet files in a folder of any file system that Spark reaches.

    Each upsert adds a numbered version, and reading keeps the row of the greatest version for each key.  Nothing is ever deleted or
    replaced, so a write that breaks off or is repeated leaves the store right.  One writer at a time may use it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _next_version(self) -> int:
        where = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/version=*")
        found = where.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(where) or []
        return 1 + max((int(f.getPath().getName().split("=")[1]) for f in found), default=0)

    def upsert(self, rows: DataFrame) -> None:
        """Replaces the rows of the keys in ``rows`` and adds those that are new."""
        rows.select("sc", "mtms").write.parquet(f"{self.folder}/version={self._next_version():012d}")

    def read(self) -> DataFrame:
        """One row per key, as last written."""
        if self._next_version() == 1:
            return self.spark.createDataFrame([], ROW_DDL)
        stored = self.spark.read.schema(f"{ROW_DDL}, version BIGINT").parquet(self.folder)
        return stored.groupBy("sc").agg(F.max_by(F.struct("mtms"), "version").alias("row")).select("sc", "row.mtms")


class ConnectorKeyedStore:
    """A table of a database whose Spark connector replaces rows by key when it appends, as that for Cassandra does."""

    def __init__(self, data_format: str, options: Mapping[str, str]):
        self.data_format, self.options = data_format, dict(options)

    def upsert(self, rows: DataFrame) -> None:
        rows.select("sc", "mtms").write.format(self.data_format).options(**self.options).mode("append").save()
