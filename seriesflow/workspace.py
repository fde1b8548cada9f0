"""Where jobs keep their tables, checkpoints and stores.

Everything a job writes lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so it survives the loss of any executor.  Only a
local session without that setting (a test or a laptop run) gets a fresh
temporary folder; on a cluster the setting is required.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        # A local session without the setting gets a folder of its own; the setting itself is a
        # start-up option, so the folder is registered with the context instead.
        root = tempfile.mkdtemp(prefix="seriesflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, under the checkpoint root."""
    safe = re.sub(r"[^A-Za-z0-9_.-]", "_", job)
    return f"{checkpoint_root(spark)}/seriesflow/{safe}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def configure(spark: SparkSession) -> SparkSession:
    """Session settings the jobs rely on: adaptive execution with skew handling.

    No job depends on the session time zone: zone-free values are built from
    text and times from topics are compared as instants.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark
