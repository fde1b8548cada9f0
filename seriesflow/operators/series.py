"""Grouping MTM records by scenario key: lists, counts, latest values and positions.

Records carry their arrival columns (``timestamp, topic, partition, offset``);
"later" means greater in that order, never a higher date.  Every aggregate
here is planned with a map-side partial step, so a hot scenario key (the base
case ``sc = 0`` is sent by every job) is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.vectors import render_key, render_vector
from seriesflow.operators.ordered import positions_within_groups
from seriesflow.sources.topics import ARRIVAL


def arrival(order: Sequence[str] = ARRIVAL) -> Column:
    return F.struct(*order)


def collect_series(records: DataFrame, key: str = "sc", order: Sequence[str] = ARRIVAL) -> DataFrame:
    """One row per key listing every rendered vector in arrival order, equal vectors kept.

    The list of a key is built from partial lists merged after the shuffle; a
    key's whole list is one output value, so its size is that key's traffic.
    """
    entries = F.collect_list(F.struct(*[F.col(c) for c in order], render_vector(F.col("mtms")).alias("t")))
    grouped = records.groupBy(key).agg(F.sort_array(entries).alias("_l"))
    return grouped.select(key, F.col("_l.t").alias("mtms"))


def count_written(records: DataFrame, key: str = "sc") -> DataFrame:
    """Vectors written per key."""
    return records.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def latest_per_key(
    records: DataFrame,
    keys: Sequence[str] = ("sc",),
    values: Sequence[str] = ("date", "mtms"),
    order: Sequence[str] = ARRIVAL,
) -> DataFrame:
    """The values of the latest record of each key.

    ``max_by`` keeps one candidate per key and partition before the shuffle,
    and replayed copies of a record cannot change the result, so no
    de-duplication is needed first.
    """
    latest = F.max_by(F.struct(*values), arrival(order)).alias("_v")
    return records.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def latest_per_series_date(records: DataFrame, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Latest rendered vector per (sc, date), so a table keyed this way keeps whole series."""
    latest = latest_per_key(records, ["sc", "date"], ["mtms"], order)
    return latest.select(
        render_key(F.col("sc")).alias("sc"), "date", render_vector(F.col("mtms")).alias("mtms")
    )


def explode_series(records: DataFrame, order: Sequence[str] = ARRIVAL, most_rows: int | None = None) -> DataFrame:
    """One row per record with its 0-based place within its key and the rendered vector.

    Equivalent to exploding the list of :func:`collect_series`, but computed
    without building the list, with a scan that splits hot keys.  ``most_rows``,
    an upper bound of the number of records, saves counting them.
    """
    narrow = records.select("sc", *order, render_vector(F.col("mtms")).alias("mtms"))
    placed = positions_within_groups(narrow, ["sc"], list(order), "pos", most_rows=most_rows)
    return placed.select("sc", F.col("pos").cast("int").alias("pos"), "mtms")


def collect_series_per_batch(records: DataFrame, batch_col: str = "batch_id", order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Per-batch lists: groups are formed inside each micro-batch and never across batches."""
    entries = F.collect_list(F.struct(*[F.col(c) for c in order], render_vector(F.col("mtms")).alias("t")))
    grouped = records.groupBy(batch_col, "sc").agg(F.sort_array(entries).alias("_l"))
    return grouped.select(batch_col, "sc", F.col("_l.t").alias("mtms"), F.size("_l").alias("n"))
