"""Ordered scans within groups that stay balanced when one group is huge.

A plain ``Window.partitionBy(group)`` sends each group to one task, so a group
holding a third of the rows would hold a third of the job.  These scans
instead range-partition the rows on ``(group, order)``: Spark samples the keys
and cuts even *chunks*, splitting a hot group across many of them.  Each chunk
is scanned on its own, and a small carry-in table adds what earlier chunks of
the same group contributed.  Only the first group of a chunk can continue from
an earlier chunk, so the carry-in table has at most one row per chunk and is
safe to broadcast.

The chunked rows are checkpointed to the session's shared checkpoint folder so
that chunk numbers stay fixed if a stage is recomputed after an executor loss.

When the last order column is an integer unique within its group (an offset,
a record id), chunks can instead be cut arithmetically: ``tail div span``
bounds every chunk to ``span`` rows without sampling.  Chunk numbers are then
a pure function of the row, nothing needs checkpointing, and the rows cross
one shuffle (by group and chunk) instead of two.  Sparse integers can leave a
chunk for every row, so carries are then added up in two levels: within
stretches of chunks, and over the stretches of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.workspace import checkpoint_root

CHUNK = "_chunk"

# Rows per chunk: large enough that few groups span chunks, small enough for one task.
DEFAULT_SPAN = 4_000_000
# Arithmetic chunks per stretch: one task adds up the carries of a stretch, or of all stretches of a group.
STRETCH = 1 << 20


def _chunked(df: DataFrame, keys: Sequence[str], num_chunks: int | None, most_rows: int | None = None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    if not num_chunks:
        # Enough chunks for all cores, and more where they would hold too many rows.
        cores = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
        num_chunks = max(cores, -(-(df.count() if most_rows is None else most_rows) // DEFAULT_SPAN))
    # An explicit partition count keeps adaptive execution from merging chunks.
    ranged = df.repartitionByRange(num_chunks, *keys).withColumn(CHUNK, F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def _with_carry(
    chunked: DataFrame,
    group: Sequence[str],
    per_chunk: Column,
    carry: Column,
    both: Callable[[Column, Column], Column],
    name: str,
    bounded: bool,
) -> DataFrame:
    """Joins the contribution of earlier chunks of the same group, as column ``name``.

    ``carry`` joins the parts of any number of chunks, ``both`` two such results of which one can be null.
    """
    summary = chunked.groupBy(CHUNK, *group).agg(per_chunk.alias("_part"))

    def earlier(by: Sequence[str], order: str) -> Column:
        return carry.over(Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    if not bounded:
        # Arithmetic chunks: the carried table is not bounded by a chunk count, so it is joined,
        # not broadcast.  Joining on (chunk, group) leaves the rows partitioned as the scan needs.
        stretch = F.col(CHUNK).withField("_t", F.expr(f"{CHUNK}._t div {STRETCH}"))
        summary = summary.withColumn("_stretch", stretch)
        stretches = summary.groupBy("_stretch", *group).agg(carry.alias("_part"))
        stretches = stretches.select("_stretch", *group, earlier(group, "_stretch").alias("_before"))
        carried = summary.withColumn("_within", earlier(["_stretch", *group], CHUNK)).join(stretches, ["_stretch", *group])
        carried = carried.select(CHUNK, *group, both(F.col("_before"), F.col("_within")).alias(name))
        return chunked.join(carried.where(F.col(name).isNotNull()), [CHUNK, *group], "left")
    carried = summary.withColumn(name, earlier(group, CHUNK)).where(F.col(name).isNotNull()).drop("_part")
    aliases = [f"_g{i}" for i in range(len(group))]
    carried = carried.select(F.col(CHUNK).alias("_c"), *[F.col(c).alias(a) for c, a in zip(group, aliases)], name)
    cond = (chunked[CHUNK] == carried["_c"]) & reduce(
        lambda a, b: a & b, [chunked[c].eqNullSafe(carried[a]) for c, a in zip(group, aliases)]
    )
    # At most one carried group per range chunk, so the broadcast is bounded by the chunk count.
    return chunked.join(F.broadcast(carried), cond, "left").drop("_c", *aliases)


def _spanned(df: DataFrame, order: Sequence[str], span: int) -> DataFrame:
    """Adds the chunk of each row: the leading order columns and the integer tail divided by ``span``."""
    *lead, tail = order
    tail_chunk = F.expr(f"`{tail}` div {int(span)}")
    return df.withColumn(CHUNK, F.struct(*[F.col(c) for c in lead], tail_chunk.alias("_t")))


def positions_within_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    pos_col: str = "pos",
    num_chunks: int | None = None,
    most_rows: int | None = None,
    integer_tail: bool = False,
    span: int = DEFAULT_SPAN,
) -> DataFrame:
    """Adds the 0-based place (bigint) of each row within its group, in ``order``.

    ``order`` must be unique within a group for the numbering to be stable.
    With ``integer_tail`` the last order column must be an integer unique
    within the group and the leading ones, and the group columns non-null;
    chunks are then cut by ``span``.  Otherwise the number of chunks follows from
    the row count; ``most_rows``, an upper bound of it, saves counting.
    """
    chunked = _spanned(df, order, span) if integer_tail else _chunked(df, [*group, *order], num_chunks, most_rows)
    with_carry = _with_carry(chunked, group, F.count(F.lit(1)), F.sum("_part"), lambda a, b: F.coalesce(a + b, a, b), "_carry", not integer_tail)
    local = Window.partitionBy(CHUNK, *group).orderBy(*order)
    pos = F.row_number().over(local).cast("bigint") - 1 + F.coalesce(F.col("_carry"), F.lit(0))
    return with_carry.withColumn(pos_col, pos).drop(CHUNK, "_carry")


def max_before_within_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    out_col: str,
    num_chunks: int | None = None,
    integer_tail: bool = False,
    span: int = DEFAULT_SPAN,
) -> DataFrame:
    """Adds the greatest ``value`` among earlier rows of the same group (null for the first).

    ``integer_tail`` and ``span`` are as for :func:`positions_within_groups`.
    """
    chunked = _spanned(df, order, span) if integer_tail else _chunked(df, [*group, *order], num_chunks)
    with_carry = _with_carry(chunked, group, F.max(value), F.max("_part"), F.greatest, "_carry", not integer_tail)
    local = Window.partitionBy(CHUNK, *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.max(value).over(local), F.col("_carry"))
    return with_carry.withColumn(out_col, before).drop(CHUNK, "_carry")
