"""Health reports over topics: replays, gaps, completeness, ordering, lag and skew.

Counts that need distinct values are written as two aggregation levels (first
on the finer key, then on the report key) rather than ``countDistinct``, so
each level combines rows map-side and no single hot key lands on one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.functions.vectors import count_infinite, count_nan
from seriesflow.operators.ordered import max_before_within_groups
from seriesflow.sources.topics import POSITION, small_side

FIRST_DATE = 1
LAST_DATE = 76
SERIES_LENGTH = LAST_DATE - FIRST_DATE + 1


def offset_bitmaps(topics: Sequence[DataFrame]) -> DataFrame:
    """Delivered rows and a bitmap of the offsets in each run of 32,768 offsets of a partition.

    A replayed offset sets the same bit again, so the bits count messages, and
    the shuffle carries one bit per message instead of one row.
    """
    rows = reduce(DataFrame.unionByName, [t.select(*POSITION) for t in topics])
    return rows.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bits"),
        F.count(F.lit(1)).alias("rows"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


def partition_offset_summary(topics: Sequence[DataFrame]) -> DataFrame:
    """Per (topic, partition): delivered rows, messages, replays, offset range and gaps."""
    summary = offset_bitmaps(topics).groupBy("topic", "partition").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.bitmap_count("bits")).alias("messages"),
        F.min("min_offset").alias("min_offset"),
        F.max("max_offset").alias("max_offset"),
    )
    return summary.select(
        "topic",
        "partition",
        "rows",
        "messages",
        (F.col("rows") - F.col("messages")).alias("replayed"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
    )


def series_completeness(records: DataFrame) -> DataFrame:
    """Per (job_id, sc): whether the series holds each date 1..76 exactly once and nothing else.

    ``records`` are distinct valid messages with ``job_id, sc, date``.
    """
    in_range = F.col("date").between(FIRST_DATE, LAST_DATE)
    per_date = records.groupBy("job_id", "sc", "date").agg(
        F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")
    )
    series = per_date.groupBy("job_id", "sc").agg(
        F.sum("_n").alias("messages"),
        F.count(F.when(in_range, F.lit(1))).alias("dates"),
        F.coalesce(F.sum(F.when(in_range, F.col("_n"))), F.lit(0)).alias("_in_range"),
        F.coalesce(F.sum(F.when(~in_range, F.col("_n"))), F.lit(0)).alias("out_of_range"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
    )
    return series.select(
        "job_id",
        "sc",
        "messages",
        "dates",
        (F.lit(SERIES_LENGTH) - F.col("dates")).alias("missing"),
        (F.col("_in_range") - F.col("dates")).alias("repeated"),
        "out_of_range",
        (
            (F.col("dates") == SERIES_LENGTH)
            & (F.col("_in_range") == F.col("dates"))
            & (F.col("out_of_range") == 0)
        ).alias("complete"),
        "first_ts",
        "last_ts",
    )


def job_progress_summary(records: DataFrame) -> DataFrame:
    """Per job_id: scenarios sent, messages, first and last create time, complete series."""
    series = series_completeness(records)
    return series.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("scenarios"),
        F.sum("messages").alias("messages"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count(F.when(F.col("complete"), F.lit(1))).alias("complete"),
    )


def out_of_order_dates(records: DataFrame) -> DataFrame:
    """Messages whose date is below a date sent earlier under the same key bytes.

    ``records`` are distinct valid messages still holding their ``key`` bytes;
    keys are compared within one topic partition, in offset order.
    """
    scanned = max_before_within_groups(
        records.select("topic", "partition", "offset", "key", "job_id", "sc", "date"),
        ["topic", "partition", "key"],
        ["offset"],
        "date",
        "prior_max_date",
        integer_tail=True,
    )
    return scanned.where(F.col("date") < F.col("prior_max_date")).select(
        "topic", "partition", "offset", "job_id", "sc", "date", "prior_max_date"
    )


def late_create_times(messages: DataFrame) -> DataFrame:
    """Messages created before some lower offset of their partition, with the lag in microseconds."""
    scanned = max_before_within_groups(
        messages.select(*POSITION, "timestamp"), ["topic", "partition"], ["offset"], "timestamp", "_prior",
        integer_tail=True,
    )
    late = scanned.where(F.col("timestamp") < F.col("_prior"))
    return late.select(
        *POSITION,
        "timestamp",
        (F.unix_micros("_prior") - F.unix_micros("timestamp")).alias("lag_us"),
    )


def _bits_from(bits: Column, position: Column) -> Column:
    """Set bits of a bitmap at or after ``position``: those of later bytes, and the rest of the byte that holds it."""
    byte = (position / 8).cast("int")
    own = F.conv(F.hex(F.substring(bits, byte + 1, F.lit(1))), 16, 10).cast("int")
    rest = F.bit_count(F.call_function("shiftright", own, (position % 8).cast("int")))
    return F.bitmap_count(F.substring(bits, byte + 2, F.length(bits))) + rest


def consumer_lag(topics: Sequence[DataFrame], offsets: DataFrame) -> DataFrame:
    """Per committed position: end of its partition and messages at or after the commit.

    Commits meet the bitmaps of their partition's offsets, not its messages.
    The commit table holds one row per group and partition; it is broadcast
    after a size check.
    """
    commits = offsets.select("group_id", "topic", "partition", "committed_offset")
    start = F.greatest("committed_offset", F.lit(0))
    own = F.bitmap_bucket_number(start)
    unread = (
        F.when(F.col("bucket") > own, F.bitmap_count("bits"))
        .when(F.col("bucket") == own, _bits_from(F.col("bits"), F.bitmap_bit_position(start)))
    )
    read = (
        offset_bitmaps(topics)
        .join(small_side(commits.distinct()), ["topic", "partition"])
        .groupBy(*commits.columns)
        .agg((F.max("max_offset") + 1).alias("end_offset"), F.sum(unread).alias("lag"))
    )
    a, b = commits.alias("a"), read.alias("b")
    same = reduce(Column.__and__, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in commits.columns])
    return a.join(b, same, "left").select("a.*", "b.end_offset", F.coalesce("b.lag", F.lit(0)).alias("lag"))


def hot_scenario_keys(records: DataFrame, k: int = 10) -> DataFrame:
    """The k scenario keys with the most messages, ties to the smaller key, with their share."""
    counts = records.groupBy("sc").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    top = counts.orderBy(F.desc("n"), F.asc("sc")).limit(k)
    # At most k rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("sc"))).cast("int"))
    return ranked.select("rank", "sc", "n", (F.col("n") / total).alias("share"))


def shared_scenario_jobs(records: DataFrame) -> DataFrame:
    """Scenario keys sent by two or more distinct job ids (byte for byte), with their messages."""
    per_job = records.groupBy("sc", "job_id").agg(F.count(F.lit(1)).alias("_n"))
    per_sc = per_job.groupBy("sc").agg(F.count(F.lit(1)).alias("jobs"), F.sum("_n").alias("messages"))
    return per_sc.where(F.col("jobs") >= 2)


def vector_length_profile(lengths: DataFrame) -> DataFrame:
    """Messages per (topic, vector length); ``lengths`` has one row per message with ``topic, length``."""
    return lengths.groupBy("topic", "length").agg(F.count(F.lit(1)).alias("n"))


def nonfinite_values(records: DataFrame) -> DataFrame:
    """Valid messages whose vector holds NaN or an infinity, with the counts of each."""
    counted = records.select(
        *POSITION, "sc", "date", count_nan(F.col("mtms")).alias("n_nan"), count_infinite(F.col("mtms")).alias("n_inf")
    )
    return counted.where((F.col("n_nan") > 0) | (F.col("n_inf") > 0))


def approx_distinct_per_topic(records: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct sc and job_id per topic from mergeable HLL sketches.

    With ``lg_k = 14`` the relative standard error is under 1%, and small
    counts are kept exactly in the sketch's list mode.  Replays do not change
    a distinct count, so no de-duplication is needed.  Job ids are sketched by their hash, as
    sketches leave out empty strings; a null id is no job.
    """
    return records.groupBy("topic").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("sc", lg_k)).alias("n_sc"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("job_id").isNotNull(), F.xxhash64("job_id")), lg_k)).alias("n_jobs"),
    )


def approx_first_value_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per date: count and approximate 1%, 50% and 99% quantiles of each vector's first finite value."""
    first = F.get(F.col("mtms"), 0)
    finite = first.isNotNull() & ~F.isnan(first) & (F.abs(first) != F.lit(float("inf")))
    values = records.select("date", first.alias("x")).where(finite)
    q = F.percentile_approx("x", [0.01, 0.5, 0.99], accuracy)
    agg = values.groupBy("date").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("date", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["q01", "q50", "q99"])])
