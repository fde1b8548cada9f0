"""Reproducible load-test series.

Each key (job_id, sc) expands to one record per date 1..76, each with a vector
of uniform doubles in [0, 1).  Values come from ``md5`` of the seed and the
record's position, not from a random generator, so a rerun gives the same
table whatever the partitioning.  A double is the first 13 hex digits of
``md5("<seed>:<key>:<date>:<index>")`` divided by 2^52, where ``<key>`` is
``<job_id>:<sc>`` or a key index; seed 42, key 0, date 1, index 0 gives
0.9851114812961723.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DATES = 76
WIDTH = 2
_TWO_POW_52 = float(2**52)


def _unit_double(text: Column) -> Column:
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double") / F.lit(_TWO_POW_52)


def _signed_long(hex16: Column) -> Column:
    high = F.conv(F.substring(hex16, 1, 8), 16, 10).cast("bigint")
    low = F.conv(F.substring(hex16, 9, 8), 16, 10).cast("bigint")
    return F.shiftleft(high, 32).bitwiseOR(low)


def generate_series(
    keys: DataFrame, seed: int = 42, dates: int = DATES, width: int = WIDTH, key_col: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """``job_id, sc, date, mtms`` for every key in ``keys`` and every date 1..``dates``.

    The hashed text names the key by ``key_col`` when given (such as the key's
    index from :func:`generate_keys`), otherwise by ``<job_id>:<sc>``.  Columns of ``keys`` in ``keep`` are kept.
    """
    key_text = F.col(key_col).cast("string") if key_col else F.concat_ws(":", F.col("job_id"), F.col("sc").cast("string"))
    expanded = keys.select(
        "job_id", "sc", *keep, key_text.alias("_key"), F.explode(F.sequence(F.lit(1), F.lit(dates))).alias("date")
    )
    prefix = F.concat_ws(":", F.lit(str(seed)), F.col("_key"), F.col("date").cast("string"))
    mtms = F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)), lambda i: _unit_double(F.concat_ws(":", prefix, i.cast("string")))
    )
    return expanded.withColumn("mtms", mtms).drop("_key")


def generate_keys(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """``n`` keys (``key`` 0..n-1) with UUID-shaped job ids and signed 64-bit scenario keys from ``md5``."""
    ids = spark.range(n)
    job_hash = F.md5(F.concat_ws(":", F.lit("job"), F.lit(str(seed)), F.col("id").cast("string")))
    job_id = F.concat_ws(
        "-",
        F.substring(job_hash, 1, 8),
        F.substring(job_hash, 9, 4),
        F.substring(job_hash, 13, 4),
        F.substring(job_hash, 17, 4),
        F.substring(job_hash, 21, 12),
    )
    sc_hash = F.md5(F.concat_ws(":", F.lit("sc"), F.lit(str(seed)), F.col("id").cast("string")))
    return ids.select(F.col("id").alias("key"), job_id.alias("job_id"), _signed_long(sc_hash).alias("sc"))
