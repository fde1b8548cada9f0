"""Decoding topic messages into typed MTM records, and setting aside the rest.

A message is *valid* when both its key and its value decode.  Invalid messages
are never dropped silently: :func:`quarantined` keeps their bytes and a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.avro import decode_key, decode_value, key_is_valid, value_is_valid

INVALID_KEY = "invalid key"
INVALID_VALUE = "invalid value"
INVALID_BOTH = "invalid key and value"


def _reason(key_ok: Column, value_ok: Column) -> Column:
    return (
        F.when(key_ok & value_ok, F.lit(None).cast("string"))
        .when(value_ok, F.lit(INVALID_KEY))
        .when(key_ok, F.lit(INVALID_VALUE))
        .otherwise(F.lit(INVALID_BOTH))
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Adds ``job_id, sc, date, mtms`` and ``error`` to every message.

    Fields of an undecodable key or value are null and ``error`` names which
    side failed; ``error`` is null for a valid message.  Rows are never
    removed.  Both decoders run in one Arrow pass over each batch.
    """
    decoded = messages.withColumns({"_k": decode_key(F.col("key")), "_v": decode_value(F.col("value"))})
    return decoded.withColumns(
        {
            "job_id": F.col("_k.job_id"),
            "sc": F.col("_k.sc"),
            "date": F.col("_v.date"),
            "mtms": F.col("_v.mtms"),
            "error": _reason(F.col("_k").isNotNull(), F.col("_v").isNotNull()),
        }
    ).drop("_k", "_v")


def valid_records(messages: DataFrame) -> DataFrame:
    """Decoded valid messages with their envelope columns other than key and value bytes."""
    decoded = decode_messages(messages)
    return decoded.where(F.col("error").isNull()).drop("error", "key", "value")


def keyed_valid_messages(messages: DataFrame) -> DataFrame:
    """Valid messages with ``job_id`` and ``sc``; values are checked but stay bytes."""
    checked = messages.withColumns({"_k": decode_key(F.col("key")), "_v": value_is_valid(F.col("value"))})
    valid = checked.where(F.col("_k").isNotNull() & F.col("_v"))
    return valid.withColumns({"job_id": F.col("_k.job_id"), "sc": F.col("_k.sc")}).drop("_k", "_v", "key")


def decode_values(messages: DataFrame) -> DataFrame:
    """Adds ``date, mtms`` and ``value_ok`` from the value alone; the key is not read."""
    decoded = messages.withColumn("_v", decode_value(F.col("value")))
    return decoded.withColumns(
        {"date": F.col("_v.date"), "mtms": F.col("_v.mtms"), "value_ok": F.col("_v").isNotNull()}
    ).drop("_v")


def decode_keys(messages: DataFrame) -> DataFrame:
    """Adds ``job_id, sc`` and ``key_ok`` from the key alone."""
    decoded = messages.withColumn("_k", decode_key(F.col("key")))
    return decoded.withColumns(
        {"job_id": F.col("_k.job_id"), "sc": F.col("_k.sc"), "key_ok": F.col("_k").isNotNull()}
    ).drop("_k")


def quarantined(decoded: DataFrame) -> DataFrame:
    """Invalid messages of a decoded table: position, stored bytes and reason."""
    return decoded.where(F.col("error").isNotNull()).select(
        "topic", "partition", "offset", "key", "value", F.col("error").alias("reason")
    )


def invalid_messages(messages: DataFrame) -> DataFrame:
    """Undecodable messages with their position, stored bytes and reason.

    Only validity is checked, so no fields are built: cheaper than
    :func:`decode_messages` when the valid messages are not needed.
    """
    checked = messages.withColumns({"_k": key_is_valid(F.col("key")), "_v": value_is_valid(F.col("value"))})
    return checked.where(~(F.col("_k") & F.col("_v"))).select(
        "topic", "partition", "offset", "key", "value", _reason(F.col("_k"), F.col("_v")).alias("reason")
    )


def invalid_values(messages: DataFrame) -> DataFrame:
    """Messages whose value does not decode (the key is not looked at), with their bytes."""
    return messages.where(~value_is_valid(F.col("value"))).select(
        "topic", "partition", "offset", "key", "value", F.lit(INVALID_VALUE).alias("reason")
    )


def flatten_records(valid: DataFrame) -> DataFrame:
    """Scenario key, date and vector of each valid message; ``job_id`` is dropped."""
    return valid.select("sc", "date", "mtms")
