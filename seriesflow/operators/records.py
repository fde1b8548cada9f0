"""Staged typed MTM records: validation, text forms and Avro encoding.

A staged record is ``record_id, job_id, sc, date, mtms``; a record loaded
twice appears as identical rows with the same ``record_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.avro import encode_key, encode_value
from seriesflow.functions.vectors import render_key, render_vector



def _rules() -> list[tuple[str, Column]]:
    """Required-field rules, checked in this order; the first failure is the reason."""
    return [
        ("job_id is null", F.col("job_id").isNull()),
        ("sc is null", F.col("sc").isNull()),
        ("date is null", F.col("date").isNull()),
        ("mtms is null", F.col("mtms").isNull()),
        ("mtms has a null element", F.exists(F.col("mtms"), lambda x: x.isNull())),
    ]


def rejection_reason() -> Column:
    """The first violated rule of a record, or null when it is valid."""
    reason = F.lit(None).cast("string")
    for name, failed in reversed(_rules()):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def validate_records(records: DataFrame) -> DataFrame:
    """Adds ``reason``; valid records have a null reason."""
    return records.withColumn("reason", rejection_reason())


def valid_staged(records: DataFrame) -> DataFrame:
    return validate_records(records).where(F.col("reason").isNull()).drop("reason")


def rejected_staged(records: DataFrame) -> DataFrame:
    return validate_records(records).where(F.col("reason").isNotNull())


def encode_records(records: DataFrame) -> DataFrame:
    """Adds ``key`` and ``value`` datum bytes; either is null when its fields are incomplete."""
    return records.withColumns(
        {
            "key": encode_key(F.col("job_id"), F.col("sc")),
            "value": encode_value(F.col("date"), F.col("mtms")),
        }
    )


def render_vectors(records: DataFrame) -> DataFrame:
    return records.select("record_id", render_vector(F.col("mtms")).alias("mtms_text"))


def render_keys(records: DataFrame) -> DataFrame:
    return records.select("record_id", render_key(F.col("sc")).alias("sc_text"))
