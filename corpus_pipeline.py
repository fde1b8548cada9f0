"""Prepares a training corpus: five stages, each written as Parquet and read back by the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm.benchmark_leaks import find_leaks
from seriesflow.llm.exact_duplicates import exact_duplicates
from seriesflow.llm.languages import UNKNOWN, fit_languages, identify_languages
from seriesflow.llm.mixing import mix_sources
from seriesflow.llm.near_duplicates import near_duplicates
from seriesflow.llm.texts import Tables, read_table

#: Texts below this share of probability for their best language are rejected.
LEAST_SCORE = 0.4
#: Documents whose shingles have this similarity in percent, or more, are near-duplicates.
SIMILAR = 80


def _chosen(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """One row of ``docs`` for each id in ``kept``; rows without an id are left out."""
    return docs.join(kept.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])


def languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps texts written in a language that can be told, learned from the labelled documents themselves."""
    found = identify_languages(docs, fit_languages(docs.select("doc_id", "text", "lang")))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(*docs.columns)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the row with the largest id of each group of equal texts."""
    return _chosen(docs, exact_duplicates(docs).where("kept"))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    return _chosen(docs, near_duplicates(docs, SIMILAR).where("kept"))


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that hold no passage of the benchmark."""
    return find_leaks(docs, read_table(spark, sf_dir, "benchmark")).where("not contaminated").select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Samples documents so that sources, languages and topics reach their target shares; adds the weights."""
    return mix_sources(docs).where("selected").drop("selected")


STAGES = [
    ("language identification", languages),
    ("exact deduplication", exact_copies),
    ("near deduplication", near_copies),
    ("benchmark decontamination", benchmark_passages),
    ("source mixing", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    tables, docs = Tables(spark, "corpus-pipeline"), read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = tables.keep(stage(spark, docs, sf_dir))
    return docs
