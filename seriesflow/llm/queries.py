"""The text operators applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm.benchmark_leaks import find_leaks
from seriesflow.llm.exact_duplicates import exact_duplicates
from seriesflow.llm.language_model import fit_language_model, score_texts
from seriesflow.llm.languages import fit_languages, identify_languages
from seriesflow.llm.licenses import scan_licenses
from seriesflow.llm.mixing import mix_sources
from seriesflow.llm.near_duplicates import near_duplicates
from seriesflow.llm.page_text import extract_texts
from seriesflow.llm.quality import fit_quality, score_quality
from seriesflow.llm.repeated_passages import remove_repeated_passages
from seriesflow.llm.texts import Tables, read_table, remainder


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id that stays of its group of equal texts."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id of its group of near-duplicates."""
    return near_duplicates(read_table(spark, folder, "documents"))


#: One document in so many is left out of training, and from this score on a text counts as good.
FOLDS, GOOD = 5, 0.3


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    held_out = remainder(F.col("doc_id"), FOLDS) == 0
    network = fit_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), network).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels outside the held-out fold."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = remainder(F.col("doc_id"), FOLDS) == 0
    model = fit_quality(docs, labels.where(~held_out).select("doc_id", F.col("quality").cast("int").alias("label")))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark passages found in it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id", "contaminated", "leaks")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of over 50 words that an earlier one holds."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).withColumn("n_removed", F.size("removed"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its calibrated probability of being sampled, and whether it is."""
    return mix_sources(read_table(spark, folder, "documents")).drop("text", "source", "lang", "n_chars")


#: One document in so many is left out when the language model is trained.
MODEL_FOLDS, MODEL_HELD_OUT = 7, 2


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability by word counts and by the language model."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    held_out = remainder(F.col("doc_id"), MODEL_FOLDS) == MODEL_HELD_OUT
    tables = Tables(spark, "language-model")
    model = fit_language_model(tables, docs.where(~held_out).select("body"))
    scores = score_texts(tables, docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_texts(read_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licences that its text or its lines state."""
    return scan_licenses(read_table(spark, folder, "documents"))
