"""Mixes sources, languages and topics to target shares by iterative proportional fitting."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce
from operator import mul

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.texts import Tables, map_batches

#: Cells (combinations of source, language and topic) that are fitted in memory at most.  Larger tables of cells are fitted by Spark.
CELLS = 50_000
NONE = "(none)"
#: Default targets are the margins' shares to this power: 1 leaves them, 0 makes them equal.
EVENNESS = 0.5
#: Share of all tokens to sample, and the seed of the draw.
SHARE, SEED = 0.5, 42
ROUNDS, TOLERANCE = 1_000, 1e-9
MARGINS = ("source", "language", "topic")


#: What tells contact details and legal notices, in lower case.
CONTACT = re.compile(rb"[a-z0-9]@[a-z0-9]")
LEGAL = (b"license ", b"licensed ", b"rights reserved", b"copyright")


def topic(text: bytes) -> str:
    """A coarse topic from what a text in lower case holds: tables, contact details, legal notices or prose."""
    if b" | " in text:
        return "tables"
    if b"@" in text and CONTACT.search(text):
        return "contacts"
    return "legal" if any(x in text for x in LEGAL) else "prose"


def _read(batch: pa.RecordBatch) -> tuple[None, list]:
    """Each text's number of words and its topic."""
    texts = [(x or b"").lower() for x in batch.column("text").cast(pa.binary()).to_pylist()]
    return None, [[len(x.split()) for x in texts], [topic(x) for x in texts]]


def rake(tokens: np.ndarray, members: list[np.ndarray], targets: list[np.ndarray]) -> np.ndarray:
    """Weights of the cells for which each margin's weighted tokens have its target shares.

    ``members`` holds each cell's place in each margin.  Margins are fitted in turn until nothing changes.  Where cells that would be
    needed are missing, the last fit stands.
    """
    weights = np.ones(len(tokens))
    for _ in range(ROUNDS):
        before = weights.copy()
        for place, target in zip(members, targets, strict=True):
            mass = np.bincount(place, weights * tokens, minlength=len(target))
            weights *= (target * tokens.sum() / np.where(mass > 0, mass, 1))[place]
        if np.abs(weights - before).max(initial=0) < TOLERANCE:
            break
    return weights


def inclusion(tokens: np.ndarray, weights: np.ndarray, share: float) -> np.ndarray:
    """Probabilities proportional to the weights, at most 1, that keep ``share`` of the tokens in expectation."""
    p = np.zeros(len(tokens))
    certain = np.zeros(len(tokens), bool)
    while len(tokens) and not certain.all():
        rest = (weights * tokens)[~certain].sum()
        p = np.where(certain, 1.0, weights * max(0.0, share * tokens.sum() - tokens[certain].sum()) / (rest or 1.0))
        if not (p > 1).any():
            break
        certain |= p > 1
    return np.minimum(p, 1.0)


def _in_memory(cells: DataFrame, columns: list[str], targets: Mapping[str, Mapping[str, float]], share: float) -> DataFrame:
    """``cells`` with the ``weight`` and ``probability`` of each."""
    found = cells.orderBy(*columns).toPandas()
    tokens = found["tokens"].to_numpy(float)
    members, goals = [], []
    for margin, c in zip(MARGINS, columns, strict=True):
        place, values = pd.factorize(found[c])
        mass = np.bincount(place, tokens, minlength=len(values))
        goal = np.array([targets[margin].get(v, 0.0) for v in values], float) if margin in targets else mass**EVENNESS * (mass > 0)
        members.append(place)
        goals.append(goal / (goal.sum() or 1.0))
    weights = rake(tokens, members, goals)
    found = found.assign(weight=weights, probability=inclusion(tokens, weights, share))[[*columns, "weight", "probability"]]
    schema = ", ".join(f"{c} string" for c in columns) + ", weight double, probability double"
    return F.broadcast(cells.sparkSession.createDataFrame(found.values.tolist(), schema))


def _in_tables(tables: Tables, cells: DataFrame, columns: list[str], targets: Mapping[str, Mapping[str, float]], share: float) -> DataFrame:
    """The same as ``_in_memory`` for any number of cells: a cell's weight is the product of one factor for each of its values."""
    total = float(cells.agg(F.sum("tokens")).first()[0])
    factors = {}
    for margin, c in zip(MARGINS, columns, strict=True):
        goals = cells.groupBy(c).agg(F.sum("tokens").alias("mass"))
        if margin in targets:
            wanted = cells.sparkSession.createDataFrame([(k, float(v)) for k, v in targets[margin].items()], f"{c} string, goal double")
            goals = goals.join(wanted, c, "left").select(c, F.coalesce("goal", F.lit(0.0)).alias("goal"))
        else:
            goals = goals.select(c, F.when(F.col("mass") > 0, F.pow("mass", F.lit(EVENNESS))).otherwise(0.0).alias("goal"))
        whole = goals.agg(F.sum("goal")).first()[0] or 1.0
        factors[c] = tables.keep(goals.select(c, (F.col("goal") * total / whole).alias("goal"), F.lit(1.0).alias(f"by_{c}"), F.lit(1.0).alias(f"was_{c}")))

    def weighted() -> DataFrame:
        out = cells
        for c in columns:
            out = out.join(factors[c].drop("goal"), c)
        now, before = (reduce(mul, [F.col(f"{x}_{c}") for c in columns]) for x in ("by", "was"))
        return out.select(*columns, "tokens", now.alias("weight"), F.abs(now - before).alias("change"))

    for _ in range(ROUNDS):
        for c in columns:
            mass, by = weighted().groupBy(c).agg(F.sum(F.col("weight") * F.col("tokens")).alias("mass")), F.col(f"by_{c}")
            step = F.col("goal") / F.when(F.col("mass") > 0, F.col("mass")).otherwise(1.0)
            factors[c] = tables.keep(factors[c].join(mass, c).select(c, "goal", (by * step).alias(f"by_{c}"), by.alias(f"was_{c}")))
        if weighted().agg(F.max("change")).first()[0] < TOLERANCE:
            break

    cells, scale, certain = tables.keep(weighted()), 0.0, F.lit(False)
    while True:
        sure = F.sum(F.when(certain, F.col("tokens")).otherwise(0))
        rest = F.sum(F.when(certain, 0.0).otherwise(F.col("weight") * F.col("tokens")))
        sure, rest = cells.agg(sure, rest).first()
        scale = max(scale, max(0.0, share * total - sure) / (rest or 1.0))
        above = F.col("weight") * scale > 1
        if cells.where(above & ~certain).isEmpty():
            break
        certain = above
    probability = F.when(certain, 1.0).otherwise(F.col("weight") * scale)
    return tables.keep(cells.select(*columns, "weight", probability.alias("probability")))


def mix_sources(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, share: float = SHARE, seed: int = SEED) -> DataFrame:
    """Draws documents so that the sampled tokens have the target shares of sources, languages and topics.

    Adds to ``docs``: ``tokens`` (words), ``mix_source``, ``mix_language`` and ``mix_topic`` (the groups), ``weight``,
    ``probability`` and ``selected``.  ``targets`` maps ``source``, ``language`` or ``topic`` to shares by value; missing values share
    nothing, and missing margins aim for their own shares to the power ``EVENNESS``.  Null values form a group.  A document is
    drawn by a hash of its id and ``seed``, so a repeated run draws the same.  Empty and null texts have no tokens but are drawn too.
    Columns with the added names are replaced.
    """
    tables = Tables(docs.sparkSession, "mixing")
    named = {"mix_source": F.coalesce("source", F.lit(NONE)), "mix_language": F.coalesce("lang", F.lit(NONE))}
    docs = docs.drop("tokens", "mix_topic", "weight", "probability", "selected").withColumns(named)
    columns, read = [f"mix_{m}" for m in MARGINS], "tokens long, mix_topic string"
    cells = map_batches(docs.select("text", *named), [], read, _read)
    cells = tables.keep(cells.groupBy(*columns).agg(F.sum("tokens").alias("tokens")))
    docs = map_batches(docs, [], read, _read)
    small = cells.count() <= CELLS
    fitted = _in_memory(cells, columns, targets or {}, share) if small else _in_tables(tables, cells, columns, targets or {}, share)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53) < F.col("probability")
    return docs.join(fitted, columns, "left").withColumn("selected", drawn)
