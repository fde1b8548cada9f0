"""Hard negatives for training on embeddings: close rows with another label, for each anchor and positive."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.texts import Tables, map_batches

#: Components are scored as whole numbers of this part of one.
SCALE = 256
#: Rows and anchors multiplied at once.
ROWS_AT_ONCE, ANCHORS_AT_ONCE = 4096, 512
#: Longer vectors could have scores whose hundredfold is beyond 64-bit integers.
LONGEST = 2.0**28
#: Up to here the products of doubles are exact integers.
EXACT = 2.0**53
PACK = "ids binary, labels binary, vectors binary"


def _matrix(column: pa.ListArray) -> np.ndarray:
    """Scaled whole components, one row each; short vectors end in zeros."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(float))
    return out


def _pack(rows: DataFrame, size: int, *extra: str) -> DataFrame:
    """Rows packed ``size`` at a time into byte strings, so that a join pairs blocks instead of rows.

    ``extra`` names columns of integer lists, equally long in all rows, that are packed too.
    """

    def pack(batch: pa.RecordBatch) -> tuple[np.ndarray, list]:
        vectors = _matrix(batch.column("embedding"))
        fits = np.flatnonzero(np.linalg.norm(vectors, axis=1) < LONGEST)
        numbers = [batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("vec_id", "label")]
        lists = [batch.column(c).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1) for c in extra]
        parts = [fits[i : i + size] for i in range(0, len(fits), size)]
        return np.zeros(len(parts), int), [[x[part].tobytes() for part in parts] for x in (*numbers, vectors, *lists)]

    added = PACK + "".join(f", {c} binary" for c in extra)
    return map_batches(rows.select("vec_id", "label", "embedding", *extra), ["vec_id", "label", "embedding", *extra], added, pack)


def _pairs(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Every block of anchors beside every block of rows."""
    return rows.crossJoin(anchors.select(*[F.col(c).alias(f"a_{c}") for c in anchors.columns]))


def _blocks(batch: pa.RecordBatch):
    """For each pair of blocks: ids of anchors and rows, whether their labels are equal, their scores, and the place in the batch."""
    for i in range(len(batch)):
        ids, labels, a_ids, a_labels = (np.frombuffer(batch.column(c)[i].as_py(), np.int64) for c in ("ids", "labels", "a_ids", "a_labels"))
        r, a = (np.frombuffer(batch.column(c)[i].as_py()).reshape(n, -1) for c, n in (("vectors", len(ids)), ("a_vectors", len(a_ids))))
        width = min(r.shape[1], a.shape[1])
        r, a = r[:, :width], a[:, :width]
        if np.linalg.norm(r, axis=1).max() * np.linalg.norm(a, axis=1).max() >= EXACT:
            r, a = r.astype(np.int64), a.astype(np.int64)
        yield a_ids, ids, a_labels[:, None] == labels, (a @ r.T).astype(np.int64), i


def _first(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` of each group: higher scores come first, then smaller ids."""
    order = np.lexsort((ids, -score, group))
    starts = np.flatnonzero(np.diff(group[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[rank < k]


def _joined(parts: list[tuple], n: int) -> list[np.ndarray]:
    return [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * n


def _best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The first ``k`` rows of each group over all blocks; each task cuts its own groups to ``k`` before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("_rank", rank).where(F.col("_rank") <= k).drop("_rank")


def _positives(pairs: DataFrame, k: int) -> DataFrame:
    """The first ``k`` other rows with each anchor's label, as ``positives`` in order."""

    def closest(batch: pa.RecordBatch) -> tuple[np.ndarray, list]:
        parts = []
        for a_ids, ids, same, scores, _ in _blocks(batch):
            same &= a_ids[:, None] != ids
            ranked = np.where(same, scores, np.iinfo(np.int64).min)
            if len(ids) > k:
                same &= ranked >= np.partition(ranked, -k, axis=1)[:, -k, None]
            a, r = np.nonzero(same)
            best = _first(a, scores[a, r], ids[r], k)
            parts.append((a_ids[a[best]], ids[r[best]], scores[a[best], r[best]]))
        new = _joined(parts, 3)
        return np.zeros(len(new[0]), int), [pa.array(x) for x in new]

    found = _best(map_batches(pairs, pairs.columns, "anchor_id long, vec_id long, score long", closest), ["anchor_id"], k)
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id", "score")))
    return found.groupBy("anchor_id").agg(ordered.alias("positives"))


def _slots(pairs: DataFrame, k: int, lowest: int, highest: int) -> DataFrame:
    """The first ``k`` rows of other labels in each anchor's slots.

    Slot ``i``, from 1, holds the scores up to the upper limit of positive ``i`` but above that of the next one.
    """

    def closest(batch: pa.RecordBatch) -> tuple[np.ndarray, list]:
        parts = []
        for a_ids, ids, same, scores, i in _blocks(batch):
            limits = np.frombuffer(batch.column("a_scores")[i].as_py(), np.int64).reshape(len(a_ids), -1)
            upper, lower = limits * highest // 100, -(-limits * lowest // 100)
            a, r = np.nonzero(~same & (scores <= upper.max(axis=1)[:, None]) & (scores >= lower.min(axis=1)[:, None]))
            score = scores[a, r]
            slot = (upper[a] >= score[:, None]).sum(axis=1)
            best = _first(a * (upper.shape[1] + 1) + slot, score, ids[r], k)
            parts.append((a_ids[a[best]], slot[best], ids[r[best]], score[best]))
        new = _joined(parts, 4)
        return np.zeros(len(new[0]), int), [pa.array(x) for x in new]

    return _best(map_batches(pairs, pairs.columns, "anchor_id long, slot long, vec_id long, score long", closest), ["anchor_id", "slot"], k)


def hard_negatives(
    embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95
) -> DataFrame:
    """For each anchor and positive, the closest rows of other labels that are not too close to be false negatives.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` is true for the rows to mine for.  A score is
    the inner product of components in whole 1/256, rounded down; higher scores come first, then smaller ids.
    An anchor's positives are its first ``positives`` other rows of the same label.  For each of them the first
    ``negatives`` rows of other labels count whose score is between ``lowest`` and ``highest`` percent of the positive's.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    The positives' upper limits cut an anchor's scores into slots that don't overlap.  Each block of rows keeps the first few of each
    slot, and a positive's window is answered by its own slot and those below it.

    Rows with a null id, label, vector or component, or with a component that is not finite, take no part, nor do vectors too
    long for 64-bit scores.  Vectors of different lengths are compared as if the shorter one ended in zeros.
    Of rows that repeat an id, the one with the smallest label and vector counts.  Other columns are ignored.
    """
    tables = Tables(embeddings.sparkSession, "hard-negatives")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    valid = valid.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), "embedding").alias("row"), anchors.alias("anchor"))
    rows = tables.keep(valid.groupBy("vec_id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor")).select("vec_id", "row.*", "anchor"))
    packed, chosen = tables.keep(_pack(rows, ROWS_AT_ONCE)), rows.where("anchor")

    near = tables.keep(_positives(_pairs(packed, tables.keep(_pack(chosen, ANCHORS_AT_ONCE))), positives))
    # Anchors with fewer positives repeat the last one's score; a slot between equal limits is empty.
    scores = F.array(*[F.coalesce(F.get("positives.score", F.lit(i)), F.element_at("positives.score", -1)) for i in range(positives)])
    limited = chosen.join(near.withColumnRenamed("anchor_id", "vec_id"), "vec_id").withColumn("scores", scores)
    found = _slots(_pairs(packed, tables.keep(_pack(limited, ANCHORS_AT_ONCE, "scores"))), negatives, lowest, highest)

    ordered = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id", "score", "slot")))
    windows = found.groupBy("anchor_id").agg(ordered.alias("found")).join(near, "anchor_id")
    windows = windows.select("anchor_id", "found", F.posexplode("positives").alias("place", "positive"))
    inside = lambda x: (x["slot"] > F.col("place")) & (x["score"] * 100 >= F.col("positive.score") * lowest) & (x["score"] * 100 <= F.col("positive.score") * highest)
    taken = windows.select("anchor_id", "positive", F.posexplode(F.slice(F.filter("found", inside), 1, negatives)).alias("rank", "negative"))
    return taken.select(
        "anchor_id", F.col("positive.vec_id").alias("positive_id"), (F.col("rank") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("negative.score").alias("negative_score"),
    )
