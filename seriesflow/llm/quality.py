"""Text quality by attention over passages (multiple-instance learning), trained in NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.texts import drawn, map_batches

#: Bytes in a passage, and sizes of its encoding and of the attention's inner layer.
PASSAGE, HIDDEN, INNER = 512, 32, 16
#: Labelled documents to train on at most, passages taken from each, and training steps.
SAMPLE, BAG, STEPS = 4_000, 8, 600
#: Passages encoded at once.
AT_ONCE = 4_096


def passages(text: bytes | None) -> list[bytes]:
    """The whole text in passages of fixed length; an empty text is one empty passage."""
    text = text or b""
    return [text[i : i + PASSAGE] for i in range(0, max(1, len(text)), PASSAGE)]


def features(parts: list[bytes]) -> np.ndarray:
    """For each passage: the root of each byte's share, its length, and the share of four-byte runs that are new in it."""
    x = np.zeros((len(parts), PASSAGE), np.uint8)
    sizes = np.array([len(p) for p in parts])
    for row, part in zip(x, parts, strict=True):
        row[: len(part)] = np.frombuffer(part, np.uint8)
    counts = np.bincount((np.arange(len(x))[:, None] * 256 + x).reshape(-1), minlength=256 * len(x)).reshape(-1, 256).astype(np.float32)
    counts[:, 0] -= PASSAGE - sizes
    runs = x.astype(np.uint32)
    runs = np.sort(runs[:, :-3] | runs[:, 1:-2] << 8 | runs[:, 2:-1] << 16 | runs[:, 3:] << 24, axis=1)
    fresh = (np.diff(runs, axis=1) != 0).sum(axis=1) / np.maximum(sizes, 1)
    return np.hstack([np.sqrt(counts / np.maximum(sizes, 1)[:, None]), (sizes / PASSAGE)[:, None], fresh[:, None]]).astype(np.float32)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class PassageAttention:
    """Encodes passages, weighs them by a learned gate and scores the weighted mean."""

    def __init__(self, n_features: int):
        rng = np.random.default_rng(17)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.p = {"W": draw(n_features, HIDDEN), "b": np.zeros(HIDDEN, np.float32), "V": draw(HIDDEN, INNER), "U": draw(HIDDEN, INNER),
                  "a": draw(INNER), "c": draw(HIDDEN), "d": np.zeros(1, np.float32)}

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        """The passages' encodings, both factors of the gate and the attention before it is normalised."""
        h = np.tanh(x @ self.p["W"] + self.p["b"])
        t, g = np.tanh(h @ self.p["V"]), _sigmoid(h @ self.p["U"])
        return h, t, g, (t * g) @ self.p["a"]

    def score(self, x: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Scores of documents whose passages begin at the rows ``starts`` of ``x``."""
        parts = [self.encode(x[i : i + AT_ONCE]) for i in range(0, len(x), AT_ONCE)]
        h, e = np.vstack([p[0] for p in parts]), np.concatenate([p[3] for p in parts])
        weight = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), np.diff(np.append(starts, len(e)))))
        return _sigmoid(np.add.reduceat(weight * (h @ self.p["c"]), starts) / np.add.reduceat(weight, starts) + self.p["d"])

    def fit(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> None:
        """Adam on the cross-entropy of the labels ``y``; ``x`` is documents x passages x features, ``mask`` marks real passages."""
        rng, p = np.random.default_rng(19), self.p
        m, v = {k: np.zeros_like(q) for k, q in p.items()}, {k: np.zeros_like(q) for k, q in p.items()}
        for step in range(1, STEPS + 1):
            rows = rng.integers(0, len(x), 128)
            part, real = x[rows], mask[rows]
            h, t, g, e = self.encode(part)
            e = np.where(real, e, -np.inf)
            w = np.exp(e - e.max(axis=1, keepdims=True))
            w /= w.sum(axis=1, keepdims=True)
            z = np.einsum("np,nph->nh", w, h)
            error = (_sigmoid(z @ p["c"] + p["d"]) - y[rows]) / len(rows)
            dz = error[:, None] * p["c"]
            dw = np.einsum("nh,nph->np", dz, h)
            de = w * (dw - (w * dw).sum(axis=1, keepdims=True))
            dt, dg = de[..., None] * p["a"] * g * (1 - t**2), de[..., None] * p["a"] * t * g * (1 - g)
            dh = (w[..., None] * dz[:, None] + dt @ p["V"].T + dg @ p["U"].T) * (1 - h**2)
            grads = {"W": np.einsum("npf,nph->fh", part, dh, optimize=True), "b": dh.sum(axis=(0, 1)), "V": np.einsum("nph,npi->hi", h, dt, optimize=True),
                     "U": np.einsum("nph,npi->hi", h, dg, optimize=True), "a": np.einsum("np,npi->i", de, t * g), "c": error @ z, "d": error.sum(keepdims=True)}
            for k, grad in grads.items():
                m[k] = 0.9 * m[k] + 0.1 * grad
                v[k] = 0.999 * v[k] + 0.001 * grad**2
                p[k] = (p[k] - 0.01 * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)


def _bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        bags = []
        for text in batch["body"]:
            parts = passages(text)
            bags.append([parts[i] for i in np.unique(np.linspace(0, len(parts) - 1, min(BAG, len(parts))).astype(int))])
        yield pd.DataFrame({"label": batch["label"], "h": batch["h"], "bag": bags})


def fit_quality(docs: DataFrame, labels: DataFrame) -> PassageAttention | None:
    """Trains on about ``SAMPLE`` labelled documents, drawn by a hash of their ids, and ``BAG`` passages spread over each.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1).  Null labels don't count; of labels repeated for an id the largest counts.
    Returns None without labelled documents.
    """
    chosen = labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = chosen.where(drawn(F.xxhash64("doc_id"), SAMPLE, chosen.count()))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("body")).join(F.broadcast(chosen), "doc_id").select("label", F.xxhash64("body").alias("h"), "body")
    taken = texts.mapInPandas(_bags, "label int, h long, bag array<binary>").toArrow().to_pandas().sort_values(["h", "label"], ignore_index=True)
    if not len(taken):
        return None
    sizes = taken["bag"].map(len).to_numpy()
    rows = features([bytes(p) for bag in taken["bag"] for p in bag])
    mask = np.arange(BAG) < sizes[:, None]
    x = np.zeros((len(taken), BAG, rows.shape[1]), np.float32)
    x[mask] = rows
    model = PassageAttention(rows.shape[1])
    model.fit(x, mask, taken["label"].to_numpy().astype(np.float32))
    return model


def score_quality(docs: DataFrame, model: PassageAttention | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each row, from all passages of the whole text and nothing else.

    Null texts count as empty.  Without a model each score is 0.5.
    """

    def scored(batch: pa.RecordBatch) -> tuple[None, list]:
        out, parts, starts = [np.zeros(0)], [], []
        for i, text in enumerate(batch.column("_body").to_pylist(), 1):
            starts.append(len(parts))
            parts += passages(text)
            if len(parts) >= AT_ONCE or i == len(batch):
                if model is None:
                    out.append(np.full(len(starts), 0.5))
                else:
                    x = np.vstack([features(parts[k : k + AT_ONCE]) for k in range(0, len(parts), AT_ONCE)])
                    out.append(model.score(x, np.array(starts)).astype(float))
                parts, starts = [], []
        return None, [np.concatenate(out)]

    return map_batches(docs.select("doc_id", F.col("text").cast("binary").alias("_body")), ["_body"], "score double", scored)
