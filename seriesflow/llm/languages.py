"""Language identification with a convolutional network over bytes, trained in NumPy."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.texts import drawn, map_batches

#: Bytes in a window, widths of the filters and filters of each width.
WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 16
#: Labelled windows of each language to train on at most, the number of training steps, and the label of texts without a language.
SAMPLE, STEPS, UNKNOWN = 2_000, 1_500, "und"
#: Windows read at once, so that the filters' responses stay in the processor's cache.
AT_ONCE = 32


def windows(text: bytes) -> np.ndarray:
    """The whole text, A-Z in lower case, in windows of fixed length; zeros fill the last one."""
    data = np.frombuffer(text.lower(), np.uint8)
    out = np.zeros((max(1, -(-len(data) // WINDOW)), WINDOW), np.uint8)
    out.reshape(-1)[: len(data)] = data
    return out


class ByteNetwork:
    """``tables[j, b]`` holds what byte ``b`` at place ``j`` of a filter adds to each filter's response."""

    def __init__(self, labels: list[str], rng: np.random.Generator):
        self.labels, n = labels, FILTERS * len(WIDTHS)
        #: 1 where a filter is wide enough to see place j.
        self.seen = (np.arange(max(WIDTHS))[:, None] < np.repeat(WIDTHS, FILTERS)).astype(np.float32)
        self.tables = rng.normal(0, 0.3, (max(WIDTHS), 256, n)).astype(np.float32) * self.seen[:, None]
        self.bias = np.zeros(n, np.float32)
        self.out, self.out_bias = rng.normal(0, 0.1, (n, len(labels))).astype(np.float32), np.zeros(len(labels), np.float32)

    def responses(self, x: np.ndarray) -> np.ndarray:
        """Places x windows x filters; with the places first, the largest is found over whole rows at once."""
        n = WINDOW - len(self.tables) + 1
        return sum(np.take(table, x[:, j : j + n].T, axis=0) for j, table in enumerate(self.tables))

    def pair_tables(self) -> list[np.ndarray]:
        """The tables of places 0 and 1, and of 2 and 3, summed for each pair of bytes: half the look-ups."""
        return [(self.tables[j][:, None] + self.tables[j + 1]).reshape(256 * 256, -1) for j in range(0, len(self.tables), 2)]

    def probabilities(self, x: np.ndarray, pairs: list[np.ndarray]) -> np.ndarray:
        """Each window's probability of each label."""
        pooled, n = [], WINDOW - len(self.tables) + 1
        for i in range(0, len(x), AT_ONCE):
            part = x[i : i + AT_ONCE].astype(np.intp)
            codes = (part[:, :-1] * 256 + part[:, 1:]).T
            response = np.take(pairs[0], codes[:n], axis=0, mode="clip")
            for j, table in enumerate(pairs[1:], 1):
                response += np.take(table, codes[2 * j : 2 * j + n], axis=0, mode="clip")
            pooled.append(response.max(axis=0))
        return softmax(np.maximum(np.vstack(pooled) + self.bias, 0) @ self.out + self.out_bias)


@functools.lru_cache(maxsize=1)
def _pairs(network: ByteNetwork) -> list[np.ndarray]:
    return network.pair_tables()


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[bytes], labels: list[str]) -> ByteNetwork:
    """Fits the network by gradient descent; half of the windows are cut short, so that short texts are learned too."""
    rng = np.random.default_rng(11)
    names = sorted(set(labels))
    net = ByteNetwork(names, rng)
    x = np.vstack([windows(t[:WINDOW]) for t in texts])
    y, filters = np.searchsorted(names, labels), np.arange(len(net.bias))
    for step in range(STEPS):
        rate = 0.1 * (1 - step / STEPS)
        rows = rng.integers(0, len(x), AT_ONCE)
        part = x[rows]
        for row in part[::2]:
            row[rng.integers(12, WINDOW) :] = 0
        response = net.responses(part.astype(np.intp))
        places, pooled = response.argmax(axis=0), response.max(axis=0) + net.bias
        hidden = np.maximum(pooled, 0)
        error = softmax(hidden @ net.out + net.out_bias)
        error[np.arange(len(rows)), y[rows]] -= 1
        error /= len(rows)
        back = (error @ net.out.T) * (pooled > 0)
        net.out -= rate * hidden.T @ error
        net.out_bias -= rate * error.sum(axis=0)
        net.bias -= rate * back.sum(axis=0)
        for j, table in enumerate(net.tables):
            np.add.at(table, (np.take_along_axis(part, places + j, axis=1), filters), -rate * back * net.seen[j])
    return net


def fit_languages(labelled: DataFrame) -> ByteNetwork | None:
    """Trains on one window from each of about ``SAMPLE`` rows of each language in ``labelled`` (``doc_id``, ``text``, ``lang``), or all if there are fewer.

    A hash of id and text draws the rows and the place where the window starts in the whole text.  Rows without a
    language or a letter don't count.  Returns None if no row is left.
    """
    body = F.col("text").cast("binary")
    rows = labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}")).select("lang", body.alias("body"), F.xxhash64("doc_id", "text").alias("h"))
    start = F.expr(f"cast(pmod(h, greatest(length(body) - {WINDOW}, 0) + 1) as int) + 1")
    taken = rows.select("h", "lang", F.substring("body", start, F.lit(WINDOW)).alias("part"))
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"))
    taken = taken.join(F.broadcast(sizes), "lang").where(drawn(F.col("h"), SAMPLE, F.col("n"))).select("h", "lang", "part").toArrow().to_pandas().sort_values(["h", "lang"])
    return train([bytes(x) for x in taken["part"]], list(taken["lang"])) if len(taken) else None


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to ``docs``, from every window of the whole ``text`` and nothing else.

    A text's score is its windows' mean probability of the language, weighted by their bytes.
    Texts that are null or have no letter get ``und`` and 0; so do all texts if there is no network.
    Columns of those names are replaced, others stay.
    """
    def predict(batch: pa.RecordBatch) -> tuple[None, list]:
        pairs = _pairs(network) if network else []
        labels, scores = [], []
        for text, has in zip(batch.column("_body").to_pylist(), batch.column("_lettered").to_pylist(), strict=True):
            if not has or network is None:
                labels.append(UNKNOWN)
                scores.append(0.0)
                continue
            x = windows(text)
            sizes = np.full(len(x), WINDOW, float)
            sizes[-1] = len(text) - WINDOW * (len(x) - 1)
            p = sizes @ network.probabilities(x, pairs) / sizes.sum()
            labels.append(network.labels[int(p.argmax())])
            scores.append(min(1.0, float(p.max())))
        return None, [labels, scores]

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    ready = docs.drop("lang_pred", "score").withColumns({"_body": F.col("text").cast("binary"), "_lettered": lettered})
    return map_batches(ready, ["_body", "_lettered"], "lang_pred string, score double", predict)
