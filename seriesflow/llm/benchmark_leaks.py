"""Benchmark passages found in documents by the q-gram lemma and banded alignment."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.texts import Tables, map_batches

#: Bytes in a q-gram, and edits allowed for each 100 bytes of a passage.
Q, EDITS = 8, 10
#: Bytes of passages searched for in one pass over the documents, and of texts searched at once.
PASSAGES_AT_ONCE, AT_ONCE = 2_000_000, 4_000_000
#: Pairs of equal q-grams counted at once.
PAIRS_AT_ONCE = 4_000_000
#: Bits of the table that sorts out most positions, and the multiplier that spreads q-grams over it.
BITS, SPREAD = 20, np.uint64(0x9E3779B97F4A7C15)
SPANS = "array<struct<item_id:long,start:long,end:long,edits:int>>"


def plain(text: bytes | None) -> bytes:
    """Lower case with one blank between words, so that indentation neither hides a passage nor looks like one."""
    return b" ".join((text or b"").lower().split())


def original_places(text: bytes) -> np.ndarray:
    """Where each byte of ``plain(text)`` stands in ``text``."""
    data = np.frombuffer(text, np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    return np.flatnonzero(~blank | (blank & ~np.append(True, blank[:-1])))


def allowed_edits(length: int) -> int:
    """At most ``EDITS`` percent of the passage, and so few that a match must share a q-gram with it."""
    return max(0, min(length * EDITS // 100, length // Q - 1))


def grams(data: bytes) -> np.ndarray:
    """The q-gram at each position as one integer."""
    n = max(0, len(data) - Q + 1)
    return np.ndarray((n,), "<u8", data, strides=(1,)) if n else np.zeros(0, np.uint64)


def align(passage: bytes, text: bytes, edits: int) -> tuple[int, int, int] | None:
    """The best match of ``passage`` inside ``text`` with at most ``edits`` edits: start, end and edits.

    ``text`` is the passage's diagonal band: each match starts within its first bytes.  The matrix of edit distances is
    kept for ``len(text) - len(passage) + 1`` diagonals and ``edits`` on either side.
    """
    at = text.find(passage)
    if at >= 0:
        return at, at + len(passage), 0
    p, t = np.frombuffer(passage, np.uint8), np.frombuffer(text, np.uint8).astype(np.int16)
    width = len(t) - len(p) + 1 + 2 * edits
    if width <= 0:
        return None
    t = np.concatenate([np.full(edits, -1, np.int16), t, np.full(edits + 1, -1, np.int16)])
    # Cell j of row i stands for text position i + j - edits.
    places = np.arange(width)
    far = len(passage) + len(text)
    inside = lambda i: (places + i >= edits) & (places + i <= edits + len(text))
    row = np.where(inside(0), 0, far)
    start = places - edits
    for i, byte in enumerate(p, 1):
        diagonal = row + (t[i - 1 : i - 1 + width] != byte)
        skipped = np.append(row[1:], far) + 1
        take = skipped < diagonal
        new, new_start = np.where(take, skipped, diagonal), np.where(take, np.append(start[1:], 0), start)
        slid = np.minimum.accumulate(new - places)
        source = np.maximum.accumulate(np.where(new - places == slid, places, 0))
        row, start = slid + places, new_start[source]
        row[~inside(i)] = far
        if row.min() > edits:
            return None
    best = int(row.argmin())
    return int(start[best]), len(passage) + best - edits, int(row[best])


@dataclass
class Passages:
    """Benchmark passages with an index of their q-grams."""

    ids: list[int]
    texts: list[bytes]

    def __post_init__(self):
        self.edits = np.array([allowed_edits(len(t)) for t in self.texts])
        self.lengths = np.array([len(t) for t in self.texts])
        self.least = self.lengths + 1 - Q * (self.edits + 1)
        codes = np.concatenate([grams(t) for t in self.texts])
        order = np.argsort(codes, kind="stable")
        self.item = np.repeat(np.arange(len(self.texts)), self.lengths - Q + 1)[order]
        self.offset = np.concatenate([np.arange(n - Q + 1) for n in self.lengths])[order]
        self.codes, self.first, self.times = np.unique(codes[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << BITS, bool)
        self.maybe[(self.codes * SPREAD) >> np.uint64(64 - BITS)] = True

    def shared(self, data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Positions in ``data`` of q-grams that passages hold, the places of these in the index, and the position that follows.

        Each step stands for a bounded number of pairs.
        """
        codes = grams(data)
        for begin in range(0, len(codes), AT_ONCE):
            part = codes[begin : begin + AT_ONCE]
            at = np.flatnonzero(self.maybe[(part * SPREAD) >> np.uint64(64 - BITS)])
            slot = np.searchsorted(self.codes, part[at]).clip(max=len(self.codes) - 1)
            real = self.codes[slot] == part[at]
            at, slot = at[real] + begin, slot[real]
            steps = np.flatnonzero(np.diff(np.cumsum(self.times[slot]) // PAIRS_AT_ONCE)) + 1
            for low, high in zip([0, *steps], [*steps, len(at)], strict=True):
                yield at[low:high], slot[low:high], int(at[high]) if high < len(at) else begin + len(part)

    def bands(self, data: bytes) -> np.ndarray:
        """Item and first diagonal of each band of ``data`` that shares as many q-grams with the item as the lemma asks of a match.

        Bands overlap by half and are twice as wide as the edits allow a match to stray, so each match lies within one.
        Counts are kept only for bands that later positions can still add to.
        """
        size, longest = len(data) + int(self.lengths.max()) + 2, int(self.lengths.max())
        keys, n, found = np.zeros(0, np.int64), np.zeros(0, np.int64), [np.zeros(0, np.int64)]
        for at, slot, following in self.shared(data):
            times = self.times[slot]
            each = np.repeat(self.first[slot] - np.cumsum(times) + times, times) + np.arange(times.sum())
            item = self.item[each]
            # Diagonals start at 0 for a passage that would end where the data begin.
            half = (np.repeat(at, times) - self.offset[each] + self.lengths[item]) // (self.edits[item] + 1)
            # A q-gram of the passage counts once in a half, however often the text repeats it there.
            hits = np.sort((item * size + half) * longest + self.offset[each])
            more, counts = np.unique(hits[np.diff(hits, prepend=-1) != 0] // longest, return_counts=True)
            keys, place = np.unique(np.concatenate([keys, more]), return_inverse=True)
            n = np.bincount(place, np.concatenate([n, counts]), len(keys)).astype(np.int64)
            # A band whose first half has no q-gram is covered by the one that begins with its second half.
            second = np.searchsorted(keys, keys + 1).clip(max=max(len(keys) - 1, 0))
            item = keys // size
            full = n + np.where(keys[second] == keys + 1, n[second], 0) >= self.least[item]
            ended = (keys % size + 2) * (self.edits[item] + 1) <= following
            found.append(keys[full & (ended | (following > len(data) - Q))])
            keys, n = keys[~ended], n[~ended]
        keys = np.sort(np.concatenate(found))
        return np.stack([keys // size, keys % size * (self.edits[keys // size] + 1)], axis=1)

    def find(self, texts: list[bytes]) -> list[list[tuple[int, int, int, int]]]:
        """For each text the item, start, end and edits of each passage in it."""
        found: list[list] = [[] for _ in texts]
        starts = np.cumsum([0, *[len(t) + Q for t in texts]])
        data = b"".join(t + bytes(Q) for t in texts)
        seen: dict[tuple[int, int], int] = {}
        for item, diagonal in self.bands(data).tolist() if len(data) >= Q else []:
            length, edits = int(self.lengths[item]), int(self.edits[item])
            low = diagonal - length
            row = int(np.searchsorted(starts, min(max(low + length // 2, 0), len(data) - 1), "right")) - 1
            for k in {max(row - 1, 0), row, min(row + 1, len(texts) - 1)}:
                begin = max(low - edits, int(starts[k]))
                end = min(low + length + 3 * edits + 2, int(starts[k]) + len(texts[k]))
                if end - begin < length - edits or low + 3 * edits + 2 <= seen.get((item, k), -1):
                    continue  # no room for a match, or each would begin within the last one
                match = align(self.texts[item], data[begin:end], edits)
                if match:
                    a, b = begin + match[0], begin + match[1]
                    found[k].append((self.ids[item], a - int(starts[k]), b - int(starts[k]), match[2]))
                    seen[item, k] = b
        return found


def blocks(benchmark: DataFrame) -> Iterator[Passages]:
    """The passages in blocks of bounded size; equal texts are searched for once, under their smallest id."""
    body = F.col("text").cast("binary")
    rows = benchmark.where(F.length(body) >= Q).groupBy(body.alias("body")).agg(F.min("item_id").alias("item_id"))
    ids, texts, size = [], [], 0
    for row in rows.orderBy("item_id", "body").toLocalIterator():
        text = plain(bytes(row["body"]))
        if len(text) < Q:
            continue
        ids.append(row["item_id"])
        texts.append(text)
        size += len(texts[-1])
        if size >= PASSAGES_AT_ONCE:
            yield Passages(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Passages(ids, texts)


def _search(docs: DataFrame, passages: Passages) -> DataFrame:
    """``docs`` with the matches of one block added to ``leaks``."""
    shared = docs.sparkSession.sparkContext.broadcast(passages)

    def search(batch: pa.RecordBatch) -> tuple[None, list]:
        bodies = batch.column("_body")
        texts = [plain(t.as_py()) for t in bodies]
        groups = np.cumsum([len(t) for t in texts]) // AT_ONCE
        found: list[list] = []
        for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(groups)) + 1):
            found += shared.value.find([texts[i] for i in part]) if len(part) else []
        new = []
        for body, matches in zip(bodies, found, strict=True):
            places = original_places(body.as_py()) if matches else None
            new.append([{"item_id": i, "start": int(places[a]), "end": int(places[b - 1]) + 1, "edits": e} for i, a, b, e in matches])
        return None, [[[*old, *more] for old, more in zip(batch.column("leaks").to_pylist(), new, strict=True)]]

    return map_batches(docs.withColumn("_body", F.col("text").cast("binary")), ["_body", "leaks"], f"leaks {SPANS}", search)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Adds ``contaminated`` and ``leaks`` (item, first and last byte, edits) to ``docs`` for the ``benchmark`` passages in each whole ``text``.

    A passage counts as found where at most ``EDITS`` percent of its bytes differ, apart from case and white space between words.
    Null and empty texts hold none.  Null passages, and those shorter than a q-gram, are not searched for.
    A benchmark of more than one block takes a pass over the documents for each.
    Columns with the added names are replaced, others stay.
    """
    tables = Tables(docs.sparkSession, "benchmark-leaks")
    out = docs.drop("contaminated", "leaks").withColumn("leaks", F.array().cast(SPANS))
    for i, passages in enumerate(blocks(benchmark.select("item_id", "text"))):
        out = _search(tables.keep(out) if i else out, passages)
    return out.withColumn("contaminated", F.size("leaks") > 0)
