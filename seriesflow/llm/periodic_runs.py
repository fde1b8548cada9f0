"""Stretches of words that repeat themselves, such as looped phrases, and texts without the repeats."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.texts import BASE, map_batches, mixed

#: Words in the shortest run; a run also holds its period twice.
LEAST = 12
#: Words of texts searched at once, unless one text is longer, and pairs of words compared at once.
AT_ONCE, PAIRS_AT_ONCE = 100_000, 400_000
#: Rounds of splitting at most.  Only texts made for it need more; what they leave unsplit is scanned like the rest.
ROUNDS = 1000
RUNS = "array<struct<start:long,length:long,period:long>>"


def segments(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Numbers the segments that can hold a run, for each word; words outside of them get -1.

    A run holds each of its words at least twice.  A word that occurs once in its segment therefore splits it, which makes
    other words rare in the parts, until no segment changes.  ``text`` numbers the text of each word.
    """
    order = np.argsort(codes, kind="stable")
    same = codes[order[1:]] == codes[order[:-1]]
    # A word is its own neighbour where it has no earlier or later occurrence.
    before, after = np.arange(len(codes)), np.arange(len(codes))
    before[order[1:][same]], after[order[:-1][same]] = order[:-1][same], order[1:][same]
    places, out = np.arange(len(codes)), np.zeros(len(codes), bool)
    segment = text
    for _ in range(ROUNDS):
        found = lambda other: (other != places) & ~out[other] & (segment[other] == segment)
        rare = ~out & ~found(before) & ~found(after)
        if not rare.any():
            break
        out |= rare
        segment = text + np.cumsum(out)
    kept = np.flatnonzero(~out)
    starts = np.flatnonzero(np.diff(segment[kept], prepend=-1))
    lengths = np.diff(starts, append=len(kept))
    numbers = np.full(len(codes), -1)
    numbers[kept] = np.repeat(np.where(lengths >= LEAST, np.arange(len(starts)), -1), lengths)
    return numbers


class Words:
    """Words side by side in segments, with hashes of all stretches of 1, 2, 4 ... words up to the longest segment."""

    def __init__(self, codes: np.ndarray, segment: np.ndarray):
        self.starts = np.flatnonzero(np.diff(segment, prepend=-1))
        self.lengths = np.diff(self.starts, append=len(codes))
        self.hashes = [mixed(codes.astype(np.uint64) + np.uint64(1))]
        while 1 << len(self.hashes) <= self.lengths.max(initial=0):
            h, half = self.hashes[-1], 1 << (len(self.hashes) - 1)
            self.hashes.append(mixed(h[:-half] * np.uint64(BASE) + h[half:]) if len(h) > half else h[:0])

    def equal_words(self, a: np.ndarray, b: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on, ``room`` at most; with ``back``, the words before them."""
        done = np.zeros(len(a), int)
        for k in range(len(self.hashes) - 1, -1, -1):
            h, size = self.hashes[k], 1 << k
            i = np.flatnonzero(room - done >= size)
            shift = -done[i] - size if back else done[i]
            done[i] += size * (h[a[i] + shift] == h[b[i] + shift])
        return done

    def lags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Segment and lag of all lags that a run of the segment can have, in parts of a bounded number of samples."""
        halves = self.lengths // 2
        segment = np.repeat(np.arange(len(halves)), halves)
        lag = np.arange(len(segment)) - np.repeat(np.cumsum(halves) - halves, halves) + 1
        part = np.cumsum(self.lengths[segment] // streak(lag) + 1) // PAIRS_AT_ONCE
        cuts = np.flatnonzero(np.diff(part)) + 1
        yield from zip(np.split(segment, cuts), np.split(lag, cuts), strict=True)

    def runs(self) -> np.ndarray:
        """Start, length and period of each run, a row each, in order.

        A run of lag ``q`` is a streak of words that equal the one ``q`` later.  The shortest streak is known,
        so words that far apart are a sample that meets every run, and it takes few of them for long lags.
        """
        found = [np.zeros((0, 3), int)]
        for segment, lag in self.lags():
            step = streak(lag)
            samples = np.maximum(0, (self.lengths[segment] - lag - 1) // step + 1)
            nth = np.arange(samples.sum()) - np.repeat(np.cumsum(samples) - samples, samples)
            segment, lag, step = (np.repeat(x, samples) for x in (segment, lag, step))
            at = self.starts[segment] + nth * step
            hit = self.hashes[0][at] == self.hashes[0][at + lag]
            segment, lag, at = segment[hit], lag[hit], at[hit]
            left = self.equal_words(at, at + lag, at - self.starts[segment], True)
            right = self.equal_words(at, at + lag, self.starts[segment] + self.lengths[segment] - at - lag, False)
            run = left + right >= streak(lag)
            found.append(np.stack([at - left, left + right + lag, lag], axis=1)[run])
        runs = np.concatenate(found)
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        # The same stretch is also found at multiples of its smallest period.
        return runs[(np.diff(runs[:, :2], axis=0, prepend=-1) != 0).any(axis=1)]


def streak(lag: np.ndarray) -> np.ndarray:
    """Words of a run that must equal the one ``lag`` later."""
    return np.maximum(LEAST, 2 * lag) - lag


def find_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """Start, length and period of the runs in each list of words, by start and then period."""
    sizes = np.array([len(t) for t in texts], int)
    seen: dict[bytes, int] = {}
    numbers = count()
    codes = np.fromiter((code for t in texts for code in map(seen.setdefault, t, numbers)), int, sizes.sum())
    numbered = segments(codes, np.repeat(np.arange(len(texts)), sizes))
    kept = np.flatnonzero(numbered >= 0)
    runs = Words(codes[kept], numbered[kept]).runs()
    ends = np.cumsum(sizes)
    start = kept[runs[:, 0]] if len(runs) else runs[:, 0]
    text = np.searchsorted(ends, start, "right")
    runs[:, 0] = start - (ends - sizes)[text]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0], text))]
    return np.split(runs, np.searchsorted(np.sort(text), np.arange(1, len(texts))))


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by blanks, without those that come after the first period of a run."""
    if not len(runs):
        return b" ".join(words)
    inside = np.zeros(len(words) + 1, int)
    np.add.at(inside, runs[:, 0] + runs[:, 2], 1)
    np.add.at(inside, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(inside[:-1]) == 0)])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Adds ``runs`` and ``collapsed`` to ``docs`` for each whole ``text``.

    Words are what stands between spaces, tabs and line ends, compared exactly.  A run is a stretch of words with smallest
    period ``q``: words ``q`` apart are the same.  It has ``LEAST`` words or more, holds its period at least twice and
    can't be extended by a neighbouring word.  ``runs`` lists the start (word number from 0), length and period of each, by start and then period.
    ``collapsed`` is the text with one space between words and without the words that a run holds beyond its first period.

    Null and empty texts have no runs and an empty ``collapsed``.  Repeated rows are treated alike.  Columns with the added names are
    replaced, others stay.  Texts are searched one Arrow batch at a time without a shuffle.
    """

    def search(batch: pa.RecordBatch) -> tuple[None, list]:
        runs, short = [], []
        texts: list[list[bytes]] = []

        def finish() -> None:
            for words, found in zip(texts, find_runs(texts), strict=True):
                runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found.tolist()])
                short.append(collapsed(words, found))
            texts.clear()

        size = 0
        for body in batch.column("_body"):
            texts.append((body.as_py() or b"").split())
            size += len(texts[-1])
            if size >= AT_ONCE:
                finish()
                size = 0
        if texts:
            finish()
        return None, [runs, short]

    bodies = docs.drop("runs", "collapsed").withColumn("_body", F.col("text").cast("binary"))
    return map_batches(bodies, ["_body"], f"runs {RUNS}, collapsed binary", search).withColumn("collapsed", F.col("collapsed").cast("string"))
