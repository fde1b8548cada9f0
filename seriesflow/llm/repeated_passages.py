"""Removes long passages that repeat within and across documents."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.texts import MIX_2, Tables, map_batches, stretches, word_hashes, words

#: Words in the shortest passage that is removed: shorter ones, such as headings and notices, recur without being copies.
MIN_WORDS = 51
SPANS = "array<struct<start:long,end:long>>"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: A text's identity: two independent hashes.
TEXT = ["mark", "sum"]


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each stretch of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - width + size], values[width - size :])


def unit_bounds(hashes: np.ndarray, length: int) -> np.ndarray:
    """Where units begin: at each word that has the least hash of some stretch of ``length // 2`` words.

    Only the words themselves decide, so a passage is cut alike in every text.  One of ``length`` words holds a whole unit at least.
    """
    width = length // 2
    if len(hashes) < width:
        return np.zeros(0, int)
    # No stretch with a word has a least hash above the word's own.  The greatest of them is its own if the word is the least somewhere.
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least_of(hashes, width), np.zeros(width - 1, np.uint64)])
    return np.flatnonzero(~least_of(~padded, width) == hashes)


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of the places 0 to ``n - 1`` lie in any stretch from ``starts`` up to ``ends``."""
    return np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1))[:n] > 0


def window_starts(hashes: np.ndarray, repeated: np.ndarray, length: int) -> np.ndarray:
    """First words of the windows of ``length`` words that can occur elsewhere, as all their units do; ``repeated`` says where those begin.

    Words outside a window may add a bound near its ends.  Only units whose two bounds follow from stretches inside it count.
    """
    bounds, width, last = unit_bounds(hashes, length), length // 2, len(hashes) - length
    around = (bounds[:, None] + np.arange(1 - width, 1)).clip(0, len(hashes) - width)
    decides = least_of(hashes, width)[around] == hashes[bounds][:, None]
    places = np.arange(len(bounds))
    earliest, latest = around[places, decides.argmax(axis=1)], around[places, width - 1 - decides[:, ::-1].argmax(axis=1)]
    single = np.ones(len(hashes), bool)
    single[repeated[repeated < len(hashes)]] = False
    single = single[bounds[:-1]]
    low, high = np.maximum(earliest[1:] + width - length, 0)[single], np.minimum(latest[:-1], last)[single] + 1
    return np.flatnonzero(~covered(low[low < high], high[low < high], last + 1))


def without(text: str, starts: np.ndarray, ends: np.ndarray) -> tuple[str, list[dict[str, int]]]:
    """``text`` without the words from each of ``starts`` up to its end, and the characters removed: up to the next word that stays."""
    words = [m.start() for m in WORD.finditer(text)] + [len(text)]
    cuts = np.flatnonzero(np.diff(covered(starts, ends, len(words)), prepend=False))
    removed = [{"start": words[a], "end": words[b]} for a, b in cuts.reshape(-1, 2).tolist()]
    kept, at = [], 0
    for span in removed:
        kept.append(text[at : span["start"]])
        at = span["end"]
    return "".join([*kept, text[at:]]), removed


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Keeps the first occurrence of each passage of ``min_words`` words or more, by ``doc_id`` and place, and removes the others.

    Passages are equal if their words are, apart from the case of A-Z; how lines are broken doesn't matter.  Returns for each row ``doc_id``,
    ``text`` without the repeats and ``removed``, the character offsets of what was removed from the original text, up to the next word that
    stays.  A passage that repeats right after itself stays once.  Null texts stay null.  Rows without an id rank last.  Rows that
    repeat an id with the same text are treated alike.  Other columns are ignored.

    Texts are cut into units of about a quarter of ``min_words`` words, whose hashes are grouped over all documents.  Then all windows of
    ``min_words`` words are hashed and grouped that hold no unit that occurs only once, so the result is that of comparing all windows.
    Equal texts are searched once.
    """
    tables = Tables(docs.sparkSession, "repeated-passages")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("mark"), F.xxhash64(F.lit(1), "text").alias("sum"))

    def units(batch: pa.RecordBatch) -> tuple[np.ndarray, list]:
        rows, found = [np.zeros(0, int)], [(np.zeros(0, np.uint64), np.zeros(0, int))]
        for i, body in enumerate(batch.column("body")):
            hashes = word_hashes(words(body.as_py()))
            bounds = unit_bounds(hashes, min_words) if len(hashes) >= min_words else np.zeros(0, int)
            if len(bounds) > 1:
                rows.append(np.full(len(bounds) - 1, i))
                found.append((stretches(hashes, bounds[:-1], bounds[1:]), bounds[:-1]))
        digest, start = (np.concatenate(x) for x in zip(*found, strict=True))
        return np.concatenate(rows), [pa.array(digest.view(np.int64)), pa.array(start.astype(np.int32))]

    def windows(batch: pa.RecordBatch) -> tuple[np.ndarray, list]:
        rows, found = [np.zeros(0, int)], [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, int))]
        for i, (body, repeated) in enumerate(zip(batch.column("body"), batch.column("units"), strict=True)):
            hashes = word_hashes(words(body.as_py()))
            at = window_starts(hashes, repeated.values.to_numpy(), min_words)
            rows.append(np.full(len(at), i))
            found.append((stretches(hashes, at, at + min_words), stretches(hashes * MIX_2 ^ hashes >> np.uint64(32), at, at + min_words), at))
        first, second, place = (np.concatenate(x) for x in zip(*found, strict=True))
        return np.concatenate(rows), [pa.array(first.view(np.int64)), pa.array(second.astype(np.uint32).view(np.int32)), pa.array(place.astype(np.int32))]

    def cleaned(batch: pa.RecordBatch) -> tuple[None, list]:
        new, spans = [], batch.column("spans")
        at, (starts, ends) = spans.offsets.to_numpy(), (spans.values.field(c).to_numpy() for c in ("start", "end"))
        for text, copy, a, b in zip(batch.column("text").to_pylist(), batch.column("copy").to_pylist(), at[:-1], at[1:], strict=True):
            if text and copy:
                n = sum(1 for _ in WORD.finditer(text))
                new.append(without(text, np.array([0]), np.array([n])) if n >= min_words else (text, []))
            else:
                new.append(without(text, starts[a:b], ends[a:b]) if text and a < b else (text, []))
        return None, [list(x) for x in zip(*new, strict=True)] if new else [[], []]

    owner = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"))
    body = docs.select(*TEXT, F.col("text").cast("binary").alias("body"))
    cut = tables.keep(map_batches(body, ["body", "sum"], "digest long, start int", units))
    where = F.xxhash64("mark", "start")
    # Kept, so that the join reads plain tables, whose hot keys adaptive execution can split.
    repeated = tables.keep(cut.groupBy("digest").agg(F.min(where).alias("a"), F.max(where).alias("b")).where("a != b").select("digest"))
    held = cut.join(repeated, "digest", "left_semi").groupBy("mark").agg(F.collect_set("start").alias("units"))
    # One row for each text that other rows share or that holds repeated units: few, next to the documents.
    texts = docs.where(F.col("text").isNotNull()).groupBy(*TEXT).agg(F.min(owner).alias("first"), F.max(owner).alias("final")).join(held, "mark", "left")
    texts = tables.keep(texts.where("first != final or units is not null"))

    # From here on a text goes by its first id and one hash.
    searched = docs.join(texts.where("units is not null").select(*TEXT, "first", "units"), TEXT).where(owner == F.col("first"))
    searched = searched.select("first.*", "mark", F.col("text").cast("binary").alias("body"), "units")
    hashed = tables.keep(map_batches(searched, ["body", "units"], "h1 long, h2 int, place int", windows))
    at = F.struct("last", "id", "mark", "place")
    kept = tables.keep(hashed.groupBy("h1", "h2").agg(F.min(at).alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"))
    later = hashed.join(kept, ["h1", "h2"]).where(at != F.col("kept"))
    itself = (F.col("mark") == F.col("kept.mark")) & F.col("id").eqNullSafe(F.col("kept.id"))
    start = F.when(itself, F.greatest("place", F.col("kept.place") + min_words)).otherwise(F.col("place"))
    spans = later.select(F.struct("last", "id").alias("first"), "mark", start.alias("start"), (F.col("place") + min_words).alias("end")).where("start < end")
    spans = spans.groupBy("first", "mark").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    changes = tables.keep(texts.select(*TEXT, "first", (F.col("first") != F.col("final")).alias("shared")).join(spans, ["first", "mark"], "left").where("shared or spans is not null"))
    found = docs.join(changes, TEXT, "left")
    copy = F.coalesce(F.col("shared") & (owner != F.col("first")), F.lit(False))
    found = found.select("doc_id", "text", copy.alias("copy"), F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))
    return map_batches(found, ["text", "copy", "spans"], f"text string, removed {SPANS}", cleaned)
