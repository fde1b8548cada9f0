"""Fingerprints of texts that stay alike when part of a text changes, and their likeness.

A rolling hash of the last few characters cuts a text into pieces, so equal passages are cut alike wherever they stand.  Each
piece adds two letters to a signature.  The block size, the mean length of a piece, follows the length of the text.  A fingerprint holds the
signatures for it and for twice that size, so that texts of different length can be compared: ``<block size>:<signature>:<signature>``
"""

from __future__ import annotations

import zlib
from itertools import pairwise
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType

from seriesflow.llm.texts import BASE, mixed

#: Characters that decide on a cut after them.
WINDOW = 7
#: The block size is the smallest power of two that cuts a text into at most so many pieces on average, and 2**SMALLEST at least.
PIECES, SMALLEST = 128, 2
#: Block sizes in a fingerprint, and after how many blocks a piece ends at the latest, as loops of text may hold no cut.
SIZES, LONGEST = 2, 8
#: Characters hashed at once.
AT_ONCE = 1_000_000
#: Names of the 12-bit hashes of pieces.
LETTERS = ascii_letters + digits + "+/"
NAMES = [a + b for a in LETTERS for b in LETTERS]


def cuts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where a UTF-32 text can be cut at the smallest block size, and the largest block size (as a power of two) that cuts there too."""
    points = np.frombuffer(text, "<u4")
    places, powers = [np.zeros(0, int)], [np.zeros(0, int)]
    for start in range(0, len(points), AT_ONCE):
        # A piece begins with the end of the last one; before the text there are zeros.
        part = points[max(0, start - WINDOW + 1) : start + AT_ONCE].astype(np.uint64)
        part = np.concatenate([np.zeros(max(0, WINDOW - 1 - start), np.uint64), part])
        rolling = np.zeros(len(part) - WINDOW + 1, np.uint64)
        for i in range(WINDOW):
            rolling = rolling * np.uint64(BASE) + part[i : i + len(rolling)]
        hashes = mixed(rolling)
        at = np.flatnonzero(hashes & np.uint64((1 << SMALLEST) - 1) == 0)
        lowest = hashes[at] & (~hashes[at] + np.uint64(1))
        places.append(at + start + 1)
        powers.append(np.where(lowest == 0, 64, np.log2(np.maximum(lowest, 1).astype(float)).astype(int)))
    return np.concatenate(places), np.concatenate(powers)


def text_fingerprint(text: str | None) -> str | None:
    """The fingerprint of a whole text: null for null, and a fingerprint without pieces for an empty text."""
    if text is None:
        return None
    body = text.encode("utf-32-le", "surrogatepass")
    places, powers = cuts(body)
    size = max(SMALLEST, ((len(body) // 4 - 1) // PIECES).bit_length())
    signatures = []
    for k in range(size, size + SIZES):
        ends, longest = [0, *(4 * places[powers >= k]).tolist(), len(body)], 4 * LONGEST << k
        pieces = [body[i : min(i + longest, b)] for a, b in pairwise(ends) for i in range(a, b, longest)]
        signatures.append("".join([NAMES[zlib.crc32(x) & 4095] for x in pieces]))
    return ":".join([str(1 << size), *signatures])


def in_common(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, with one bit for each element of ``a``."""
    places: dict[str, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    every = (1 << len(a)) - 1
    row = every
    for x in b:
        hit = row & places.get(x, 0)
        row = (row + hit | row - hit) & every
    return len(a) - row.bit_count()


def fingerprint_likeness(a: str | None, b: str | None) -> float | None:
    """Likeness from 0 to 1 of two fingerprints, null if one is.

    Signatures of the smallest block size that both have are compared: the edits (pieces inserted or deleted) that turn one
    into the other, as a share of all pieces, are taken from 1.  Without a common block size the likeness is 0.
    """
    if a is None or b is None:
        return None
    if a == b:
        return 1.0
    (size_a, *parts_a), (size_b, *parts_b) = a.split(":"), b.split(":")
    step = int(size_b).bit_length() - int(size_a).bit_length()
    if abs(step) >= SIZES:
        return 0.0
    x, y = parts_a[max(step, 0)], parts_b[max(-step, 0)]
    pieces = [[s[i : i + 2] for i in range(0, len(s), 2)] for s in (x, y)]
    edits = len(pieces[0]) + len(pieces[1]) - 2 * in_common(*pieces)
    return 1 - edits / max(1, len(pieces[0]) + len(pieces[1]))


def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([text_fingerprint(t.as_py()) for t in texts], pa.string())


def _likenesses(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([fingerprint_likeness(x, y) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.float64())


# Marked nondeterministic so that a filter on the result does not compute it twice.
_fingerprint = arrow_udf(_fingerprints, StringType()).asNondeterministic()
_likeness = arrow_udf(_likenesses, DoubleType()).asNondeterministic()


def fingerprint(text: Column) -> Column:
    """The fingerprint of each whole text.  Equal texts have equal fingerprints; null stays null."""
    return _fingerprint(text)


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprints, from 0 to 1; null if one is null."""
    return _likeness(a, b)
