"""Slow, obvious versions of the jobs' semantics, for checking results row by row.

The Avro reader here loops over bytes one at a time in plain Python; it shares
no code with the vectorised codec it checks.
"""

from __future__ import annotations

import math
import struct
from collections import defaultdict

import pyarrow.parquet as pq


class Invalid(Exception):
    pass


def _varint(buf: bytes, pos: int, max_bytes: int) -> tuple[int, int]:
    result = 0
    for i in range(max_bytes):
        if pos >= len(buf):
            raise Invalid("short")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << (7 * i)
        if not b & 0x80:
            return result, pos
    raise Invalid("varint too long")


def read_long(buf: bytes, pos: int) -> tuple[int, int]:
    raw, pos = _varint(buf, pos, 10)
    raw &= (1 << 64) - 1
    return (raw >> 1) ^ -(raw & 1), pos


def read_int(buf: bytes, pos: int) -> tuple[int, int]:
    raw, pos = _varint(buf, pos, 5)
    raw &= (1 << 32) - 1
    return (raw >> 1) ^ -(raw & 1), pos


def decode_key(buf):
    if buf is None:
        return None
    try:
        n, pos = read_long(buf, 0)
        if n < 0 or pos + n > len(buf):
            return None
        job_id = buf[pos: pos + n].decode("utf-8", errors="replace")
        sc, _ = read_long(buf, pos + n)
        return job_id, sc
    except Invalid:
        return None


def decode_value(buf):
    if buf is None:
        return None
    try:
        date, pos = read_int(buf, 0)
        items = []
        while True:
            count, pos = read_long(buf, pos)
            if count == 0:
                break
            if count < 0:
                count = -count
                _, pos = read_long(buf, pos)
            if pos + 8 * count > len(buf):
                return None
            items.extend(struct.unpack_from(f"<{count}d", buf, pos))
            pos += 8 * count
        return date, items
    except Invalid:
        return None


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def distinct_positions(messages: list[dict]) -> list[dict]:
    seen = {}
    for m in messages:
        seen.setdefault((m["topic"], m["partition"], m["offset"]), m)
    return list(seen.values())


def decoded(messages: list[dict]) -> list[dict]:
    out = []
    for m in messages:
        k = decode_key(m["key"])
        v = decode_value(m["value"])
        out.append({**m, "k": k, "v": v})
    return out


def valid(messages: list[dict]) -> list[dict]:
    out = []
    for m in decoded(messages):
        if m["k"] is not None and m["v"] is not None:
            out.append({**m, "job_id": m["k"][0], "sc": m["k"][1], "date": m["v"][0], "mtms": m["v"][1]})
    return out


def arrival(m: dict):
    return (m["timestamp"], m["topic"], m["partition"], m["offset"])


def latest_per_sc(records: list[dict]) -> dict:
    best = {}
    for r in records:
        if r["sc"] not in best or arrival(r) > arrival(best[r["sc"]]):
            best[r["sc"]] = r
    return best


def group(records: list[dict], key) -> dict:
    out = defaultdict(list)
    for r in records:
        out[key(r)].append(r)
    return out


def same_doubles(a, b) -> bool:
    """Equal as doubles, bit for bit, with any NaN equal to any NaN."""
    if a is None or b is None:
        return a is b
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if math.isnan(x) and math.isnan(y):
            continue
        if struct.pack("<d", x) != struct.pack("<d", y):
            return False
    return True


def parse_text(text: str):
    """Doubles of a rendered vector (JVM text forms parse with ``float``)."""
    return [] if text == "" else [float(t) for t in text.split(" ")]
