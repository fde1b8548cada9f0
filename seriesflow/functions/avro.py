"""Bare Avro datums of the MTM message key and value, as Spark column functions.

Wire schemas (record and field names are not on the wire, only order and type):

* key:   record(job_id string, sc long)
* value: record(date int, mtms array<double>)

A datum is written with no container header, magic byte or schema id.  Spark's
``from_avro``/``to_avro`` live in the optional spark-avro package; these
functions do the same work as Arrow UDFs so that each Arrow batch crosses into
Python once and is decoded or encoded with vectorised NumPy code (no Python
loop per row).  Decoding never raises: an undecodable datum yields a null
struct so callers can quarantine it with a reason.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

KEY_TYPE = StructType([StructField("job_id", StringType()), StructField("sc", LongType())])
VALUE_TYPE = StructType([StructField("date", IntegerType()), StructField("mtms", ArrayType(DoubleType()))])

_U64 = np.uint64
_MAX_LONG_BYTES = 10
_MAX_INT_BYTES = 5


# ---------------------------------------------------------------- helpers


def _binary_parts(arr: pa.Array):
    """Data bytes, per-row start and end positions, and presence of a binary or string array."""
    n = len(arr)
    large = pa.types.is_large_binary(arr.type) or pa.types.is_large_string(arr.type)
    bufs = arr.buffers()
    off_dtype = np.int64 if large else np.int32
    if bufs[1] is None:
        offsets = np.zeros(n + 1, np.int64)
    else:
        offsets = np.frombuffer(bufs[1], dtype=off_dtype)[arr.offset: arr.offset + n + 1].astype(np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    present = arr.is_valid().to_numpy(zero_copy_only=False)
    return data, offsets[:-1], offsets[1:], present


def _read_varint(data, pos, end, live, max_bytes):
    """Reads one base-128 varint at ``pos`` for the rows in ``live``.

    Returns the raw unsigned value, the position after it and whether the read
    succeeded (it fails when the bytes run out or the varint is too long).
    Each pass reads one byte of every row still inside a varint, so short
    varints cost one or two passes.
    """
    n = pos.shape[0]
    acc = np.zeros(n, _U64)
    pos = pos.copy()
    going = live.copy()
    ok = live.copy()
    if len(data) == 0:
        return acc, pos, np.zeros(n, bool)
    last = len(data) - 1
    for k in range(max_bytes):
        if not going.any():
            break
        short = going & (pos >= end)
        ok &= ~short
        going &= ~short
        b = data[np.minimum(pos, last)].astype(_U64)
        acc = np.where(going, acc | ((b & _U64(0x7F)) << _U64(7 * k)), acc)
        pos = np.where(going, pos + 1, pos)
        going &= (b & _U64(0x80)) != 0
    ok &= ~going
    return acc, pos, ok


def _unzigzag_long(raw):
    return (raw >> _U64(1)).astype(np.int64) ^ -((raw & _U64(1)).astype(np.int64))


def _unzigzag_int(raw):
    u = (raw & _U64(0xFFFFFFFF)).astype(np.uint32)
    return (u >> np.uint32(1)).astype(np.int32) ^ -((u & np.uint32(1)).astype(np.int32))


def _zigzag_long(v):
    v = v.astype(np.int64)
    return ((v << 1) ^ (v >> 63)).astype(_U64)


def _varint_size(u):
    size = np.ones(u.shape[0], np.int64)
    for k in range(1, _MAX_LONG_BYTES):
        size += (u >= (_U64(1) << _U64(7 * k))).astype(np.int64)
    return size


def _write_varint(out, at, u, size, mask):
    for k in range(_MAX_LONG_BYTES):
        m = mask & (size > k)
        if not m.any():
            break
        byte = (u >> _U64(7 * k)) & _U64(0x7F)
        byte = byte | np.where(size > k + 1, _U64(0x80), _U64(0))
        out[at[m] + k] = byte[m].astype(np.uint8)


def _range_mask(size, starts, lengths):
    """Boolean mask over ``size`` bytes selecting disjoint ranges given in increasing order.

    Built from the running sum of +1 at each range start and -1 at each end.
    """
    keep = lengths > 0
    edges = np.zeros(size + 1, np.int8)
    edges[starts[keep]] = 1
    edges[starts[keep] + lengths[keep]] -= 1
    return np.cumsum(edges[:-1], dtype=np.int8).astype(bool)


def _gather(data, starts, lengths):
    """Concatenates ``data[starts[i]:starts[i]+lengths[i]]`` for every i.

    The ranges must be disjoint and in increasing order, as the fields of
    consecutive datums are.
    """
    lengths = lengths.astype(np.int64)
    keep = lengths > 0
    if not keep.any():
        return np.zeros(0, np.uint8)
    lo = int(starts[keep][0])
    hi = int((starts + lengths)[keep][-1])
    return data[lo:hi][_range_mask(hi - lo, starts - lo, lengths)]


def _scatter(out, dest_starts, src, src_starts, lengths):
    """Copies ``src[src_starts[i]:+lengths[i]]`` to ``out[dest_starts[i]:]`` for every i.

    Source and destination ranges must each be disjoint and in increasing order.
    """
    lengths = lengths.astype(np.int64)
    if not (lengths > 0).any():
        return
    out[_range_mask(len(out), dest_starts, lengths)] = src[_range_mask(len(src), src_starts, lengths)]


def _bitmap(valid):
    return pa.py_buffer(np.packbits(valid.astype(bool), bitorder="little"))


def _offsets_of(lengths):
    off = np.zeros(lengths.shape[0] + 1, np.int64)
    np.cumsum(lengths, out=off[1:])
    return off


def _utf8_array(n, valid, offsets, chars):
    """String array from raw bytes; invalid UTF-8 is replaced as the JVM's decoder does."""
    binary = pa.Array.from_buffers(
        pa.binary(), n, [_bitmap(valid), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(chars)]
    )
    try:
        return binary.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [None if b is None else b.decode("utf-8", errors="replace") for b in binary.to_pylist()],
            pa.string(),
        )


# ---------------------------------------------------------------- decoding


def _scan_key(arr: pa.Array):
    """Field positions of key datums and whether each decodes."""
    data, start, end, ok = _binary_parts(arr)
    raw_len, pos, good = _read_varint(data, start, end, ok, _MAX_LONG_BYTES)
    ok &= good
    length = _unzigzag_long(raw_len)
    ok &= (length >= 0) & (length <= end - pos)
    length = np.where(ok, length, 0)
    str_start = pos
    raw_sc, _, good = _read_varint(data, pos + length, end, ok, _MAX_LONG_BYTES)
    ok &= good
    return data, str_start, np.where(ok, length, 0), raw_sc, ok


def decode_key_array(arr: pa.Array) -> pa.Array:
    """Decodes an Arrow binary array of key datums to struct(job_id, sc); null where invalid."""
    data, str_start, length, raw_sc, ok = _scan_key(arr)
    chars = _gather(data, str_start, length)
    job_id = _utf8_array(len(arr), ok, _offsets_of(length), chars)
    sc = pa.array(_unzigzag_long(raw_sc), pa.int64())
    return pa.StructArray.from_arrays([job_id, sc], names=["job_id", "sc"], mask=pa.array(~ok))


def key_valid_array(arr: pa.Array) -> pa.Array:
    """True where a key datum decodes; nothing is materialised."""
    return pa.array(_scan_key(arr)[-1])


def _scan_value(arr: pa.Array, collect: bool):
    """Date, validity and (with ``collect``) the double segments of value datums.

    Arrays may be split into several blocks, and a negative block count is
    followed by the block's byte size; both are valid Avro.
    """
    n = len(arr)
    data, start, end, ok = _binary_parts(arr)
    raw_date, pos, good = _read_varint(data, start, end, ok, _MAX_INT_BYTES)
    ok &= good
    date = _unzigzag_int(raw_date)
    done = ~ok
    seg_rows, seg_starts, seg_counts = [], [], []
    rows_idx = np.arange(n, dtype=np.int64)
    while True:
        active = ok & ~done
        if not active.any():
            break
        raw_count, pos, good = _read_varint(data, pos, end, active, _MAX_LONG_BYTES)
        ok &= ~(active & ~good)
        active &= good
        count = _unzigzag_long(raw_count)
        neg = active & (count < 0)
        if neg.any():
            _, pos, good = _read_varint(data, pos, end, neg, _MAX_LONG_BYTES)
            bad = neg & ~good
            ok &= ~bad
            active &= ~bad
            count = np.where(neg, -count, count)
        finished = active & (count == 0)
        done |= finished
        body = active & (count != 0)
        room = np.maximum(end - pos, 0) // 8
        fits = body & (count > 0) & (count <= room)
        ok &= ~(body & ~fits)
        if collect and fits.any():
            seg_rows.append(rows_idx[fits])
            seg_starts.append(pos[fits])
            seg_counts.append(count[fits])
        pos = np.where(fits, pos + 8 * np.where(fits, count, 0), pos)
    return data, date, ok, seg_rows, seg_starts, seg_counts


def decode_value_array(arr: pa.Array) -> pa.Array:
    """Decodes an Arrow binary array of value datums to struct(date, mtms); null where invalid.

    Doubles are taken bit for bit, so NaN payloads and -0.0 survive.
    """
    n = len(arr)
    data, date, ok, seg_rows, seg_starts, seg_counts = _scan_value(arr, collect=True)
    if seg_rows:
        rows = np.concatenate(seg_rows)
        starts = np.concatenate(seg_starts)
        counts = np.concatenate(seg_counts)
        keep = ok[rows]
        rows, starts, counts = rows[keep], starts[keep], counts[keep]
        order = np.argsort(rows, kind="stable")
        rows, starts, counts = rows[order], starts[order], counts[order]
    else:
        rows = starts = counts = np.zeros(0, np.int64)
    per_row = np.zeros(n, np.int64)
    np.add.at(per_row, rows, counts)
    values = _gather(data, starts, counts * 8).view("<f8")
    list_offsets = pa.array(_offsets_of(per_row).astype(np.int32), pa.int32())
    mtms = pa.ListArray.from_arrays(list_offsets, pa.array(values, pa.float64()))
    date_arr = pa.array(np.where(ok, date, 0).astype(np.int32), pa.int32())
    return pa.StructArray.from_arrays([date_arr, mtms], names=["date", "mtms"], mask=pa.array(~ok))


def value_valid_array(arr: pa.Array) -> pa.Array:
    """True where a value datum decodes; no doubles are copied."""
    return pa.array(_scan_value(arr, collect=False)[2])


# ---------------------------------------------------------------- encoding


def encode_key_array(job_id: pa.Array, sc: pa.Array) -> pa.Array:
    """Encodes job_id strings and sc longs to key datums; null when either is null."""
    n = len(job_id)
    data, start, end, present = _binary_parts(job_id)
    sc_ok = sc.is_valid().to_numpy(zero_copy_only=False)
    valid = present & sc_ok
    length = np.where(valid, end - start, 0)
    sc_vals = sc.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    zz_len = _zigzag_long(length)
    zz_sc = _zigzag_long(sc_vals)
    n_len = _varint_size(zz_len)
    n_sc = _varint_size(zz_sc)
    row_len = np.where(valid, n_len + length + n_sc, 0)
    offsets = _offsets_of(row_len)
    out = np.zeros(int(offsets[-1]), np.uint8)
    at = offsets[:-1]
    _write_varint(out, at, zz_len, n_len, valid)
    _scatter(out, at + n_len, data, start, length)
    _write_varint(out, at + n_len + length, zz_sc, n_sc, valid)
    return pa.Array.from_buffers(
        pa.binary(), n, [_bitmap(valid), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out)]
    )


def encode_value_array(date: pa.Array, mtms: pa.Array) -> pa.Array:
    """Encodes (date, mtms) to value datums: one block for a non-empty vector, then a zero count.

    Null when date or mtms is null or mtms holds a null element.
    """
    n = len(date)
    date_ok = date.is_valid().to_numpy(zero_copy_only=False)
    list_ok = mtms.is_valid().to_numpy(zero_copy_only=False)
    list_off = mtms.offsets.to_numpy(zero_copy_only=False).astype(np.int64)
    child = mtms.values
    child_len = len(child)
    child_bufs = child.buffers()
    if child_bufs[1] is None or child_len == 0:
        doubles = np.zeros(0, np.uint8)
    else:
        doubles = np.frombuffer(child_bufs[1], dtype="<f8")[child.offset: child.offset + child_len].view(np.uint8)
    child_null = np.zeros(child_len + 1, np.int64)
    if child.null_count:
        np.cumsum(~child.is_valid().to_numpy(zero_copy_only=False), out=child_null[1:])
    nulls_in_row = child_null[list_off[1:]] - child_null[list_off[:-1]]
    valid = date_ok & list_ok & (nulls_in_row == 0)
    count = np.where(valid, list_off[1:] - list_off[:-1], 0)
    zz_date = _zigzag_long(date.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    zz_count = _zigzag_long(count)
    n_date = _varint_size(zz_date)
    n_count = np.where(count > 0, _varint_size(zz_count), 0)
    row_len = np.where(valid, n_date + n_count + 8 * count + 1, 0)
    offsets = _offsets_of(row_len)
    out = np.zeros(int(offsets[-1]), np.uint8)
    at = offsets[:-1]
    _write_varint(out, at, zz_date, n_date, valid)
    _write_varint(out, at + n_date, zz_count, n_count, valid & (count > 0))
    _scatter(out, at + n_date + n_count, doubles, list_off[:-1] * 8, 8 * count)
    # the closing zero count is already in place: ``out`` starts zeroed
    return pa.Array.from_buffers(
        pa.binary(), n, [_bitmap(valid), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out)]
    )


# ---------------------------------------------------------------- Spark columns

# The codec is shipped to Python workers by value, so executors need only
# NumPy and PyArrow, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Marked nondeterministic so Catalyst never duplicates the UDF into a filter
# above it, which would decode every batch twice.
_decode_key = arrow_udf(decode_key_array, KEY_TYPE).asNondeterministic()
_decode_value = arrow_udf(decode_value_array, VALUE_TYPE).asNondeterministic()
_encode_key = arrow_udf(encode_key_array, BinaryType()).asNondeterministic()
_encode_value = arrow_udf(encode_value_array, BinaryType()).asNondeterministic()
_key_valid = arrow_udf(key_valid_array, BooleanType()).asNondeterministic()
_value_valid = arrow_udf(value_valid_array, BooleanType()).asNondeterministic()


def decode_key(key: Column) -> Column:
    """struct(job_id string, sc bigint) of a key datum; null when it cannot be decoded."""
    return _decode_key(key)


def decode_value(value: Column) -> Column:
    """struct(date int, mtms array<double>) of a value datum; null when it cannot be decoded."""
    return _decode_value(value)


def encode_key(job_id: Column, sc: Column) -> Column:
    """Key datum bytes of (job_id, sc); null when either is null."""
    return _encode_key(job_id, sc)


def encode_value(date: Column, mtms: Column) -> Column:
    """Value datum bytes of (date, mtms); null when a field or an element is null."""
    return _encode_value(date, mtms)


def key_is_valid(key: Column) -> Column:
    """Whether a key datum decodes (false for null), without building its fields."""
    return _key_valid(key)


def value_is_valid(value: Column) -> Column:
    """Whether a value datum decodes (false for null), without building its fields."""
    return _value_valid(value)
