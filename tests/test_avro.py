import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import brute
from seriesflow.functions.avro import decode_key_array, decode_value_array, encode_key_array, encode_value_array

# Datums written by the Apache Avro Java library for the two wire schemas.
GOLDEN_KEYS = [
    ("a", 1, "026102"),
    ("", 0, "0000"),
    ("job-1", -1, "0a6a6f622d3101"),
    ("é", 64, "04c3a98001"),
    ("a", 9223372036854775807, "0261feffffffffffffffff01"),
    ("a", -9223372036854775808, "0261ffffffffffffffffff01"),
]
GOLDEN_VALUES = [
    (1, [0.5, 0.25], "0204000000000000e03f000000000000d03f00"),
    (63, [1.0], "7e02000000000000f03f00"),
    (64, [1.0], "800102000000000000f03f00"),
    (76, [0.5, 0.25], "980104000000000000e03f000000000000d03f00"),
    (1, [], "0200"),
    (-1, [-2.0], "010200000000000000c000"),
]
# Also valid: the same array in two blocks, and as one block with a negative count and byte size.
OTHER_ENCODINGS = ["0202000000000000e03f02000000000000d03f00", "020320000000000000e03f000000000000d03f00"]
INVALID_VALUES = [None, "", "80", "02", "0204000000000000e03f"]


def _bin(hexes):
    return pa.array([None if h is None else bytes.fromhex(h) for h in hexes], pa.binary())


def test_golden_keys_encode_and_decode():
    encoded = encode_key_array(pa.array([k[0] for k in GOLDEN_KEYS]), pa.array([k[1] for k in GOLDEN_KEYS], pa.int64()))
    assert [b.hex() for b in encoded.to_pylist()] == [k[2] for k in GOLDEN_KEYS]
    decoded = decode_key_array(_bin([k[2] for k in GOLDEN_KEYS])).to_pylist()
    assert decoded == [{"job_id": k[0], "sc": k[1]} for k in GOLDEN_KEYS]


def test_golden_values_encode_and_decode():
    dates = pa.array([v[0] for v in GOLDEN_VALUES], pa.int32())
    mtms = pa.array([v[1] for v in GOLDEN_VALUES], pa.list_(pa.float64()))
    assert [b.hex() for b in encode_value_array(dates, mtms).to_pylist()] == [v[2] for v in GOLDEN_VALUES]
    decoded = decode_value_array(_bin([v[2] for v in GOLDEN_VALUES])).to_pylist()
    assert decoded == [{"date": v[0], "mtms": v[1]} for v in GOLDEN_VALUES]


def test_blocked_and_negative_count_arrays_decode():
    assert decode_value_array(_bin(OTHER_ENCODINGS)).to_pylist() == [{"date": 1, "mtms": [0.5, 0.25]}] * 2


def test_invalid_values_and_keys_are_null():
    assert decode_value_array(_bin(INVALID_VALUES)).to_pylist() == [None] * len(INVALID_VALUES)
    bad_keys = [None, "", "80", "0461", "04616102"[:-2], "02"]
    assert decode_key_array(_bin(bad_keys)).to_pylist() == [None] * len(bad_keys)


def test_trailing_bytes_are_ignored_and_slices_respected():
    arr = _bin(["ffff", "0261020000", "0200ffff", "0261"])
    assert decode_key_array(arr.slice(1, 1)).to_pylist() == [{"job_id": "a", "sc": 1}]
    assert decode_value_array(arr.slice(2, 1)).to_pylist() == [{"date": 1, "mtms": []}]


def test_null_fields_do_not_encode():
    keys = encode_key_array(pa.array(["a", None, "b"]), pa.array([1, 2, None], pa.int64()))
    assert [k is None for k in keys.to_pylist()] == [False, True, True]
    values = encode_value_array(
        pa.array([1, None, 2, 3], pa.int32()), pa.array([[1.0], [1.0], None, [1.0, None]], pa.list_(pa.float64()))
    )
    assert [v is None for v in values.to_pylist()] == [False, True, True, True]


def test_special_doubles_keep_their_bits():
    nan_payload = struct.unpack("<d", struct.pack("<Q", 0x7FF8000000000123))[0]
    vec = [float("nan"), nan_payload, float("inf"), float("-inf"), -0.0, 5e-324, 1e308]
    enc = encode_value_array(pa.array([7], pa.int32()), pa.array([vec], pa.list_(pa.float64())))
    out = decode_value_array(enc).to_pylist()[0]["mtms"]
    assert [struct.pack("<d", x) for x in out] == [struct.pack("<d", x) for x in vec]


doubles = st.floats(allow_nan=True, allow_infinity=True)
texts = st.text(max_size=40)
longs = st.integers(min_value=-(2**63), max_value=2**63 - 1)
ints = st.integers(min_value=-(2**31), max_value=2**31 - 1)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(texts, longs), min_size=1, max_size=30))
def test_key_round_trip_matches_plain_reader(keys):
    enc = encode_key_array(pa.array([k[0] for k in keys]), pa.array([k[1] for k in keys], pa.int64()))
    assert decode_key_array(enc).to_pylist() == [{"job_id": j, "sc": s} for j, s in keys]
    assert [brute.decode_key(b) for b in enc.to_pylist()] == list(keys)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(ints, st.lists(doubles, max_size=40)), min_size=1, max_size=30))
def test_value_round_trip_matches_plain_reader(values):
    enc = encode_value_array(
        pa.array([v[0] for v in values], pa.int32()), pa.array([v[1] for v in values], pa.list_(pa.float64()))
    )
    for got, plain, (date, vec) in zip(decode_value_array(enc).to_pylist(), enc.to_pylist(), values):
        assert got["date"] == date and brute.same_doubles(got["mtms"], vec)
        assert brute.decode_value(plain)[0] == date


@settings(max_examples=80, deadline=None)
@given(st.lists(st.one_of(st.none(), st.binary(max_size=40)), min_size=1, max_size=40))
def test_arbitrary_bytes_decode_like_plain_reader(blobs):
    arr = pa.array(blobs, pa.binary())
    for got, blob in zip(decode_value_array(arr).to_pylist(), blobs):
        want = brute.decode_value(blob)
        if want is None:
            assert got is None
        else:
            assert got["date"] == want[0] and brute.same_doubles(got["mtms"], want[1])
    for got, blob in zip(decode_key_array(arr).to_pylist(), blobs):
        want = brute.decode_key(blob)
        assert (got is None) == (want is None)
        if want is not None:
            assert (got["job_id"], got["sc"]) == want


def test_spark_columns_decode_in_one_pass(spark):
    from pyspark.sql import functions as F

    from seriesflow.functions.avro import decode_key, decode_value

    rows = [(bytes.fromhex(k[2]), bytes.fromhex(v[2])) for k, v in zip(GOLDEN_KEYS, GOLDEN_VALUES)]
    rows.append((None, b""))
    df = spark.createDataFrame(rows, "key binary, value binary")
    out = df.select(decode_key(F.col("key")).alias("k"), decode_value(F.col("value")).alias("v"))
    got = out.collect()
    assert [r.k.sc if r.k else None for r in got] == [k[1] for k in GOLDEN_KEYS] + [None]
    assert [r.v.date if r.v else None for r in got] == [v[0] for v in GOLDEN_VALUES] + [None]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("hexes", [["02", "0204"], ["0203", "020300"]])
def test_truncated_blocks_are_invalid(hexes):
    assert decode_value_array(_bin(hexes)).to_pylist() == [None, None]


def _zigzag_varint(n: int) -> bytes:
    u = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = u & 0x7F
        u >>= 7
        if u:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def test_long_vectors_in_many_blocks_decode():
    import random

    rng = random.Random(3)
    blobs, vectors = [], []
    for row in range(20):
        vec = [rng.uniform(-1e9, 1e9) for _ in range(rng.randrange(300, 800))]
        out = bytearray(_zigzag_varint(row))
        i = 0
        while i < len(vec):
            n = rng.randrange(1, 120)
            block = vec[i: i + n]
            payload = struct.pack(f"<{len(block)}d", *block)
            if rng.random() < 0.5:
                out += _zigzag_varint(len(block)) + payload
            else:
                out += _zigzag_varint(-len(block)) + _zigzag_varint(len(payload)) + payload
            i += n
        out += b"\x00"
        blobs.append(bytes(out))
        vectors.append(vec)
    got = decode_value_array(pa.array(blobs, pa.binary())).to_pylist()
    for row, (g, vec) in enumerate(zip(got, vectors)):
        assert g["date"] == row and brute.same_doubles(g["mtms"], vec)


@settings(max_examples=80, deadline=None)
@given(st.lists(st.one_of(st.none(), st.binary(max_size=40)), min_size=1, max_size=40))
def test_validity_checks_agree_with_decoding(blobs):
    from seriesflow.functions.avro import key_valid_array, value_valid_array

    arr = pa.array(blobs, pa.binary())
    assert key_valid_array(arr).to_pylist() == [x is not None for x in decode_key_array(arr).to_pylist()]
    assert value_valid_array(arr).to_pylist() == [x is not None for x in decode_value_array(arr).to_pylist()]
