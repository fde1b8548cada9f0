import math
import random

from pyspark.sql import functions as F

from seriesflow.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<float>, score string, positives int"


def frame(spark, rows):
    """Embeddings with columns whose names clash with those the operator uses inside."""
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)


def expected(rows, anchors, positives=5, negatives=3, lowest=50, highest=95):
    valid = {}
    for i, label, vector in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        valid[i] = min(valid.get(i, (label, vector)), (label, vector))
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in valid.items()}
    out = []
    for a, (label, vector) in whole.items():
        if not anchors(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other, strict=False)), i, other_label == label) for i, (other_label, other) in whole.items() if i != a)
        for minus, p, _ in [x for x in scored if x[2]][:positives]:
            inside = [(i, -s) for s, i, same in scored if not same and lowest * -minus <= 100 * -s <= highest * -minus]
            out += [(a, p, rank, i, -minus, s) for rank, (i, s) in enumerate(inside[:negatives], 1)]
    return sorted(out)


def found(df, **kw):
    return sorted(map(tuple, H.hard_negatives(df, F.col("vec_id") % 5 == 0, **kw).collect()))


def rows(n, size, seed, step=1 / 16):
    rng = random.Random(seed)
    # Coarse components make many equal scores.
    return [(i, rng.choice([0, 0, 1, 2]), [round(rng.gauss(0.1, 0.3) / step) * step for _ in range(size)]) for i in range(n)]


def test_negatives_match_a_search_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(H, "ROWS_AT_ONCE", 17)
    monkeypatch.setattr(H, "ANCHORS_AT_ONCE", 7)
    data = rows(150, 8, 1)
    want = expected(data, lambda i: i % 5 == 0)
    assert len(want) > 200
    assert found(frame(spark, data)) == want
    assert found(frame(spark, data), positives=2, negatives=40, lowest=10) == expected(data, lambda i: i % 5 == 0, 2, 40, 10)


def test_odd_vectors(spark):
    data = rows(60, 4, 2, 1 / 4)
    data += [(60, None, [1.0] * 4), (61, 1, None), (62, 1, [1.0, None, 1.0, 1.0]), (63, 0, [math.nan] * 4), (64, 0, [math.inf, 0.0, 0.0, 0.0]), (None, 0, [1.0] * 4)]
    data += [(65, 0, []), (66, 0, [1.0]), (67, 1, [0.5, 0.5, 0.5, 0.5, 9.0]), (5, 2, [0.25] * 4), (5, 2, [0.25] * 4), (10, 0, [3.0] * 4)]
    # One vector that many rows share, with both labels.
    data += [(100 + i, i % 2, [0.5, 0.5, 0.25, 0.0]) for i in range(60)]
    assert found(frame(spark, data)) == expected(data, lambda i: i % 5 == 0)


def test_large_components_are_scored_exactly(spark):
    data = [(i, i % 2, [300_000.0 + i, 300_000.0 - 3 * i, 0.0]) for i in range(20)] + [(20, 1, [90_000.0, 0.5, 1.0]), (22, 1, [1e30, 0.0, 0.0])]
    assert found(frame(spark, data)) == expected(data[:-1], lambda i: i % 5 == 0)


def test_no_rows_or_no_other_labels(spark):
    assert found(frame(spark, [])) == []
    assert found(frame(spark, [(i, 1, [1.0, 2.0]) for i in range(10)])) == []
