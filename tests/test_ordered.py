"""Ordered scans within groups when one group holds most of the rows."""

import random

import pytest

from seriesflow.operators import ordered
from seriesflow.operators.ordered import max_before_within_groups, positions_within_groups


def _rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        r = rng.random()
        group = "hot" if r < 0.7 else None if r < 0.72 else f"g{rng.randrange(40)}"
        rows.append((group, rng.randrange(10**6) * 10**4 + i, rng.randrange(100)))
    return rows


def test_positions_split_a_hot_group_across_chunks(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, o bigint, v int")
    got = {(r.g, r.o): r.pos for r in positions_within_groups(df, ["g"], ["o"], "pos", num_chunks=8).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for i, o in enumerate(sorted(r[1] for r in rows if r[0] == g)):
            want[(g, o)] = i
    assert got == want


def test_running_max_before_each_row(spark):
    rows = _rows(seed=11)
    df = spark.createDataFrame(rows, "g string, o bigint, v int")
    got = {(r.g, r.o): r.m for r in max_before_within_groups(df, ["g"], ["o"], "v", "m", num_chunks=8).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        best = None
        for _, o, v in sorted((r for r in rows if r[0] == g), key=lambda r: r[1]):
            want[(g, o)] = best
            best = v if best is None else max(best, v)
    assert got == want


@pytest.mark.parametrize("stretch", [ordered.STRETCH, 7])
def test_arithmetic_chunks_give_the_same_positions_and_maxima(spark, monkeypatch, stretch):
    monkeypatch.setattr(ordered, "STRETCH", stretch)
    rows = [(g if g is not None else "none", o, v) for g, o, v in _rows(seed=5)]
    df = spark.createDataFrame(rows, "g string, o bigint, v int")
    # A small span puts the hot group in many chunks.
    pos = {(r.g, r.o): r.pos for r in positions_within_groups(df, ["g"], ["o"], "pos", integer_tail=True, span=10**8).collect()}
    top = {(r.g, r.o): r.m for r in max_before_within_groups(df, ["g"], ["o"], "v", "m", integer_tail=True, span=10**8).collect()}
    for g in {r[0] for r in rows}:
        best = None
        for i, (_, o, v) in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: r[1])):
            assert pos[(g, o)] == i
            assert top[(g, o)] == best
            best = v if best is None else max(best, v)
    chunks = df.selectExpr("o div 100000000 as c").distinct().count()
    assert chunks > 20


def test_chunks_are_bounded_by_rows(spark, monkeypatch):
    monkeypatch.setattr(ordered, "DEFAULT_SPAN", 50)
    rows = spark.range(5_000).selectExpr("'hot' as g", "id as o")
    placed = positions_within_groups(rows, ["g"], ["o"], "pos")
    assert placed.where("pos = o").count() == 5_000
    largest = ordered._chunked(rows, ["g", "o"], None).groupBy(ordered.CHUNK).count().agg({"count": "max"}).first()[0]
    assert largest < 200
