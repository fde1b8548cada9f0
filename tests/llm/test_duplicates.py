import hashlib
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seriesflow.llm.components import components
from seriesflow.llm.exact_duplicates import BLOCK, exact_duplicates, name_documents
from seriesflow.llm.near_duplicates import band_rows, different_bits, near_duplicates
from seriesflow.llm.texts import Tables, read_table, shingles, words


def frame(spark, rows):
    """Documents with columns whose names clash with those the operators use inside."""
    return spark.createDataFrame([(*r, 1, "x", 0) for r in rows], "doc_id long, text string, component int, name string, n_shingles int")


def exact_expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    out = []
    for i, text in rows:
        ids = groups[text or ""]
        keep = max((x for x in ids if x is not None), default=None)
        out.append((i, keep, len(ids), i == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("mark", [None, 7])
def test_exact_duplicates_match_grouping_by_text(spark, mark):
    long = "é" * (2 * BLOCK)
    rows = [(1, "a"), (2, "a"), (3, None), (4, ""), (5, long), (6, long), (7, long + "b"), (8, "b" + long), (9, "A"), (10, long[:-1])]
    rows += [(11, "x" * BLOCK), (12, "x" * BLOCK * 2), (13, "x" * BLOCK * 3), (14, "x" * BLOCK * 3), (2, "a"), (2, "other"), (None, "a"), (None, "lone")]
    if mark is None:
        found = exact_duplicates(frame(spark, rows)).collect()
        assert sorted(map(tuple, found), key=str) == exact_expected(rows)
    else:  # all blocks share a mark, so only their bytes tell them apart
        names = name_documents(frame(spark, rows), F.lit(mark).cast("long")).collect()
        assert len({(r["level"], r["name"]) for r in names}) == len({t or "" for _, t in rows})


def test_exact_duplicates_of_nothing(spark):
    assert exact_duplicates(frame(spark, [])).collect() == []


def near_expected(rows, percent=85):
    sets = {}
    for i, text in rows:
        w = words((text or "").encode())
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[k + 1 :]:
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return sorted((i, len(sets[i]), top(i), top(i) == i) for i in ids)


@pytest.mark.parametrize("percent", [85, 80])
def test_near_duplicates_match_all_pairs(spark, percent):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    rows, n = [(0, None), (1, ""), (2, " \n"), (3, "one two"), (4, "ONE\ttwo"), (5, "one two three")], 6
    for size in (12, 60, 300):
        base = [rng.choice(vocabulary) for _ in range(size)]
        for _ in range(25):  # a drifting chain, whose ends are far apart
            base = list(base)
            base[rng.randrange(size)] = rng.choice(vocabulary)
            rows.append((n, " ".join(base)))
            n += 1
    assert sorted(map(tuple, near_duplicates(frame(spark, rows), percent).collect())) == near_expected(rows, percent)


def test_the_corpus_keeps_one_of_two_texts_with_a_similarity_of_four_fifths(spark):
    text = " ".join(map(str, range(104)))
    # The first text's 100 shingles are all in the second one, which has 122.
    docs = frame(spark, [(1, text), (2, text + "".join(f" more{i}" for i in range(22)))])
    assert [r.doc_id for r in corpus_pipeline.near_copies(spark, docs, "").collect()] == [1]


def test_sketch_limits_follow_the_similarity():
    assert (band_rows(85), different_bits(85)) == (6, (77, 112))
    assert (band_rows(80), different_bits(80)) == (5, (102, 143))


def test_near_duplicates_of_odd_rows(spark):
    assert near_duplicates(frame(spark, [])).collect() == []
    text = " ".join(map(str, range(40)))
    found = near_duplicates(frame(spark, [(None, text), (5, text), (5, text), (6, text + " x")])).collect()
    assert sorted(map(tuple, found), key=str) == [(5, 36, 5, True), (5, 36, 5, True), (6, 37, 5, False), (None, 36, None, True)]


def test_near_duplicates_over_the_documents(spark, small):
    docs = read_table(spark, small, "documents")
    assert sorted(map(tuple, near_duplicates(docs).collect())) == near_expected(docs.select("doc_id", "text").collect())


def test_components_of_a_long_path_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    found = dict(components(Tables(spark, "test"), spark.createDataFrame(edges, "u long, v long")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 150)}


def test_shingles_ignore_case_and_kinds_of_white_space():
    assert (shingles(b"A b\tc\nd  e f") == shingles(b"a B c d e F")).all()
    assert len(shingles("ä b c d e f".encode())) == 2
    assert len(shingles(b"")) == len(shingles(None)) == 0
