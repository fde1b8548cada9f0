import random

import pytest

from seriesflow.llm import periodic_runs as P


def runs_of(words):
    """Every maximal repetition by trying all periods at all places."""
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(12, 2 * q):
                found.setdefault((i, j + q), q)
            i = max(i + 1, j)
    return sorted((a, b - a, q) for (a, b), q in found.items())


def collapsed_of(words):
    dropped = {i for a, length, q in runs_of(words) for i in range(a + q, a + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up(rng):
    """Random words with phrases repeated in a row, so that runs nest, overlap and touch."""
    out = []
    while len(out) < rng.choice([5, 40, 120]):
        phrase = [rng.choice("abcdefgh"[: rng.randint(1, 8)]) for _ in range(rng.randint(1, 9))]
        out += (phrase * rng.randint(1, 7))[: rng.randint(1, 40)]
        out += [rng.choice("abxyzuvw") for _ in range(rng.randint(0, 4))]
    return out


@pytest.mark.parametrize("pairs", [50, 2_000_000])
def test_runs_match_a_search_of_all_periods(monkeypatch, pairs):
    monkeypatch.setattr(P, "PAIRS_AT_ONCE", pairs)
    rng = random.Random(3)
    texts = [made_up(rng) for _ in range(400)]
    found = P.find_runs([[w.encode() for w in t] for t in texts])
    assert [list(map(tuple, x.tolist())) for x in found] == [runs_of(t) for t in texts]
    assert sum(map(len, found)) > 400


def test_rare_words_split_texts():
    import numpy as np

    # The last word is rare at first; without it the one before is, and so on.
    chain = [0, 1, 0, 2, 1, 3, 2, 4, 3, 5, 4, 6, 5, 7, 6, 8, 7, 9]
    loop = [20, 21, 22] * 4
    numbered = P.segments(np.array(chain + [30] + loop), np.zeros(len(chain) + 13, int))
    assert set(numbered[: len(chain) + 1]) == {-1}
    assert len(set(numbered[len(chain) + 1 :])) == 1 and numbered[-1] >= 0


def test_runs_of_odd_texts(spark):
    loop = "buy now cheap "
    texts = [None, "", " \n\t ", "one", loop * 3 + "buy", loop * 4, "A a " * 6, "x y " * 12, "é\n" * 13, "a " * 11]
    texts += ["word " * 200_000, " ".join(str(i % 70_000) for i in range(150_000)), " ".join(str(i) for i in range(50_000)), loop * 4]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, loop * 5, "x", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")
    got = {r["doc_id"]: r for r in P.periodic_runs(df).collect()}
    assert len(got) == len(rows) and {r["start"] for r in got.values()} == {1}
    for i, text, *_ in rows:
        runs = [tuple(r) for r in got[i]["runs"]]
        if text and len(text) > 100_000:
            continue
        words = [w.decode() for w in (text or "").encode().split()]
        assert runs == runs_of(words), i
        assert got[i]["collapsed"] == collapsed_of(words), i
    assert [tuple(r) for r in got[10]["runs"]] == [(0, 200_000, 1)] and got[10]["collapsed"] == "word"
    assert [tuple(r) for r in got[11]["runs"]] == [(0, 150_000, 70_000)]
    assert got[12]["runs"] == []


def test_no_texts(spark):
    assert P.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
