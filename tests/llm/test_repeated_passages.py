import random

import pytest

from seriesflow.llm import texts
from seriesflow.llm.repeated_passages import WORD, remove_repeated_passages, unit_bounds

SCHEMA = "doc_id long, text string, mark string, start int"


def frame(spark, rows):
    """Documents with columns whose names clash with those the operator uses inside."""
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)


def expected(rows, length):
    """Texts without the words of each window that occurs earlier, comparing all windows."""
    first, out = {}, []
    order = sorted({r for r in rows if r[1]}, key=lambda r: (r[0] is None, r[0] or 0))
    for i, text in order:
        found = [w.lower() for w in WORD.findall(text)]
        for k in range(len(found) - length + 1):
            first.setdefault(tuple(found[k : k + length]), (i, k))
    for i, text in rows:
        places = [m.start() for m in WORD.finditer(text or "")] + [len(text or "")]
        found = [w.lower() for w in WORD.findall(text or "")]
        gone = set()
        for k in range(len(found) - length + 1):
            owner, place = first[tuple(found[k : k + length])]
            gone |= set(range(max(k, place + length) if owner == i else k, k + length))
        left = (text or "")[: places[0]] + "".join(text[places[j] : places[j + 1]] for j in range(len(found)) if j not in gone)
        out.append((i, None if text is None else left))
    return sorted(out, key=str)


def check(spark, rows, length):
    found = remove_repeated_passages(frame(spark, rows), length).collect()
    texts = {}
    for i, text in rows:
        texts.setdefault(i, []).append(text)
    assert sorted(((r["doc_id"], r["text"]) for r in found), key=str) == expected(rows, length)
    for r in found:
        if len(texts[r["doc_id"]]) == 1 and r["removed"]:
            text, at, left = texts[r["doc_id"]][0], 0, ""
            for start, end in r["removed"]:
                left += text[at:start]
                at = end
            assert left + text[at:] == r["text"]
    return found


@pytest.mark.parametrize("length", [6, 20, 51])
def test_removal_matches_a_comparison_of_all_windows(spark, length):
    rng = random.Random(length)
    word = lambda: rng.choice("the a of in on to it is we he by so".split()) if rng.random() < 0.4 else str(rng.randrange(500))
    shared = [[word() for _ in range(n)] for n in (length - 1, length, length + 1, 2 * length, 5 * length)]
    rows = []
    for i in range(80):
        found = []
        for _ in range(rng.randint(1, 5)):
            found += [word() for _ in range(rng.randint(0, 2 * length))]
            passage = rng.choice(shared)
            start = rng.choice([0, 0, rng.randrange(len(passage))])
            found += [w.upper() if rng.random() < 0.1 else w for w in passage[start:]]
        rows.append((i, rng.choice(["", " "]) + "".join(w + rng.choice([" ", "\n", " \t"]) for w in found)))
    rows += [(100 + i, rows[i][1]) for i in range(10)]
    found = check(spark, rows, length)
    assert sum(bool(r["removed"]) for r in found) > 40


def test_odd_texts(spark):
    long, loop = " ".join(f"w{i}" for i in range(60)), "buy now cheap " * 40
    rows = [(None, "x " + long), (1, None), (2, ""), (3, " \n\n"), (4, "ab " * 100_000), (5, long), (6, f"é {long}\nend"), (7, long), (8, loop), (9, loop + "end"), (10, "short line"), (11, "short line")]
    short = [r for r in rows if r[0] != 4]
    check(spark, short, 51)
    found = {r["doc_id"]: r for r in remove_repeated_passages(frame(spark, rows)).collect()}
    assert found[4]["text"] == "ab " * 51 and found[7]["text"] == "" and found[6]["text"] == "é end"
    assert found[1]["text"] is None and found[11]["removed"] == [] and found[5]["removed"] == []
    # Rows that repeat an id and its text are treated alike.
    twice = remove_repeated_passages(frame(spark, [(1, long), (1, long), (2, long)])).collect()
    assert sorted((r["doc_id"], r["text"]) for r in twice) == [(1, long), (1, long), (2, "")]
    assert remove_repeated_passages(frame(spark, [])).collect() == []


def test_powers_are_computed_once_for_all_short_texts():
    texts._powers.cache_clear()
    for n in (60, 500, 3000):
        hashes = texts.word_hashes([b"w%d" % i for i in range(n)])
        bounds = unit_bounds(hashes, 51)
        texts.stretches(hashes, bounds[:-1], bounds[1:])
    assert texts._powers.cache_info().misses == 2
