import random
import zlib

import pytest
from pyspark.sql import functions as F

from seriesflow.llm import fingerprints as P
from seriesflow.llm.texts import BASE


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(n))


def expected(text):
    """The fingerprint by a rolling hash of one character at a time."""
    powers = []
    for i in range(len(text)):
        h = 0
        for c in ("\0" * 7 + text)[i + 1 : i + 8]:
            h = (h * BASE + ord(c)) % 2**64
        h = ((h ^ h >> 30) * 0xBF58476D1CE4E5B9) % 2**64
        h = ((h ^ h >> 27) * 0x94D049BB133111EB) % 2**64
        h ^= h >> 31
        powers.append((h & -h).bit_length() - 1 if h else 64)
    size = 2
    while len(text) > 128 * 2**size:
        size += 1
    signatures = []
    for k in (size, size + 1):
        pieces = [""]
        for c, p in zip(text, powers, strict=True):
            pieces[-1] += c
            if p >= k or len(pieces[-1]) == 8 * 2**k:
                pieces.append("")
        signatures.append("".join(P.NAMES[zlib.crc32(x.encode("utf-32-le")) % 4096] for x in pieces if x))
    return ":".join([str(2**size), *signatures])


@pytest.mark.parametrize("at_once", [5, 64, 1_000_000])
def test_fingerprints_match_a_plain_rolling_hash(monkeypatch, at_once):
    monkeypatch.setattr(P, "AT_ONCE", at_once)
    rng = random.Random(1)
    for text in ["", "a", "abc", "é𝒳" * 30, "a" * 500, prose(rng, 3), prose(rng, 60), prose(rng, 900), "\0" * 20]:
        assert P.text_fingerprint(text) == expected(text)


def test_common_subsequence_matches_the_whole_table():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ([rng.choice("abcdef") for _ in range(rng.randint(0, 90))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
            row = new
        assert P.in_common(a, b) == row[-1]


def test_changed_texts_stay_alike_and_others_do_not():
    rng = random.Random(4)
    for n in (30, 200, 3000):
        kept, other = prose(rng, n), prose(rng, n)
        a, b = P.text_fingerprint(kept), P.text_fingerprint(other)
        assert P.fingerprint_likeness(a, a) == 1
        assert P.fingerprint_likeness(a, b) < 0.15
        half = len(kept) // 2
        for changed, least in ((kept[:half] + other[:half], 0.3), (kept[:half], 0.45), (kept[half:], 0.45), ("new start " + kept, 0.85), (kept.replace(kept[half : half + 5], "#"), 0.8)):
            assert P.fingerprint_likeness(a, P.text_fingerprint(changed)) >= least, (n, changed[:30])


def test_columns_handle_odd_texts(spark):
    texts = [None, "", "a", "a", "word " * 300_000, " \n"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, fingerprint string")
    got = df.withColumn("fingerprint", P.fingerprint(F.col("text"))).orderBy("doc_id").collect()
    found = [r["fingerprint"] for r in got]
    assert found[0] is None and found[1] == "4::" and found[2] == found[3] and len(set(found[1:])) == 4
    pairs = spark.createDataFrame([(found[i], found[j]) for i, j in ((1, 1), (1, 2), (2, 3), (0, 1), (4, 2))], "a string, b string")
    alike = [r[0] for r in pairs.coalesce(1).select(P.likeness(F.col("a"), F.col("b"))).collect()]
    assert alike == [1, 0, 1, None, 0]
    assert df.where("false").select(P.fingerprint(F.col("text"))).collect() == []
