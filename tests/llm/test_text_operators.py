import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesflow.llm import benchmark_leaks, mixing, queries
from seriesflow.llm.benchmark_leaks import Passages, align, allowed_edits, find_leaks, original_places, plain
from seriesflow.llm.language_model import fit_language_model, score_texts
from seriesflow.llm.languages import fit_languages, identify_languages
from seriesflow.llm.licenses import KNOWN, MIT, scan_licenses
from seriesflow.llm.mixing import mix_sources, rake
from seriesflow.llm.page_text import blocks, extract_texts
from seriesflow.llm.quality import fit_quality, score_quality
from seriesflow.llm.texts import Tables, read_table, words

SCHEMA = "doc_id long, text string, lang string, source string, score string, path int"


def frame(spark, rows):
    """Documents from (id, text) or (id, text, language, source), with columns whose names clash with results."""
    return spark.createDataFrame([(*r, *[None] * (4 - len(r)), "x", 1) for r in rows], SCHEMA)


ODD = [(None, None), (1, None), (2, ""), (2, ""), (3, " \n\n"), (4, "123 !"), (5, "ab " * 60_000), (5, "x")]


def edit_distance(a, b):
    """Least edits between ``a`` and any part of ``b``, by the whole matrix."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_alignment_and_search_match_the_whole_matrix():
    rng = random.Random(5)
    passage = bytes(rng.choice(b"abcdefgh ") for _ in range(150))
    index, edits = Passages([9], [passage]), allowed_edits(150)
    for n in (0, 3, 9, 15, 25, 60):
        changed = bytearray(passage)
        for _ in range(n):
            i = rng.randrange(len(changed))
            rng.choice([lambda: changed.pop(i), lambda: changed.insert(i, 120), lambda: changed.__setitem__(i, 121)])()
        text = bytes(rng.choice(b"abcdefgh ") for _ in range(300)) + bytes(changed) + b"tail" * 30
        distance = edit_distance(passage, text)
        found = index.find([b"", text, b"short"])
        assert [bool(x) for x in found] == [False, distance <= edits, False]
        if found[1]:
            item, start, end, cost = found[1][0]
            assert item == 9 and cost == distance == edit_distance(text[start:end], passage)
    assert align(b"abc", b"xx", 0) is None


def code(rng, lines):
    """Made-up indented code, deep enough for runs of blanks to be its commonest q-grams."""
    name = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9)))
    return "\n".join("    " * rng.randrange(2, 6) + f"{name()} = self.{name()}({name()})" for _ in range(lines)).encode()


def test_indented_code_is_searched_in_bounded_steps(monkeypatch):
    rng = random.Random(3)
    tasks = [code(rng, 4) for _ in range(5)]
    index = Passages(list(range(5)), [plain(t) for t in tasks])
    texts = [plain(code(rng, 9) + b"\n" + (tasks[i].replace(b"\n", b"\n\t") if i % 2 else b"") + b"\n" + code(rng, 9)) for i in range(5)]
    expected = [[i for i, task in enumerate(index.texts) if edit_distance(task, t) <= allowed_edits(len(task))] for t in texts]
    whole = index.find(texts)
    assert [[m[0] for m in found] for found in whole] == expected == [[i] if i % 2 else [] for i in range(5)]
    monkeypatch.setattr(benchmark_leaks, "PAIRS_AT_ONCE", 50)
    monkeypatch.setattr(benchmark_leaks, "AT_ONCE", 300)
    assert index.find(texts) == whole


def test_places_lead_back_to_the_original_text():
    text = b"  A\tb \n\n c  "
    assert bytes(text[i] for i in original_places(text)[:5]).lower().replace(b"\t", b" ") == plain(text) == b"a b c"


def test_leaks_in_odd_rows(spark):
    passage = "The quick brown fox jumps over the lazy dog and then it sleeps."
    benchmark = spark.createDataFrame([(1, passage), (2, passage), (3, None), (4, "tiny")], "item_id long, text string")
    docs = frame(spark, [*ODD, (7, f"a b\n{passage.upper().replace(' ', '  ')} c"), (8, f"{passage} {passage}")])
    found = find_leaks(docs, benchmark)
    assert found.columns == [*docs.columns, "leaks", "contaminated"]
    rows = {r.doc_id: [(x.item_id, x.start, x.edits) for x in r.leaks] for r in found.where("contaminated").collect()}
    assert rows == {7: [(1, 4, 0)], 8: [(1, 0, 0), (1, len(passage) + 1, 0)]}
    assert found.count() == len(ODD) + 2
    assert find_leaks(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert plain(None) == b""


def test_raked_weights_meet_all_margins(spark):
    tokens = np.array([10.0, 20, 30, 40])
    members, targets = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])], [np.array([0.5, 0.5]), np.array([0.3, 0.7])]
    mass = tokens * rake(tokens, members, targets)
    assert np.allclose([np.bincount(m, mass) / mass.sum() for m in members], targets)
    rows = [(i, "word " * 40, "en" if i % 3 else "fr", "a" if i % 10 else "b") for i in range(4_000)]
    found = mix_sources(frame(spark, rows), {"source": {"a": 0.7, "b": 0.3}, "language": {"en": 0.5, "fr": 0.5}}, share=0.2)
    shares = found.where("selected").groupBy("mix_source").agg(F.sum("tokens").alias("n")).collect()
    total = sum(r.n for r in shares)
    assert {r.mix_source: round(r.n / total, 1) for r in shares} == {"a": 0.7, "b": 0.3}
    assert mix_sources(frame(spark, ODD)).count() == len(ODD)
    assert mix_sources(frame(spark, [])).count() == 0


def test_mixing_counts_words_and_finds_topics_in_any_case(spark):
    # The address is made up for the test.
    rows = [(1, "internationalisation\tof  words"), (2, "ALL RIGHTS RESERVED"), (3, "meet @ noon"), (4, "write to Me@Example.org"), (5, None)]
    found = {r.doc_id: (r.tokens, r.mix_topic) for r in mix_sources(frame(spark, rows)).collect()}
    assert found == {1: (3, "prose"), 2: (3, "legal"), 3: (3, "prose"), 4: (3, "contacts"), 5: (0, "prose")}


def test_every_source_is_a_group_of_its_own(spark, monkeypatch):
    rows = [(i, "word " * 5, "en" if i < 600 else "fr", f"s{i % 300}") for i in range(1_200)]
    targets = {"source": {f"s{i}": 1.0 + (i == 299) for i in range(300)}, "language": {"en": 0.7, "fr": 0.3}}
    runs = []
    for cells in (mixing.CELLS, 0):
        monkeypatch.setattr(mixing, "CELLS", cells)
        runs.append({r.doc_id: (r.mix_source, r.tokens * r.weight, r.probability) for r in mix_sources(frame(spark, rows), targets, 0.3).collect()})
    for found in runs:
        mass = Counter()
        for source, tokens, _ in found.values():
            mass[source] += tokens
        assert len(mass) == 300 and np.isclose(mass["s299"], 2 * mass["s0"], rtol=1e-3)
    assert all(np.allclose(runs[0][i][1:], runs[1][i][1:], rtol=1e-4) for i in runs[0])


def test_licenses_in_other_spellings(spark):
    text = "Copyright (c) 2020 Jane Doe\n\n" + MIT.replace("sublicense", "sublicence").replace("\n\n", "\n \n * ").upper()
    rows = [(10, text), (11, "My text.\n-- released under the MIT licence!\nAll rights reserved"), (12, MIT + " And more."), *ODD]
    found = {r.doc_id: (r.license, r.notices) for r in scan_licenses(frame(spark, rows)).collect()}
    assert found[10] == ("MIT", []) and found[11] == (None, ["MIT", "all-rights-reserved"]) and found[12] == found[None] == (None, [])
    assert scan_licenses(frame(spark, [])).count() == 0


PAGE = """<html><head><title>T</title></head><body class="x"><div class="site-header">Home</div><ul id=menu><li>A</ul>
<article><h1>Ti&shy;tle &amp; more</h1><p>One <b>bo</b>ld<br>two<p>three&nbsp; <script>x="<p>no</p>"</script>four
<div class="comments"><p>Nice!</div><form>Mail <input></form></article><aside>Side</aside><!-- <p>gone --><footer>End</footer>"""


def test_page_blocks():
    assert [t for _, t in blocks(PAGE)] == ["Ti\xadtle & more", "One bold", "two", "three four"]
    assert blocks(None) == blocks("") == []
    assert [t for _, t in blocks("a < b <i>c</i>")] == ["a < b c"]


def test_whole_licenses_and_their_holders(spark):
    bsd = next(t for name, t in KNOWN if name == "BSD-3-Clause").replace("the copyright holder nor", "Example Labs nor")
    names = ["Apache-2.0", "BSD-2-Clause", "MPL-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "CC0-1.0", "CC-BY-SA-4.0", "Unlicense", "OFL-1.1"]
    rows = [(i, next(t for n, t in KNOWN if n == name and len(t) > 1_000)) for i, name in enumerate(names)] + [(99, "Copyright (c) 2020, Example Labs\n\n" + bsd)]
    rows += [(100, bsd.replace("Example Labs", "Example Labs and its many partners " * 2_000)), (101, "Neither the name of " * 50_000)]
    found = {r.doc_id: r.license for r in scan_licenses(frame(spark, rows)).collect()}
    assert found == dict(enumerate(names)) | {99: "BSD-3-Clause", 100: "BSD-3-Clause", 101: None}


def test_site_templates_are_removed_and_articles_stay(spark):
    page = "<div class=box>Welcome to our site</div><div class=body>Text {0} of its own</div><article>Same news</article>"
    rows = [(i, f"http://a.example/{i}", page.format(i), 1) for i in range(200)] + [(900, "http://b.example/", page.format("b"), 1), (901, None, None, 1), (None, "", "", 1)]
    found = {r.page_id: r.text for r in extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string, host int")).collect()}
    assert found[7].startswith("Text 7 of its own") and found[900] == "Welcome to our site Text b of its own Same news"
    assert found[901] == found[None] == "" and len(found) == 203


def test_copied_pages_and_repeated_subheadings_keep_their_text(spark):
    plain, article = "<div class=body>News {0} of the day</div>", "<article><h2>Summary</h2><p>Story {0}</p></article>"
    rows = [(i, "http://a.example/", plain.format(i % 10)) for i in range(3_000)] + [(i, "http://b.example/", article.format(i)) for i in range(3_000, 3_300)]
    found = {r.page_id: r.text for r in extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[7] == "News 7 of the day" and found[3_001] == "Summary Story 3001"


def test_language_scores_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    found = queries.document_languages(spark, folder).join(read_table(spark, folder, "documents").select("doc_id", "lang"), "doc_id")
    right, n = found.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right > 0.97 and n > 100


def test_rare_languages_are_learned(spark):
    rows = spark.range(100_000).select(F.col("id").alias("doc_id"), F.lit("the and of").alias("text"), F.lit("en").alias("lang"))
    rare = frame(spark, [(200_000, "der und die", "de")]).select("doc_id", "text", "lang")
    assert fit_languages(rows.union(rare)).labels == ["de", "en"]


def test_languages_of_odd_rows(spark):
    found = identify_languages(frame(spark, ODD), fit_languages(frame(spark, [(1, "the and of", "en"), (2, "der und die", "de"), (3, None, "en")])))
    assert {r.lang_pred for r in found.where("text is null or doc_id in (2, 3, 4)").collect()} == {"und"}
    assert found.where("doc_id = 5 and lang_pred in ('en', 'de') and score between 0 and 1").count() == 2
    assert {r.lang_pred for r in identify_languages(frame(spark, ODD), fit_languages(frame(spark, []))).collect()} == {"und"}


def test_quality_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    found = queries.quality_scores(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_quality_of_odd_rows(spark):
    labels = spark.createDataFrame([(5, 1), (4, 0), (None, 1), (9, None)], "doc_id long, label int")
    scores = [r.score for r in score_quality(frame(spark, ODD), fit_quality(frame(spark, ODD), labels)).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    assert {r.score for r in score_quality(frame(spark, ODD), fit_quality(frame(spark, ODD), labels.limit(0))).collect()} == {0.5}


@pytest.mark.parametrize("rows", [[(1, "b a b"), (2, "a zz"), (3, None), (3, "new b")], []])
def test_base_scores_match_plain_counts(spark, rows):
    docs = frame(spark, rows).select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    tables = Tables(spark, "test")
    model = fit_language_model(tables, docs.where("doc_id < 3").select("body"))
    train = [w for i, t in rows if i < 3 for w in [*words((t or "").encode()), b" "]]
    found = score_texts(tables, docs, model).collect()
    expected = []
    for i, t in rows:
        tokens = [*words((t or "").encode()), b" "]
        base = sum(np.log10((train.count(w) + 1) / (len(train) + len(set(train)) + 1)) for w in tokens)
        expected.append((i, len(tokens), sum(w in train for w in tokens), round(base, 6)))
    assert sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == sorted(expected)
    assert all(np.isfinite(r.score) and r.score < 0 for r in found)


def test_the_model_beats_word_counts_on_held_out_texts(spark, data_root):
    held = queries.language_model_scores(spark, str(data_root / "sf0.01")).where("held_out")
    assert held.agg(F.sum("score") - F.sum("base_score")).first()[0] > 0


@pytest.mark.parametrize("end, text", [
    ("<a " + " ".join(f'x{i}="v{i}"' for i in range(1_000)), "Text"),
    ("<div>" * 100_000 + "deep", "Text deep"),
    ("<a " * 300_000, "Text"),
    ("<!" * 200_000, "Text"),
    ("<b>" * 50_000 + "</i>" * 50_000 + "end", "Text end"),
])
def test_broken_and_deeply_nested_pages_take_linear_time(end, text):
    started = time.monotonic()
    assert " ".join(t for _, t in blocks("<p>Text</p>" + end)) == text
    assert time.monotonic() - started < 10
