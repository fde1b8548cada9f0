"""Jobs over the MTM topic compared with plain-Python versions of their semantics."""

import math
from collections import Counter, defaultdict

import pytest

import brute
from seriesflow.plans import keyed_jobs, publishing, streams, topic_reports

FOLDERS = ["small", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    folder = request.getfixturevalue(request.param)
    messages = brute.rows(folder, "mtm_topic")
    distinct = brute.distinct_positions(messages)
    return {
        "folder": folder,
        "messages": messages,
        "distinct": distinct,
        "valid": brute.valid(distinct),
        "decoded": brute.decoded(distinct),
    }


def _pos(r):
    return (r["topic"], r["partition"], r["offset"])


def test_decode_messages(spark, case):
    got = topic_reports.decode_all_messages(spark, case["folder"]).collect()
    assert len(got) == len(case["messages"])
    want = {_pos(m): m for m in brute.decoded(case["messages"])}
    for r in got:
        m = want[(r.topic, r.partition, r.offset)]
        key_ok, value_ok = m["k"] is not None, m["v"] is not None
        expected_error = None if key_ok and value_ok else (
            "invalid key" if value_ok else "invalid value" if key_ok else "invalid key and value"
        )
        assert r.error == expected_error
        assert (r.job_id, r.sc) == (m["k"] if key_ok else (None, None))
        if value_ok:
            assert r.date == m["v"][0] and brute.same_doubles(r.mtms, m["v"][1])
        else:
            assert r.date is None and r.mtms is None


def test_flatten_and_streamed_records(spark, case):
    want = Counter((v["sc"], v["date"], tuple(v["mtms"])) for v in case["valid"])
    flat = topic_reports.flatten_valid_records(spark, case["folder"]).collect()
    assert len(flat) == len(case["valid"])
    streamed = streams.stream_decoded_records(spark, case["folder"]).collect()
    assert len(streamed) == len(case["valid"])
    by_pos = {_pos(v): v for v in case["valid"]}
    for r in streamed:
        v = by_pos[(r.topic, r.partition, r.offset)]
        assert (r.sc, r.date) == (v["sc"], v["date"]) and brute.same_doubles(r.mtms, v["mtms"])
    assert sum(want.values()) == len(flat)


def test_latest_per_key(spark, case):
    want = brute.latest_per_sc(case["valid"])
    got = {r.sc: r for r in topic_reports.latest_per_key(spark, case["folder"]).collect()}
    assert set(got) == set(want)
    for sc, r in got.items():
        assert r.date == want[sc]["date"] and brute.same_doubles(r.mtms, want[sc]["mtms"])


def test_counts_lists_and_positions(spark, case):
    groups = brute.group(case["valid"], lambda r: r["sc"])
    counts = {r.sc: r.n for r in topic_reports.count_written(spark, case["folder"]).collect()}
    assert counts == {sc: len(rs) for sc, rs in groups.items()}
    lists = {r.sc: r.mtms for r in topic_reports.collect_series(spark, case["folder"]).collect()}
    exploded = defaultdict(dict)
    for r in topic_reports.explode_series(spark, case["folder"]).collect():
        exploded[r.sc][r.pos] = r.mtms
    for sc, rs in groups.items():
        ordered = sorted(rs, key=brute.arrival)
        assert len(lists[sc]) == len(ordered)
        assert sorted(exploded[sc]) == list(range(len(ordered)))
        for i, r in enumerate(ordered):
            assert brute.same_doubles(brute.parse_text(lists[sc][i]), r["mtms"])
            assert exploded[sc][i] == lists[sc][i]


def test_hot_keys_and_shared_jobs(spark, case):
    counts = Counter(v["sc"] for v in case["valid"])
    total = sum(counts.values())
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = topic_reports.hot_scenario_keys(spark, case["folder"]).orderBy("rank").collect()
    assert [(r.rank, r.sc, r.n) for r in got] == [(i + 1, sc, n) for i, (sc, n) in enumerate(top)]
    assert all(math.isclose(r.share, r.n / total) for r in got)
    jobs = defaultdict(set)
    for v in case["valid"]:
        jobs[v["sc"]].add(v["job_id"])
    want = {sc: (len(j), counts[sc]) for sc, j in jobs.items() if len(j) >= 2}
    shared = {r.sc: (r.jobs, r.messages) for r in topic_reports.shared_scenario_jobs(spark, case["folder"]).collect()}
    assert shared == want


def _series_want(valid):
    out = {}
    for key, rs in brute.group(valid, lambda r: (r["job_id"], r["sc"])).items():
        in_range = [r["date"] for r in rs if 1 <= r["date"] <= 76]
        dates = len(set(in_range))
        out[key] = (len(rs), dates, 76 - dates, len(in_range) - dates, len(rs) - len(in_range))
    return out


def test_series_completeness_and_job_progress(spark, case):
    want = _series_want(case["valid"])
    got = {
        (r.job_id, r.sc): (r.messages, r.dates, r.missing, r.repeated, r.out_of_range, r.complete)
        for r in topic_reports.series_completeness(spark, case["folder"]).collect()
    }
    assert set(got) == set(want)
    for key, w in want.items():
        complete = w[2] == 0 and w[3] == 0 and w[4] == 0
        assert got[key] == (*w, complete)
    jobs = brute.group(case["valid"], lambda r: r["job_id"])
    progress = {r.job_id: r for r in topic_reports.job_progress_summary(spark, case["folder"]).collect()}
    assert set(progress) == set(jobs)
    for job, rs in jobs.items():
        p = progress[job]
        assert p.messages == len(rs) and p.scenarios == len({r["sc"] for r in rs})
        assert p.first_ts == min(r["timestamp"] for r in rs).replace(tzinfo=None)
        assert p.last_ts == max(r["timestamp"] for r in rs).replace(tzinfo=None)
        complete = sum(1 for (j, _), w in want.items() if j == job and w[2] == w[3] == w[4] == 0)
        assert p.complete == complete


def test_vector_lengths_and_nonfinite(spark, case):
    lengths = Counter()
    for m in case["decoded"]:
        if m["v"] is not None:
            lengths[(m["topic"], len(m["v"][1]))] += 1
    got = {(r.topic, r.length): r.n for r in topic_reports.vector_length_profile(spark, case["folder"]).collect()}
    assert got == dict(lengths)
    want = {}
    for v in case["valid"]:
        n_nan = sum(1 for x in v["mtms"] if math.isnan(x))
        n_inf = sum(1 for x in v["mtms"] if math.isinf(x))
        if n_nan or n_inf:
            want[_pos(v)] = (v["sc"], v["date"], n_nan, n_inf)
    got = {
        (r.topic, r.partition, r.offset): (r.sc, r.date, r.n_nan, r.n_inf)
        for r in topic_reports.nonfinite_values(spark, case["folder"]).collect()
    }
    assert got == want


def test_quarantine(spark, case):
    want = {}
    for m in case["decoded"]:
        if m["k"] is None or m["v"] is None:
            reason = "invalid key and value" if m["k"] is None and m["v"] is None else (
                "invalid key" if m["k"] is None else "invalid value"
            )
            want[_pos(m)] = (m["key"], m["value"], reason)
    got = {
        (r.topic, r.partition, r.offset): (r.key, r.value, r.reason)
        for r in keyed_jobs.quarantine_bad_payloads(spark, case["folder"]).collect()
    }
    assert got == want


def test_out_of_order_dates(spark, case):
    want = {}
    best = {}
    for v in sorted(case["valid"], key=lambda r: (r["topic"], r["partition"], r["offset"])):
        key = (v["topic"], v["partition"], v["key"])
        prior = best.get(key)
        if prior is not None and v["date"] < prior:
            want[_pos(v)] = (v["job_id"], v["sc"], v["date"], prior)
        best[key] = v["date"] if prior is None else max(prior, v["date"])
    got = {
        (r.topic, r.partition, r.offset): (r.job_id, r.sc, r.date, r.prior_max_date)
        for r in topic_reports.out_of_order_dates(spark, case["folder"]).collect()
    }
    assert got == want


def _text_table(rows):
    return {r.sc: r.mtms for r in rows}


def _check_keyed(table, latest, base=None):
    want = dict(base or {})
    for sc, r in latest.items():
        want[str(sc)] = r["mtms"]
    assert set(table) == set(want)
    for sc, mtms in table.items():
        if isinstance(want[sc], list):
            assert brute.same_doubles(brute.parse_text(mtms), want[sc])
        else:
            assert mtms == want[sc]


def test_keyed_table_jobs(spark, case):
    latest = brute.latest_per_sc(case["valid"])
    rebuilt = _text_table(keyed_jobs.rebuild_keyed_table(spark, case["folder"]).collect())
    _check_keyed(rebuilt, latest)
    streamed = _text_table(streams.stream_keyed_mtm_table(spark, case["folder"]).collect())
    assert streamed == rebuilt
    base = {r["sc"]: r["mtms"] for r in brute.rows(case["folder"], "mtm_latest")}
    merged = _text_table(keyed_jobs.merge_topic_into_keyed_table(spark, case["folder"]).collect())
    _check_keyed(merged, latest, base)
    changes = {r.sc: r for r in keyed_jobs.keyed_table_changes(spark, case["folder"]).collect()}
    assert set(changes) == {str(sc) for sc in latest}
    for sc, r in changes.items():
        assert r.new_mtms == rebuilt[sc]
        assert r.old_mtms == base.get(sc)
        assert r.change == ("inserted" if sc not in base else "unchanged" if base[sc] == r.new_mtms else "updated")


def test_resume_keyed_writer(spark, case):
    commits = {}
    for c in brute.rows(case["folder"], "consumer_offsets"):
        if c["group_id"] == "mtm-keyed-writer":
            commits[(c["topic"], c["partition"])] = c["committed_offset"]
    unread = [
        v for v in case["valid"] if (v["topic"], v["partition"]) in commits and v["offset"] >= commits[(v["topic"], v["partition"])]
    ]
    base = {r["sc"]: r["mtms"] for r in brute.rows(case["folder"], "mtm_latest")}
    got = _text_table(keyed_jobs.resume_keyed_writer(spark, case["folder"]).collect())
    _check_keyed(got, brute.latest_per_sc(unread), base)


def test_keyed_table_from_records(spark, case):
    records = brute.rows(case["folder"], "mtm_records")
    best = {}
    for r in records:
        if r["job_id"] is None or r["sc"] is None or r["date"] is None or r["mtms"] is None or None in r["mtms"]:
            continue
        if r["sc"] not in best or r["record_id"] > best[r["sc"]]["record_id"]:
            best[r["sc"]] = r
    got = _text_table(keyed_jobs.keyed_table_from_records(spark, case["folder"]).collect())
    _check_keyed(got, best)


def test_latest_per_series_date_and_dated_export(spark, case):
    best = {}
    for v in case["valid"]:
        k = (str(v["sc"]), v["date"])
        if k not in best or brute.arrival(v) > brute.arrival(best[k]):
            best[k] = v
    got = {(r.sc, r.date): r.mtms for r in topic_reports.latest_per_series_date(spark, case["folder"]).collect()}
    assert set(got) == set(best)
    assert all(brute.same_doubles(brute.parse_text(t), best[k]["mtms"]) for k, t in got.items())
    dated = keyed_jobs.export_dated_mtms(spark, case["folder"]).collect()
    values = [m["v"] for m in case["decoded"] if m["v"] is not None]
    assert Counter(r.date for r in dated) == Counter(str(v[0]) for v in values)


def test_approximate_reports(spark, case):
    by_topic = brute.group(case["valid"], lambda r: r["topic"])
    got = {r.topic: r for r in topic_reports.approx_distinct_scenarios_per_topic(spark, case["folder"]).collect()}
    assert set(got) == set(by_topic)
    for topic, rs in by_topic.items():
        for est, exact in ((got[topic].n_sc, len({r["sc"] for r in rs})), (got[topic].n_jobs, len({r["job_id"] for r in rs}))):
            assert est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact
    firsts = defaultdict(list)
    for v in case["valid"]:
        if v["mtms"] and math.isfinite(v["mtms"][0]):
            firsts[v["date"]].append(v["mtms"][0])
    rows = {r.date: r for r in topic_reports.approx_mtm_quantiles_per_date(spark, case["folder"]).collect()}
    assert set(rows) == set(firsts)
    for date, xs in firsts.items():
        xs.sort()
        n = len(xs)
        assert rows[date].n == n
        for q, est in ((0.01, rows[date].q01), (0.5, rows[date].q50), (0.99, rows[date].q99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == est]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_foreach_delivery_holds_each_valid_message_once(spark, case):
    got = streams.foreach_sink_delivery(spark, case["folder"]).collect()
    assert len(got) == len(case["valid"])
    by_pos = {_pos(v): v for v in case["valid"]}
    for r in got:
        v = by_pos[(r.topic, r.partition, r.offset)]
        assert (r.sc, r.date) == (v["sc"], v["date"]) and brute.same_doubles(brute.parse_text(r.mtms), v["mtms"])


def test_per_batch_lists_match_whole_lists_for_one_batch(spark, case):
    per_batch = streams.collect_series_per_batch(spark, case["folder"]).collect()
    whole = {r.sc: r.mtms for r in topic_reports.collect_series(spark, case["folder"]).collect()}
    assert len({r.batch_id for r in per_batch}) == 1
    assert {r.sc: r.mtms for r in per_batch} == whole


def test_publish_records_reads_back(spark, case):
    records = {}
    for r in brute.rows(case["folder"], "mtm_records"):
        if r["job_id"] is None or r["sc"] is None or r["date"] is None or r["mtms"] is None or None in r["mtms"]:
            continue
        records[r["record_id"]] = r
    got = publishing.publish_mtm_records(spark, case["folder"]).collect()
    assert len(got) == len(records)
    partitions = {}
    seen = Counter()
    for m in got:
        job_id, sc = brute.decode_key(m.key)
        date, mtms = brute.decode_value(m.value)
        partitions.setdefault(m.key, set()).add(m.partition)
        seen[(job_id, sc, date, tuple(struct_bits(mtms)))] += 1
    assert all(len(p) == 1 for p in partitions.values())
    want = Counter((r["job_id"], r["sc"], r["date"], tuple(struct_bits(r["mtms"]))) for r in records.values())
    assert seen == want
    for p in {m.partition for m in got}:
        offsets = sorted(m.offset for m in got if m.partition == p)
        assert offsets == list(range(len(offsets)))


def struct_bits(xs):
    import struct

    return [struct.pack("<d", x) for x in xs]


def test_publish_and_republish_lines(spark, case):
    events = brute.rows(case["folder"], "user_events")
    kept = [e for e in events if e["user_id"] is not None and e["event"] is not None]
    got = publishing.publish_user_event_lines(spark, case["folder"]).collect()
    assert all(r.key is None for r in got)
    assert Counter(r.value.split(";", 1)[0] for r in got) == Counter(f"user_id:{e['user_id']}" for e in kept)
    lines = brute.distinct_positions(brute.rows(case["folder"], "line_topic"))
    copied = publishing.republish_lines(spark, case["folder"]).collect()
    assert Counter(bytes(r.value) for r in copied) == Counter(m["value"] for m in lines if m["value"] is not None)


def test_ingested_lines_are_the_accepted_ones(spark, case):
    lines = brute.distinct_positions(brute.rows(case["folder"], "line_topic"))
    ingested = streams.ingest_event_lines(spark, case["folder"]).collect()
    rejected = topic_reports.event_line_rejects(spark, case["folder"]).collect()
    assert len(ingested) + len(rejected) == len(lines)
    assert not {(r.topic, r.partition, r.offset) for r in ingested} & {(r.topic, r.partition, r.offset) for r in rejected}


def test_compacted_table_equals_rebuilt_table(spark, case):
    from seriesflow.plans import streams as S

    compacted = _text_table(S.compact_streamed_keyed_table(spark, case["folder"]).collect())
    _check_keyed(compacted, brute.latest_per_sc(case["valid"]))


def test_streamed_series_date_table_equals_batch_latest_per_date(spark, case):
    from seriesflow.plans import streams as S

    streamed = {(r.sc, r.date): r.mtms for r in S.stream_series_date_table(spark, case["folder"]).collect()}
    batch = {(r.sc, r.date): r.mtms for r in topic_reports.latest_per_series_date(spark, case["folder"]).collect()}
    assert streamed == batch
