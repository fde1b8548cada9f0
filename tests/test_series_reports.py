"""Reports on series values against plain Python over whole small tables."""

import datetime as dt
import math
import random

import brute
import pytest

from seriesflow.operators.exposure import exposure_profile
from seriesflow.operators.sessions import user_sessions
from seriesflow.plans import series_reports
from seriesflow.sinks.topics import TopicSink
from seriesflow.sources.topics import TopicSource


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def latest(folder):
    best = {}
    for m in brute.valid(brute.distinct_positions(brute.rows(folder, "mtm_topic"))):
        key = (m["job_id"], m["sc"], m["date"])
        if key not in best or brute.arrival(m) > brute.arrival(best[key]):
            best[key] = m
    return {k: m["mtms"] for k, m in best.items()}


def profile(rows):
    """Scenarios, mean and 95th percentile of the positive parts of each group's values."""
    groups = {}
    for key, value in rows:
        if math.isfinite(value):
            groups.setdefault(key, []).append(max(value, 0.0))
    out = {}
    for key, values in groups.items():
        n = len(values)
        covering = min(v for v in values if 100 * sum(x <= v for x in values) >= 95 * n)
        out[key] = (n, math.fsum(values) / n, covering)
    return out


def checked(found, want):
    got = {(r["job_id"], r["date"], r["pos"]): r for r in found.collect()}
    assert got.keys() == want.keys() and want
    for key, (n, mean, covering) in want.items():
        assert (got[key]["scenarios"], got[key]["pfe95"]) == (n, covering)
        assert math.isclose(got[key]["epe"], mean, rel_tol=1e-9)


def test_exposure_profile(spark, folder):
    rows = [((job, date, i), x) for (job, _, date), mtms in latest(folder).items() for i, x in enumerate(mtms)]
    checked(series_reports.exposure_profile(spark, folder), profile(rows))


def test_exposure_of_many_scenarios_with_equal_values(spark):
    rng = random.Random(1)
    # 20, 100 and 3000 scenarios: 95 % of each is a whole number.
    rows = [(job, i, 1, [rng.choice([-1.0, 0.0, 1.5, rng.random() * 9]), math.nan if i else 2.0]) for job, n in (("a", 20), ("b", 100), ("c", 3000)) for i in range(n)]
    want = profile([((job, date, i), x) for job, _, date, mtms in rows for i, x in enumerate(mtms)])
    checked(exposure_profile(spark.createDataFrame(rows, "job_id string, sc long, date int, mtms array<double>")), want)


def test_scenario_moves_from_base(spark, folder):
    values = latest(folder)
    want = {}
    for (job, sc, date), mtms in values.items():
        base = values.get((job, 0, date))
        if sc:
            want[job, sc, date] = None if base is None or len(base) != len(mtms) else [x - y for x, y in zip(mtms, base, strict=True)]
    got = {(r["job_id"], r["sc"], r["date"]): r["moves"] for r in series_reports.scenario_moves_from_base(spark, folder).collect()}
    assert got.keys() == want.keys() and want
    assert all(brute.same_doubles(got[k], want[k]) for k in want)


def sessions(events, gap):
    out = []
    for user, ts in sorted(e for e in events if None not in e):
        if out and out[-1][0] == user and ts - out[-1][2] < gap:
            out[-1][2:] = [ts, out[-1][3] + 1]
        else:
            out.append([user, ts, ts, 1])
    return sorted(map(tuple, out))


def test_user_sessions(spark, folder):
    events = [(e["user_id"], e["ts"]) for e in brute.rows(folder, "user_events")]
    assert sorted(map(tuple, series_reports.user_sessions(spark, folder).collect())) == sessions(events, dt.timedelta(minutes=30))


def test_a_busy_user_and_events_exactly_one_gap_apart(spark):
    start, gap = dt.datetime(2026, 3, 28, 23, 0), dt.timedelta(minutes=30)
    tick = dt.timedelta(microseconds=1)
    # One session over several days, then events one gap apart and just under it, and some before 1970.
    times = [start + i * dt.timedelta(minutes=29) for i in range(200)]
    times += [times[-1] + gap, times[-1] + gap + gap - tick, times[-1] + gap + gap - tick, dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.datetime(1970, 1, 1)]
    events = [(1, t) for t in times] + [(2, start), (None, start), (2, None)]
    df = spark.createDataFrame(events, "user_id long, ts timestamp_ntz")
    found = sorted(map(tuple, user_sessions(df, gap).collect()))
    assert found == sessions(events, gap) and len(found) == 4
    with pytest.raises(ValueError):
        user_sessions(df, dt.timedelta(0))


def test_gaps_of_the_topic_are_repaired_once(spark, folder, tmp_path):
    sent = {(m["job_id"], m["sc"], m["date"]) for m in brute.valid(brute.rows(folder, "mtm_topic"))}
    records = {r["record_id"]: r for r in brute.rows(folder, "mtm_records")}
    complete = [r for _, r in sorted(records.items()) if None not in (r["job_id"], r["sc"], r["date"], r["mtms"]) and None not in r["mtms"]]
    missing = [r for r in complete if (r["job_id"], r["sc"], r["date"]) not in sent]
    out = series_reports.repair_topic_gaps(spark, folder, sink=TopicSink(folder=str(tmp_path))).orderBy("partition", "offset").collect()
    got, want = {}, {}
    for r in out:
        got.setdefault(brute.decode_key(r["key"]), []).append(brute.decode_value(r["value"]))
    for r in missing:
        want.setdefault((r["job_id"], r["sc"]), []).append((r["date"], r["mtms"]))
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert [d for d, _ in got[key]] == [d for d, _ in values]
        assert all(brute.same_doubles(a, b) for (_, a), (_, b) in zip(got[key], values, strict=True))
    assert len({(r["key"], r["partition"]) for r in out}) == len(got)
    # With the published messages beside those of the topic, nothing is missing.
    spark.read.parquet(f"{folder}/mtm_topic.parquet").write.parquet(str(tmp_path / "both"))
    if out:
        spark.read.parquet(str(tmp_path / series_reports.REPAIR_TARGET)).write.mode("append").parquet(str(tmp_path / "both"))
    again = series_reports.repair_topic_gaps(spark, folder, TopicSource(path=str(tmp_path / "both")), TopicSink(folder=str(tmp_path / "again")))
    assert again.count() == 0


def covering(values, percent):
    return next(v for i, v in enumerate(sorted(values), 1) if 100 * i >= percent * len(values))


def test_portfolio_value_at_risk(spark, folder):
    values, losses = latest(folder), {}
    for (job, sc, date), mtms in values.items():
        for pos, (base, x) in enumerate(zip(values.get((job, 0, date), []), mtms, strict=False)):
            if sc and math.isfinite(base) and math.isfinite(x):
                losses.setdefault((date, pos), {}).setdefault(sc, []).append(base - x)
    got = {(r["date"], r["pos"]): r for r in series_reports.portfolio_value_at_risk(spark, folder).collect()}
    assert got.keys() == losses.keys() and losses
    for key, scenarios in losses.items():
        sums = [math.fsum(x) for x in scenarios.values()]
        var, scale = covering(sums, 99), max(map(abs, sums)) + 1
        assert got[key]["scenarios"] == len(sums) and math.isclose(got[key]["var99"], var, abs_tol=1e-9 * scale)
        tail = [x for x in sums if x >= var - 1e-9 * scale]
        assert math.isclose(got[key]["es99"], math.fsum(tail) / len(tail), abs_tol=1e-9 * scale)


def test_outlying_values(spark, folder):
    groups = {}
    for (job, sc, date), mtms in latest(folder).items():
        for pos, x in enumerate(mtms):
            if math.isfinite(x):
                groups.setdefault((date, pos), []).append((job, sc, x))
    want = []
    for (date, pos), rows in groups.items():
        q1, q3 = (covering([r[2] for r in rows], p) for p in (25, 75))
        low, high = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
        want += [(job, sc, date, pos, x, low, high) for job, sc, x in rows if x < low or x > high]
    assert sorted(map(tuple, series_reports.outlying_values(spark, folder).collect())) == sorted(want) and want


def test_restated_values(spark, folder):
    sent = {}
    for m in brute.valid(brute.distinct_positions(brute.rows(folder, "mtm_topic"))):
        sent.setdefault((m["job_id"], m["sc"], m["date"]), []).append(m)
    want = {k: sorted(v, key=brute.arrival) for k, v in sent.items() if len(v) > 1}
    got = {(r["job_id"], r["sc"], r["date"]): r for r in series_reports.restated_values(spark, folder).collect()}
    assert got.keys() == want.keys() and want
    for key, messages in want.items():
        first, last, r = messages[0]["mtms"], messages[-1]["mtms"], got[key]
        assert r["messages"] == len(messages) and brute.same_doubles(r["first_mtms"], first) and brute.same_doubles(r["latest_mtms"], last)
        equal = len(first) == len(last) and all(x == y or x != x and y != y for x, y in zip(first, last, strict=True))
        assert r["changed"] == (not equal)


def test_keyed_table_history(spark, folder):
    held = {}
    for m in brute.valid(brute.rows(folder, "mtm_topic")):
        at = held.setdefault(str(m["sc"]), {})
        if m["timestamp"] not in at or brute.arrival(m) > brute.arrival(at[m["timestamp"]]):
            at[m["timestamp"]] = m
    got = {(r["sc"], r["valid_from"].timestamp()): r for r in series_reports.keyed_table_history(spark, folder).collect()}
    assert len(got) == sum(map(len, held.values()))
    for sc, versions in held.items():
        times = sorted(versions)
        for time, after in zip(times, [*times[1:], None], strict=True):
            r = got[sc, time.timestamp()]
            assert (r["valid_to"] and r["valid_to"].timestamp()) == (after and after.timestamp())
            assert brute.same_doubles(brute.parse_text(r["mtms"]), versions[time]["mtms"])
