import datetime as dt

from pyspark.sql import functions as F

from seriesflow.functions.timestamps import lenient_timestamp, strict_timestamp
from seriesflow.functions.vectors import parse_vector, render_key, render_vector
from seriesflow.operators.events import event_time, format_line, parse_event_lines


def test_vectors_render_as_the_jvm_prints_doubles(spark):
    cases = [
        ([0.5, 1.0], "0.5 1.0"),
        ([0.001, 9999999.0, -0.0], "0.001 9999999.0 -0.0"),
        ([], ""),
        ([0.0001, 10000000.0], "1.0E-4 1.0E7"),
        ([float("nan"), float("inf"), float("-inf")], "NaN Infinity -Infinity"),
        ([1.0, None], None),
        (None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "mtms array<double>")
    got = [r[0] for r in df.select(render_vector(F.col("mtms"))).collect()]
    assert got == [c[1] for c in cases]


def test_rendered_text_parses_back(spark):
    texts = ["0.5 1.0", "1.0E-4 -0.0 NaN Infinity -Infinity", "", "1.0  2.0", "1.0 ", "abc", None, "+2 .5 1e3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_vector(F.col("t"))).collect()]
    assert got[0] == [0.5, 1.0]
    assert got[1][0] == 1e-4 and str(got[1][1]) == "-0.0" and got[1][2] != got[1][2]
    assert got[1][3:] == [float("inf"), float("-inf")]
    assert got[2] == []
    assert got[3:7] == [None, None, None, None]
    assert got[7] == [2.0, 0.5, 1000.0]
    again = df.where(F.col("t") == "1.0E-4 -0.0 NaN Infinity -Infinity").select(render_vector(parse_vector(F.col("t"))))
    assert again.first()[0] == "1.0E-4 -0.0 NaN Infinity -Infinity"


def test_keys_render_in_signed_decimal(spark):
    df = spark.createDataFrame([(0,), (-1,), (9223372036854775807,), (-9223372036854775808,), (None,)], "sc bigint")
    got = [r[0] for r in df.select(render_key(F.col("sc"))).collect()]
    assert got == ["0", "-1", "9223372036854775807", "-9223372036854775808", None]


# Lenient readings a lenient Java date parser gives for the two line layouts.
LENIENT = [
    ("2015-05-01 00:11:00", dt.datetime(2015, 5, 1, 0, 11)),
    ("2015-05-01T00:11:00", dt.datetime(2015, 5, 1, 0, 11)),
    ("2015-05-01 00:11:00.987", dt.datetime(2015, 5, 1, 0, 11)),
    ("2015-05-01T00:11:00+02:00", dt.datetime(2015, 5, 1, 0, 11)),
    ("2015-5-1 0:11:0", dt.datetime(2015, 5, 1, 0, 11)),
    ("2015-02-30 00:00:00", dt.datetime(2015, 3, 2)),
    ("2015-13-01 25:00:00", dt.datetime(2016, 1, 2, 1)),
    ("2015-03-00 00:00:00", dt.datetime(2015, 2, 28)),
    ("  2015-05-01 00:11:00 ", dt.datetime(2015, 5, 1, 0, 11)),
    ("2015-05-01", None),
    ("junk", None),
    ("", None),
    (None, None),
    ("2015-05-01 00:11:9999999999", dt.datetime(2332, 3, 20, 17, 57, 39)),
    ("2015-05-01 00:00:1000000000", dt.datetime(2047, 1, 7, 1, 46, 40)),
    ("2015-05-01 00:11:99999999999999999999", None),
    ("2015-05-4294967297 00:11:00", None),
    ("2015-05-01 00:11:0000000000007", dt.datetime(2015, 5, 1, 0, 11, 7)),
]
STRICT = {
    "2015-05-01 00:11:00": dt.datetime(2015, 5, 1, 0, 11),
    "2015-05-01T00:11:00": dt.datetime(2015, 5, 1, 0, 11),
    "2016-02-29 23:59:59": dt.datetime(2016, 2, 29, 23, 59, 59),
}


def test_lenient_and_strict_timestamps(spark):
    texts = [c[0] for c in LENIENT] + ["2016-02-29 23:59:59", "2015-02-29 00:00:00", "2015-05-01 24:00:00", "2015-05-01 00:00:60", "2015-05-01 00:11:00\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(lenient_timestamp(F.col("t")).alias("l"), strict_timestamp(F.col("t")).alias("s")).collect()
    assert [r.l for r in rows[: len(LENIENT)]] == [c[1] for c in LENIENT]
    assert [r.s for r in rows] == [STRICT.get(t) for t in texts]
    assert df.select(lenient_timestamp(F.col("t"))).schema[0].dataType.simpleString() == "timestamp_ntz"


def test_event_lines_round_trip(spark):
    events = spark.createDataFrame(
        [(1, 5, "event_number_1"), (-7, 60, "a;b"), (3, 1, "")], "user_id bigint, seq int, event string"
    )
    lines = events.select(format_line(F.col("user_id"), event_time(F.col("seq")), F.col("event")).alias("line"))
    got = [r[0] for r in lines.collect()]
    assert got[0] == "user_id:1;2015-05-01 00:15:00;event_number_1"
    assert got[1] == "user_id:-7;2015-05-01 01:10:00;a;b"
    assert got[2] == "user_id:3;2015-05-01 00:11:00;"


def test_line_parsing_reasons(spark):
    # Made-up event lines, including broken ones.
    values = [
        b"user_id:1;2015-05-01 00:11:00;event_number_1",
        b" user_id:-2 ;2015-05-01T00:11:00.5Z; spaced \r",
        b"user_id:1;2015-05-01 00:11:00",
        b"user_id:x;2015-05-01 00:11:00;e",
        b"user:1;2015-05-01 00:11:00;e",
        b"user_id:1;2015-05-01;e",
        b"user_id:99999999999999999999;2015-05-01 00:11:00;e",
        b"\xff\xfe;x;y",
        None,
        b"",
    ]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    rows = parse_event_lines(df).collect()
    assert [r.reason for r in rows] == [
        None,
        None,
        "field count",
        "bad user",
        "bad user",
        "bad timestamp",
        "bad user",
        "not utf-8",
        "not utf-8",
        "field count",
    ]
    assert (rows[1].user_id, rows[1].ts, rows[1].event) == (-2, dt.datetime(2015, 5, 1, 0, 11), "spaced")


def test_generated_series_follow_the_seeded_formula(spark):
    import hashlib

    from seriesflow.operators.generate import generate_keys, generate_series

    keys = generate_keys(spark, 5, seed=7)
    rows = generate_series(keys, seed=7).collect()
    assert len(rows) == 5 * 76
    assert {r.date for r in rows} == set(range(1, 77))
    for r in rows[:20]:
        for i, x in enumerate(r.mtms):
            digest = hashlib.md5(f"7:{r.job_id}:{r.sc}:{r.date}:{i}".encode()).hexdigest()
            assert x == int(digest[:13], 16) / 2**52
    first = keys.orderBy("job_id").first()
    assert len(first.job_id) == 36 and first.job_id.count("-") == 4
    sc_hashes = {hashlib.md5(f"sc:7:{i}".encode()).hexdigest()[:16] for i in range(5)}
    signed = {int(h, 16) - (1 << 64) if int(h, 16) >= 1 << 63 else int(h, 16) for h in sc_hashes}
    assert {r.sc for r in keys.collect()} == signed


def test_generated_series_by_key_index(spark):
    from seriesflow.operators.generate import generate_keys, generate_series

    rows = generate_series(generate_keys(spark, 3), seed=42, key_col="key").collect()
    first = [r for r in rows if r.date == 1 and r.job_id == generate_keys(spark, 1).first().job_id][0]
    assert first.mtms[0] == 0.9851114812961723
    assert len(rows) == 3 * 76 and all(len(r.mtms) == 2 and all(0 <= x < 1 for x in r.mtms) for r in rows)


def test_valid_lines_are_all_accepted_with_one_pattern_match(spark):
    start = "timestamp_seconds(1430438400 + id * 4127)"
    lines = spark.range(50_000).selectExpr("id", f"cast({start} as timestamp_ntz) as want", "if(id % 2 = 0, ' ', 'T') as mid").selectExpr(
        "*", "encode(concat('user_id:', id, ';', date_format(want, 'yyyy-MM-dd'), mid, date_format(want, 'HH:mm:ss'), ';e'), 'UTF-8') as value"
    )
    parsed = parse_event_lines(lines)
    assert parsed.where("reason is not null or ts != want or user_id != id or event != 'e'").count() == 0
    plan = parsed.where("reason = 'bad timestamp'")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") <= 6
