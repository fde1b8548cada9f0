"""The command-line runner."""

from seriesflow.__main__ import jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    found = jobs()
    assert {"rebuild_keyed_table", "hot_scenario_keys", "stream_keyed_mtm_table", "publish_mtm_records"} <= set(found)
    main(["--list"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(found)
    assert all(line.split(": ", 1)[1].strip() for line in lines)


def test_a_job_writes_its_result(spark, small, tmp_path):
    out = tmp_path / "hot"
    main(["hot_scenario_keys", small, "--out", str(out)])
    written = spark.read.parquet(str(out))
    assert written.count() == 10
    assert [f.name for f in written.schema.fields] == ["rank", "sc", "n", "share"]
