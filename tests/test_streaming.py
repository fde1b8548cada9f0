"""Streams cut into several micro-batches, stopped and restarted, and with a batch replayed."""

import os
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from seriesflow.plans import keyed_jobs, topic_reports
from seriesflow.sinks.tables import KeyedTable, SegmentedTable, quarantine_table
from seriesflow.sources.topics import POSITION, TopicSource
from seriesflow.streaming import pipelines as P

PARTS = 4


def _stage(folder: str, out: str, parts: int = PARTS) -> list[str]:
    """Splits the topic dump into files of interleaved messages, oldest modification time first."""
    table = pq.read_table(f"{folder}/mtm_topic.parquet")
    bucket = pc.bit_wise_and(pc.cast(table["offset"], pa.int64()), pa.scalar(parts - 1, pa.int64()))
    paths = []
    for i in range(parts):
        path = os.path.join(out, f"part-{i}.parquet")
        pq.write_table(table.filter(pc.equal(bucket, pa.scalar(i, pa.int64()))), path + ".tmp")
        paths.append(path)
    return paths


def _publish(tmp_paths: list[str]) -> None:
    for path in tmp_paths:
        os.rename(path + ".tmp", path)
        time.sleep(0.05)


def _source(folder: str) -> TopicSource:
    return TopicSource(path=folder, glob="part-*.parquet", max_files_per_trigger=1)


def _table(df):
    return {r.sc: r.mtms for r in df.collect()}


@pytest.fixture()
def staged(tmp_path, small):
    folder = tmp_path / "topic"
    folder.mkdir()
    return str(folder), _stage(small, str(folder))


def test_keyed_stream_equals_batch_rebuild_across_batches_restart_and_replay(spark, tmp_path, small, staged):
    folder, paths = staged
    expected = _table(keyed_jobs.rebuild_keyed_table(spark, small))
    warehouse = str(tmp_path / "warehouse")
    keyed = KeyedTable(spark, "stream_test", warehouse)
    quarantine = quarantine_table(spark, "stream_test", warehouse)
    checkpoint = str(tmp_path / "checkpoint")

    _publish(paths[:2])
    P.drain(P.start_keyed_table_stream(spark, _source(folder), keyed, quarantine, checkpoint))
    first = _table(keyed.read())
    assert first and first != expected

    _publish(paths[2:])
    P.drain(P.start_keyed_table_stream(spark, _source(folder), keyed, quarantine, checkpoint))
    assert _table(keyed.read()) == expected
    batches = sorted(int(n) for n in os.listdir(os.path.join(checkpoint, "commits")) if n.isdigit())
    assert len(batches) == PARTS

    # Forget the last commit, as after a crash between writing and committing: the batch runs again.
    for name in (str(batches[-1]), f".{batches[-1]}.crc"):
        path = os.path.join(checkpoint, "commits", name)
        if os.path.exists(path):
            os.remove(path)
    P.drain(P.start_keyed_table_stream(spark, _source(folder), keyed, quarantine, checkpoint))
    assert _table(keyed.read()) == expected
    bad = topic_reports.decode_all_messages(spark, small).where("error is not null").dropDuplicates(POSITION).count()
    assert quarantine.rows().count() == bad


def test_decoded_records_stream_neither_loses_nor_repeats(spark, tmp_path, small, staged):
    folder, paths = staged
    warehouse = str(tmp_path / "warehouse")
    records = SegmentedTable(spark, "decoded_test", "records", P.DECODED_DDL, warehouse)
    quarantine = quarantine_table(spark, "decoded_test", warehouse)
    checkpoint = str(tmp_path / "checkpoint")
    _publish(paths[:1])
    P.drain(P.start_decoded_records_stream(spark, _source(folder), records, quarantine, checkpoint, interval="1 second"))
    _publish(paths[1:])
    P.drain(P.start_decoded_records_stream(spark, _source(folder), records, quarantine, checkpoint, interval="1 second"))
    got = records.rows()
    assert got.count() == got.dropDuplicates(POSITION).count()
    want = topic_reports.flatten_valid_records(spark, small)
    assert got.count() == want.count()
    assert got.select("sc", "date").exceptAll(want.select("sc", "date")).count() == 0


def test_per_batch_lists_keep_no_state(spark, tmp_path, small, staged):
    folder, paths = staged
    _publish(paths)
    table = SegmentedTable(spark, "per_batch_test", "lists", P.PER_BATCH_DDL, str(tmp_path / "warehouse"))
    P.drain(P.start_per_batch_series(spark, _source(folder), table, str(tmp_path / "checkpoint")))
    rows = table.rows().collect()
    assert len({r.batch_id for r in rows}) == PARTS
    counts = topic_reports.count_written(spark, small).collect()
    assert sum(r.n for r in rows) == sum(r.n for r in counts)
    by_sc = {}
    for r in rows:
        by_sc.setdefault(r.sc, set()).add(r.batch_id)
    assert any(len(b) > 1 for b in by_sc.values())


def test_keyed_stream_resumes_in_a_new_application(spark, tmp_path, small, staged):
    import json
    import subprocess
    import sys

    folder, paths = staged
    expected = _table(keyed_jobs.rebuild_keyed_table(spark, small))
    app = os.path.join(os.path.dirname(__file__), "restart_app.py")
    args = [str(tmp_path / "warehouse"), str(tmp_path / "checkpoint"), folder]
    _publish(paths[:2])
    subprocess.run([sys.executable, app, *args, str(tmp_path / "first.json")], check=True, timeout=600)
    _publish(paths[2:])
    subprocess.run([sys.executable, app, *args, str(tmp_path / "second.json")], check=True, timeout=600)
    first = json.loads((tmp_path / "first.json").read_text())
    second = json.loads((tmp_path / "second.json").read_text())
    assert first != expected
    assert second == expected


def test_row_writer_error_fails_the_batch_and_leaves_no_file(spark, tmp_path, staged):
    from seriesflow.sinks.foreach import JsonLinesRowWriter

    folder, paths = staged
    _publish(paths[:1])
    store = tmp_path / "store"
    # A column the rows do not have makes every process() call fail.
    writer = JsonLinesRowWriter(str(store), ["topic", "no_such_column"])
    query = P.start_foreach_delivery(spark, _source(folder), writer, str(tmp_path / "checkpoint"))
    with pytest.raises(Exception):
        P.drain(query)
    assert not list(store.glob("epoch=*/*.jsonl"))
    assert not list(store.glob("_incoming/*"))


def test_keyed_stream_can_fail_on_invalid_messages_and_refuses_reset_on_old_checkpoint(spark, tmp_path, small, staged):
    folder, paths = staged
    _publish(paths)
    warehouse = str(tmp_path / "warehouse")
    keyed = KeyedTable(spark, "fail_test", warehouse)
    quarantine = quarantine_table(spark, "fail_test", warehouse)
    strict_query = P.start_keyed_table_stream(
        spark, _source(folder), keyed, quarantine, str(tmp_path / "strict"), on_invalid="fail"
    )
    with pytest.raises(Exception):
        P.drain(strict_query)
    checkpoint = str(tmp_path / "checkpoint")
    P.drain(P.start_keyed_table_stream(spark, _source(folder), keyed, quarantine, checkpoint))
    with pytest.raises(ValueError):
        P.start_keyed_table_stream(spark, _source(folder), keyed, quarantine, checkpoint, reset=True)
    P.drain(P.start_keyed_table_stream(spark, _source(folder), keyed, quarantine, str(tmp_path / "fresh"), reset=True))
    assert _table(keyed.read()) == _table(keyed_jobs.rebuild_keyed_table(spark, small))


def test_compacting_a_streamed_table_keeps_its_contents(spark, tmp_path, small, staged):
    folder, paths = staged
    _publish(paths)
    warehouse = str(tmp_path / "warehouse")
    keyed = KeyedTable(spark, "compact_test", warehouse)
    quarantine = quarantine_table(spark, "compact_test", warehouse)
    P.drain(P.start_keyed_table_stream(spark, _source(folder), keyed, quarantine, str(tmp_path / "checkpoint")))
    assert keyed.stored().select("segment").distinct().count() == PARTS
    compacted = keyed.compact_into(KeyedTable(spark, "compact_test", warehouse, "keyed_compacted"))
    assert compacted.stored().select("segment").distinct().count() == 1
    assert _table(compacted.read()) == _table(keyed.read())
    assert compacted.stored().count() == compacted.read().count()
