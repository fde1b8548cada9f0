"""Two micro-batches of hand-built messages with known per-batch lists and final table."""

import datetime as dt
import random
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seriesflow.functions.avro import encode_key_array, encode_value_array
from seriesflow.sinks.tables import KeyedTable, SegmentedTable, quarantine_table
from seriesflow.sources.topics import TopicSource
from seriesflow.streaming import pipelines as P

# (batch, offset, sc, date, mtms); key 7 spans both batches and its last message is not its highest date.
MESSAGES = [
    (0, 0, 7, 1, [0.5, 0.25]),
    (0, 1, 7, 2, [1.0, 2.0]),
    (0, 2, -3, 1, [0.0001, 10000000.0]),
    (1, 3, 7, 4, [3.0, 4.0]),
    (1, 4, 7, 3, [5.0, 6.0]),
    (1, 5, 9, 1, []),
]
CREATED = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _stage(folder, messages=MESSAGES):
    for batch in sorted({m[0] for m in messages}):
        rows = [m for m in messages if m[0] == batch]
        keys = encode_key_array(pa.array(["job-1"] * len(rows)), pa.array([m[2] for m in rows], pa.int64()))
        values = encode_value_array(
            pa.array([m[3] for m in rows], pa.int32()), pa.array([m[4] for m in rows], pa.list_(pa.float64()))
        )
        table = pa.table(
            {
                "key": keys,
                "value": values,
                "topic": pa.array(["risk.mtm.eod"] * len(rows)),
                "partition": pa.array([0] * len(rows), pa.int32()),
                "offset": pa.array([m[1] for m in rows], pa.int64()),
                "timestamp": pa.array([CREATED] * len(rows), pa.timestamp("us", tz="UTC")),
                "timestampType": pa.array([0] * len(rows), pa.int32()),
            }
        )
        pq.write_table(table, f"{folder}/part-{batch}.parquet")
        time.sleep(0.05)


def test_two_batches_give_the_known_lists_and_table(spark, tmp_path):
    folder = tmp_path / "topic"
    folder.mkdir()
    _stage(str(folder))
    source = TopicSource(path=str(folder), glob="part-*.parquet", max_files_per_trigger=1)
    warehouse = str(tmp_path / "warehouse")

    lists = SegmentedTable(spark, "two_batches", "lists", P.PER_BATCH_DDL, warehouse)
    P.drain(P.start_per_batch_series(spark, source, lists, str(tmp_path / "lists-checkpoint")))
    got = sorted((r.batch_id, r.sc, tuple(r.mtms), r.n) for r in lists.rows().collect())
    assert got == [
        (0, -3, ("1.0E-4 1.0E7",), 1),
        (0, 7, ("0.5 0.25", "1.0 2.0"), 2),
        (1, 7, ("3.0 4.0", "5.0 6.0"), 2),
        (1, 9, ("",), 1),
    ]

    keyed = KeyedTable(spark, "two_batches", warehouse)
    quarantine = quarantine_table(spark, "two_batches", warehouse)
    P.drain(P.start_keyed_table_stream(spark, source, keyed, quarantine, str(tmp_path / "keyed-checkpoint")))
    assert {r.sc: r.mtms for r in keyed.read().collect()} == {"-3": "1.0E-4 1.0E7", "7": "5.0 6.0", "9": ""}
    assert quarantine.rows().count() == 0


class WatchedTable(KeyedTable):
    """A keyed table that notes which data the session holds in its cache when a segment is written."""

    def write_segment(self, rows, segment):
        super().write_segment(rows, segment)
        self.held = getattr(self, "held", []) + [cached(self.spark)]


def cached(spark):
    return {int(i) for i in spark.sparkContext._jsc.getPersistentRDDs().keySet()}


@pytest.mark.parametrize("by_date", [False, True])
def test_decoded_vectors_of_a_batch_are_not_cached(spark, tmp_path, by_date):
    folder, warehouse = tmp_path / "topic", str(tmp_path / "warehouse")
    folder.mkdir()
    _stage(str(folder))
    source = TopicSource(path=str(folder), glob="part-*.parquet", max_files_per_trigger=1)
    keyed = WatchedTable(spark, "uncached_batches", warehouse, f"keyed_{by_date}", by_date=by_date)
    quarantine = quarantine_table(spark, "uncached_batches", warehouse, f"quarantine_{by_date}")
    before = cached(spark)
    P.drain(P.start_keyed_table_stream(spark, source, keyed, quarantine, str(tmp_path / "checkpoint")))
    assert len(keyed.held) == 2 and not set().union(*keyed.held) - before
    assert keyed.read().count() == (6 if by_date else 3)


class WeighedTable(SegmentedTable):
    """A table that notes how many bytes the session holds in its cache when a segment is written."""

    def write_segment(self, rows, segment):
        super().write_segment(rows, segment)
        self.held = sum(i.memSize() + i.diskSize() for i in self.spark.sparkContext._jsc.sc().getRDDStorageInfo())


def test_bytes_of_valid_messages_are_not_cached_beside_their_vectors(spark, tmp_path):
    folder, warehouse, rng = tmp_path / "topic", str(tmp_path / "warehouse"), random.Random(4)
    folder.mkdir()
    vectors = [[rng.random() for _ in range(20_000)] for _ in range(10)]
    # The last message is invalid, as it has no value.
    _stage(str(folder), [(0, i, i, 1, v) for i, v in enumerate([*vectors, None])])
    records = WeighedTable(spark, "weighed_batches", "records", P.DECODED_DDL, warehouse)
    quarantine = quarantine_table(spark, "weighed_batches", warehouse)
    source = TopicSource(path=str(folder), glob="part-*.parquet")
    P.drain(P.start_decoded_records_stream(spark, source, records, quarantine, str(tmp_path / "checkpoint"), interval="1 second"))
    assert 8 * 200_000 < records.held < 1.2 * 8 * 200_000
    assert sorted((r.offset, r.sc, r.date, r.mtms) for r in records.rows().collect()) == [(i, i, 1, v) for i, v in enumerate(vectors)]
    (bad,) = quarantine.rows().collect()
    assert (bad.offset, bytes(bad.key), bad.value, bad.reason) == (10, encode_key_array(pa.array(["job-1"]), pa.array([10]))[0].as_py(), None, "invalid value")
