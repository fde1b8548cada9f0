"""Run a streaming job until it is stopped; the same command resumes it.

    spark-submit -m seriesflow.stream store --kafka kafka.bootstrap.servers=broker:9092 --topics risk.mtm.eod \\
        --out s3a://bucket/store --checkpoint s3a://bucket/checkpoints/store
    python -m seriesflow.stream keyed-table --path /data/dumps --glob mtm_topic.parquet --out /data/warehouse --checkpoint /data/checkpoint

Messages come from Kafka or from a folder of Parquet dumps.  What the job writes goes to ``--out``: a folder for catalog tables or, for
``store``, a keyed store outside the catalog.  With ``--until-drained`` the job ends once it has read what is there.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from seriesflow.sinks.keyed_store import ConnectorKeyedStore, FileKeyedStore
from seriesflow.sinks.tables import KeyedTable, SegmentedTable, quarantine_table
from seriesflow.sources.topics import TopicSource
from seriesflow.streaming import pipelines, stateful
from seriesflow.workspace import configure


def _keyed_table(spark: SparkSession, source: TopicSource, args: argparse.Namespace, trigger: dict | None) -> StreamingQuery:
    """Keep a catalog table of the latest vector of each scenario key."""
    keyed = KeyedTable(spark, args.namespace, args.out)
    return pipelines.start_keyed_table_stream(spark, source, keyed, quarantine_table(spark, args.namespace, args.out), args.checkpoint, trigger=trigger)


def _decoded_records(spark: SparkSession, source: TopicSource, args: argparse.Namespace, trigger: dict | None) -> StreamingQuery:
    """Write decoded records to a catalog table every 10 seconds."""
    records = SegmentedTable(spark, args.namespace, "mtm_records_decoded", pipelines.DECODED_DDL, args.out)
    return pipelines.start_decoded_records_stream(spark, source, records, quarantine_table(spark, args.namespace, args.out), args.checkpoint, trigger=trigger)


def _complete_series(spark: SparkSession, source: TopicSource, args: argparse.Namespace, trigger: dict | None) -> StreamingQuery:
    """Write each series to a catalog table once all of its dates have come."""
    table = SegmentedTable(spark, args.namespace, "complete_series", stateful.SERIES_DDL, args.out)
    return stateful.start_complete_series_stream(spark, source, table, args.checkpoint, trigger=trigger)


def _traffic(spark: SparkSession, source: TopicSource, args: argparse.Namespace, trigger: dict | None) -> StreamingQuery:
    """Count messages and bytes per topic and hour in a catalog table."""
    table = SegmentedTable(spark, args.namespace, "hourly_traffic", stateful.TRAFFIC_DDL, args.out)
    return stateful.start_traffic_stream(spark, [source], table, args.checkpoint, trigger=trigger)


def _store(spark: SparkSession, source: TopicSource, args: argparse.Namespace, trigger: dict | None) -> StreamingQuery:
    """Upsert the latest vector of each scenario key into a store outside the catalog."""
    store = ConnectorKeyedStore(args.connector, dict(args.option)) if args.connector else FileKeyedStore(spark, args.out)
    return stateful.start_store_stream(spark, source, store, args.checkpoint, trigger=trigger)


JOBS = {"keyed-table": _keyed_table, "decoded-records": _decoded_records, "complete-series": _complete_series, "traffic": _traffic, "store": _store}


def _option(text: str) -> tuple[str, str]:
    name, found, value = text.partition("=")
    if not found:
        raise argparse.ArgumentTypeError(f"not name=value: {text!r}")
    return name, value


def main(argv: list[str] | None = None) -> None:
    jobs = "\n".join(f"  {name}: {job.__doc__}" for name, job in JOBS.items())
    parser = argparse.ArgumentParser(prog="python -m seriesflow.stream", description=f"{__doc__}\nJobs:\n{jobs}", formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=JOBS, metavar="job", help="what to run (see above)")
    parser.add_argument("--path", help="folder holding Parquet dumps of topics")
    parser.add_argument("--glob", help="names of the dumps to read in that folder")
    parser.add_argument("--kafka", type=_option, action="append", default=[], metavar="NAME=VALUE", help="option of the Kafka source, instead of --path")
    parser.add_argument("--topics", help="topics to read, separated by commas")
    parser.add_argument("--out", help="folder for what the job writes")
    parser.add_argument("--connector", help="for store: Spark data source of a database that replaces rows by key, instead of --out")
    parser.add_argument("--option", type=_option, action="append", default=[], metavar="NAME=VALUE", help="option of that data source")
    parser.add_argument("--checkpoint", required=True, help="folder where the job keeps its progress")
    parser.add_argument("--namespace", default="seriesflow", help="catalog namespace of the tables")
    parser.add_argument("--until-drained", action="store_true", help="end once everything there has been read")
    parser.add_argument("--master", help="Spark master, when not launched by spark-submit")
    args = parser.parse_args(argv)
    if bool(args.path) == bool(args.kafka):
        parser.error("give either --path or --kafka")
    if not args.out and not (args.job == "store" and args.connector):
        parser.error("--out is missing")
    builder = SparkSession.builder.appName(f"seriesflow-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = configure(builder.getOrCreate())
    source = TopicSource(path=args.path, glob=args.glob, kafka=dict(args.kafka), topics=tuple(args.topics.split(",")) if args.topics else None)
    JOBS[args.job](spark, source, args, {"availableNow": True} if args.until_drained else None).awaitTermination()


if __name__ == "__main__":
    main()
