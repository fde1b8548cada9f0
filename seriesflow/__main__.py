"""Run one job from the command line.

    python -m seriesflow rebuild_keyed_table /data/dumps --out /data/out/keyed
    python -m seriesflow --list

The job reads the tables in the given folder.  With ``--out`` the result is
written there as Parquet; otherwise its first rows are shown.  Streams that run until stopped: ``python -m seriesflow.stream``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from seriesflow.plans import keyed_jobs, publishing, series_reports, streams, topic_reports

MODULES = (topic_reports, keyed_jobs, publishing, streams, series_reports)


def jobs() -> dict:
    """Every public job function: those taking ``(spark, folder)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m seriesflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--master", help="Spark master, when not launched by spark-submit (e.g. local[8])")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    builder = SparkSession.builder.appName(f"seriesflow-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=80)


if __name__ == "__main__":
    main()
