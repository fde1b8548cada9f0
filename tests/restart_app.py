"""One application run of the keyed-table stream, used by the restart test.

Arguments: warehouse folder, checkpoint folder, topic folder, output file.
"""

import json
import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from pyspark.sql import SparkSession

from seriesflow.sinks.tables import KeyedTable, quarantine_table
from seriesflow.sources.topics import TopicSource
from seriesflow.streaming import pipelines

warehouse, checkpoint, topic, out = sys.argv[1:5]
spark = (
    SparkSession.builder.master("local[2]")
    .config("spark.ui.enabled", "false")
    .config("spark.sql.shuffle.partitions", "4")
    .config("spark.sql.session.timeZone", "UTC")
    .config("spark.checkpoint.dir", f"{warehouse}/../spark-checkpoints")
    .getOrCreate()
)
keyed = KeyedTable(spark, "restart_ns", warehouse)
quarantine = quarantine_table(spark, "restart_ns", warehouse)
source = TopicSource(path=topic, glob="part-*.parquet", max_files_per_trigger=1)
pipelines.drain(pipelines.start_keyed_table_stream(spark, source, keyed, quarantine, checkpoint))
Path(out).write_text(json.dumps({r.sc: r.mtms for r in keyed.read().collect()}))
spark.stop()
