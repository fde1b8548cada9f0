"""seriesflow: keyed MTM vector series on Spark.

Reads Avro-encoded MTM messages from Kafka topics or Parquet dumps of them,
decodes and validates them, keeps a keyed table of the latest vector per
scenario key, reports on topic health, and publishes tables as messages.
Jobs live in :mod:`seriesflow.plans`; the DataFrame operators they compose
live in :mod:`seriesflow.operators`.
"""
