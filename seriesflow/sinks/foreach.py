"""A row writer for ``writeStream.foreach``: one file per partition and batch.

Spark calls ``open`` once per partition and micro-batch, ``process`` per row
and ``close`` with the error, if any.  Rows go to a hidden temporary file
that ``close`` moves to ``epoch=<batch>/part-<partition>.jsonl`` only on
success, so a retried task replaces its own file and the store never holds a
row twice or a half-written file.  ``close`` logs success or the error; an
error in ``process`` fails the task and therefore the batch.

Files are written through ``pyarrow.fs``, so the store can be any shared
file system Arrow reaches (HDFS, S3, GCS or a local folder in tests).
"""

from __future__ import annotations

import json
import logging
import sys
import uuid

from pyarrow import fs as pafs
from pyspark import cloudpickle

log = logging.getLogger("seriesflow.sinks.foreach")


def arrow_uri(folder: str) -> str:
    """``folder`` with the name that Arrow has for the file system: Hadoop's names for S3 differ."""
    scheme, found, rest = folder.partition("://")
    return f"s3://{rest}" if found and scheme in ("s3a", "s3n") else folder


class JsonLinesRowWriter:
    """Writes each row as a JSON object per line under ``folder``."""

    def __init__(self, folder: str, columns: list[str]):
        self.folder = folder.rstrip("/")
        self.columns = columns
        self._fs = None
        self._out = None
        self._tmp = None
        self._final = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self._fs, root = pafs.FileSystem.from_uri(arrow_uri(self.folder))
        self._final = f"{root}/epoch={epoch_id}/part-{partition_id:05d}.jsonl"
        self._tmp = f"{root}/_incoming/{epoch_id}-{partition_id}-{uuid.uuid4().hex}.jsonl"
        self._fs.create_dir(f"{root}/_incoming", recursive=True)
        self._fs.create_dir(f"{root}/epoch={epoch_id}", recursive=True)
        self._out = self._fs.open_output_stream(self._tmp)
        return True

    def process(self, row) -> None:
        record = {c: row[c] for c in self.columns}
        self._out.write((json.dumps(record, ensure_ascii=False) + "\n").encode("utf-8"))

    def close(self, error) -> None:
        if self._out is not None:
            self._out.close()
        if error is None:
            self._fs.move(self._tmp, self._final)
            log.info("row writer closed: %s", self._final)
        else:
            # The temporary file was made by this task; drop it so only whole files remain.
            self._fs.delete_file(self._tmp)
            log.error("row writer closed with error for %s: %s", self._final, error)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
