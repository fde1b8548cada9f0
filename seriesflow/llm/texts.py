"""What the text operators share: reading, words, shingles, splits and tables kept between steps."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from seriesflow.workspace import configure, run_folder, table_path

#: Words in a shingle.
SHINGLE = 5
#: Words hashed at once, which bounds the memory that a very long text needs.
WORDS_AT_ONCE = 200_000
#: An odd multiplier, its inverse modulo 2**64, and the constants of the splitmix64 finaliser.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
#: log2 of the fewest powers computed at once.  All hashes of texts up to that many bytes share the two tables that are kept.
FEWEST_POWERS = 16
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(table_path(folder, name))


def remainder(doc_id: Column, n: int) -> Column:
    """crc32 of the id's text modulo ``n``: splits documents into folds; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % n


def drawn(hashed: Column, wanted: int, total: int | Column) -> Column:
    """True for about ``wanted`` of ``total`` rows, or for all if there are fewer, by a 64-bit hash of each."""
    return F.pmod(F.xxhash64(hashed), F.lit(1 << 40)) < F.lit(float(1 << 40)) * wanted / F.greatest(F.lit(total), F.lit(1))


class Tables:
    """Tables that one run of an operator keeps in the shared folder, so that lost executors cost no more than a step."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.count = spark, run_folder(spark, job), 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Writes ``df`` and returns a frame that reads it back."""
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, drop: list[str], added: str, compute: Callable[[pa.RecordBatch], tuple[np.ndarray | None, list]]) -> DataFrame:
    """Puts the columns ``added`` (names and types as in a Spark schema) in place of the columns ``drop``.

    ``compute`` gets each Arrow batch and returns the new columns, as Arrow arrays or as lists, and the place in the batch that
    each new row belongs to, or None if the rows stay as they are.  Other columns pass untouched, whatever their types.
    """
    kept = df.select(*[F.col(f"`{c}`") for c in df.columns if c not in drop])
    fields = StructType.fromDDL(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [to_arrow_type(f.dataType) for f in fields]
        for batch in batches:
            rows, new = compute(batch)
            old = [batch.column(c) for c in names]
            new = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(new, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*(c if rows is None else c.take(pa.array(rows, pa.int64())) for c in old), *new], [*names, *fields.names])

    names = kept.columns
    return df.mapInArrow(run, StructType([*kept.schema.fields, *fields.fields]))


def words(text: bytes | None) -> list[bytes]:
    """Runs of bytes other than white space (space, tab to carriage return), with A-Z in lower case."""
    return (text or b"").lower().split()


@functools.lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial over its bytes, read off running sums, then mixed."""
    parts = []
    for i in range(0, len(tokens), WORDS_AT_ONCE):
        data = np.frombuffer(b" ".join(tokens[i : i + WORDS_AT_ONCE]), np.uint8)
        size = 1 << max(FEWEST_POWERS, int(len(data)).bit_length())
        gaps = np.flatnonzero(data == 32)
        starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, size)[: len(data)], out=sums[1:])
        parts.append(mixed((sums[ends] - sums[starts]) * _powers(BASE_INVERSE, size)[starts]))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def stretches(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of words from ``starts`` up to ``ends``, read off running sums of the words' hashes."""
    size = 1 << max(FEWEST_POWERS, int(len(hashes)).bit_length())
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(BASE, size)[: len(hashes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(BASE_INVERSE, size)[starts])


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles; a shorter text is one shingle, an empty one has none."""
    hashes = word_hashes(words(text))
    if not len(hashes):
        return hashes
    width = min(SHINGLE, len(hashes))
    n = len(hashes) - width + 1
    total = np.full(n, width, np.uint64)
    for j in range(width):
        total = mixed(total * MIX_1 + hashes[j : j + n])
    return np.unique(total)
