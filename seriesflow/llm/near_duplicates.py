"""Near-duplicate documents by HyperMinHash signatures."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.components import components
from seriesflow.llm.texts import Tables, map_batches, shingles

#: Registers of a signature, and the share of pairs just similar enough that may have no band of registers in common.
REGISTERS, MISSED = 120, 1e-4
#: Bits kept of a register's minimum after its leading one.
MANTISSA = 10
#: Chance that the minima of different shingles give equal registers.  Minima follow an exponential law and cells
#: are about 0.72 / 2**MANTISSA of the minimum wide, which makes a quarter of that width.
COLLISION = 0.72 / 4 / 2**MANTISSA
#: Pairs are compared in full unless their estimate is this many standard deviations below the wanted similarity.
DEVIATIONS = 4.2
#: Bits of the finer sketch of documents that share bands across components.
FINE = 1_024
#: Hashes multiplied at once, so that the products stay in the processor's cache.
AT_ONCE = 32_768


#: The permutations ``factor * hash + shift`` modulo 2**32.
_RANDOM = np.random.default_rng(5)
FACTOR = _RANDOM.integers(0, 2**31, FINE, np.uint32) * np.uint32(2) + np.uint32(1)
SHIFT = _RANDOM.integers(0, 2**32, FINE, np.uint32)


def minima(hashes: np.ndarray, n: int) -> np.ndarray:
    """The least value that each of the first ``n`` permutations gives to the hashes."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(n, 2**32 - 1, np.uint32)
    for i in range(0, len(short), AT_ONCE // n):
        np.minimum(least, (short[i : i + AT_ONCE // n, None] * FACTOR[:n] + SHIFT[:n]).min(axis=0), out=least)
    return least


def signature(hashes: np.ndarray) -> np.ndarray:
    """Registers of a set of 64-bit hashes: for each permutation the leading zeros of its minimum and the bits after the leading one."""
    fraction, exponent = np.frexp(minima(hashes, REGISTERS).astype(np.float64))
    return ((32 - exponent) << MANTISSA | ((fraction * 2 - 1) * 2**MANTISSA).clip(0).astype(np.int64)).astype(np.int16)


def _signed(batch: pa.RecordBatch) -> tuple[None, list]:
    sizes, digests, registers = [], [], []
    for text in batch.column("text").to_pylist():
        found = shingles(text)
        sizes.append(len(found))
        digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
        registers.append(signature(found) if len(found) else None)
    return None, [sizes, digests, registers]


def _sets(batch: pa.RecordBatch) -> tuple[None, list]:
    """Full shingle sets, and one bit of the minimum of each of ``FINE`` permutations; minima that differ agree in half of the cases."""
    found = [shingles(x) for x in batch.column("text").to_pylist()]
    bits = [(minima(x, FINE) * np.uint32(0x9E3779B1)) >> np.uint32(31) for x in found]
    packed = np.packbits(np.array(bits, np.uint8).reshape(-1, FINE), axis=1).view(np.int64)
    return None, [[x.view(np.int64) for x in found], *(pa.array(np.ascontiguousarray(column)) for column in packed.T)]


def band_rows(percent: int) -> int:
    """Registers in a band: the most for which pairs with the similarity share a band often enough."""
    return max(n for n in range(1, REGISTERS + 1) if REGISTERS % n == 0 and (n == 1 or (1 - (percent / 100) ** n) ** (REGISTERS // n) <= MISSED))


def different_bits(percent: int) -> tuple[int, int]:
    """Bits of the finer sketches that may differ in each pass: as many as differ on average at the similarity, then nearly all that can."""
    p = (1 - percent / 100) / 2
    return round(FINE * p), round(FINE * p + DEVIATIONS * (FINE * p * (1 - p)) ** 0.5)


def _close(percent: int) -> Column:
    """Whether the sizes and signatures of the rows ``a`` and ``b`` allow the similarity."""
    equal = F.aggregate(F.zip_with("a.registers", "b.registers", lambda x, y: (x == y).cast("int")), F.lit(0), lambda x, y: x + y)
    estimate = (equal / REGISTERS - COLLISION) / (1 - COLLISION)
    sizes = 100 * F.least("a.n_shingles", "b.n_shingles") >= percent * F.greatest("a.n_shingles", "b.n_shingles")
    margin = DEVIATIONS * (percent * (100 - percent) / REGISTERS) ** 0.5
    return sizes & (estimate * 100 >= percent - margin)


def _links(tables: Tables, sets: DataFrame, close: DataFrame, percent: int) -> DataFrame:
    """The pairs ``u``, ``v`` of ``close`` whose full shingle sets reach the similarity."""
    left = sets.select(F.col("id").alias("u"), F.col("shingles").alias("a")).hint("merge")
    right = sets.select(F.col("id").alias("v"), F.col("shingles").alias("b")).hint("merge")
    both = tables.keep(close).join(left, "u").join(right, "v")
    common = F.size(F.array_intersect("a", "b"))
    return tables.keep(both.where(100 * common >= percent * (F.size("a") + F.size("b") - common)).select("u", "v"))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Groups documents whose sets of five-word shingles have a similarity of ``percent`` or more, directly or through others.

    Texts with the same set are one class, and only its smallest id is compared further.  Classes that
    share a band of registers are candidates.  Each is first compared with the smallest id of its band, which
    joins most of a large group at the cost of one pair for each member.  Then the pairs
    of a band that are still in different components are compared, if finer sketches of these documents call them close:
    first the closest ones, which join most of what belongs together, so that few of the others are left to compare.
    The signatures estimate each pair's similarity, corrected for registers that agree by chance, and the full sets decide.

    Returns for each row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable) and ``kept``.
    Texts that are null or have no words have no shingles and no links.  Rows without an id are left as they are, with
    a null ``component_id``, and kept.  Of rows that repeat an id, which are one document, the text with the smallest digest
    counts.  Other columns are ignored.
    """
    tables = Tables(docs.sparkSession, "near-duplicates")
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    signed = tables.keep(map_batches(docs, ["text"], "n_shingles long, digest binary, registers array<short>", _signed))
    classes = tables.keep(signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first")))
    chosen = signed.join(classes, (signed.digest == classes.digest) & (signed.doc_id == classes["first"])).select(signed["*"])
    chosen = tables.keep(chosen.dropDuplicates(["doc_id"]))

    rows = band_rows(percent)
    starts = F.array(*[F.lit(i) for i in range(1, REGISTERS + 1, rows)])
    keys = chosen.select(F.col("doc_id").alias("id"), F.transform(starts, lambda i: F.xxhash64(i, F.slice("registers", i, rows))).alias("keys"))
    bands = keys.select("id", F.explode("keys").alias("band"))
    heads = bands.groupBy("band").agg(F.min("id").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    bands = tables.keep(bands.join(tables.keep(heads), "band"))
    # Ids and pairs grow with the corpus, so these joins never broadcast them.
    shared = bands.select(F.col("id").alias("doc_id")).distinct().hint("merge")
    texts = docs.join(shared, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    schema = "shingles array<long>, " + ", ".join(f"fine{i} long" for i in range(FINE // 64))
    sets = tables.keep(map_batches(texts, ["text"], schema, _sets).withColumnRenamed("doc_id", "id"))
    signs = chosen.select(F.col("doc_id").alias("id"), "n_shingles", "registers").hint("merge")
    pairs = bands.where("id != head").select("head", "id").distinct()
    pairs = pairs.join(signs.alias("a"), F.col("head") == F.col("a.id")).join(signs.alias("b"), pairs["id"] == F.col("b.id"))
    close = pairs.where(_close(percent)).select(F.col("a.id").alias("u"), F.col("b.id").alias("v"))
    joined = components(tables, _links(tables, sets, close, percent))
    below = -1
    for limit in different_bits(percent):
        placed = bands.join(joined, "id", "left").select("band", "id", F.coalesce("component", "id").alias("component"))
        mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")
        placed = tables.keep(placed.join(tables.keep(mixed), "band", "left_semi"))
        placed = tables.keep(placed.join(sets.drop("shingles").hint("merge"), "id").join(keys.hint("merge"), "id").join(signs, "id"))
        a, b = placed.alias("a"), placed.alias("b")
        differ = sum((F.bit_count(F.col(f"a.fine{i}").bitwiseXOR(F.col(f"b.fine{i}"))) for i in range(FINE // 64)), F.lit(0))
        # Each pair is taken in the least of the bands that it shares.
        once = F.array_min(F.array_intersect("a.keys", "b.keys")) == F.col("a.band")
        apart = (F.col("a.band") == F.col("b.band")) & (F.col("a.component") < F.col("b.component")) & (differ > below) & (differ <= limit)
        close = a.join(b, apart & _close(percent) & once).select(F.col("a.id").alias("u"), F.col("b.id").alias("v"))
        links = _links(tables, sets, close, percent)
        joined = components(tables, joined.select(F.col("id").alias("u"), F.col("component").alias("v")).union(links))
        below = limit

    classes = classes.join(joined, classes["first"] == joined.id, "left").select("digest", F.coalesce("component", "first").alias("component"))
    out = signed.drop("registers").join(tables.keep(classes), "digest", "left")
    component = F.coalesce("component", "doc_id")
    return out.select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        (F.col("doc_id").isNull() | (F.col("doc_id") == component)).alias("kept"),
    )
