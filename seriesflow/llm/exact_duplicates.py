"""Exact duplicates by deterministic block naming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.texts import Tables

#: Bytes in a block.
BLOCK = 16_384
KEY = ["doc_id", "digest"]


def _numbered(distinct: DataFrame, order: list[str]) -> DataFrame:
    """An integer name for each row: its place in the sorted partition that holds it."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _block_names(tables: Tables, blocks: DataFrame) -> DataFrame:
    """``blocks`` with the integer name of each block in place of its bytes.

    Blocks are sorted within the partitions of a grouping by content, which merges copies before
    the shuffle; so their bytes move once.  The names travel back under the blocks' 64-bit marks.
    Different blocks that share a mark are matched by their bytes instead.
    """
    names = tables.keep(_numbered(blocks.select("mark", "block").distinct(), ["mark", "block"]).select("mark", "name"))
    marks = tables.keep(names.groupBy("mark").agg(F.min("name").alias("name"), F.count("*").alias("n")))
    shared = tables.keep(marks.where("n > 1").select("mark"))
    alone = blocks.drop("block").join(marks.where("n = 1").drop("n"), "mark").drop("mark")
    twins = blocks.join(shared, "mark", "left_semi")
    told = _numbered(twins.select("mark", "block").distinct(), ["mark", "block"]).withColumn("name", -1 - F.col("name"))
    return alone.unionByName(twins.join(tables.keep(told), ["mark", "block"]).drop("mark", "block"))


def name_documents(docs: DataFrame, mark: Column | None = None) -> DataFrame:
    """Gives each text of ``docs`` (``doc_id``, ``text``) an identity that only equal texts share.

    A text's bytes are cut into blocks of fixed size, and each distinct block gets an integer name.
    Pairs of adjacent names are then named in the same way, until one name is left for each text.
    Null texts count as empty.  Returns ``doc_id``, ``digest`` (SHA-256 of the text, which tells rows
    with the same id apart), ``level`` (number of pairings) and ``name``: one row for each distinct id and text.
    ``mark`` is the short value under which names travel, by default a 64-bit hash of the ``block`` column.
    """
    tables = Tables(docs.sparkSession, "exact-duplicates")
    body = F.coalesce("text", F.lit("")).cast("binary")
    starts = F.sequence(F.lit(0), F.expr(f"greatest(length(body) - 1, 0) div {BLOCK}"))
    blocks = (
        docs.select("doc_id", F.unhex(F.sha2(body, 256)).alias("digest"), body.alias("body"))
        .select(*KEY, F.posexplode(F.transform(starts, lambda i: F.substring("body", i * BLOCK + 1, F.lit(BLOCK)))).alias("at", "block"))
        .withColumn("mark", F.xxhash64("block") if mark is None else mark)
    )
    rows, level, done = tables.keep(_block_names(tables, blocks)), 0, []
    while True:
        # A repeated row has the same names at the same places, so max() takes either.
        pairs = tables.keep(
            rows.groupBy(*KEY, F.expr("at div 2").alias("at")).agg(
                F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
                F.max(F.when(F.col("at") % 2 == 1, F.col("name"))).alias("right"),
                F.max("at").alias("last"),
            )
        )
        longer = pairs.where("last > 0").select(*KEY).distinct()
        single = pairs.where("last = 0")
        same = [F.col(f"a.{KEY[0]}").eqNullSafe(F.col(f"b.{KEY[0]}")), F.col(f"a.{KEY[1]}") == F.col(f"b.{KEY[1]}")]
        done.append(single.alias("a").join(longer.alias("b"), same, "left_anti").select(*KEY, F.lit(level).alias("level"), F.col("left").alias("name")))
        if longer.isEmpty():
            break
        rest = pairs.alias("a").join(longer.alias("b"), same, "left_semi").select(*KEY, "at", "left", F.coalesce("right", F.lit(-(2**63))).alias("right"))
        rest = tables.keep(rest)
        names = tables.keep(_numbered(rest.select("left", "right").distinct(), ["left", "right"]))
        rows, level = tables.keep(rest.join(names, ["left", "right"]).select(*KEY, "at", "name")), level + 1
    named = done[0]
    for more in done[1:]:
        named = named.union(more)
    return tables.keep(named)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Finds equal texts in ``docs`` and keeps the one with the largest id.

    Returns for each row ``doc_id``, ``keep_id`` (the id that stays), ``group_size`` (rows with this
    text), ``kept`` and ``text_sha256``.  Null texts count as empty, and empty texts equal each other.
    Null ids sort below all others and stay only in groups without an id.  Rows that repeat an id with
    the same text can't be told apart and are marked alike.  Other columns are ignored.
    """
    tables = Tables(docs.sparkSession, "exact-duplicate-groups")
    named = name_documents(docs.select("doc_id", "text"))
    rows = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"))
    a, b = rows.alias("a"), named.alias("b")
    same = F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.unhex("a.text_sha256") == F.col("b.digest"))
    rows = tables.keep(a.join(b, same).select("a.doc_id", "text_sha256", "level", "name"))
    groups = tables.keep(rows.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    return rows.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
