"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.texts import Tables


def _star(tables: Tables, pairs: DataFrame, keep) -> DataFrame:
    """Links the neighbours ``v`` of each ``u`` that ``keep`` names to the smallest id among ``u`` and its neighbours."""
    least = tables.keep(pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
    return pairs.join(least, "u").where(keep).where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def components(tables: Tables, edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each id that has an edge and isn't the smallest itself.

    ``edges`` has the columns ``u`` and ``v``.  Returns ``id`` and ``component``.  Large-star and
    small-star steps take turns until the edges form stars, which takes about as many turns
    as the logarithm of the longest path.  The smallest neighbour is found by aggregation and
    joined back from a written table, so the edges of a hub can be split over tasks.
    """
    edges = tables.keep(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = tables.keep(_star(tables, both, F.col("v") > F.col("u")))
        # Every edge now leads from the larger id to the smaller one; u itself is linked too.
        down = large.union(large.select("u", F.col("u").alias("v")))
        edges = tables.keep(_star(tables, down, F.lit(True)))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = state
