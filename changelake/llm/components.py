"""Connected components of an edge table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.common import stored


def all_stars(edges: DataFrame) -> bool:
    """Whether every larger node of ``edges(a, b)`` has one smaller neighbour and no larger one."""
    ends = edges.select(F.col("b").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above"))
    ends = ends.union(edges.select("a", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return ends.where(F.col("below") + F.col("above") > 1).where("below > 0").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Alternates two contractions: each node's larger neighbours are tied to its smallest
    neighbour, then its smaller ones are. Neighbourhoods are only ever reduced by a
    minimum, never gathered, so a node with very many edges is combined before the
    shuffle. It ends as soon as each component is a star around its smallest node. Self-loops and repeated edges are allowed; an empty table gives no rows.
    """
    now = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    nodes = now.select(F.col("a").alias("node")).union(now.select("b")).distinct()
    now = now.where("a < b")
    while not all_stars(now):
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("low").alias("a"), "b").distinct()
        down = large.groupBy("b").agg(F.min("a").alias("low"))
        small = (large.join(down, "b").select(F.col("low").alias("a"), F.col("a").alias("b"))
                 .union(down.select("low", "b")).where("a < b").distinct())
        now = stored(small, "edges")
    return (nodes.join(now.select(F.col("b").alias("node"), "a"), "node", "left")
            .select("node", F.coalesce("a", "node").alias("component")))
