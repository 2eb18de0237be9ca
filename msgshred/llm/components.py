"""Connected components of an edge table, by alternating large-star and small-star steps.

Both steps replace a node's edges by edges to its smallest neighbour, until
every component is a star around its smallest node. Each step is a partial
aggregation and an equi-join on node names, so a node with very many edges is
reduced before the shuffle and its join rows can be split. Rounds grow with the
logarithm of a component's width. Edges never reach the driver; two totals per
round do, to see when nothing changes any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgshred.llm.tables import stored


def _star(edges: DataFrame) -> DataFrame:
    """Link each node's neighbours ``b`` and the node ``a`` itself to the smallest of them all."""
    least = edges.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("m"))
    joined = edges.join(least, "a")
    linked = joined.select(F.explode(F.array(F.struct(F.col("b").alias("a"), "m"), F.struct("a", "m"))).alias("e"))
    return linked.select("e.a", F.col("e.m").alias("b")).where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b``); a component is named by its smallest node.

    Self-links and links with a null end are ignored; repeated links count once.
    An empty edge table gives an empty result.
    """
    edges = stored(edges.select("a", "b").where("a != b").distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        edges = stored(_star(large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            break
        seen = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
