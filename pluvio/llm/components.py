"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.common import settle


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Reconnect each node's neighbours to the smallest of them and the node itself.

    ``large`` moves the neighbours above the node, otherwise those up to it.
    """
    both = edges.union(edges.select("v", "u")) if large else edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = both.join(least, "u")
    if large:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
    return moved.where("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that an edge touches.

    ``edges`` has two bigint columns, in either direction, repeats and loops
    allowed.  Each round replaces the edges by stars around smaller nodes and
    settles them, so lineage stays short; rounds grow with the logarithm of
    the longest chain, and no round holds more than a node's edges per key.
    """
    u, v = edges.columns
    edges = settle(edges.select(F.col(u).alias("u"), F.col(v).alias("v")).where("u != v").distinct())
    before = None
    while True:
        edges = settle(_stars(_stars(edges, large=True), large=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.select("node", F.col("node").alias("component")))
