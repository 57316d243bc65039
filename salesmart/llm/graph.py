"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import cut_lineage


def _lowest(edges: DataFrame) -> DataFrame:
    """Both directions of each edge, with the smallest of node ``a`` and its neighbours."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.join(least, "a")


def neighbourhoods(edges: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node within two edges.

    Nodes with the same one are connected, but not all connected nodes have the
    same.  Enough for a group around one node, and far cheaper than ``components``.
    """
    near = _lowest(edges)
    low = near.select(F.col("a").alias("b"), F.col("low").alias("lowest")).distinct()
    return near.join(low, "b").groupBy(F.col("a").alias("node")).agg(F.least(F.min("low"), F.min("lowest")).alias("component"))


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; a component is its smallest node.

    Nodes are linked to ever smaller neighbours, by turns those above and those
    below them, until each hangs on its component's smallest node.  The number
    of rounds grows with the logarithm of the longest path.  Every round is
    written to the shared checkpoint folder.
    """
    edges = cut_lineage(edges.where("a <> b").select("a", "b").distinct())
    before = None
    while True:
        above = _lowest(edges).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        below = _lowest(above.where("a <> b").distinct()).where("b <= a")
        linked = (below.select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .union(below.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        edges = cut_lineage(linked)
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())
