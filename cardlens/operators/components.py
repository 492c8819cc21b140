"""Connected components of a large set of links, by alternating stars.

Each round points a node's larger neighbours at its smallest one (large
star), then its smaller neighbours and itself at the smallest of them (small
star).  Links never multiply, and after a few rounds every node points at the
smallest node it can reach.  A node with a third of all links is spread: the
smallest neighbour is a partial aggregate, and adaptive execution splits the
join on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.sources.tables import staged


def _stars(directed: DataFrame) -> DataFrame:
    """Each row of (node, other) with ``least``, the smallest of the node and its others."""
    least = directed.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return directed.join(least, "node")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b), root being the smallest node it reaches.

    Links may repeat, point either way or at their own node.  Nodes
    without links are not returned.
    """
    edges = staged(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                   .distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_stars(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
                 .where("node != other").distinct())
        starred = _stars(large)
        small = starred.select(F.col("other").alias("node"), F.col("least").alias("other")).union(
            starred.select("node", F.col("least").alias("other"))).where("node != other").distinct()
        edges = staged(small, "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("node", F.col("other").alias("root")).union(
                edges.select(F.col("other").alias("node"), F.col("other").alias("root"))).distinct()
        before = now
