"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.common import Workspace


def connected_components(links: DataFrame, work: Workspace, name: str = "components") -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; a component is named by its smallest node.

    Alternates two steps until only stars are left: each node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  Every step
    is a grouped minimum and a join, so a node with very many links is never
    gathered in one place, and chains shorten exponentially.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, step = work.save(links, f"{name}-0"), 0
    while not _only_stars(links):
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        handed = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # The node itself has the link to its smallest neighbour from that neighbour's side.
        handed = work.save(handed.where("a <> b").distinct(), f"{name}-{step}-large")
        lowest = handed.groupBy("a").agg(F.min("b").alias("m"))
        smaller = handed.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        step += 1
        links = work.save(smaller.unionAll(lowest.select("a", F.col("m").alias("b"))).distinct(), f"{name}-{step}")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots.select("node", F.col("node").alias("component")))


def _only_stars(links: DataFrame) -> bool:
    """Whether every node has a single link to a smaller one, which has none itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionAll(links.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return nodes.agg(F.count_if(F.col("down") + F.col("up") > 1)).first()[0] == 0
