"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: ``(node, component)``.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and
    self-links don't matter, and links with a null end are ignored. Nodes
    without links have no row.

    Large-star and small-star steps alternate until nothing changes. Each step
    hangs every node's neighbours under the smallest of them, so the number of
    links never grows and the number of steps follows the logarithm of the
    longest chain. Every step is written to the shared folder, which cuts the
    lineage and survives lost executors.
    """
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a > b").distinct())
    links = materialize(links, "links")
    before = None
    while True:
        links = materialize(_small_star(_large_star(links)), "links")
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or state[0] == 0:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node under the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return (both.join(smallest, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours under the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(smallest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("low").alias("b"))).distinct()
