"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.session import materialize


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
    return (
        both.where(F.col("b") > F.col("a"))
        .join(smallest, "a")
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .distinct()
    )


def _towards_lowest_parent(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = (
        links.join(lowest, "a")
        .where(F.col("b") > F.col("low"))
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
    )
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node, from links (a, b) of longs.

    Alternates two steps that hang neighbours under smaller nodes (Kiveris et
    al. 2014) until every component is a star around its smallest node, after
    a number of rounds that grows with the logarithm of the graph.  Each round
    is written to the checkpoint folder, so a lost executor costs one round.
    Gives (node, component) for every node but the smallest of a component.
    Links of a node to itself and repeated links are harmless.
    """
    current = materialize(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    state = None
    while True:
        mark = current.agg(
            F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)
        ).first()
        if mark == state or mark[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = mark
        current = materialize(_towards_lowest_parent(_towards_smallest(current)))
