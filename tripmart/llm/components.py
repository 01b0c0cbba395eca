"""Connected components of a graph that may be far larger than any one machine.

Alternating star contractions: every node points its larger neighbours at the smallest node it knows,
then its smaller ones too, until each component is a star around its smallest node. A node with very
many neighbours is a large group only for a join, which Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _point_at_smallest(edges: DataFrame) -> DataFrame:
    """Large star: ``edges`` (a > b) with each node's larger neighbours moved to its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Small star: each node and its smaller neighbours point at the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("root"))
    moved = edges.join(smallest, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("root").alias("b")))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of ``links`` that has a link to another node.

    ``component`` is the smallest node reachable. Links may repeat and run in either direction; links of
    a node to itself and links with a null end are ignored. Each step is checkpointed.
    """
    edges = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("a > b").distinct().checkpoint())
    known = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == known or not seen[0]:
            break
        known = seen
        edges = _link_smaller(_point_at_smallest(edges)).distinct().checkpoint()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
