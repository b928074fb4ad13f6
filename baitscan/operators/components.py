"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baitscan.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node and the smallest node it is connected to: node, component.

    ``links`` has the columns a and b.  Large-star and small-star steps in turn
    hang every node's neighbours on the smallest of them, until all components
    are stars; that takes few rounds, and no step gathers a node's neighbours.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    seen = None
    while True:
        summary = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if summary == seen:
            break
        seen = summary
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = stored(large, "components")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest)
        edges = stored(small.distinct(), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
