"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import settled


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; a component is named by its
    smallest node. Edges have no direction; nulls and loops are ignored, so a node
    whose only edge is a loop does not appear.

    Each round first links every node's larger neighbours to its smallest neighbour,
    then every node's smaller neighbours to their smallest. Both steps keep the
    components and shorten paths until each component is a star, after a number of
    rounds that grows with the logarithm of its size. The smallest neighbour is a
    plain aggregate (combined before the shuffle), so a node with very many edges
    costs one row per task, and its edges may spread over tasks in the joins."""
    links = edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    links = settled(links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo"))).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before or not state[0]:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                links.select("lo", "lo").distinct()
            )
        before = state
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        large = settled(large.distinct())
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        links = settled(small.union(least).distinct())
