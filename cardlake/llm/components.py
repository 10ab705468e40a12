"""Connected components of a graph that is too large for one machine.

Alternates two steps until nothing changes: every node's larger neighbours are
linked to its smallest neighbour, then every node and its smaller neighbours
are. Each step is a grouped minimum and a join, and after a number of rounds
that grows with the logarithm of the graph, each component is a star around its
smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select("v", "u"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
    return moved.union(smallest).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that is not the smallest of its component.

    ``edges`` has two columns of the same orderable type; their order, repeats
    and links of a node to itself do not matter. ``component`` is the smallest
    node. A node that is missing from the result is its own component.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        edges = stored(_small_star(stored(_large_star(edges), "large-star")), "small-star")
