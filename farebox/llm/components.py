"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from farebox.llm.common import materialised


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``edges(a, b)``; a component is named by its smallest id.

    Every node hands its neighbours the smallest id around it, first to the
    larger ones and then to all, until each node points straight at the
    smallest of its component.  The number of rounds grows with the logarithm
    of the longest path.  Edges are neither collected nor grouped: the smallest
    neighbour is an aggregate, joined back to the edges.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialised(edges)
    before = None
    while True:
        # Larger neighbours of each node are linked to the smallest id around it.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        spread = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Then each node and its smaller neighbours are linked to the smallest of these.
        least = spread.groupBy("a").agg(F.min("b").alias("m"))
        drawn = spread.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = materialised(drawn.where("a != b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots).distinct()
