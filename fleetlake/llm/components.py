"""Connected components of a large graph, as joins over its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import written


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or else the smaller ones and itself) to the smallest of them all.

    Minima are combined before the shuffle, so a node with very many neighbours is no burden; adaptive
    execution splits its rows in the join.
    """
    near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = near.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("least"))
    linked = near.join(least, near["a"] == least["node"])
    if larger:
        out = linked.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("node", "least").toDF("a", "b"))
    return out.filter("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b); a component is named by its smallest node.

    Alternating star contraction: every round brings nodes nearer to their smallest one, and the rounds
    end when each node is linked to nothing else. Their number grows with the logarithm of the graph.
    """
    now = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "edges")
    state = None
    while True:
        now = written(_star(_star(now, larger=True), larger=False), "edges")
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return now.toDF("node", "component").union(now.select("b", "b").distinct())
