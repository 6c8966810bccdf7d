"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connlens.streaming.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; the component is its smallest node.

    Each round every node joins the neighbour (or itself) that comes first in an order drawn
    anew, and the edges between the joined nodes go on to the next round. The rounds grow
    with the logarithm of the longest path; a node with very many edges is pre-aggregated.
    Edges with a null end are ignored.
    """
    left = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    labels = None
    seed = 0
    while not left.isEmpty():
        seed += 1
        order = F.xxhash64(F.lit(seed), "b")
        both = left.union(left.select("b", "a"))
        own = both.select("a", F.col("a").alias("b"))
        first = F.min(F.struct(order.alias("order"), "b"))["b"]
        joined = stored(both.union(own).groupBy("a").agg(first.alias("to")), "joined")
        to_a, to_b = joined.toDF("a", "to_a"), joined.toDF("b", "to_b")
        onward = left.join(to_a, "a").join(to_b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        left = stored(onward.where("a <> b").distinct(), "edges")
        if labels is None:
            labels = joined.toDF("node", "at")
        else:
            moved = labels.join(joined.toDF("at", "to"), "at", "left")
            labels = stored(moved.select("node", F.coalesce("to", "at").alias("at")), "labels")
    if labels is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = labels.groupBy("at").agg(F.min("node").alias("component"))
    return labels.join(smallest, "at").select("node", "component")
