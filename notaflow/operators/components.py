"""Connected components of a graph given as a table of edges.

Alternates two steps until nothing changes: every node points its larger
neighbours to its smallest one, then its smaller neighbours. Each is a minimum
per node (partial aggregation) and a join on the node, so no task gathers a
component, and the number of repetitions grows with the logarithm of the
component's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notaflow.session import materialize


def _state(edges: DataFrame) -> tuple:
    """Tells whether two edge tables hold the same edges, without comparing them row by row."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of an edge; ``component`` is the smallest node it is connected with.

    Directions, repeated edges and loops don't matter; edges with a null end are ignored.
    """
    both = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).filter("a IS NOT NULL AND b IS NOT NULL")
    # stored with its loops, so that finding the edges, often the costly part, runs once
    given = materialize(both.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    nodes = given.filter("high = low").select(F.col("high").alias("node"), F.col("low").alias("component"))
    edges = given.filter("high <> low")
    before = None
    while (now := _state(edges)) != before:
        before = now
        near = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(edges.select("low", "high"))
        least = near.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = near.filter("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        lowest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(lowest, "high").filter("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = materialize(smaller.unionAll(lowest).distinct())
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.unionAll(edges.select("low", "low")).unionAll(nodes).groupBy("node").agg(F.min("component").alias("component"))
