"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charstats.llm.stored import stored, working_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected edges ``(a, b)``.

    A component is named by its smallest node. Each round points every node at
    the smallest neighbour it has seen, first from the larger and then from the
    smaller side, so the depth of the graph shrinks by half or better and a
    chain of n links takes about log n rounds. The number of links never grows.
    Nodes without an edge to another node do not appear. Ends when a round
    changes nothing.
    """
    with working_tables(edges.sparkSession):
        edges = stored(edges.where("a != b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct(), "links")
        before = None
        while True:
            both = edges.select(F.col("low").alias("node"), F.col("high").alias("other")).union(edges.select("high", "low"))
            smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
            # Every neighbour above a node moves to the node's smallest neighbour.
            large = edges.join(smallest, edges["low"] == smallest["node"]).select(F.col("least").alias("low"), "high")
            large = large.where("low != high").distinct()
            # A node's smaller neighbours, and the node itself, move to the smallest of them.
            lowest = large.groupBy("high").agg(F.min("low").alias("least"))
            moved = large.join(lowest, "high").select(F.col("least").alias("low"), F.col("low").alias("next"))
            pairs = moved.select("low", F.col("next").alias("high")).union(lowest.select(F.col("least"), "high"))
            edges = stored(pairs.where("low != high").distinct(), "links")
            now = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
            if now == before:
                return stored(edges.select(F.col("high").alias("node"), F.col("low").alias("component")), "components", outlives=True)
            before = now
