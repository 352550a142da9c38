"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that a row of ``links`` (a, b) names;
    a component is named after its smallest node.

    Every round each node moves to its smallest neighbour and the links follow,
    which merges nodes until no link between different ones is left. Rounds
    grow with the logarithm of a component's size, and each works on what the
    last one left."""
    links = stored(links.select("a", "b").filter("a <> b").distinct())
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    labels = stored(nodes.withColumn("component", F.col("node")))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        moves = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to")))
        labels = stored(labels.join(moves, F.col("component") == F.col("a"), "left")
                        .select("node", F.coalesce("to", "component").alias("component")))
        other = moves.select(F.col("a").alias("b"), F.col("to").alias("b_to"))
        links = stored(links.join(moves, "a").join(other, "b")
                       .select(F.col("to").alias("a"), F.col("b_to").alias("b"))
                       .filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .distinct())
    return labels
