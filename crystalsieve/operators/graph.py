"""Connected components of an undirected graph held as a table of edges.

Every edge points from its larger endpoint to its smaller one.  A round hooks
each node to its smallest neighbour, moves the node's other edges onto that
neighbour and replaces each parent by the parent's parent, so chains shorten by
half and the number of rounds grows with the logarithm of the longest path.
The work stops only when nothing changes; there is no limit on rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crystalsieve.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Rows (node, component) for every node with an edge to another node.

    ``component`` is the smallest node reachable.  Edges with a null end and
    edges from a node to itself are ignored; repeats and directions don't matter.
    Smallest neighbours are aggregated before they are joined, and both sides of
    each join come from checkpoints, so adaptive execution can split a node that
    holds a large share of the edges.
    """
    checkpoint_root(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    graph = edges.where(a != b).select(F.greatest(a, b).alias("big"), F.least(a, b).alias("small")).distinct().checkpoint()
    while True:
        parents = graph.groupBy("big").agg(F.min("small").alias("parent")).checkpoint()
        hooked = graph.join(parents, "big")
        moved = hooked.where(F.col("small") != F.col("parent")).select(
            F.greatest("small", "parent").alias("big"), F.least("small", "parent").alias("small"), F.lit(1).alias("changed"))
        above = parents.select(F.col("big").alias("parent"), F.col("parent").alias("above"))
        raised = parents.join(above, "parent", "left").select(
            "big", F.coalesce("above", "parent").alias("small"), F.col("above").isNotNull().cast("int").alias("changed"))
        step = moved.unionByName(raised).groupBy("big", "small").agg(F.max("changed").alias("changed")).checkpoint()
        graph = step.select("big", "small")
        if step.where(F.col("changed") == 1).isEmpty():
            break
    leaves = graph.select(F.col("big").alias("node"), F.col("small").alias("component"))
    roots = graph.select(F.col("small").alias("node"), F.col("small").alias("component")).distinct()
    return leaves.unionByName(roots)
