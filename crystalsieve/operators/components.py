"""Near-duplicate groups: connected components of structures linked within tolerance.

Two structures are linked when their element counts are equal, each cell
length differs by at most 1% of the larger value and each angle by at most
1 degree.  Identical keys collapse into one node first, so a structure copied
many times never produces pairs among its copies.  Candidate links come from
an equi-join on composition and a log-scale bucket of ``a`` (a linked pair is
always in the same or an adjacent bucket), then exact tolerance checks.
Groups are the connected components of all links, however long their chains.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crystalsieve.operators.graph import connected_components

LENGTH_TOLERANCE = 0.01
ANGLE_TOLERANCE = 1.0

CELL = ("a", "b", "c", "alpha", "beta", "gamma")


def _linked(l, r) -> F.Column:
    cond = F.lit(True)
    for x in ("a", "b", "c"):
        cond = cond & (F.abs(l[x] - r[x]) <= F.lit(LENGTH_TOLERANCE) * F.greatest(l[x], r[x]))
    for x in ("alpha", "beta", "gamma"):
        cond = cond & (F.abs(l[x] - r[x]) <= F.lit(ANGLE_TOLERANCE))
    return cond


def near_duplicate_groups(composition: DataFrame) -> DataFrame:
    """Members of groups of two or more: path, group_key (smallest path), group_size.

    Input: composition rows carrying the six cell columns.
    """
    width = -math.log(1.0 - LENGTH_TOLERANCE)
    keyed = composition.select(
        "path", F.to_json(F.array_sort(F.map_entries("counts"))).alias("comp"), *CELL)
    nodes = keyed.groupBy("comp", *CELL).agg(F.min("path").alias("node"), F.count(F.lit(1)).alias("n"))
    nodes = nodes.withColumn("bucket", F.floor(F.log(F.col("a")) / F.lit(width)).cast("long"))
    left = nodes.select(*[F.col(c).alias("l_" + c) for c in ("node", "comp", "bucket", *CELL)])
    right = nodes.select(F.col("node").alias("r_node"), F.col("comp").alias("r_comp"),
                         F.explode(F.array(F.col("bucket") - 1, F.col("bucket"), F.col("bucket") + 1)).alias("r_bucket"),
                         *[F.col(c).alias("r_" + c) for c in CELL])
    pairs = left.join(right, (F.col("l_comp") == F.col("r_comp")) & (F.col("l_bucket") == F.col("r_bucket")))

    class _Side:
        def __init__(self, prefix):
            self.p = prefix

        def __getitem__(self, k):
            return F.col(self.p + k)

    edges = pairs.where((F.col("l_node") < F.col("r_node")) & _linked(_Side("l_"), _Side("r_"))).select(
        F.col("l_node").alias("src"), F.col("r_node").alias("dst"))
    labels = connected_components(edges).withColumnRenamed("component", "label")
    members = keyed.join(nodes.select("comp", *CELL, "node"), ["comp", *CELL]).select("path", "node")
    grouped = members.join(labels, "node")
    sizes = grouped.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("group_size"),
                                         F.min("path").alias("group_key"))
    # Copies of one node form a group even without links to other nodes.
    solo = members.join(labels, "node", "left_anti").groupBy("node").agg(
        F.count(F.lit(1)).cast("int").alias("group_size"), F.min("path").alias("group_key"))
    linked = grouped.join(sizes, "label").select("path", "group_key", "group_size")
    copies = members.join(labels, "node", "left_anti").join(solo, "node").where(F.col("group_size") >= 2) \
        .select("path", "group_key", "group_size")
    return linked.unionByName(copies)
