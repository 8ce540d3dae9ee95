"""Shortlists of promising structures in which near copies take one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Decimals to which predictions are compared, so that the order of a sum decides nothing.
DECIMALS = 9


def best_of_groups(predicted: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of ``predicted`` (path, source, formula, prediction), one for each group of near copies, plus group_size.

    ``groups`` has path, group_key and group_size.  The member with the highest prediction
    stays, then the one with the smallest path.  Structures in no group stay, with size 1.
    Members are compared by an aggregation, so a group of any size is reduced before it moves.
    """
    member = predicted.join(groups.select("path", "group_key", "group_size"), "path", "left").withColumn("score", F.round("prediction", DECIMALS))
    best = F.min_by(F.struct("source", "path", "formula", "prediction", "score", "group_size"), F.struct((-F.col("score")).alias("low"), "path"))
    grouped = member.where("group_key IS NOT NULL").groupBy("group_key").agg(best.alias("best")).select("best.*")
    return grouped.unionByName(member.where("group_key IS NULL").drop("group_key").withColumn("group_size", F.lit(1)).select(*grouped.columns))


def shortlist(best: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of each source with the highest prediction, ranked from 1."""
    order = Window.partitionBy("source").orderBy(F.desc("score"), "path")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("source", F.col("rank").cast("int"), "path", "formula", "prediction", "group_size")
