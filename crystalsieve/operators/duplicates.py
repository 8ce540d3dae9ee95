"""Duplicate detection: byte copies, reordered copies and checkpoint copies.

A group of copies may hold a large share of the corpus (one structure
regenerated over and over), so groups are never gathered into one task: each
group is reduced to its key, smallest path, size and run count by partial
aggregation, and members find their group through a join on the content key,
which adaptive execution splits when one key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crystalsieve.functions.text import after_last, before_last


def content_key(content: F.Column) -> F.Column:
    """SHA-256 and length of the bytes: equal keys mean byte-identical files."""
    return F.concat_ws(":", F.length(content).cast("string"), F.sha2(content, 256))


def with_content_key(files: DataFrame) -> DataFrame:
    return files.withColumn("content_key", content_key(F.col("content")))


def _groups(keyed: DataFrame, key: str, size_name: str, with_runs: bool) -> DataFrame:
    """Members of groups of two or more, with the group's smallest path and size."""
    if with_runs:
        per_run = keyed.groupBy(key, "run").agg(F.count(F.lit(1)).alias("_n"), F.min("path").alias("_p"))
        groups = per_run.groupBy(key).agg(F.sum("_n").cast("int").alias(size_name),
                                          F.min("_p").alias("group_key"),
                                          F.count(F.lit(1)).cast("int").alias("n_runs"))
    else:
        groups = keyed.groupBy(key).agg(F.count(F.lit(1)).cast("int").alias(size_name),
                                        F.min("path").alias("group_key"))
    groups = groups.where(F.col(size_name) >= 2)
    return keyed.select("path", key).join(groups, key).drop(key)


def exact_duplicate_content(current: DataFrame) -> DataFrame:
    """Non-empty current files (path, size_bytes, content_key) whose bytes equal another file's."""
    keyed = current.where(F.col("size_bytes") > 0).select(
        "path", before_last(F.col("path")).alias("run"), F.col("content_key").alias("_k"))
    return _groups(keyed, "_k", "n_copies", with_runs=True).select("path", "group_key", "n_copies", "n_runs")


def structure_key(structures_ok: DataFrame) -> DataFrame:
    """A key equal for structures with equal cells and equal multisets of sites."""
    def num(c):
        # Adding 0.0 turns -0.0 into 0.0, so numbers equal as numbers give equal text.
        return (c + F.lit(0.0)).cast("string")
    site_text = F.array_sort(F.transform("sites", lambda s: F.concat_ws(
        "|", s["element"], num(s["x"]), num(s["y"]), num(s["z"]), num(s["occupancy"]))))
    cell = F.concat_ws("|", *[num(F.col(c)) for c in ("a", "b", "c", "alpha", "beta", "gamma")])
    return structures_ok.select("path", F.sha2(F.concat_ws("\n", cell, F.array_join(site_text, "\n")), 256)
                                .alias("_k"))


def unordered_duplicate_structures(structures_ok: DataFrame) -> DataFrame:
    return _groups(structure_key(structures_ok), "_k", "n_members", with_runs=False).select(
        "path", "group_key", "n_members")


CHECKPOINT_NAME = r"^eval_gen_partial_FM([0-9]+)_([0-9]+)_([0-9]+)\.cif$"


def checkpoint_copy_audit(current: DataFrame) -> DataFrame:
    """Each intermediate checkpoint file against the final file of the same slot."""
    name = after_last(F.col("path"))
    partial = current.where(name.rlike(CHECKPOINT_NAME)).select(
        "path",
        F.concat(before_last(F.col("path")), F.lit("/eval_gen_FM"), F.regexp_extract(name, CHECKPOINT_NAME, 1),
                 F.lit("_"), F.regexp_extract(name, CHECKPOINT_NAME, 3), F.lit(".cif")).alias("final_path"),
        F.col("content_key").alias("_k"))
    finals = current.select(F.col("path").alias("final_path"), F.col("content_key").alias("_fk"))
    joined = partial.join(finals, "final_path", "left")
    return joined.select("path", "final_path", F.col("_fk").isNotNull().alias("final_exists"),
                         F.coalesce(F.col("_k") == F.col("_fk"), F.lit(False)).alias("identical"))
