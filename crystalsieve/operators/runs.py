"""Generation runs: per-run summaries and reconciliation with the run registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crystalsieve.functions.text import before_first, before_last


def run_summary(scored: DataFrame) -> DataFrame:
    """Files, empty files, parses, flags and predictions per run.

    ``scored`` has one row per current path: path, modified, size_bytes, ok, flagged,
    outcome, prediction.
    """
    predicted = F.col("outcome") == "predicted"
    return scored.groupBy(before_last(F.col("path")).alias("run")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.count(F.when(F.col("size_bytes") == 0, True)).cast("bigint").alias("n_empty"),
        F.count(F.when(F.col("ok"), True)).cast("bigint").alias("n_ok"),
        F.count(F.when(F.col("flagged"), True)).cast("bigint").alias("n_flagged"),
        F.count(F.when(predicted, True)).cast("bigint").alias("n_predicted"),
        F.avg(F.when(predicted, F.col("prediction"))).alias("mean_prediction"),
        F.min("modified").alias("first_modified"), F.max("modified").alias("last_modified"),
    ).select("run", before_first(F.col("run")).alias("source"), "n_files", "n_empty", "n_ok", "n_flagged",
             "n_predicted", "mean_prediction", "first_modified", "last_modified")


def orphan_run_directories(listing: DataFrame, runs: DataFrame) -> DataFrame:
    """Run folders seen in the corpus but not registered, and registered runs with no files."""
    seen = listing.groupBy(F.col("run").alias("run_path")).agg(F.count(F.lit(1)).cast("bigint").alias("n_files"))
    registered = runs.select("run_path").distinct().withColumn("in_registry", F.lit(True))
    both = seen.join(registered, "run_path", "full_outer")
    return both.select(
        "run_path", F.col("n_files").isNotNull().alias("in_files"),
        F.coalesce(F.col("in_registry"), F.lit(False)).alias("in_registry"),
        F.coalesce(F.col("n_files"), F.lit(0)).cast("bigint").alias("n_files"),
    ).where(~(F.col("in_files") & F.col("in_registry")))


def late_files(listing: DataFrame, runs: DataFrame, hours: float = 24.0) -> DataFrame:
    """Current files modified more than ``hours`` after their run finished."""
    finished = runs.groupBy("run_path").agg(F.max("finished_at").alias("finished_at")).where(
        F.col("finished_at").isNotNull())
    joined = listing.select("path", F.col("run").alias("run_path"), "modified").join(finished, "run_path")
    # Wall-clock difference of two zone-less timestamps, whatever the session zone.
    late = F.timestamp_diff("MICROSECOND", F.col("finished_at"), F.col("modified")) / 3.6e9
    return joined.select("path", "run_path", "modified", "finished_at", late.alias("hours_late")).where(
        F.col("hours_late") > hours)


def run_source_mismatch(runs: DataFrame) -> DataFrame:
    """Registered runs whose typed source differs from the generator named by the path."""
    distinct = runs.select("run_id", "run_path", "source").dropDuplicates()
    path_source = before_first(F.col("run_path"))
    return distinct.select(
        "run_id", "run_path", "source", path_source.alias("path_source"),
        (F.lower(F.trim("source")) == F.lower(path_source)).alias("same_ignoring_case"),
    ).where(F.trim("source") != F.col("path_source"))


def run_starts(listing: DataFrame, runs: DataFrame) -> DataFrame:
    """When each run with files started: as first registered, or for unregistered ones when its first file was written."""
    registered = runs.groupBy(F.col("run_path").alias("run")).agg(F.min("started_at").alias("registered"))
    first_file = listing.groupBy(before_last(F.col("path")).alias("run")).agg(F.min("modified").alias("first_file"))
    return first_file.join(registered, "run", "left").select("run", F.coalesce("registered", "first_file").alias("started"))


def property_drift(features: DataFrame, listing: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean electronegativity and atomic radius of each run's structures, and their change since the source's last run.

    ``features`` has path, en_mean and radius_mean, ``listing`` path and modified of every
    current file.  Every structure counts equally.  The changes are null for a source's first
    run and where a mean is unknown.
    """
    means = features.groupBy(before_first(F.col("path")).alias("source"), before_last(F.col("path")).alias("run")).agg(
        F.count(F.lit(1)).alias("n_structures"), F.avg("en_mean").alias("mean_electronegativity"), F.avg("radius_mean").alias("mean_radius"))
    order = Window.partitionBy("source").orderBy("started", "run")
    change = lambda c: F.round(F.col(c) - F.lag(c).over(order), 9)
    return means.join(run_starts(listing, runs), "run").select(
        "source", "run", "started", "n_structures", "mean_electronegativity", "mean_radius",
        change("mean_electronegativity").alias("electronegativity_change"), change("mean_radius").alias("radius_change"))


def novelty_trend(formulas: DataFrame, listing: DataFrame, runs: DataFrame) -> DataFrame:
    """How many of each run's distinct formulas no earlier run of the same source had.

    ``formulas`` has path and reduced_formula, ``listing`` path and modified of every current
    file.  Runs are ordered by when they started, or for unregistered ones by their first file.
    A formula counts as new where it first appears, and the total is the running sum of new ones.
    """
    run = before_last(F.col("path")).alias("run")
    made = formulas.select(before_first(F.col("path")).alias("source"), run, "reduced_formula").distinct().join(run_starts(listing, runs), "run")
    first = made.groupBy("source", "reduced_formula").agg(F.min(F.struct("started", "run")).alias("first"))
    new = first.groupBy("source", F.col("first.run").alias("run")).agg(F.count(F.lit(1)).alias("found"))
    counts = made.groupBy("source", "run", "started").agg(F.count(F.lit(1)).alias("n_formulas")).join(new, ["source", "run"], "left")
    n_new = F.coalesce("found", F.lit(0)).cast("bigint")
    so_far = Window.partitionBy("source").orderBy("started", "run").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select("source", "run", "started", "n_formulas", n_new.alias("n_new"), (F.lit(100.0) * n_new / F.col("n_formulas")).alias("new_share"),
                         F.sum(n_new).over(so_far).alias("total_formulas"))
