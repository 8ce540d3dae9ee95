"""Computed moment labels: consensus values, coverage, model evaluation and ridge fitting.

Fitting uses the normal equations.  Each training row contributes the products
of its few non-zero terms (intercept, volume per atom and its element
fractions), so the Gram matrix is an ordinary distributed aggregation with
map-side combining; only the terms-by-terms matrix, bounded by the number of
terms, reaches the driver to be solved.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crystalsieve.functions.text import before_first
from crystalsieve.operators.elements import collect_bounded

RIDGE_PENALTY = 1.0
MAX_TERMS = 2_000


def moment_label_consensus(labels: DataFrame) -> DataFrame:
    """One label per path: the mean of its non-null values, with spread and methods."""
    rows = labels.dropDuplicates().where(F.col("magmom_per_atom").isNotNull())
    return rows.groupBy("path").agg(
        F.avg("magmom_per_atom").alias("label"),
        F.count(F.lit(1)).cast("int").alias("n_values"),
        (F.max("magmom_per_atom") - F.min("magmom_per_atom")).alias("spread"),
        F.array_sort(F.collect_set("method")).alias("methods"),
    )


def label_coverage(structures: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = labels.where(F.col("magmom_per_atom").isNotNull()).select("path").distinct() \
        .withColumn("_l", F.lit(True))
    ok = structures.where("ok").select("path").join(labelled, "path", "left")
    return ok.groupBy(before_first(F.col("path")).alias("source")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_ok"),
        F.count("_l").cast("bigint").alias("n_labelled"),
    ).withColumn("coverage", F.lit(100.0) * F.col("n_labelled") / F.col("n_ok"))


def composition_novelty(composition: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = labels.where(F.col("magmom_per_atom").isNotNull()).select("path").distinct() \
        .withColumn("_l", F.lit(True))
    rows = composition.select("path", "reduced_formula").join(labelled, "path", "left")
    return rows.groupBy("reduced_formula").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_structures"),
        F.count_distinct(before_first(F.col("path"))).cast("int").alias("n_sources"),
        F.coalesce(F.max("_l"), F.lit(False)).alias("labelled"),
    )


def evaluate_models(predictions: DataFrame, consensus: DataFrame) -> DataFrame:
    joined = predictions.join(consensus.select("path", "label"), "path")
    err = F.col("prediction") - F.col("label")
    return joined.groupBy("model_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"),
    )


def _design(features: DataFrame) -> DataFrame:
    """Non-zero terms of each training row: array<struct<term, v>>."""
    return features.select(
        "*",
        F.concat(
            F.array(F.struct(F.lit("intercept").alias("term"), F.lit(1.0).alias("v")),
                    F.struct(F.lit("volume_per_atom").alias("term"), F.col("volume_per_atom").alias("v"))),
            F.transform("fractions", lambda e: F.struct(e["element"].alias("term"), e["x"].alias("v"))),
        ).alias("_x"),
    )


def gram(training: DataFrame, group: str | None = None) -> DataFrame:
    """Sums of x_i x_j and x_i y over rows (y as term '__label__'), per ``group`` when given.

    ``training`` has the design column ``_x`` and ``label``; one pass over it
    yields both X'X and X'y.
    """
    keys = [group] if group else []
    with_y = F.concat(F.col("_x"), F.array(F.struct(F.lit("__label__").alias("term"),
                                                    F.col("label").alias("v"))))
    pairs = training.select(*keys, F.explode("_x").alias("p"), with_y.alias("_xy")).select(
        *keys, "p", F.explode("_xy").alias("q"))
    return pairs.groupBy(*keys, F.col("p.term").alias("ti"), F.col("q.term").alias("tj")).agg(
        F.sum(F.col("p.v") * F.col("q.v")).alias("s"))


def solve_ridge(entries: list, penalty: float = RIDGE_PENALTY) -> dict[str, float]:
    """Solve (X'X + penalty * I, intercept unpenalised) w = X'y from Gram entries; no weights without entries."""
    if not entries:
        return {}
    terms = sorted({r["ti"] for r in entries} - {"intercept"})
    terms = ["intercept"] + terms
    index = {t: i for i, t in enumerate(terms)}
    n = len(terms)
    a = np.zeros((n, n))
    b = np.zeros(n)
    for r in entries:
        if r["tj"] == "__label__":
            b[index[r["ti"]]] += r["s"]
        else:
            a[index[r["ti"]], index[r["tj"]]] += r["s"]
    reg = np.eye(n) * penalty
    reg[0, 0] = 0.0
    w = np.linalg.solve(a + reg, b) if n else np.zeros(0)
    return dict(zip(terms, w.tolist()))


def training_rows(features: DataFrame, consensus: DataFrame) -> DataFrame:
    return _design(features.join(consensus.select("path", "label"), "path"))


def train_ridge(features: DataFrame, consensus: DataFrame, penalty: float = RIDGE_PENALTY):
    """Fit the ridge model; returns (weights by term, number of training rows)."""
    rows = training_rows(features, consensus)
    entries = collect_bounded(gram(rows), "Gram matrix", MAX_TERMS * MAX_TERMS)
    # The intercept column is all ones, so its diagonal entry counts the rows.
    n_train = int(round(sum(r["s"] for r in entries if r["ti"] == "intercept" and r["tj"] == "intercept")))
    return solve_ridge(entries, penalty), n_train
