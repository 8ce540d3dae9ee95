"""Fit and cross-validate ridge moment models from computed labels.

No trained model is shipped, so a model in the same term form as the stored
linear models is fitted from the labelled structures.  The Gram matrix is a
distributed aggregation; only the bounded terms-by-terms matrix is solved on
the driver.  The fitted weights are written as a model-terms table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crystalsieve.operators import chemistry, corpus, labels
from crystalsieve.operators.elements import ElementTable, collect_bounded, text_map
from crystalsieve.operators.structures import parse_structures
from crystalsieve.session import job_dir
from crystalsieve.sources.tables import read_table

DEFAULT_FOLDS = 5


def labelled_features(spark: SparkSession, data_dir: str, consensus: DataFrame) -> DataFrame:
    """Features of the labelled structures; files without a label are never parsed."""
    files = corpus.rows_at(read_table(spark, data_dir, "cif_files"), consensus.select("path"))
    structures = parse_structures(corpus.current_versions(files))
    return chemistry.featurize(chemistry.expand(structures), ElementTable(read_table(spark, data_dir, "elements")))


def train_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
              penalty: float = labels.RIDGE_PENALTY) -> DataFrame:
    """Fit the ridge model, write it as model_terms rows and return (term, weight, n_train)."""
    consensus = labels.moment_label_consensus(read_table(spark, data_dir, "moment_labels"))
    weights, n_train = labels.train_ridge(labelled_features(spark, data_dir, consensus), consensus, penalty)
    rows = [(t, float(w), int(n_train)) for t, w in sorted(weights.items())]
    fitted = spark.createDataFrame(rows, "term string, weight double, n_train bigint")
    target = out_dir or job_dir(spark, "train_moment_model")
    (fitted.select(F.lit(0).cast("bigint").alias("model_id"), F.lit("ridge_fitted").alias("model_name"),
                   "term", "weight").write.mode("overwrite").parquet(f"{target}/model_terms"))
    return fitted


def _predict_with(weights: dict, vpa, fractions):
    elems = {k: v for k, v in weights.items() if k not in ("intercept", "volume_per_atom")}
    wmap = text_map(elems)
    part = F.aggregate(fractions, F.lit(0.0), lambda acc, e: acc + F.coalesce(
        F.try_element_at(wmap, e["element"]).try_cast("double"), F.lit(0.0)) * e["x"])
    return F.lit(weights.get("intercept", 0.0)) + F.lit(weights.get("volume_per_atom", 0.0)) * vpa + part


def cross_validate(spark: SparkSession, data_dir: str, folds: int = DEFAULT_FOLDS,
                   penalty: float = labels.RIDGE_PENALTY) -> DataFrame:
    """k-fold cross-validation: folds by a hash of the path; per fold the held-out error.

    Output: fold, n_train, n_test, mae, rmse, bias.
    """
    consensus = labels.moment_label_consensus(read_table(spark, data_dir, "moment_labels"))
    rows = labels.training_rows(labelled_features(spark, data_dir, consensus), consensus).withColumn(
        "fold", F.pmod(F.xxhash64("path"), F.lit(folds)).cast("int"))
    rows = rows.persist()
    try:
        entries = collect_bounded(labels.gram(rows, "fold"), "Gram matrix",
                                  folds * labels.MAX_TERMS * labels.MAX_TERMS)
        per_fold = {}
        for r in entries:
            per_fold.setdefault(r["fold"], []).append(r)
        results = []
        for k in range(folds):
            train = [r for f, es in per_fold.items() if f != k for r in es]
            if not train or k not in per_fold:
                continue
            w = labels.solve_ridge(train, penalty)
            n_train = int(round(sum(r["s"] for r in train if r["ti"] == "intercept" and r["tj"] == "intercept")))
            test = rows.where(F.col("fold") == k).select(
                (_predict_with(w, F.col("volume_per_atom"), F.col("fractions")) - F.col("label")).alias("err"))
            results.append(test.agg(F.lit(k).alias("fold"), F.lit(n_train).cast("bigint").alias("n_train"),
                                    F.count(F.lit(1)).cast("bigint").alias("n_test"),
                                    F.avg(F.abs("err")).alias("mae"), F.sqrt(F.avg(F.col("err") ** 2)).alias("rmse"),
                                    F.avg("err").alias("bias")))
        if not results:
            return spark.createDataFrame([], "fold int, n_train bigint, n_test bigint, mae double, "
                                             "rmse double, bias double")
        out = results[0]
        for r in results[1:]:
            out = out.unionByName(r)
        return spark.createDataFrame(out.collect(), out.schema)
    finally:
        rows.unpersist()
