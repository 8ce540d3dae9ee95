"""State that follows a listing arriving in batches: predictions and the structures table.

``versions`` under the state folder remembers every version seen by its path, time,
fingerprint and place in the stored listing, with what was found in it, but not its bytes.
A batch parses only versions never seen before.  The current version of each path is then
chosen over all remembered ones, so an older or repeated version never replaces a newer
one, and a path whose newer version fails loses its prediction.  Batches are read from
Parquet, where tied versions can be looked up again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crystalsieve.operators.chemistry import LinearModels
from crystalsieve.operators.corpus import newest_versions, version_key, with_places
from crystalsieve.operators.elements import ElementTable
from crystalsieve.operators.scoring import score_structures
from crystalsieve.operators.structures import parse_structures


def _exists(spark, path) -> bool:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def remember_versions(spark: SparkSession, batch: DataFrame, versions_path: str, derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Append what ``derive`` finds in the batch's new versions, and return the current version of every path."""
    placed = with_places(batch)
    if placed is None:
        raise ValueError("a batch of a listing is read from Parquet files")
    key = ["path", "modified", "k"]
    incoming = placed.withColumn("k", version_key(F.col("content"))).withColumnRenamed("length", "size_bytes")
    first = incoming.groupBy(*key).agg(F.min("place").alias("place"))
    if _exists(spark, versions_path):
        first = first.join(spark.read.parquet(versions_path).select(*key), key, "left_anti")
    wanted = first.select(F.col("place").alias("wanted"))
    derive(incoming.join(wanted, F.col("place") == F.col("wanted"), "left_semi")).write.mode("append").parquet(versions_path)
    return newest_versions(spark.read.parquet(versions_path))


def predict_batch(spark: SparkSession, batch: DataFrame, state_dir: str, elements: ElementTable,
                  models: LinearModels, model_id: int = 1) -> DataFrame:
    """Score one batch's new versions and return the predictions (path, modified, formula, n_atoms, prediction) after it."""
    def scored(versions: DataFrame) -> DataFrame:
        return score_structures(parse_structures(versions), elements, models, model_id).select(
            "path", "modified", "k", "place", "outcome", "formula", "n_atoms", "prediction")
    current = remember_versions(spark, batch, f"{state_dir}/versions", scored)
    current.where("outcome = 'predicted'").select("path", "modified", "formula", "n_atoms", "prediction") \
        .write.mode("overwrite").parquet(f"{state_dir}/predictions")
    return spark.read.parquet(f"{state_dir}/predictions")


def upsert_batch(spark: SparkSession, batch: DataFrame, state_dir: str) -> DataFrame:
    """Merge one batch into the structures table and return it; a repeated batch or an older version changes nothing."""
    def parsed(versions: DataFrame) -> DataFrame:
        return parse_structures(versions).select("path", "modified", "k", "place", "ok", "n_sites")
    current = remember_versions(spark, batch, f"{state_dir}/versions", parsed)
    current.select("path", "modified", "ok", "n_sites", "versions", (F.col("versions") > 1).alias("replaced")) \
        .write.mode("overwrite").parquet(f"{state_dir}/structures")
    return spark.read.parquet(f"{state_dir}/structures")
