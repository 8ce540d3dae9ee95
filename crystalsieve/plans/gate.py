"""Validation gate: admit to inference only structures that parse, are unflagged and use known elements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crystalsieve.operators.elements import ElementTable

GATE_CHECKS = ("empty", "no_cell", "bad_angles", "no_sites", "flagged", "unknown_element")


def gate(structures: DataFrame, elements: ElementTable) -> DataFrame:
    """One row per file: admitted, and every failed check in a fixed order."""
    empty = F.col("size_bytes") == 0
    no_cell = F.size("cell_missing") > 0
    bad_angles = ~no_cell & ~(F.col("radicand") > 0)
    no_sites = F.col("n_sites") == 0
    unknown = F.exists("sites", lambda s: ~elements.known(s["element"]))
    checks = {
        "empty": empty, "no_cell": ~empty & no_cell, "bad_angles": ~empty & bad_angles,
        "no_sites": ~empty & no_sites, "flagged": ~empty & F.col("flagged"),
        "unknown_element": ~empty & unknown,
    }
    reasons = F.filter(F.array(*[F.when(checks[c], F.lit(c)) for c in GATE_CHECKS]), lambda r: r.isNotNull())
    return structures.select("path", reasons.alias("reasons")).select(
        "path", (F.size("reasons") == 0).alias("admitted"), "reasons")


def gate_job(spark: SparkSession, structures: DataFrame, elements: ElementTable, out_dir: str) -> DataFrame:
    """Gate all structures; write the ``admitted`` paths and the ``rejected`` ones with their reasons."""
    gate(structures, elements).write.mode("overwrite").parquet(f"{out_dir}/gate")
    table = spark.read.parquet(f"{out_dir}/gate")
    table.where("admitted").select("path").write.mode("overwrite").parquet(f"{out_dir}/admitted")
    table.where("not admitted").select("path", "reasons").write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return table
