"""Load the corpus tables from a folder of Parquet files.

Each table is one ``<name>.parquet`` file or directory under the data folder.
Columns are pruned and filters pushed into the scan by Catalyst, so callers
select only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "cif_files",
    "xyz_files",
    "error_log",
    "generation_runs",
    "moment_labels",
    "elements",
    "space_groups",
    "model_terms",
    "orders",
    "lineitem",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
