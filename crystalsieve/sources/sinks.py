"""CSV sinks and the saved failure table.

Failure tables carry multi-line tracebacks with quotes, commas and
backslashes.  They are written and read with RFC 4180 quoting (a quote inside
a field is doubled) and multi-line records, so the text survives the round
trip unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FAILURE_LOG_SCHEMA = "path string, stage string, message string, detail string, logged_at timestamp"

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).options(**_CSV_OPTIONS).csv(path)


def write_predictions(predicted: DataFrame, path: str) -> None:
    write_csv(predicted.select("path", "source", "formula", "n_atoms", "prediction"), path)


def write_errors(failed: DataFrame, compact_path: str, debug_path: str) -> None:
    """Failures twice: compact (path, stage, message) and with the multi-line detail."""
    write_csv(failed.select("path", "stage", "message"), compact_path)
    write_csv(failed.select("path", "stage", "message", "detail"), debug_path)


def write_failure_log(errors: DataFrame, path: str) -> None:
    write_csv(errors.select("path", "stage", "message", "detail", "logged_at"), path)


def read_failure_log(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, FAILURE_LOG_SCHEMA)
