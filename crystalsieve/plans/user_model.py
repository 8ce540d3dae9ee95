"""Prediction with a model that the user supplies as a file.

The file holds a pickled model: an object with ``predict``, or a function.  It takes a
pandas DataFrame of the columns that ``featurize`` gives and returns one number for each row.
Structures are scored in batches.  If the model fails on a batch, the batch is halved until
the structures it fails on are alone, so one of them never costs another its prediction.
"""

from __future__ import annotations

import pickle
import traceback
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crystalsieve.functions.text import before_first
from crystalsieve.operators import chemistry
from crystalsieve.operators.diagnose import PARSE_FAILURE_MESSAGE
from crystalsieve.operators.elements import ElementTable
from crystalsieve.operators.scoring import UNKNOWN_ELEMENT_MESSAGE
from crystalsieve.operators.structures import parse_structures
from crystalsieve.sources import sinks


def read_model(spark: SparkSession, path: str) -> bytes:
    """The content of the model file, which may lie in any storage that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def predict_each(predict: Callable, rows: pd.DataFrame) -> list[tuple[float | None, str | None, str | None]]:
    """For each row its prediction, or None with a message and the full trace."""
    try:
        values = np.asarray(predict(rows.copy()), float).reshape(-1)
        if len(values) != len(rows):
            raise ValueError(f"the model returned {len(values)} numbers for {len(rows)} structures")
        if len(rows) == 1 and not np.isfinite(values[0]):
            raise ValueError(f"the model returned {values[0]}, which is no finite number")
        if np.isfinite(values).all():
            return [(float(v), None, None) for v in values]
    except Exception as error:
        if len(rows) == 1:
            return [(None, f"{type(error).__name__}: {error}", traceback.format_exc())]
    middle = len(rows) // 2
    return [found for part in (rows[:middle], rows[middle:]) for found in predict_each(predict, part.reset_index(drop=True))]


def score_with_model(features: DataFrame, model: bytes, ready: str) -> DataFrame:
    """``features`` with prediction, model_message and model_trace; all three are null where the column ``ready`` is false."""
    shared = features.sparkSession.sparkContext.broadcast(model)
    inputs = list(chemistry.FEATURE_COLUMNS)
    added = pa.schema([("prediction", pa.float64()), ("model_message", pa.string()), ("model_trace", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = None
        for batch in batches:
            chosen = np.flatnonzero(batch.column(ready).to_numpy(zero_copy_only=False))
            found = [(None, None, None)] * batch.num_rows
            if len(chosen):
                if predict is None:
                    loaded = pickle.loads(shared.value)
                    predict = getattr(loaded, "predict", loaded)
                rows = batch.select(inputs).take(pa.array(chosen)).to_pandas()
                for place, outcome in zip(chosen.tolist(), predict_each(predict, rows)):
                    found[place] = outcome
            columns = [pa.array(c, t) for c, t in zip(list(zip(*found)) or [()] * 3, added.types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *added.names])
    schema = StructType(list(features.schema.fields)).add("prediction", "double").add("model_message", "string").add("model_trace", "string")
    return features.mapInArrow(run, schema)


def predict_with_model_file(current: DataFrame, elements: DataFrame, model_path: str, out: str) -> DataFrame:
    """Score every one of ``current`` (path, size_bytes, content) with the model in ``model_path``.

    Returns (path, source, outcome, prediction, stage, message), one row for each file,
    and writes them under ``out``: ``predictions``, ``errors`` (path, stage, message) and
    ``errors_debug``, which adds the checks that failed or the model's trace.
    """
    spark = current.sparkSession
    expanded = chemistry.expand(parse_structures(current), keep_failed=True)
    features = chemistry.featurize(expanded, ElementTable(elements), keep=("ok", "error_detail"), keep_unknown=True)
    ready = features.select(*chemistry.FEATURE_COLUMNS, "ok", "error_detail", (F.col("ok") & F.col("known")).alias("ready"))
    ok, known = F.col("ok"), F.col("ready")
    scored = score_with_model(ready, read_model(spark, model_path), "ready").select(
        "path", before_first(F.col("path")).alias("source"), F.when(F.col("prediction").isNull(), "failed").otherwise("predicted").alias("outcome"), "prediction",
        F.when(~ok, "parse").when(~known, "featurize").when(F.col("prediction").isNull(), "predict").alias("stage"),
        F.when(~ok, PARSE_FAILURE_MESSAGE).when(~known, UNKNOWN_ELEMENT_MESSAGE).otherwise(F.col("model_message")).alias("message"),
        F.when(~ok, F.col("error_detail")).when(~known, "an element of the structure is not in the element table").otherwise(F.col("model_trace")).alias("detail"))
    scored.write.mode("overwrite").parquet(f"{out}/scored")
    table = spark.read.parquet(f"{out}/scored")
    sinks.write_csv(table.where("outcome = 'predicted'").select("path", "source", "prediction"), f"{out}/predictions")
    sinks.write_errors(table.where("outcome = 'failed'"), f"{out}/errors", f"{out}/errors_debug")
    return table.drop("detail")
