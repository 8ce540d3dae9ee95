"""Scoring: which files get a prediction, and the prediction table built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crystalsieve.functions.text import before_first
from crystalsieve.operators import chemistry
from crystalsieve.operators.diagnose import PARSE_FAILURE_MESSAGE
from crystalsieve.operators.elements import ElementTable

UNKNOWN_ELEMENT_MESSAGE = "Unknown element symbol"


_EXTRA = ("modified", "k", "size_bytes", "place")


def compose_structures(structures: DataFrame, elements: ElementTable, keep: tuple = ()) -> DataFrame:
    """The composition of every parsed file, failed ones too, with what scoring needs and the columns named in ``keep``."""
    carry = ("ok", "flagged", "error_detail", *[c for c in _EXTRA if c in structures.columns], "a", "b", "c", "radicand", "totals")
    expanded = chemistry.expand(structures, keep_failed=True)
    return chemistry.composition(expanded, elements, keep=carry + tuple(c for c in keep if c not in carry))


def score_structures(structures: DataFrame, elements: ElementTable, models: chemistry.LinearModels,
                     model_id: int = 1) -> DataFrame:
    """One row per parsed file: predicted, or failed at parse or featurisation.

    Columns: path, source, [modified, k, size_bytes, place,] ok, flagged, outcome, formula, n_atoms,
    prediction, stage, message, detail.
    """
    return score_compositions(compose_structures(structures, elements), elements, models, model_id)


def score_compositions(comp: DataFrame, elements: ElementTable, models: chemistry.LinearModels,
                       model_id: int = 1) -> DataFrame:
    """``score_structures`` for rows of ``compose_structures``."""
    extra = [c for c in _EXTRA if c in comp.columns]
    carry = ("ok", "flagged", "error_detail", *extra)
    feats = chemistry.featurize(comp, elements, keep=carry + ("reduced_formula",), keep_unknown=True)
    if model_id in models.models:
        prediction = models.predict(model_id, F.col("volume_per_atom"), F.col("fractions"))
    else:
        prediction = F.lit(None).cast("double")
    is_pred = F.col("ok") & F.col("known")
    stage = F.when(~F.col("ok"), F.lit("parse")).when(~is_pred, F.lit("featurize"))
    message = (F.when(~F.col("ok"), F.lit(PARSE_FAILURE_MESSAGE))
               .when(~is_pred, F.lit(UNKNOWN_ELEMENT_MESSAGE)))
    return feats.select(
        "path", before_first(F.col("path")).alias("source"), *extra, "ok", "flagged",
        F.when(is_pred, "predicted").otherwise("failed").alias("outcome"),
        F.when(is_pred, F.col("reduced_formula")).alias("formula"),
        F.when(is_pred, F.col("n_atoms")).alias("n_atoms"),
        F.when(is_pred, prediction).alias("prediction"),
        stage.alias("stage"), message.alias("message"),
        F.when(~F.col("ok"), F.col("error_detail"))
        .when(~is_pred, F.lit("an element of the structure is not in the element table")).alias("detail"),
    )
