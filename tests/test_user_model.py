"""A model that fails on some structures changes nothing for the others."""

import pickle
import tempfile

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F

from crystalsieve import queries as q
from crystalsieve.operators.corpus import current_versions
from crystalsieve.plans.user_model import predict_each, predict_with_model_file
from crystalsieve.sources.sinks import read_csv
from crystalsieve.sources.tables import read_table


def test_failures_are_isolated():
    calls = []

    def predict(rows):
        calls.append(len(rows))
        if (rows["x"] % 97 == 5).any():
            raise KeyError("bad row")
        values = rows["x"].to_numpy(float) * 2
        rows["x"] = 0  # a model may change what it is given
        values[values == 80] = np.nan
        return values
    found = predict_each(predict, pd.DataFrame({"x": range(1000)}))
    bad = {x for x in range(1000) if x % 97 == 5 or x == 40}
    assert [v for v, _, _ in found] == [None if x in bad else 2.0 * x for x in range(1000)]
    assert all((x in bad) == bool(message and "Traceback" in trace) for x, (_, message, trace) in enumerate(found) for trace in [trace or ""])
    assert len(calls) < 300


def test_wrong_number_of_results():
    found = predict_each(lambda rows: [1.0], pd.DataFrame({"x": range(3)}))
    assert found == [(1.0, None, None)] * 3


class Constant:
    def predict(self, rows):
        return np.full(len(rows), 1.5)


def test_model_file_over_the_corpus(spark, sf001):
    out = tempfile.mkdtemp(prefix="model-")

    def half_fails(rows):
        if (rows["n_atoms"] % 2 == 1).any():
            raise RuntimeError("odd number\nof atoms")
        return rows["volume_per_atom"]
    current, elements = current_versions(read_table(spark, sf001, "cif_files")), read_table(spark, sf001, "elements")
    features = {r["path"]: r for r in q.featurize(spark, sf001).collect()}
    parsed = {r["path"]: r["ok"] for r in q.parse_structures_query(spark, sf001).collect()}
    with open(f"{out}/half", "wb") as f:
        f.write(cloudpickle.dumps(half_fails))
    rows = predict_with_model_file(current, elements, f"{out}/half", f"{out}/1").collect()
    assert sorted(r["path"] for r in rows) == sorted(parsed)
    for r in rows:
        own = features.get(r["path"])
        stage = "parse" if not parsed[r["path"]] else "featurize" if own is None else "predict" if own["n_atoms"] % 2 else None
        assert (r["stage"], r["outcome"]) == (stage, "failed" if stage else "predicted")
        assert (r["prediction"] == own["volume_per_atom"]) if stage is None else r["message"]
    debug = read_csv(spark, f"{out}/1/errors_debug", "path string, stage string, message string, detail string")
    assert debug.where("stage = 'predict' AND detail LIKE '%Traceback%of atoms%'").count() == sum(r["stage"] == "predict" for r in rows) > 0
    with open(f"{out}/constant", "wb") as f:
        f.write(pickle.dumps(Constant()))
    constant = predict_with_model_file(current, elements, f"{out}/constant", f"{out}/2")
    assert constant.where(F.col("prediction") == 1.5).count() == len(features)
