"""Shortlists without near copies, drift of runs and reconciled failures, against plain Python over the same rows."""

from datetime import datetime
from statistics import fmean

import pytest

from crystalsieve import queries as q
from crystalsieve.operators import chemistry, corpus
from crystalsieve.operators.diagnose import reconcile_errors
from crystalsieve.operators.runs import property_drift
from crystalsieve.operators.screening import best_of_groups, shortlist
from crystalsieve.sources.tables import read_table


def test_one_place_for_each_group(spark):
    """Made-up predictions: ties go to the smaller path, and a group over two sources keeps one member in all."""
    rows = [("A/1", "A", "Fe", 2.0), ("A/2", "A", "Fe", 2.0 + 1e-12), ("A/3", "A", "Co", 1.0), ("B/1", "B", "Fe", 1.5), ("B/2", "B", "Ni", 0.5), ("B/3", "B", "Ni", 0.7)]
    groups = [(p, "A/1", 4) for p in ("A/1", "A/2", "B/1", "A/9")] + [("B/2", "B/2", 2), ("B/3", "B/2", 2)]
    best = best_of_groups(spark.createDataFrame(rows, "path string, source string, formula string, prediction double"),
                          spark.createDataFrame(groups, "path string, group_key string, group_size int"))
    assert sorted(map(tuple, shortlist(best, 10).collect())) == [
        ("A", 1, "A/1", "Fe", 2.0, 4), ("A", 2, "A/3", "Co", 1.0, 1), ("B", 1, "B/3", "Ni", 0.7, 2)]
    assert [r["path"] for r in shortlist(best, 1).orderBy("source").collect()] == ["A/1", "B/3"]


def test_shortlist_of_the_corpus(spark, sf001):
    groups = {r["path"]: (r["group_key"], r["group_size"]) for r in q.near_duplicate_groups(spark, sf001).collect()}
    expected, used, places = {}, set(), {}
    for r in sorted(q._predicted(spark, sf001).collect(), key=lambda r: (-round(r["prediction"], 9), r["path"])):
        key, size = groups.get(r["path"], (r["path"], 1))
        if key not in used:
            used.add(key)
            places[r["source"]] = places.get(r["source"], 0) + 1
            if places[r["source"]] <= 10:
                expected[r["source"], places[r["source"]]] = (r["path"], r["formula"], size)
    rows = q.duplicate_free_shortlist(spark, sf001).collect()
    assert {(r["source"], r["rank"]): (r["path"], r["formula"], r["group_size"]) for r in rows} == expected
    assert any(r["group_size"] > 1 for r in rows)


def plain_drift(features, started):
    made = {}
    for path, en, radius in features:
        made.setdefault(path.rpartition("/")[0], []).append((en, radius))
    mean = lambda values: fmean(known) if (known := [v for v in values if v is not None]) else None
    last, rows = {}, {}
    for run in sorted(made, key=lambda run: (started[run], run)):
        means = [mean(column) for column in zip(*made[run])]
        before = last.get(run.partition("/")[0], (None, None))
        rows[run] = [started[run], len(made[run]), *means, *[None if a is None or b is None else a - b for a, b in zip(means, before)]]
        last[run.partition("/")[0]] = means
    return rows


def check_drift(found, expected):
    got = {r["run"]: list(r)[2:] for r in found.collect()}
    assert got.keys() == expected.keys()
    for run, values in expected.items():
        assert got[run][:2] == values[:2]
        for a, b in zip(got[run][2:], values[2:]):
            assert a is b is None or a == pytest.approx(b, abs=2e-9)


def test_property_drift(spark, sf001):
    day = lambda d: datetime(2025, 9, d)
    features = [("A/1/a", 1.5, 1.0), ("A/1/b", None, 2.0), ("A/2/a", None, 1.0), ("A/3/a", 2.0, 1.25), ("A/0/a", 3.0, 1.0), ("B/1/a", 1.0, 1.0)]
    listing = [(p, day(9 - i)) for i, (p, *_) in enumerate(features)]
    registry = [("A/1", day(2)), ("A/1", day(4)), ("A/9", day(1))]
    started = {"A/1": day(2), "A/2": day(7), "A/3": day(6), "A/0": day(5), "B/1": day(4)}
    made = property_drift(spark.createDataFrame(features, "path string, en_mean double, radius_mean double"),
                          spark.createDataFrame(listing, "path string, modified timestamp_ntz"),
                          spark.createDataFrame(registry, "run_path string, started_at timestamp_ntz"))
    check_drift(made, plain_drift(features, started))

    started = {}
    for path, modified in corpus.current_versions(read_table(spark, sf001, "cif_files")).select("path", "modified").collect():
        run = path.rpartition("/")[0]
        started[run] = min(modified, started.get(run, modified))
    registered = {}
    for run, at in read_table(spark, sf001, "generation_runs").select("run_path", "started_at").collect():
        registered[run] = min(at, registered.get(run, at))
    features = [tuple(r) for r in q.featurize(spark, sf001).select("path", "en_mean", "radius_mean").collect()]
    check_drift(q.element_property_drift(spark, sf001), plain_drift(features, {run: registered.get(run, at) for run, at in started.items()}))


def test_reconciled_failures(spark, sf001):
    at = lambda h: datetime(2025, 9, 1, h)
    logged = spark.createDataFrame([("a", "parse", at(5)), ("b", "parse", at(5)), ("c", "featurize", at(5))], "norm_path string, stage string, logged_at timestamp_ntz")
    scored = spark.createDataFrame([("a", at(6), "predicted", None), ("b", at(5), "failed", "featurize"), ("d", at(1), "failed", "parse"), ("e", at(1), "predicted", None)],
                                   "path string, modified timestamp_ntz, outcome string, stage string")
    assert sorted(map(tuple, reconcile_errors(logged, scored).collect())) == [
        ("a", "fixed", "parse", None, True), ("b", "failing", "parse", "featurize", False), ("c", "gone", "featurize", None, None), ("d", "unlogged", None, "parse", None)]

    rows = q.reconcile_error_log(spark, sf001).collect()
    failed = {r["path"] for r in q._scored(spark, sf001).where("outcome = 'failed'").collect()}
    assert len({r["path"] for r in rows}) == len(rows)
    assert sum(r["status"] != "unlogged" for r in rows) == q.error_total(spark, sf001).first()[0]
    assert {r["path"] for r in rows if r["status"] in ("failing", "unlogged")} == failed


def test_shortlist_expands_each_structure_once(spark, sf001, monkeypatch):
    calls, expand = [], chemistry.expand
    monkeypatch.setattr(chemistry, "expand", lambda *args, **kwargs: calls.append(1) or expand(*args, **kwargs))
    q.duplicate_free_shortlist(spark, sf001)
    assert len(calls) == 1
