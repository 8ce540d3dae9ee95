"""Distances to labelled compositions and new formulas per run, against plain Python."""

import random
from datetime import datetime

import pytest

from crystalsieve import queries as q
from crystalsieve.operators import corpus, domain
from crystalsieve.operators.domain import nearest_labelled
from crystalsieve.operators.labels import moment_label_consensus
from crystalsieve.operators.runs import novelty_trend
from crystalsieve.sources.tables import read_table


def distance(a, b):
    return sum(abs(a.get(e, 0) - b.get(e, 0)) for e in {*a, *b}) / 2


def check(rows, mixes, labelled):
    known = [mixes[p] for p in labelled if p in mixes]
    assert sorted(r["path"] for r in rows) == sorted(p for p in mixes if p not in labelled)
    for r in rows:
        if not known:
            assert r["nearest_distance"] is None and r["nearest_path"] is None
            continue
        own = mixes[r["path"]]
        assert r["nearest_distance"] == pytest.approx(min(distance(own, k) for k in known), abs=1e-11)
        assert r["nearest_path"] in labelled and distance(own, mixes[r["nearest_path"]]) == pytest.approx(r["nearest_distance"], abs=1e-11)


def test_nearest_labelled_equals_brute_force(spark):
    rng = random.Random(4)
    mixes = {"alone": {"Xx": 1.0}, "oxide": {"O": 0.6, "Fe": 0.4}, "again": {"O": 0.6, "Fe": 0.4}}
    for i in range(400):
        counts = {e: rng.randint(1, 6) for e in rng.sample(["O", "O", "Fe", "Co", "Ni", "Sm", "La", "F", "Al"], rng.randint(1, 6))}
        mixes[f"p{i}"] = {e: n / sum(counts.values()) for e, n in counts.items()}
    rows = [(p, list(m.items())) for p, m in mixes.items()]
    fractions = spark.createDataFrame(rows, "path string, fractions array<struct<element: string, x: double>>")
    for labelled in ({f"p{i}" for i in range(0, 400, 9)} | {"oxide", "not parsed"}, {"p7"}, set()):
        known = spark.createDataFrame([(p,) for p in [*labelled, *labelled]], "path string")
        check(nearest_labelled(fractions, known).collect(), mixes, labelled)


def test_blocks_of_compositions_equal_brute_force(spark, monkeypatch):
    """Distinct compositions are compared in blocks, one task each, whatever lies in which block."""
    monkeypatch.setattr(domain, "ASKED_BLOCK", 40)
    monkeypatch.setattr(domain, "LABELLED_BLOCK", 15)
    rng = random.Random(8)
    mixes = {}
    for i in range(300):
        counts = {e: rng.randint(1, 9) for e in rng.sample(["O", "Fe", "Co", "Ni", "Sm", "La", "F", "Al"], rng.randint(1, 4))}
        mixes[f"p{i}"] = {e: n / sum(counts.values()) for e, n in counts.items()}
    fractions = spark.createDataFrame([(p, list(m.items())) for p, m in mixes.items()], "path string, fractions array<struct<element: string, x: double>>")
    labelled = {f"p{i}" for i in range(0, 300, 5)}
    check(nearest_labelled(fractions, spark.createDataFrame([(p,) for p in labelled], "path string")).collect(), mixes, labelled)


def test_domain_of_the_corpus(spark, sf001):
    features = {r["path"]: {e["element"]: e["x"] for e in r["fractions"]} for r in q._features(spark, sf001).collect()}
    labelled = {r["path"] for r in moment_label_consensus(read_table(spark, sf001, "moment_labels")).collect()}
    check(q.prediction_domain_check(spark, sf001).collect(), features, labelled)


def plain_trend(formulas, listing, registry):
    started = {}
    for path, modified in listing:
        run = path.rpartition("/")[0]
        started[run] = min(modified, started.get(run, modified))
    for run in started:
        started[run] = min((at for path, at in registry if path == run), default=started[run])
    made = {}
    for path, formula in formulas:
        made.setdefault((path.partition("/")[0], started[path.rpartition("/")[0]], path.rpartition("/")[0]), set()).add(formula)
    seen, rows = {}, set()
    for (source, at, run), own in sorted(made.items()):
        earlier = seen.setdefault(source, set())
        new = len(own - earlier)
        earlier |= own
        rows.add((source, run, at, len(own), new, 100.0 * new / len(own), len(earlier)))
    return rows


def test_novelty_trend_equals_plain_python(spark, sf001):
    day = lambda d: datetime(2025, 9, d)
    formulas = [("A/1/a", "Fe"), ("A/1/b", "Fe"), ("A/2/a", "Fe"), ("A/2/b", "Co"), ("B/1/a", "Fe"), ("A/3/a", "Co"), ("A/0/a", "Ni")]
    listing = [(p, day(9 - i)) for i, (p, _) in enumerate(formulas)] + [("A/0/failed", day(1))]
    registry = [("A/1", day(2)), ("A/1", day(4)), ("A/9", day(1))]
    got = novelty_trend(spark.createDataFrame(formulas, "path string, reduced_formula string"), spark.createDataFrame(listing, "path string, modified timestamp_ntz"),
                        spark.createDataFrame(registry, "run_path string, started_at timestamp_ntz"))
    assert {tuple(r) for r in got.collect()} == plain_trend(formulas, listing, registry)
    rows = lambda df: [tuple(r) for r in df.collect()]
    expected = plain_trend(rows(q.composition(spark, sf001).select("path", "reduced_formula")),
                           rows(corpus.current_versions(read_table(spark, sf001, "cif_files")).select("path", "modified")),
                           rows(read_table(spark, sf001, "generation_runs").select("run_path", "started_at")))
    assert {tuple(r) for r in q.run_novelty_trend(spark, sf001).collect()} == expected
