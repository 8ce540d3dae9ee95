"""The current version of a path, found without shuffling the files' bytes."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from crystalsieve import queries as q
from crystalsieve.operators import corpus
from crystalsieve.operators.elements import ElementTable
from crystalsieve.operators.structures import parse_structures
from crystalsieve.plans import jobs
from crystalsieve.plans.gate import gate_job
from crystalsieve.sources.tables import read_table


def test_tied_versions_are_decided_by_their_bytes(spark):
    old, new = datetime(2025, 1, 1), datetime(2025, 1, 2)
    # Made-up listing: old and repeated versions, two contents at one instant, nulls.
    rows = [("a", old, b"zzz"), ("a", new, b"b"), ("a", new, b"ab"), ("a", new, b"b"),
            ("b", old, b"x"), ("b", old, b"x"), ("c", new, b""), ("d", None, b"m"), ("d", None, b"nn"),
            (None, new, b"p"), (None, new, b"qq"), ("e", new, b"1"), ("e", old, b"22"), ("e", old, b"3")]
    files = spark.createDataFrame([(p, m, len(c), bytearray(c)) for p, m, c in rows],
                                  "path string, modified timestamp_ntz, length bigint, content binary")
    stored = os.path.join(tempfile.mkdtemp(prefix="listing-"), "cif_files.parquet")
    files.repartition(3).write.parquet(stored)
    for listing in (files, spark.read.parquet(stored), spark.read.parquet(stored).where("length >= 0")):
        current = corpus.current_versions(listing).withColumn("text", F.col("content").cast("string"))
        got = {r["path"]: (r["modified"], r["size_bytes"], r["text"], r["versions"]) for r in current.collect()}
        assert got == {"a": (new, 1, "b", 3), "b": (old, 1, "x", 1), "c": (new, 0, "", 1), "d": (None, 2, "nn", 2),
                       None: (new, 2, "qq", 2), "e": (new, 1, "1", 3)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_skipping_outdated_rows_equals_grouping_whole_files(spark, data_root, folder, monkeypatch):
    files = read_table(spark, os.path.join(data_root, folder), "cif_files")
    current = corpus.current_versions(files)
    monkeypatch.setattr(corpus, "BROADCAST_KEYS", 0)
    joined = corpus.current_versions(files)
    monkeypatch.setattr(corpus, "with_places", lambda _: None)
    grouped = corpus.current_versions(files)
    for found in (current, joined):
        assert found.exceptAll(grouped).count() == grouped.exceptAll(found).count() == 0


def test_no_bytes_in_an_exchange(spark, sf001, capsys, monkeypatch):
    monkeypatch.setattr(corpus, "SMALL_LISTING", 0)
    for query in (q.list_files, q.exact_duplicate_content, q.parse_structures_query, q.composition, q.predict_moments, q.run_summary):
        query(spark, sf001).explain("formatted")
        plan = capsys.readouterr().out
        moved = [part.split("\n\n")[0] for part in plan.split("Exchange\n")[1:]]
        assert moved and not any("content#" in m for m in moved)


def test_gate_writes_both_outcomes(spark, sf001):
    out = tempfile.mkdtemp(prefix="gate-")
    structures = parse_structures(corpus.current_versions(read_table(spark, sf001, "cif_files")))
    table = gate_job(spark, structures, ElementTable(read_table(spark, sf001, "elements")), out)
    admitted, rejected = spark.read.parquet(f"{out}/admitted"), spark.read.parquet(f"{out}/rejected")
    assert admitted.count() + rejected.count() == table.count() == q.list_files(spark, sf001).count()
    assert rejected.where(F.size("reasons") == 0).count() == 0 and admitted.count() > 0


def test_repaired_structures_are_merged_by_path(spark, sf001):
    out = tempfile.mkdtemp(prefix="repair-")
    status = jobs.reprocess_postprocess_failures(spark, sf001, out)
    merged = spark.read.parquet(f"{out}/structures")
    assert merged.count() == merged.select("path").distinct().count()
    repaired = status.where("status = 'repaired'")
    assert merged.join(repaired, "path").where("not flagged and size(symops) = n_operations").count() == repaired.count()
    assert spark.read.parquet(f"{out}/still_failed").count() == status.count() - repaired.count()
