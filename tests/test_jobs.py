"""Restartable ingest, idempotent upserts and the incremental predictions table."""

import tempfile

from pyspark.sql import functions as F

from crystalsieve.plans import incremental, jobs
from crystalsieve import queries as q
from crystalsieve.operators.chemistry import LinearModels
from crystalsieve.operators.elements import ElementTable
from crystalsieve.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_restart_gives_the_same_table(spark, sf001):
    whole = jobs.ingest_structures(spark, sf001, tempfile.mkdtemp(prefix="ingest-whole-"))
    out = tempfile.mkdtemp(prefix="ingest-stopped-")
    jobs.ingest_structures(spark, sf001, out, stop_after=1)
    resumed = jobs.ingest_structures(spark, sf001, out)
    again = jobs.ingest_structures(spark, sf001, out)
    cols = [c for c in whole.columns]
    assert _rows(resumed.select(*cols)) == _rows(whole.select(*cols)) == _rows(again.select(*cols))
    assert whole.count() == whole.select("path").distinct().count() == \
        read_table(spark, sf001, "cif_files").select("path").distinct().count()


def test_upsert_batches_in_any_order_match_the_whole_listing(spark, sf001):
    files = read_table(spark, sf001, "cif_files")
    state = tempfile.mkdtemp(prefix="upsert-")
    part = F.pmod(F.xxhash64("path", "modified"), F.lit(3))
    for b in (1, 2, 0, 1):
        result = incremental.upsert_batch(spark, files.where(part == b), state)
    whole = incremental.upsert_batch(spark, files, tempfile.mkdtemp(prefix="upsert-whole-"))
    assert _rows(result) == _rows(whole)
    listing = q.list_files(spark, sf001)
    assert _rows(whole.select("path", "modified", "versions")) == \
        _rows(listing.select("path", "modified", "versions"))


def test_incremental_predictions_equal_a_full_run(spark, sf001):
    files = read_table(spark, sf001, "cif_files")
    elements = ElementTable(read_table(spark, sf001, "elements"))
    models = LinearModels(read_table(spark, sf001, "model_terms"), [1])
    state = tempfile.mkdtemp(prefix="incremental-")
    part = F.pmod(F.xxhash64("path", "modified"), F.lit(2))
    for b in (1, 0, 1):
        result = incremental.predict_batch(spark, files.where(part == b), state, elements, models)
    full = jobs.predict_job(spark, sf001, tempfile.mkdtemp(prefix="predict-")).where(
        F.col("outcome") == "predicted")
    assert _rows(result.select("path", "formula", "n_atoms")) == _rows(full.select("path", "formula", "n_atoms"))
    got = {r["path"]: r["prediction"] for r in result.collect()}
    for r in full.collect():
        assert abs(got[r["path"]] - r["prediction"]) < 1e-9


def test_tied_versions_of_different_batches(spark):
    """A made-up listing: two contents at one instant arrive in separate batches, in either order."""
    from datetime import datetime
    text = lambda edge: (f"data_x\n_cell_length_a {edge}\n_cell_length_b 4\n_cell_length_c 4\n_cell_angle_alpha 90\n_cell_angle_beta 90\n_cell_angle_gamma 90\n"
                         "loop_\n_atom_site_type_symbol\n_atom_site_fract_x\n_atom_site_fract_y\n_atom_site_fract_z\n" + "Fe 0 0 0\n" * edge).encode()
    rows = [("a b/%1.cif", datetime(2025, 1, 1), len(text(n)), bytearray(text(n))) for n in (2, 5, 3)]
    batches = []
    for i, row in enumerate(rows):
        batches.append(f"{tempfile.mkdtemp(prefix='listing %')}/{i}")
        spark.createDataFrame([row], "path string, modified timestamp_ntz, length long, content binary").write.parquet(batches[-1])
    for order in ((0, 1, 2), (1, 2, 0, 1)):
        state = tempfile.mkdtemp(prefix="tied-")
        for i in order:
            result = incremental.upsert_batch(spark, spark.read.parquet(batches[i]), state)
        assert [(r["n_sites"], r["versions"], r["replaced"]) for r in result.collect()] == [(5, 3, True)]
    assert "content" not in spark.read.parquet(f"{state}/versions").columns
