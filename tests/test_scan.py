"""Reading and writing trees of files: nested folders, 0-byte files and names of any kind."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crystalsieve.operators.corpus import list_files
from crystalsieve.plans import jobs
from crystalsieve.sources.files import scan_files, write_files
from crystalsieve.sources.tables import read_table


def test_scan_keeps_empty_files_and_relative_paths(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    os.makedirs(os.path.join(root, "Con_CDVAE", "outputs", "run 1"))
    os.makedirs(os.path.join(root, "Mattergen"))
    with open(os.path.join(root, "Con_CDVAE", "outputs", "run 1", "a.cif"), "wb") as fh:
        fh.write(b"data_a\r\n_cell_length_a 4\r\n")
    open(os.path.join(root, "Con_CDVAE", "outputs", "run 1", "empty.cif"), "wb").close()
    with open(os.path.join(root, "Mattergen", "_hidden.cif"), "wb") as fh:
        fh.write(b"x")
    with open(os.path.join(root, "Mattergen", "notes.txt"), "wb") as fh:
        fh.write(b"x")
    rows = {r["path"]: r for r in scan_files(spark, root).collect()}
    assert set(rows) == {"Con_CDVAE/outputs/run 1/a.cif", "Con_CDVAE/outputs/run 1/empty.cif", "Mattergen/_hidden.cif"}
    assert rows["Con_CDVAE/outputs/run 1/empty.cif"]["length"] == 0
    assert bytes(rows["Con_CDVAE/outputs/run 1/empty.cif"]["content"]) == b""
    assert rows["Con_CDVAE/outputs/run 1/a.cif"]["length"] == 26
    assert all(r["modified"] is not None for r in rows.values())
    listing = {r["path"]: r for r in list_files(scan_files(spark, root)).collect()}
    assert listing["Con_CDVAE/outputs/run 1/empty.cif"]["is_empty"]
    assert listing["Con_CDVAE/outputs/run 1/a.cif"]["run"] == "Con_CDVAE/outputs/run 1"


def test_scan_takes_relative_roots_and_special_characters(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    for name in ("50%.cif", "a+b c.cif", "100%25.cif"):
        os.makedirs(os.path.join(root, "Mattergen"), exist_ok=True)
        with open(os.path.join(root, "Mattergen", name), "wb") as fh:
            fh.write(b"data_a")
        open(os.path.join(root, "Mattergen", "empty " + name), "wb").close()
    expected = {f"Mattergen/{e}{n}" for n in ("50%.cif", "a+b c.cif", "100%25.cif") for e in ("", "empty ")}
    for given in (root, os.path.relpath(root), "file://" + root, root + "/"):
        assert {r["path"] for r in scan_files(spark, given).collect()} == expected


NAMES = ["_a/.b.cif", "50%25 #1?.cif", "ü/漢 字/[x]*{y}.cif", "a:b\\c.cif", "x;y='z'.cif", "plain.cif"]


def test_written_files_are_read_back(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="tree-"), "new % folder")
    rows = [(name, bytearray(name.encode() * i)) for i, name in enumerate(NAMES)] + [("other.txt", bytearray(b"x"))]
    write_files(spark.createDataFrame(rows, "out_path string, text binary").repartition(3), root)
    got = {r["path"]: bytes(r["content"]) for r in scan_files(spark, root).collect()}
    assert got == {name: name.encode() * i for i, name in enumerate(NAMES)}
    assert not [name for name in os.listdir(root) if name.startswith(".writing")]
    assert {r["path"] for r in scan_files(spark, root, "o*.tx?").collect()} == {"other.txt"}


def test_a_failed_task_leaves_nothing(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    for bad in ("../out.cif", "/abs.cif", "a//b.cif", "."):
        with pytest.raises(Exception, match="leads out of the output folder"):
            write_files(spark.createDataFrame([("a/b.cif", "x"), (bad, "x")], "out_path string, text string").coalesce(1), root)
    assert os.listdir(root) == []


def test_prediction_over_a_folder_equals_the_listing(spark, sf001):
    """Files are written below a new root, then only the folder is read."""
    root = tempfile.mkdtemp(prefix="corpus-")
    listed = jobs.predict_job(spark, sf001)
    current = list_files(read_table(spark, sf001, "cif_files"))
    files = read_table(spark, sf001, "cif_files").join(current.select("path", "modified").where("modified IS NOT NULL"), ["path", "modified"])
    once = files.groupBy("path").agg(F.max("content").alias("content"))
    write_files(once, root, "path", "content")
    found = jobs.predict_folder(spark, root, read_table(spark, sf001, "elements"), read_table(spark, sf001, "model_terms"))
    # Sums over a structure's atoms may be taken in another order.
    rounded = lambda df: sorted(tuple(r) for r in df.withColumn("prediction", F.round("prediction", 9)).na.fill("").na.fill(0).collect())
    assert rounded(found) == rounded(listed)
