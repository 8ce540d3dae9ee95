"""Malformed files become failure rows or harmless values; long chains stay one group.  All inputs are made up."""

import datetime

import pytest
from pyspark.sql import functions as F

from crystalsieve.functions.orbits import parse_operations
from crystalsieve.operators.components import near_duplicate_groups
from crystalsieve.operators.frames import frames_to_structures
from crystalsieve.operators.graph import connected_components
from crystalsieve.operators.labels import solve_ridge
from crystalsieve.operators.structures import parse_structures
from crystalsieve.sources.sinks import read_failure_log, write_failure_log
from crystalsieve.sources.xyz import parse_frames

CIF = """data_x
_cell_length_a {a}
_cell_length_b 4
_cell_length_c 4
_cell_angle_alpha 90
_cell_angle_beta 90
_cell_angle_gamma 90
_note
;
loop_
 _atom_site_fract_x
 nothing here
;
loop_
 _atom_site_type_symbol
 _atom_site_fract_x
 _atom_site_fract_y
 _atom_site_fract_z
 Fe 0 0 0
 O 0.5 0.5 0.5
"""


def parsed(spark, text):
    files = spark.createDataFrame([("a/b/c.cif", bytearray(text.encode()), len(text))], "path string, content binary, size_bytes long")
    return parse_structures(files).first()


def test_loop_inside_a_text_field_is_prose(spark):
    row = parsed(spark, CIF.format(a="4"))
    assert row["ok"] and row["n_sites"] == 2


def test_infinite_cell_length_fails(spark):
    assert not parsed(spark, CIF.format(a="1e999"))["ok"]


@pytest.mark.parametrize("text", ["z+1/0", "z+0..5", "xy", "1" * 400, "1" * 40 + "?", "", "+", "x+"])
def test_unreadable_operations_mean_the_identity(text):
    assert parse_operations((f"x,y,{text}",)).tolist() == [[[1, 0, 0, 0], [0, 1, 0, 0], [0, 0, 1, 0]]]


def test_operation_terms():
    assert parse_operations(("1/2-x, y+.25, 2*z-x+1/4",)).tolist() == [[[-1, 0, 0, 0.5], [0, 1, 0, 0.25], [-1, 0, 2, 0.25]]]


def test_file_cut_after_its_count_is_an_incomplete_frame(spark):
    df = spark.createDataFrame([("a.extxyz", bytearray(b"2\n"))], "path string, content binary")
    rows = parse_frames(df).collect()
    assert [(r["n_declared"], r["n_read"], r["ok"]) for r in rows] == [(2, 0, False)]


def test_coordinates_stay_below_one(spark):
    text = 'x\n'.join(["1\n" + 'Lattice="2 0 0 0 2 0 0 0 2" Properties=species:S:1:pos:R:3 pbc="T T T"', ""]).replace('"x\n', '"\n') + "Fe -1e-17 1 -0.5\n"
    df = spark.createDataFrame([("a.extxyz", bytearray(text.encode()))], "path string, content binary")
    site = frames_to_structures(parse_frames(df)).first()["sites"][0]
    assert (site["x"], site["y"], site["z"]) == (0.0, 0.5, 0.75)


def test_detail_text_survives_the_round_trip(spark, tmp_path):
    detail = '  File "a\\b.py", line 1\n    raise\n  '
    rows = [("a", "parse", " m ", detail, datetime.datetime(2025, 9, 1))]
    write_failure_log(spark.createDataFrame(rows, "path string, stage string, message string, detail string, logged_at timestamp"), str(tmp_path / "log"))
    assert [r["detail"] for r in read_failure_log(spark, str(tmp_path / "log")).collect()] == [detail]


def test_no_training_rows_give_no_weights():
    assert solve_ridge([]) == {}


def test_long_chain_is_one_component(spark):
    chain = spark.range(1, 400).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    other = spark.createDataFrame([(1000, 1001), (1001, 1000), (5000, 5000), (None, 3)], "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(chain.union(other)).collect()}
    assert got == {**{i: 1 for i in range(1, 401)}, 1000: 1000, 1001: 1000}


def test_chain_of_similar_structures_is_one_group(spark):
    rows = [(f"p{i:03}", {"Fe": 1.0}, 3 * 1.008 ** i, 3.0, 3.0, 90.0, 90.0, 90.0) for i in range(130)]
    df = spark.createDataFrame(rows, "path string, counts map<string,double>, a double, b double, c double, alpha double, beta double, gamma double")
    got = near_duplicate_groups(df).collect()
    assert {(r["group_key"], r["group_size"]) for r in got} == {("p000", 130)} and len(got) == 130
