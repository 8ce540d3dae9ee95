"""Parsing hand-written CIF text in every dialect and with the irregularities seen in generated corpora."""

import math

import pytest
from pyspark.sql import functions as F

from crystalsieve.operators import chemistry
from crystalsieve.operators.elements import ElementTable
from crystalsieve.operators.structures import parse_structures

DIALECT_A = """# written by a sampler exporter
data_Fe2O
_symmetry_space_group_name_H-M   'P 1'
_cell_length_a   4.0
_cell_length_b   5.0
_cell_length_c   6.0
_cell_angle_alpha   90.0
_cell_angle_beta   90.0
_cell_angle_gamma   90.0
_symmetry_Int_Tables_number   1
_chemical_formula_structural   Fe2O
_chemical_formula_sum
;
Fe2 O1
;
_cell_volume   120.0
_cell_formula_units_Z   1
loop_
 _symmetry_equiv_pos_site_id
 _symmetry_equiv_pos_as_xyz
  1  'x, y, z'
loop_
 _atom_site_type_symbol
 _atom_site_label
 _atom_site_symmetry_multiplicity
 _atom_site_fract_x
 _atom_site_fract_y
 _atom_site_fract_z
 _atom_site_occupancy
  Fe  Fe0  1  0.0  0.0  0.0  1
  Fe  Fe1  1  0.5  0.5  0.5  1
  O  O2  1  0.25  0.25  1.5e-01  0.5
"""

# B dialect: blank lines, one-column operation loop, reordered site columns.
DIALECT_B = """data_image0
_chemical_formula_sum              "Co1"
_cell_length_a       3.0
_cell_length_b
  3.0
_cell_length_c       3.0
_cell_angle_alpha    90
_cell_angle_beta    90
_cell_angle_gamma    90

_space_group_name_H-M_alt    "P 1"
_space_group_IT_number       1

loop_
  _space_group_symop_operation_xyz
  'x, y, z'

loop_
  _atom_site_label
  _atom_site_type_symbol
  _atom_site_fract_x
  _atom_site_fract_y
  _atom_site_fract_z
  _atom_site_occupancy
  _atom_site_symmetry_multiplicity
  Co1  Co  0.1  0.2  0.3  1.0  1.0
"""

# C dialect: a real space group listing only the asymmetric unit.
DIALECT_C = """data_Cu
_symmetry_space_group_name_H-M P-1
_cell_length_a 4.0
_cell_length_b 4.0
_cell_length_c 4.0
_cell_angle_alpha 90.0
_cell_angle_beta 90.0
_cell_angle_gamma 90.0
loop_
_symmetry_equiv_pos_site_id
_symmetry_equiv_pos_as_xyz
1 'x, y, z'
2 '-x, -y, -z'
loop_
_atom_site_type_symbol
_atom_site_label
_atom_site_symmetry_multiplicity
_atom_site_fract_x
_atom_site_fract_y
_atom_site_fract_z
_atom_site_occupancy
Cu Cu0 2 0.1 0.2 0.3 1
Cu Cu1 2 0.0 0.0 0.0 1
Cu Cu2 1 0.5 0.0 0.9999999 1
"""

# D dialect: failure marker, atom-type loop, missing lengths, repeated tag with a stray value.
DIALECT_D = """# WARNING: post-processing did not complete for this file!
data_Mn2
loop_
_atom_type_symbol
_atom_type_electronegativity
Mn 1.5
_cell_length_c 6.9
0.45 0.77
_symmetry_space_group_name_H-M P4/<unk>
_cell_length_c 7.0
_cell_angle_alpha 90.0
_cell_angle_beta 90.0
_cell_angle_gamma 90.0
loop_
_symmetry_equiv_pos_site_id
_symmetry_equiv_pos_as_xyz
1 'x, y, z'
loop_
_atom_site_type_symbol
_atom_site_label
_atom_site_fract_x
_atom_site_fract_y
_atom_site_fract_z
Mn Mn0 0.1 0.1 0.1
"""

IMPOSSIBLE_ANGLES = DIALECT_A.replace("_cell_angle_alpha   90.0", "_cell_angle_alpha   150.0") \
    .replace("_cell_angle_beta   90.0", "_cell_angle_beta   150.0") \
    .replace("_cell_angle_gamma   90.0", "_cell_angle_gamma   150.0")
NO_SITES = DIALECT_A.split("loop_\n _atom_site_type_symbol")[0]
TRUNCATED = DIALECT_A[: DIALECT_A.rindex("0.25  0.25")]


def _frame(spark, files):
    rows = [(p, bytearray(c), len(c)) for p, c in files]
    return parse_structures(spark.createDataFrame(rows, "path string, content binary, size_bytes bigint"))


def _parse(spark, files):
    return {r["path"]: r for r in _frame(spark, files).collect()}


@pytest.fixture(scope="module")
def parsed(spark):
    files = [
        ("A/a.cif", DIALECT_A.encode()),
        ("B/b.cif", DIALECT_B.encode()),
        ("C/c.cif", DIALECT_C.encode()),
        ("D/d.cif", DIALECT_D.encode()),
        ("A/crlf_bom.cif", b"\xef\xbb\xbf" + DIALECT_A.replace("\n", "\r\n").encode()),
        ("A/bad_utf8.cif", DIALECT_A.replace("sampler", "sampler \xe9").encode("latin-1")),
        ("A/angles.cif", IMPOSSIBLE_ANGLES.encode()),
        ("A/nosites.cif", NO_SITES.encode()),
        ("A/truncated.cif", TRUNCATED.encode()),
        ("A/empty.cif", b""),
        ("A/nan.cif", DIALECT_A.replace("_cell_length_a   4.0", "_cell_length_a   nan").encode()),
    ]
    return _parse(spark, files)


def test_dialect_a_fields(parsed):
    r = parsed["A/a.cif"]
    assert r["ok"] and not r["flagged"]
    assert (r["a"], r["b"], r["c"]) == (4.0, 5.0, 6.0)
    assert r["space_group"] == "P1"
    assert r["declared_formula_sum"] == "Fe2 O1"
    assert r["declared_volume"] == 120.0 and r["declared_z"] == 1
    assert r["n_sites"] == 3
    assert r["sites"][2]["z"] == pytest.approx(0.15)
    assert r["sites"][2]["occupancy"] == 0.5


def test_dialect_b_value_on_next_line_and_reordered_columns(parsed):
    r = parsed["B/b.cif"]
    assert r["ok"] and r["b"] == 3.0 and r["space_group"] == "P1"
    s = r["sites"][0]
    assert (s["element"], s["label"], s["x"], s["y"], s["z"], s["multiplicity"]) == ("Co", "Co1", 0.1, 0.2, 0.3, 1.0)
    assert r["symops"] == ["x, y, z"]


def test_dialect_d_marker_missing_cell_and_last_value_wins(parsed):
    r = parsed["D/d.cif"]
    assert r["flagged"] and not r["ok"] and r["reason"] == "no_cell"
    assert r["c"] == 7.0
    assert r["cell_missing"] == ["_cell_length_a", "_cell_length_b"]
    assert r["space_group"] == "P4/<unk>"


def test_encodings_parse_like_the_clean_file(parsed):
    clean = parsed["A/a.cif"]
    for name in ("A/crlf_bom.cif", "A/bad_utf8.cif"):
        r = parsed[name]
        assert r["ok"] and r["n_sites"] == clean["n_sites"] and r["a"] == clean["a"]


def test_failure_reasons(parsed):
    assert parsed["A/angles.cif"]["reason"] == "bad_angles"
    assert parsed["A/nosites.cif"]["reason"] == "no_sites"
    assert parsed["A/empty.cif"]["reason"] == "empty"
    assert parsed["A/nan.cif"]["reason"] == "no_cell"
    truncated = parsed["A/truncated.cif"]
    assert truncated["ok"] and truncated["n_sites"] == 2 and truncated["n_site_rows"] == 3


def _brute_force_orbit(ops, site, tol=1e-3):
    kept, images = 0, []
    for rot, t in ops:
        img = [(sum(rot[i][j] * site[j] for j in range(3)) + t[i]) % 1.0 for i in range(3)]
        close = any(all(min(abs(a - b), 1 - abs(a - b)) <= tol for a, b in zip(e, img)) for e in images)
        images.append(img)
        kept += 0 if close else 1
    return kept


def test_symmetry_expansion_matches_brute_force(spark, parsed, sf001):
    structures = _frame(spark, [("C/c.cif", DIALECT_C.encode())])
    expanded = chemistry.expand(structures).collect()[0]
    ops = [([[1, 0, 0], [0, 1, 0], [0, 0, 1]], [0, 0, 0]), ([[-1, 0, 0], [0, -1, 0], [0, 0, -1]], [0, 0, 0])]
    expected = [_brute_force_orbit(ops, (s["x"], s["y"], s["z"])) for s in parsed["C/c.cif"]["sites"]]
    assert [s["orbit"] for s in expanded["expanded"]] == expected == [2, 1, 1]
    elements = ElementTable(spark.read.parquet(f"{sf001}/elements.parquet"))
    comp = chemistry.composition(chemistry.expand(structures), elements).collect()[0]
    assert comp["counts"] == {"Cu": 4} and comp["z"] == 4 and comp["reduced_formula"] == "Cu"


def test_volume_formula(spark, parsed):
    from crystalsieve.operators.structures import cell_volume_check
    r = cell_volume_check(_frame(spark, [("A/a.cif", DIALECT_A.encode())])).collect()[0]
    assert math.isclose(r["volume"], 120.0) and r["rel_diff"] < 1e-12


def test_large_supercell_parses_without_deep_recursion(spark):
    # A made-up supercell with many site lines and a long text field.
    rows = "\n".join(f"  Fe  Fe{i}  1  {(i % 97) / 97:.6f}  {(i % 89) / 89:.6f}  {(i % 83) / 83:.6f}  1"
                     for i in range(6000))
    note = "\n".join(f"comment line {i}" for i in range(3000))
    text = DIALECT_A.split("loop_\n _atom_site_type_symbol")[0].replace(
        "_cell_volume", f"_audit_note\n;\n{note}\n;\n_cell_volume") + (
        "loop_\n _atom_site_type_symbol\n _atom_site_label\n _atom_site_symmetry_multiplicity\n"
        " _atom_site_fract_x\n _atom_site_fract_y\n _atom_site_fract_z\n _atom_site_occupancy\n" + rows + "\n")
    r = _parse(spark, [("A/big.cif", text.encode())])["A/big.cif"]
    assert r["ok"] and r["n_sites"] == 6000 and r["declared_volume"] == 120.0


def test_comments_after_values_and_loops_on_one_line(spark):
    text = """data_x # a name
_cell_length_a 4 # edge
_cell_length_b '5' _cell_length_c 6.
_cell_angle_alpha 90 _cell_angle_beta 9e1 _cell_angle_gamma +90
loop_ _symmetry_equiv_pos_as_xyz 'x, y, z' # identity
loop_ _atom_site_type_symbol _atom_site_label _atom_site_fract_x _atom_site_fract_y _atom_site_fract_z
 Fe 'Fe 1\'' 0 0 0 # first
 O O#2 .5 1e999 0.5
 O "O'3" .5 0.5 0.5"""
    row = parse_structures(spark.createDataFrame([("p", len(text), bytearray(text.encode()))], "path string, size_bytes long, content binary")).collect()[0]
    assert row["ok"] and [row[c] for c in ("a", "b", "c", "alpha", "beta", "gamma")] == [4, 5, 6, 90, 90, 90]
    assert row["symops"] == ["x, y, z"] and row["n_site_rows"] == 3
    assert [(s["label"], s["x"]) for s in row["sites"]] == [("Fe 1'", 0), ("O'3", 0.5)]


def test_any_label_survives_export(spark):
    import random

    from crystalsieve.plans.jobs import export_cif
    rng = random.Random(5)
    labels = ["O 5'", "O'", "'", '"', "#1", "a #b", "_x", "loop_", "data_1", "?", ";", "; x", "it's \"both\"", "'a' \"b\"", "\\", "[1]", "é漢",
              *["".join(rng.choices("ab'\"#; _[]?.", k=rng.randint(1, 6))) for _ in range(300)]]
    labels = [x for x in labels if x == x.strip()]
    sites = [("Fe", label, 1.0, i / 1000, 0.25, 0.5, 1.0) for i, label in enumerate(labels)]
    schema = ("path string, ok boolean, block string, space_group string, symops array<string>, a double, b double, c double, alpha double, beta double, gamma double, "
              "sites array<struct<element: string, label: string, multiplicity: double, x: double, y: double, z: double, occupancy: double>>")
    structure = spark.createDataFrame([("p", True, "x", "P 1", ["x, y, z"], 4.0, 5.0, 6.0, 90.0, 90.0, 90.0, sites)], schema)
    text = export_cif(structure).select("path", F.octet_length("cif_text").alias("size_bytes"), F.col("cif_text").cast("binary").alias("content"))
    row = parse_structures(text).collect()[0]
    assert [tuple(s) for s in row["sites"]] == sites
