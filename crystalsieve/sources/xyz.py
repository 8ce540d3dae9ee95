"""Extended XYZ: split multi-frame files into one row per frame.

A frame is a line holding only an atom count n, a header line with
``Lattice="..."``, ``Properties=...`` and ``pbc="..."``, and n atom lines.
Frame starts are found in one left-to-right ``aggregate`` over a file's lines
(each start depends on the previous count), then every frame is sliced out
and parsed with array expressions.  Nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crystalsieve.functions.stages import materialize
from crystalsieve.functions.text import decode_text, to_number

COUNT_LINE = r"^\s*[0-9]+\s*$"


def _frame_starts(lines: F.Column) -> F.Column:
    """0-based indices of frame count lines, scanning frame by frame."""
    def step(state, i):
        line = F.element_at(lines, i + 1)
        is_start = (i >= state["next"]) & line.rlike(COUNT_LINE)
        n = F.trim(line).try_cast("int")
        return F.when(is_start, F.struct(
            (i + 2 + F.coalesce(n, F.lit(0))).alias("next"),
            F.concat(state["starts"], F.array(i)).alias("starts"),
        )).otherwise(state)
    init = F.struct(F.lit(0).alias("next"), F.array().cast("array<int>").alias("starts"))
    indices = F.when(F.size(lines) > 0, F.sequence(F.lit(0), F.size(lines) - 1)).otherwise(
        F.array().cast("array<int>"))
    return F.aggregate(indices, init, step)["starts"]


def _columns(properties: F.Column) -> F.Column:
    """Offsets of species and pos in an atom line, from 'name:type:count' triples."""
    parts = F.split(properties, ":")
    n = F.floor(F.size(parts) / 3).cast("int")
    triples = F.transform(F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>")),
                          lambda t: F.struct(F.element_at(parts, t * 3 + 1).alias("name"),
                                             F.element_at(parts, t * 3 + 3).try_cast("int").alias("count")))

    def offset(name):
        return F.aggregate(triples, F.struct(F.lit(0).alias("off"), F.lit(-1).alias("found")),
                           lambda st, tr: F.when((st["found"] < 0) & (tr["name"] == name),
                                                 F.struct(st["off"].alias("off"), st["off"].alias("found")))
                           .otherwise(F.struct((st["off"] + F.coalesce(tr["count"], F.lit(0))).alias("off"),
                                               st["found"].alias("found"))))["found"]
    has_forces = F.exists(triples, lambda tr: tr["name"] == "forces")
    return F.struct(offset("species").alias("species"), offset("pos").alias("pos"), has_forces.alias("forces"))


def parse_frames(xyz: DataFrame) -> DataFrame:
    """One row per frame: path, frame, n_declared, n_read, lattice, pbc, atoms, ok, has_forces.

    ``atoms`` is array<struct<element, x, y, z>> (Cartesian).  A file with no
    frame gives one row, frame 0, ok false, n_declared NULL.
    """
    text = decode_text(F.col("content"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "")
    step1 = xyz.select("path", lines.alias("_lines"))
    step2 = step1.select("path", "_lines", _frame_starts(F.col("_lines")).alias("_starts"))
    # Each frame takes its own lines along, so a file's cost grows with its size only.
    cut = F.transform("_starts", lambda start: F.struct(
        F.trim(F.element_at("_lines", start + 1)).try_cast("int").alias("n_declared"),
        F.try_element_at("_lines", start + 2).alias("header"),  # missing if the file ends after its count
        F.slice("_lines", start + 3, F.coalesce(F.trim(F.element_at("_lines", start + 1)).try_cast("int"), F.lit(0))).alias("atom_lines")))
    step3 = step2.select("path", F.posexplode_outer(cut).alias("frame", "f")).select(
        "path", F.coalesce("frame", F.lit(0)).alias("frame"), "f.n_declared", F.col("f.header").alias("_header"),
        F.coalesce("f.atom_lines", F.array().cast("array<string>")).alias("_atom_lines"))
    lattice_text = F.regexp_extract("_header", r'Lattice="([^"]*)"', 1)
    pbc_text = F.regexp_extract("_header", r'pbc="([^"]*)"', 1)
    props = F.regexp_extract("_header", r"Properties=(\S+)", 1)
    step4 = step3.select(
        "path", "frame", "n_declared", "_atom_lines",
        F.transform(F.filter(F.split(F.trim(lattice_text), r"\s+"), lambda t: t != ""), to_number).alias("lattice"),
        F.when(pbc_text == "", F.array(F.lit(True), F.lit(True), F.lit(True))).otherwise(
            F.transform(F.filter(F.split(F.trim(pbc_text), r"\s+"), lambda t: t != ""),
                        lambda t: F.upper(t).isin("T", "TRUE"))).alias("pbc"),
        _columns(props).alias("_cols"),
    )
    cols = F.col("_cols")
    atoms = F.transform("_atom_lines", lambda line: F.split(F.trim(line), r"\s+")).alias("_tok")
    step5 = step4.select("path", "frame", "n_declared", "lattice", "pbc", "_cols", atoms)

    def field(tok, off):
        return F.when(off >= 0, F.try_element_at(tok, off + 1))

    parsed = F.transform("_tok", lambda tok: F.struct(
        field(tok, cols["species"]).alias("element"),
        to_number(field(tok, cols["pos"])).alias("x"),
        to_number(field(tok, cols["pos"] + 1)).alias("y"),
        to_number(field(tok, cols["pos"] + 2)).alias("z"),
    ))
    step6 = step5.select("path", "frame", "n_declared", "lattice", "pbc", cols["forces"].alias("has_forces"),
                         parsed.alias("atoms"))
    n_read = F.size("atoms")
    good_lattice = (F.size("lattice") == 9) & F.forall("lattice", lambda v: v.isNotNull())
    good_atoms = F.forall("atoms", lambda a: (F.coalesce(F.length(a["element"]), F.lit(0)) > 0)
                          & a["x"].isNotNull() & a["y"].isNotNull() & a["z"].isNotNull())
    ok = (F.col("n_declared").isNotNull() & good_lattice & (n_read == F.col("n_declared")) & good_atoms)
    return materialize(step6.select("path", "frame", "n_declared", n_read.cast("int").alias("n_read"),
                                    "lattice", "pbc", "atoms", F.coalesce(ok, F.lit(False)).alias("ok"),
                                    F.coalesce("has_forces", F.lit(False)).alias("has_forces")))


def xyz_frame_audit(frames: DataFrame) -> DataFrame:
    """Per file: frames, complete frames, truncated frames, force columns, periodicity."""
    real = F.col("n_declared").isNotNull()
    return frames.groupBy("path").agg(
        F.count(F.when(real, True)).cast("int").alias("n_frames"),
        F.count(F.when(F.col("ok"), True)).cast("int").alias("n_ok"),
        F.count(F.when(real & (F.col("n_read") < F.col("n_declared")), True)).cast("int").alias("n_truncated"),
        F.max(F.when(real, F.col("has_forces"))).alias("_forces"),
        F.min(F.when(real, F.forall("pbc", lambda b: b) & (F.size("pbc") == 3))).alias("_periodic"),
    ).select("path", "n_frames", "n_ok", "n_truncated",
             F.coalesce("_forces", F.lit(False)).alias("has_forces"),
             F.coalesce("_periodic", F.lit(False)).alias("all_periodic"))
