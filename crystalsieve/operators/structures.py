"""Parse CIF files into typed structures and derive their outcome.

``parse_structures`` turns the current version of every file into one row.
It never fails a job: a bad file becomes a row with ``ok = false``, the first
failed check in ``reason`` and every failed check in ``error_detail``.  The
work is a chain of projections, so it runs inside the scan's stage without a
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crystalsieve.functions import cif
from crystalsieve.functions.stages import materialize

STRUCTURE_COLUMNS = (
    "path", "flagged", "a", "b", "c", "alpha", "beta", "gamma", "space_group", "n_sites", "ok",
    "error_detail",
)


def parse_structures(files: DataFrame) -> DataFrame:
    """Parse every row of ``files`` (path, content, size_bytes and any other columns).

    Output keeps the input columns except ``content`` and adds: flagged, block,
    a, b, c, alpha, beta, gamma, radicand, space_group, space_group_number,
    symops, sites (complete sites, file order), n_site_rows, n_sites,
    declared_formula_sum, declared_formula_structural, declared_volume,
    declared_z, cell_missing (tags lacking a number), ok, reason, error_detail.
    """
    keep = [c for c in files.columns if c != "content"]
    read = files.select(*keep, cif.cif_content(F.col("content")).alias("_read"))
    whole = lambda name: F.when(F.col(f"_read.{name}") == F.floor(f"_read.{name}"), F.col(f"_read.{name}").try_cast("int")).alias(name)
    cell = {name: F.col(f"_read.{name}") for name in cif.CELL_TAGS}
    complete = F.filter("_read.site_rows", lambda s: (F.length(s["element"]) > 0) & s["x"].isNotNull() & s["y"].isNotNull() & s["z"].isNotNull())
    fields = read.select(
        *keep, "_read.flagged", "_read.block", *[c.alias(name) for name, c in cell.items()],
        "_read.space_group", whole("space_group_number"), "_read.symops",
        "_read.declared_formula_sum", "_read.declared_formula_structural", "_read.declared_volume", whole("declared_z"),
        F.size("_read.site_rows").alias("n_site_rows"), complete.alias("sites"), cif.missing_cell_tags(cell).alias("cell_missing"),
        cif.volume_radicand(cell["alpha"], cell["beta"], cell["gamma"]).alias("radicand"))
    empty = F.col("size_bytes") == 0
    no_cell = F.size("cell_missing") > 0
    bad_angles = ~no_cell & ~(F.col("radicand") > 0)
    no_sites = F.col("n_sites") == 0
    out = fields.withColumn("n_sites", F.size("sites"))
    reason = (F.when(empty, "empty").when(no_cell, "no_cell").when(bad_angles, "bad_angles")
              .when(no_sites, "no_sites"))
    detail = F.concat_ws(
        "\n",
        F.when(empty, F.lit("file is empty (0 bytes)")),
        F.when(~empty & no_cell, F.concat(F.lit("cell value missing: "),
                                          F.array_join("cell_missing", ", "))),
        F.when(~empty & bad_angles, F.lit("cell angles give no positive volume")),
        F.when(~empty & no_sites, F.lit("no complete atom site")),
    )
    return materialize(out.withColumns({
        "ok": reason.isNull(),
        "reason": reason,
        "error_detail": F.when(reason.isNotNull(), detail),
    }))



def split_outcomes(structures: DataFrame) -> DataFrame:
    """Every file to exactly one outcome: 'ok', or 'failed' with the first failed check."""
    return structures.select(
        "path",
        F.when(F.col("ok"), "ok").otherwise("failed").alias("outcome"),
        "reason",
        F.when(~F.col("ok"), F.lit("parse")).alias("stage"),
    )


def with_volume(structures: DataFrame) -> DataFrame:
    """Add the cell volume computed from the six cell parameters."""
    return structures.withColumn(
        "volume", cif.cell_volume(F.col("a"), F.col("b"), F.col("c"), F.col("radicand")))


def cell_volume_check(structures: DataFrame) -> DataFrame:
    """Volume from the cell against the stated volume, for parsed structures."""
    v = with_volume(structures.where("ok"))
    return v.select(
        "path", "volume", "declared_volume",
        F.when(F.col("declared_volume").isNotNull(),
               F.abs(F.col("volume") - F.col("declared_volume")) / F.col("volume")).alias("rel_diff"),
    )


def site_table(structures: DataFrame) -> DataFrame:
    """One row per complete site of every parsed structure, pos from 0 in file order."""
    return structures.where("ok").select(
        "path", F.posexplode("sites").alias("pos", "s")
    ).select(
        "path", F.col("pos").cast("int").alias("pos"), "s.element", "s.label", "s.multiplicity",
        "s.x", "s.y", "s.z", "s.occupancy",
    )
