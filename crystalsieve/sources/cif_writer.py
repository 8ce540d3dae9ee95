"""Render structures as CIF text.

Numbers are written with Spark's shortest round-trip text for doubles, so
parsing an exported file gives back the same values.
"""

from __future__ import annotations

from pyspark.sql import functions as F

LABEL_TAG = "_atom_site_label"
SITE_HEADER = ("_atom_site_type_symbol", LABEL_TAG, "_atom_site_symmetry_multiplicity",
               "_atom_site_fract_x", "_atom_site_fract_y", "_atom_site_fract_z", "_atom_site_occupancy")


def _quote(value: F.Column) -> F.Column:
    """Quote a value where it isn't a plain word, with a quote that it doesn't hold before white space or its end.

    A value that holds both kinds, or a line break, becomes a text field.
    """
    plain = value.rlike(r"^[^\s_'\"#$;\[\]][^\s]*$") & ~value.rlike(r"(?i)^(?:data_|loop_|save_|stop_|global_|[?.]$)")
    broken = value.contains("\n")
    return (F.when(value.isNull(), F.lit("?")).when(plain, value)
            .when(~broken & ~value.contains("'"), F.concat(F.lit("'"), value, F.lit("'")))
            .when(~broken & ~value.contains('"'), F.concat(F.lit('"'), value, F.lit('"')))
            .otherwise(F.concat(F.lit("\n;"), value, F.lit("\n;\n"))))


def _num(value: F.Column) -> F.Column:
    return F.coalesce(value.cast("string"), F.lit("?"))


def _loop_header(tags) -> str:
    return "loop_\n" + "\n".join(" " + t for t in tags)


def render_cif(block: F.Column, cell: list, space_group: F.Column, symops: F.Column,
               sites: F.Column) -> F.Column:
    """CIF text for one structure.

    ``cell`` lists (column, tag) pairs; ``sites`` holds element, label,
    multiplicity, x, y, z, occupancy.  The label column is left out if no site has
    a label; otherwise a site without one gets ``?``.
    """
    ops = F.when(F.size(symops) > 0, symops).otherwise(F.array(F.lit("x, y, z")))
    op_lines = F.array_join(F.transform(ops, lambda o, i: F.concat(
        F.lit("  "), (i + 1).cast("string"), F.lit("  "), F.lit("'"), o, F.lit("'"))), "\n")
    labelled = F.exists(sites, lambda s: s["label"].isNotNull())
    site_lines = F.array_join(F.transform(sites, lambda s: F.concat_ws(
        "  ", F.lit(""), _quote(s["element"]), F.when(labelled, _quote(s["label"])),
        F.coalesce(s["multiplicity"].cast("string"), F.lit("?")),
        _num(s["x"]), _num(s["y"]), _num(s["z"]), _num(s["occupancy"]))), "\n")
    parts = [
        F.concat(F.lit("data_"), F.coalesce(F.when(block != "", block), F.lit("structure"))),
        F.when(space_group.isNotNull(),
               F.concat(F.lit("_symmetry_space_group_name_H-M   "), _quote(space_group))),
    ]
    for field, tag in cell:
        parts.append(F.concat(F.lit(tag + "   "), _num(field)))
    parts += [
        F.lit("loop_\n _symmetry_equiv_pos_site_id\n _symmetry_equiv_pos_as_xyz"), op_lines,
        F.when(labelled, F.lit(_loop_header(SITE_HEADER))).otherwise(F.lit(_loop_header(h for h in SITE_HEADER if h != LABEL_TAG))), site_lines,
    ]
    return F.concat(F.concat_ws("\n", *parts), F.lit("\n"))
