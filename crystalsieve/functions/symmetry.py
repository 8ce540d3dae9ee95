"""Per-element totals of expanded structures, as array expressions.

Orbits themselves are computed in ``crystalsieve.functions.orbits``; this
module sums them per element inside each structure's row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def element_totals(expanded: Column) -> Column:
    """Per element, in order of first appearance: struct<element, atoms, weight>."""
    elements = F.array_distinct(F.transform(expanded, lambda s: s["element"]))

    def total(e):
        mine = F.filter(expanded, lambda s: s["element"] == e)
        atoms = F.aggregate(mine, F.lit(0), lambda acc, s: acc + s["orbit"])
        weight = F.aggregate(mine, F.lit(0.0), lambda acc, s: acc + s["orbit"] * s["occupancy"])
        return F.struct(e.alias("element"), atoms.alias("atoms"), weight.alias("weight"))

    return F.transform(elements, total)
