"""Element properties as a bounded lookup that every task holds.

The element table is a reference table of at most a few hundred rows.  It is
read once, checked against ``MAX_REFERENCE_ROWS`` and inlined into the plan as
a literal map, so per-structure lookups need neither a join nor a shuffle.
Identical repeated rows count once; symbols are matched exactly (case and
spaces count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_REFERENCE_ROWS = 10_000

PROPERTY_FIELDS = ("atomic_number", "mass", "electronegativity", "atomic_radius", "ionic_radius")

# Transition metals whose fraction is a magnetism feature.
MAGNETIC_3D = ("Cr", "Mn", "Fe", "Co", "Ni")
# The fifteen lanthanides, La to Lu.
RARE_EARTHS = ("La", "Ce", "Pr", "Nd", "Pm", "Sm", "Eu", "Gd", "Tb", "Dy", "Ho", "Er", "Tm",
               "Yb", "Lu")


# Separators of the inlined maps; they never occur in symbols or numbers.
_PAIR_SEP = "\u0001"
_KEY_SEP = "\u0002"


def text_map(values: dict) -> Column:
    """A small dict as one map<string,string> literal that Catalyst folds once.

    A ``create_map`` of many literals makes every reference a large expression
    tree; one ``str_to_map`` over a single text literal stays small.
    """
    text = _PAIR_SEP.join(f"{k}{_KEY_SEP}{'' if v is None else repr(v)}" for k, v in values.items())
    return F.str_to_map(F.lit(text), F.lit(_PAIR_SEP), F.lit(_KEY_SEP))


def collect_bounded(df: DataFrame, what: str, limit: int = MAX_REFERENCE_ROWS) -> list:
    """Collect a reference table after proving it holds at most ``limit`` rows."""
    head = df.limit(limit + 1).collect()
    if len(head) > limit:
        raise ValueError(f"{what} holds more than {limit} rows; it is not a reference table")
    return head


class ElementTable:
    """Element properties keyed by exact symbol."""

    def __init__(self, elements: DataFrame):
        rows = collect_bounded(
            elements.select("symbol", *PROPERTY_FIELDS).dropDuplicates()
            .groupBy("symbol").agg(F.min(F.struct(*PROPERTY_FIELDS)).alias("p")),
            "elements",
        )
        self.properties = {r["symbol"]: r["p"].asDict() for r in rows if r["symbol"] is not None}

    def symbols(self) -> list[str]:
        return sorted(self.properties)

    def _map(self, field: str) -> Column:
        return text_map({symbol: self.properties[symbol][field] for symbol in self.symbols()})

    def lookup(self, field: str, symbol: Column) -> Column:
        """Property ``field`` of the element ``symbol``; NULL for unknown symbols."""
        return F.try_element_at(self._map(field), symbol).try_cast("double")

    def known(self, symbol: Column) -> Column:
        return F.coalesce(F.map_contains_key(self._map("mass"), symbol), F.lit(False))
