"""Symmetry expansion, composition, element properties, features and linear moment models.

Everything here works inside one structure's row with array expressions, so
no operator in this module shuffles.  Reference tables (elements, model terms)
are bounded and inlined as literal maps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crystalsieve.functions import symmetry
from crystalsieve.functions.cif import cell_volume
from crystalsieve.functions.stages import materialize
from crystalsieve.functions.orbits import DEFAULT_TOLERANCE, orbit_column
from crystalsieve.operators.elements import (MAGNETIC_3D, RARE_EARTHS, ElementTable, collect_bounded,
                                             text_map)

# Grams per mole per cubic angstrom to grams per cubic centimetre.
DENSITY_FACTOR = 1.66053906660


def expand(structures: DataFrame, tol: float = DEFAULT_TOLERANCE, keep_failed: bool = False) -> DataFrame:
    """Parsed structures with ``expanded`` sites and per-element ``totals``.

    ``expanded`` is array<struct<element, label, occupancy, multiplicity,
    orbit, images array<struct<x, y, z>>>> in site order.  Failed rows are
    dropped unless ``keep_failed`` (their arrays are then empty).
    """
    ok = structures if keep_failed else structures.where("ok")
    # With no operation or only the identity, every site is its own orbit:
    # those rows (most of a corpus, and its largest cells) skip the helper.
    identity_only = (F.size("symops") == 0) | (
        (F.size("symops") == 1)
        & (F.regexp_replace(F.lower(F.element_at("symops", 1)), r"\s", "") == "x,y,z"))
    with_flag = ok.withColumn("_identity", identity_only)
    empty_sites = F.array().cast(with_flag.schema["sites"].dataType)
    with_orbits = with_flag.withColumn(
        "_orb", orbit_column(F.col("symops"), F.when(F.col("_identity"), empty_sites).otherwise(F.col("sites")), tol))
    orb = F.col("_orb")

    def wrap(v):
        return F.pmod(v, F.lit(1.0))

    def site(s, i):
        n = F.element_at(orb["orbit"], i + 1)
        start = F.element_at(orb["start"], i + 1)
        imgs = F.transform(F.sequence(start + 1, start + n), lambda j: F.struct(
            F.element_at(orb["x"], j).alias("x"), F.element_at(orb["y"], j).alias("y"),
            F.element_at(orb["z"], j).alias("z")))
        own = F.array(F.struct(wrap(s["x"]).alias("x"), wrap(s["y"]).alias("y"), wrap(s["z"]).alias("z")))
        identity = F.col("_identity")
        return F.struct(s["element"].alias("element"), s["label"].alias("label"),
                        s["occupancy"].alias("occupancy"), s["multiplicity"].alias("multiplicity"),
                        F.when(identity, F.lit(1)).otherwise(n).alias("orbit"),
                        F.when(identity, own).otherwise(imgs).alias("images"))

    expanded = with_orbits.withColumn("expanded", F.transform("sites", site)).drop("_orb", "_identity")
    return materialize(expanded.withColumn("totals", symmetry.element_totals(F.col("expanded"))))


def expand_symmetry(expanded: DataFrame) -> DataFrame:
    """One row per structure and element: atoms in the cell and occupancy-weighted atoms."""
    return expanded.select("path", F.explode("totals").alias("t")).select(
        "path", "t.element", "t.atoms", "t.weight")


def _gcd(a: Column, b: Column) -> Column:
    # Euclid's algorithm.  By Lame's theorem it needs at most log_phi(min(a, b)) + 2
    # division steps, so the step count follows the smaller number (48 covers any int).
    smaller = F.greatest(F.least(a, b), F.lit(1)).cast("double")
    steps = F.least(F.lit(48), (F.floor(F.log(1.618033988749895, smaller)) + 3).cast("int"))
    state = F.aggregate(
        F.sequence(F.lit(1), steps),
        F.struct(a.alias("p"), b.alias("q")),
        lambda s, _: F.when(s["q"] == 0, s).otherwise(
            F.struct(s["q"].alias("p"), (s["p"] % s["q"]).alias("q"))),
    )
    return state["p"]


def ordered_totals(totals: Column, elements: ElementTable) -> Column:
    """Element totals ordered by electronegativity (unknown last), then symbol."""
    keyed = F.transform(totals, lambda t: F.struct(
        elements.lookup("electronegativity", t["element"]).isNull().alias("no_en"),
        elements.lookup("electronegativity", t["element"]).alias("en"),
        t["element"].alias("element"), t["atoms"].alias("atoms"), t["weight"].alias("weight"),
    ))
    return F.array_sort(keyed)


def composition(expanded: DataFrame, elements: ElementTable, keep: tuple = ()) -> DataFrame:
    """Element counts, sum and reduced formulas and formula units Z per structure.

    ``keep`` names further input columns to carry through.
    """
    ordered = ordered_totals(F.col("totals"), elements)
    keep = [c for c in keep if c not in ("path", "declared_z")]
    df = expanded.select("path", "declared_z", *keep, ordered.alias("_o"))
    z = F.aggregate(F.col("_o"), F.lit(0), lambda g, t: _gcd(g, t["atoms"]))
    df = df.withColumn("z", z)
    return df.select(
        "path",
        F.map_from_entries(F.transform("_o", lambda t: F.struct(t["element"], t["atoms"]))).alias("counts"),
        F.aggregate("_o", F.lit(0), lambda acc, t: acc + t["atoms"]).alias("n_atoms"),
        F.size("_o").alias("n_elements"),
        "z",
        F.array_join(F.transform("_o", lambda t: F.concat(t["element"], t["atoms"].cast("string"))),
                     " ").alias("formula_sum"),
        F.array_join(F.transform("_o", lambda t: F.concat(
            t["element"],
            F.when(F.col("z") > 0, F.when((t["atoms"] / F.col("z")) == 1, F.lit(""))
                   .otherwise((t["atoms"] / F.col("z")).cast("int").cast("string"))))),
            "").alias("reduced_formula"),
        "declared_z", *keep,
    )


def canonical_site_order(structures: DataFrame, elements: ElementTable) -> DataFrame:
    """Sites reordered by electronegativity (unknown last), symbol, then original position."""
    keyed = F.transform(
        "sites",
        lambda s, i: F.struct(
            elements.lookup("electronegativity", s["element"]).isNull().alias("no_en"),
            elements.lookup("electronegativity", s["element"]).alias("en"),
            s["element"].alias("element"), i.alias("old_pos"), s["label"].alias("label"),
            s["x"].alias("x"), s["y"].alias("y"), s["z"].alias("z"),
            s["occupancy"].alias("occupancy"), s["multiplicity"].alias("multiplicity"),
        ),
    )
    return structures.where("ok").withColumn("canonical", F.array_sort(keyed))


def canonical_site_rows(ordered: DataFrame) -> DataFrame:
    return ordered.select("path", F.posexplode("canonical").alias("new_pos", "s")).select(
        "path", F.col("new_pos").cast("int"), F.col("s.old_pos").cast("int").alias("old_pos"),
        "s.element", "s.label", "s.x", "s.y", "s.z")


def site_element_properties(structures: DataFrame, elements: ElementTable) -> DataFrame:
    """Every complete site of every parsed structure with its element's properties."""
    sites = structures.where("ok").select("path", F.posexplode("sites").alias("pos", "s"))
    e = F.col("s.element")
    return sites.select(
        "path", F.col("pos").cast("int"), e.alias("element"),
        elements.lookup("electronegativity", e).alias("electronegativity"),
        elements.lookup("atomic_radius", e).alias("atomic_radius"),
        elements.lookup("ionic_radius", e).alias("ionic_radius"),
        elements.lookup("mass", e).alias("mass"),
        elements.known(e).alias("known"),
    )


def featurize(expanded: DataFrame, elements: ElementTable, keep: tuple = (),
              keep_unknown: bool = False) -> DataFrame:
    """Composition, cell and element-property features.

    Structures with an element missing from the table drop out, unless
    ``keep_unknown`` (then ``known`` tells them apart).  Output keeps
    ``fractions`` (array<struct<element, x>>) for scoring models, and the
    input columns named in ``keep``.
    """
    t = F.col("totals")
    keep = [c for c in keep if c not in ("path", "n_atoms", "n_elements", "volume")]
    total_weight = F.aggregate(t, F.lit(0.0), lambda acc, e: acc + e["weight"])
    df = expanded.select(
        "path", *keep,
        F.forall(t, lambda e: elements.known(e["element"])).alias("_known"),
        F.aggregate(t, F.lit(0), lambda acc, e: acc + e["atoms"]).alias("n_atoms"),
        F.size(t).alias("n_elements"),
        cell_volume(F.col("a"), F.col("b"), F.col("c"), F.col("radicand")).alias("volume"),
        F.transform(t, lambda e: F.struct(
            e["element"].alias("element"),
            F.try_divide(e["weight"], total_weight).alias("x"),
            e["weight"].alias("weight"),
            elements.lookup("electronegativity", e["element"]).alias("en"),
            elements.lookup("atomic_radius", e["element"]).alias("radius"),
            elements.lookup("mass", e["element"]).alias("mass"),
        )).alias("_f"),
    )
    if not keep_unknown:
        df = df.where("_known")
    f = F.col("_f")
    with_en = F.filter(f, lambda e: e["en"].isNotNull())
    en_weight = F.aggregate(with_en, F.lit(0.0), lambda acc, e: acc + e["x"])
    en_sum = F.aggregate(with_en, F.lit(0.0), lambda acc, e: acc + e["x"] * e["en"])
    en_values = F.transform(with_en, lambda e: e["en"])

    def frac_of(symbols):
        return F.aggregate(F.filter(f, lambda e: e["element"].isin(*symbols)), F.lit(0.0),
                           lambda acc, e: acc + e["x"])

    return df.select(
        "path", *keep, F.col("_known").alias("known"), "n_atoms", "n_elements", "volume",
        F.try_divide(F.col("volume"), F.col("n_atoms")).alias("volume_per_atom"),
        F.try_divide(F.lit(DENSITY_FACTOR) * F.aggregate(f, F.lit(0.0),
                                                         lambda acc, e: acc + e["weight"] * e["mass"]),
                     F.col("volume")).alias("density"),
        frac_of(MAGNETIC_3D).alias("frac_3d"),
        frac_of(RARE_EARTHS).alias("frac_rare_earth"),
        F.when(F.size(with_en) > 0, F.try_divide(en_sum, en_weight)).alias("en_mean"),
        F.array_min(en_values).alias("en_min"),
        F.array_max(en_values).alias("en_max"),
        (F.array_max(en_values) - F.array_min(en_values)).alias("en_range"),
        F.aggregate(f, F.lit(0.0), lambda acc, e: acc + e["x"] * e["radius"]).alias("radius_mean"),
        F.transform(f, lambda e: F.struct(e["element"].alias("element"), e["x"].alias("x"))).alias("fractions"),
    )


FEATURE_COLUMNS = ("path", "n_atoms", "n_elements", "volume", "volume_per_atom", "density", "frac_3d",
                   "frac_rare_earth", "en_mean", "en_min", "en_max", "en_range", "radius_mean")


class LinearModels:
    """Linear moment models held as (model_id, model_name, term, weight) rows.

    A term is 'intercept', 'volume_per_atom' or an element symbol; a missing
    term weighs 0.  The table is bounded and inlined into the plan.
    """

    def __init__(self, terms: DataFrame, model_ids: list[int] | None = None):
        df = terms.select("model_id", "model_name", "term", "weight").dropDuplicates(["model_id", "term"])
        if model_ids is not None:
            df = df.where(F.col("model_id").isin(*model_ids))
        rows = collect_bounded(df, "model_terms")
        self.models: dict[int, dict] = {}
        for r in rows:
            m = self.models.setdefault(r["model_id"], {"name": r["model_name"], "w": {}})
            m["w"][r["term"]] = r["weight"]

    def predict(self, model_id: int, volume_per_atom: Column, fractions: Column) -> Column:
        w = self.models[model_id]["w"]
        elems = {k: v for k, v in w.items() if k not in ("intercept", "volume_per_atom")}
        weight_map = text_map({k: float(elems[k]) for k in sorted(elems)})
        element_part = F.aggregate(
            fractions, F.lit(0.0),
            lambda acc, e: acc + F.coalesce(F.try_element_at(weight_map, e["element"]).try_cast("double"),
                                            F.lit(0.0)) * e["x"])
        return (F.lit(float(w.get("intercept", 0.0)))
                + F.lit(float(w.get("volume_per_atom", 0.0))) * volume_per_atom + element_part)

    def score(self, features: DataFrame) -> DataFrame:
        """One row per featurised path and model: path, model_id, model_name, prediction."""
        if not self.models:
            return features.select("path", F.lit(None).cast("bigint").alias("model_id"),
                                   F.lit(None).cast("string").alias("model_name"),
                                   F.lit(None).cast("double").alias("prediction")).where("false")
        per_model = F.array(*[
            F.struct(F.lit(mid).cast("bigint").alias("model_id"), F.lit(m["name"]).alias("model_name"),
                     self.predict(mid, F.col("volume_per_atom"), F.col("fractions")).alias("prediction"))
            for mid, m in sorted(self.models.items())
        ])
        return features.select("path", F.explode(per_model).alias("m")).select(
            "path", "m.model_id", "m.model_name", "m.prediction")
