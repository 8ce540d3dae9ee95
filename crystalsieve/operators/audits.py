"""Consistency and quality audits of the corpus and its parsed structures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crystalsieve.functions.text import before_first, to_number
from crystalsieve.functions.geometry import min_periodic_distance

NON_ASCII = r"[^\x00-\x7F]"


def volume_consistency(volume_check: DataFrame) -> DataFrame:
    """Per source, structures whose stated volume is off by more than 1% of the computed one."""
    checked = volume_check.where(F.col("declared_volume").isNotNull())
    return checked.groupBy(before_first(F.col("path")).alias("source")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_checked"),
        F.count(F.when(F.col("rel_diff") > 0.01, True)).cast("bigint").alias("n_mismatch"),
        F.max("rel_diff").alias("max_rel_diff"),
    )


def parse_formula(formula: F.Column) -> F.Column:
    """'Fe2 O3' to map element -> count (repeats add up); NULL when a term cannot be read."""
    terms = F.filter(F.split(F.trim(formula), r"\s+"), lambda t: t != "")
    parsed = F.transform(terms, lambda t: F.struct(
        F.regexp_extract(t, r"^([A-Za-z]+)([0-9]*\.?[0-9]*)$", 1).alias("e"),
        F.when(F.regexp_extract(t, r"^([A-Za-z]+)([0-9]*\.?[0-9]*)$", 2) == "", F.lit(1.0))
        .otherwise(to_number(F.regexp_extract(t, r"^([A-Za-z]+)([0-9]*\.?[0-9]*)$", 2))).alias("n")))
    readable = (F.size(terms) > 0) & F.forall(parsed, lambda p: (p["e"] != "") & p["n"].isNotNull())
    elements = F.array_distinct(F.transform(parsed, lambda p: p["e"]))
    summed = F.transform(elements, lambda e: F.struct(
        e.alias("e"), F.aggregate(F.filter(parsed, lambda p: p["e"] == e), F.lit(0.0),
                                  lambda acc, p: acc + p["n"]).alias("n")))
    return F.when(readable, summed)


def formula_consistency(composition: DataFrame) -> DataFrame:
    """Stated sum formula against the composition derived from expanded sites.

    Input: composition rows carrying ``declared_formula_sum``.
    """
    stated = composition.where(F.col("declared_formula_sum").isNotNull()).select(
        "path", "counts", "n_atoms", parse_formula(F.col("declared_formula_sum")).alias("_terms"))
    derived = F.transform(F.map_entries("counts"), lambda kv: F.struct(
        kv["key"].alias("e"), kv["value"].cast("double").alias("n")))
    matches = (F.col("_terms").isNotNull()
               & (F.size("_terms") == F.size(derived))
               & (F.array_sort("_terms") == F.array_sort(derived)))
    return stated.select(
        "path",
        F.aggregate(F.col("_terms"), F.lit(0.0), lambda acc, p: acc + p["n"]).alias("declared_atoms"),
        F.col("n_atoms").alias("derived_atoms"),
        F.coalesce(matches, F.lit(False)).alias("matches"),
    )


def multiplicity_audit(expanded: DataFrame) -> DataFrame:
    """Stated multiplicity of each listed site against its orbit size."""
    return expanded.select("path", F.posexplode("expanded").alias("pos", "s")).where(
        F.col("s.multiplicity").isNotNull()
    ).select("path", F.col("pos").cast("int"), F.col("s.multiplicity").alias("stated"),
             F.col("s.orbit").alias("orbit"),
             (F.col("s.multiplicity") == F.col("s.orbit")).alias("agrees"))


def symmetry_operations_audit(structures_ok: DataFrame, space_groups: DataFrame) -> DataFrame:
    """Structures naming a known group: do they list exactly its operations?"""
    def op_set(ops):
        return F.array_distinct(F.transform(ops, lambda o: F.regexp_replace(o, r"\s", "")))
    groups = space_groups.select(F.col("symbol").alias("space_group"), op_set(F.col("operations")).alias("_t"))
    files = structures_ok.select("path", "space_group", op_set(F.col("symops")).alias("_f"))
    joined = files.join(groups, "space_group")
    return joined.select(
        "path", "space_group", F.size("_f").alias("n_file_ops"), F.size("_t").alias("n_table_ops"),
        ((F.size("_f") == F.size("_t")) & (F.size(F.array_except("_f", "_t")) == 0)).alias("same_set"))


def with_encoding(files: DataFrame) -> DataFrame:
    """Add whether each file has a BOM, CRLF ends, invalid UTF-8 or non-ASCII bytes."""
    c = F.col("content")
    text = c.cast("string")
    return files.withColumns({
        "bom": F.hex(F.substring(c, 1, 3)) == "EFBBBF",
        "crlf": F.instr(text, "\r\n") > 0,
        "invalid": ~F.is_valid_utf8(text),
        # Every byte above 0x7F decodes to a non-ASCII character (or U+FFFD).
        "non_ascii": text.rlike(NON_ASCII),
    })


def encoding_audit(current_files: DataFrame) -> DataFrame:
    """Per source, the non-empty files with each trait that ``with_encoding`` adds."""
    files = current_files.where(F.col("size_bytes") > 0)
    return files.groupBy(before_first(F.col("path")).alias("source")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.count(F.when(F.col("bom"), True)).cast("bigint").alias("n_bom"),
        F.count(F.when(F.col("crlf"), True)).cast("bigint").alias("n_crlf"),
        F.count(F.when(F.col("invalid"), True)).cast("bigint").alias("n_invalid_utf8"),
        F.count(F.when(F.col("non_ascii"), True)).cast("bigint").alias("n_non_ascii"),
    )


def space_group_distribution(structures: DataFrame) -> DataFrame:
    nonempty = structures.where(F.col("size_bytes") > 0)
    return nonempty.groupBy(before_first(F.col("path")).alias("source"), "space_group").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.count(F.when(F.col("ok"), True)).cast("bigint").alias("n_ok"),
        F.count(F.when(F.col("flagged"), True)).cast("bigint").alias("n_flagged"),
    )


def element_frequency(per_element: DataFrame) -> DataFrame:
    """Per source and element: structures containing it and its atoms over them."""
    return per_element.groupBy(before_first(F.col("path")).alias("source"), "element").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_structures"),
        F.sum("atoms").cast("bigint").alias("n_atoms"))


def overlapping_atoms(expanded: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Smallest interatomic distance over the 27 neighbouring cells, per structure."""
    dist = min_periodic_distance(F.col("a"), F.col("b"), F.col("c"), F.col("alpha"), F.col("beta"),
                                 F.col("gamma"), F.col("expanded"))
    out = expanded.select("path", F.aggregate("totals", F.lit(0), lambda acc, t: acc + t["atoms"]).alias("n_atoms"),
                          dist.alias("min_distance"))
    return out.withColumn("too_close", F.col("min_distance") < threshold)
