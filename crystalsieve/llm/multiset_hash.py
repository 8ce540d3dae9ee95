"""Document fingerprints that add up: a homomorphic hash of the multiset of paragraphs.

Every paragraph hashes to a wide vector, and a document's fingerprint is the sum of
its paragraphs' vectors, each lane modulo a power of two.  The order of paragraphs
doesn't matter, and inserting or deleting one adds or subtracts its vector.

The first lanes are hashed from the paragraph as a whole: they are equal for equal
documents only.  The other lanes count hashed bits of the paragraph's word pairs, so
the angle between two fingerprints estimates how much text two documents share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Lanes for equality and their modulus.
EXACT_LANES, EXACT_MODULUS = 5, 1 << 40
#: Lanes for likeness: ``HASHES`` hashes give one bit to each of ``3 * SHIFTS`` counters, three counters to a sum.
HASHES, SHIFTS = 2, 21
LIKENESS_MODULUS = 1 << 20
_COUNTERS = 1 | 1 << SHIFTS | 1 << 2 * SHIFTS
#: Ranges of ids for each shuffle partition, so that partitions get about as many documents each.
RANGES_PER_PARTITION = 8


def exact_lanes(text: Column) -> Column:
    """Sums of hashes over the paragraphs of a text, modulo ``EXACT_MODULUS``."""
    paragraphs = F.split(text, "\n")
    add = lambda seed: F.aggregate(
        paragraphs, F.lit(0).cast("long"),
        lambda total, p: (total + F.xxhash64(p, F.lit(seed)).bitwiseAND(F.lit(EXACT_MODULUS - 1))).bitwiseAND(F.lit(EXACT_MODULUS - 1)))
    return F.array(*[add(i) for i in range(EXACT_LANES)])


def likeness_lanes(texts: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """Rows (``keys``, lanes): signed counts over the word pairs of all paragraphs with those keys.

    Three counters share a long.  Each has room for 2^21 pairs; longer texts are
    summed in parts of at most half as many.
    """
    parts = F.floor(F.length(text_col) / F.lit(1 << SHIFTS)) + 1
    paragraphs = texts.select(*keys, parts.alias("parts"), F.posexplode(F.split(text_col, "\n")).alias("line", "paragraph"))
    words = paragraphs.select(*keys, "parts", "line", F.split("paragraph", " ").alias("words"))
    pairs = words.select(*keys, "parts", "line", F.posexplode(F.arrays_zip(
        F.col("words").alias("a"), F.slice("words", F.lit(2), F.size("words")).alias("b"))).alias("place", "pair"))
    hashed = pairs.select(*keys, F.pmod(F.col("line") + F.col("place"), F.col("parts")).alias("part"),
                          *[F.xxhash64("pair.a", "pair.b", F.lit(i)).alias(f"h{i}") for i in range(HASHES)])
    sums = hashed.groupBy(*keys, "part").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.shiftrightunsigned(f"h{i}", j).bitwiseAND(F.lit(_COUNTERS))).alias(f"s{i}_{j}") for i in range(HASHES) for j in range(SHIFTS)])
    packed = F.array(*[f"s{i}_{j}" for i in range(HASHES) for j in range(SHIFTS)])
    counters = F.flatten(F.transform(packed, lambda s: F.array(*[
        F.shiftrightunsigned(s, SHIFTS * k).bitwiseAND(F.lit((1 << SHIFTS) - 1)) for k in range(3)])))
    signed = F.transform(counters, lambda c: c * 2 - F.col("n"))
    gathered = sums.select(*keys, signed.alias("lanes")).groupBy(*keys).agg(F.collect_list("lanes").alias("all"))
    return gathered.select(*keys, F.aggregate(
        F.slice("all", 2, F.greatest(F.size("all") - 1, F.lit(0))), F.col("all")[0], lambda a, b: combined(a, b)).alias("lanes"))


def combined(a: Column, b: Column, sign: int = 1) -> Column:
    """Lanes of two disjoint sets of paragraphs together, or with ``sign`` -1 those of ``a`` without ``b``."""
    return F.zip_with(a, b, lambda x, y: x + y * F.lit(sign))


def as_text(exact: Column, lanes: Column) -> Column:
    """The fingerprint as hexadecimal digits, ten for each exact lane and five for each other one."""
    digits = lambda values, modulus, width: F.array_join(F.transform(
        values, lambda x: F.lower(F.lpad(F.hex(F.pmod(x, F.lit(modulus))), width, "0"))), "")
    return F.concat(digits(exact, EXACT_MODULUS, 10), digits(lanes, LIKENESS_MODULUS, 5))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda total, x: total + x)


def likeness(a: Column, b: Column, exact_a: Column, exact_b: Column) -> Column:
    """Cosine of two fingerprints' lanes, from 0 to 1; 1 for equal fingerprints."""
    size = F.sqrt(_dot(a, a)) * F.sqrt(_dot(b, b))
    near = F.when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), _dot(a, b) / size))).otherwise(F.lit(0.0))
    return F.when(exact_a == exact_b, F.lit(1.0)).otherwise(near)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (``id_col``, fingerprint), one for each id of ``docs``.

    A null text counts as empty.  The texts of rows that share an id add up like
    paragraphs of one document; rows with a null id share one too.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    per_row = exact_lanes(F.col("text"))
    exact = texts.select("id", *[per_row[i].alias(f"e{i}") for i in range(EXACT_LANES)]).groupBy("id").agg(
        *[F.sum(f"e{i}").alias(f"e{i}") for i in range(EXACT_LANES)])
    lanes = likeness_lanes(texts, ["id"], "text").withColumnRenamed("id", "other")
    return exact.join(lanes, exact["id"].eqNullSafe(lanes["other"])).select(
        F.col("id").alias(id_col), as_text(F.array(*[f"e{i}" for i in range(EXACT_LANES)]), F.col("lanes")).alias("fingerprint"))


def in_ranges(texts: DataFrame) -> tuple[DataFrame, int]:
    """``texts`` with a column range, the number of the range of ids that a row lies in, and how many ranges there are.

    Ranges hold about equally many ids.  Their limits are taken from the ids alone and
    looked up by bisection, so texts needn't be sorted across the cluster.
    """
    spark = texts.sparkSession
    wanted = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = texts.select("id").where("id IS NOT NULL").repartitionByRange(wanted, "id")
    limits = sorted(r[1] for r in ids.groupBy(F.spark_partition_id()).agg(F.min("id")).collect())
    known = F.split(F.lit("\x01".join(map(str, limits))), "\x01").cast(f"array<{texts.schema['id'].dataType.simpleString()}>")
    steps = [1 << k for k in range(len(limits).bit_length() - 1, -1, -1)]
    below = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda n, step: n + F.when(F.get(known, n + step - 1) <= F.col("id"), step).otherwise(0))
    found = F.greatest(below - 1, F.lit(0)) if limits else F.lit(0)
    # Exploded, so that the optimizer doesn't derive filters from the bisection.
    return texts.select("*", F.explode(F.array(found)).alias("range")), max(1, len(limits))


def with_following(texts: DataFrame) -> DataFrame:
    """``texts`` (id, text) with range, row and next_text, the text with the next id; the first follows the last.

    (range, row) tells rows apart.  All texts are shuffled once, by range, and every
    window or join on ``range`` after that stays in place.  The first text of each range
    also goes to the range before it.
    """
    ranged, ranges = in_ranges(texts.withColumn("tie", F.xxhash64("text")))
    order = Window.partitionBy("range").orderBy(F.col("id").asc_nulls_first(), "tie")
    first = ranged.groupBy("range").agg(F.min(F.struct("id", "tie")).alias("first")).withColumnRenamed("range", "of")
    heads = ranged.join(F.broadcast(first), (F.col("range") == F.col("of")) & F.struct("id", "tie").eqNullSafe(F.col("first"))) \
        .select(F.pmod(F.col("range") - 1, F.lit(ranges)).alias("range"), F.col("text").alias("head")).dropDuplicates(["range"])
    return ranged.withColumns({"row": F.row_number().over(order), "lead": F.lead("text").over(order)}).join(heads, "range") \
        .select("range", "row", "id", "text", F.coalesce("lead", "head").alias("next_text"), F.col("lead").isNull().alias("is_last"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare them.

    The edit replaces the last quarter of a text (rounded down) by the first as many
    code points of the document with the next id.  Returns (``id_col``, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next), one row for
    each of ``docs``.  Null ids come first; rows with the same id follow each other in a
    fixed order.  A null text counts as empty.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    cut, key = F.floor(F.length("text") / 4).cast("int"), ["range", "row"]
    edited = with_following(texts).select(*key, "id", "is_last", "text", "next_text", F.concat(
        F.left("text", F.length("text") - cut), F.left("next_text", cut)).alias("edited"))
    known = edited.select(
        *key, "id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        exact_lanes(F.col("text")).alias("exact"), exact_lanes(F.col("edited")).alias("edited_exact"),
        F.when(F.col("is_last"), exact_lanes(F.col("next_text"))).alias("after_exact"))
    # The last document of a range has its successor elsewhere, whose lanes are counted here once more.
    versions = edited.select(*key, F.posexplode(F.array("text", "edited", F.when(F.col("is_last"), F.col("next_text")))).alias("version", "text"))
    lanes = likeness_lanes(versions.where("text IS NOT NULL"), [*key, "version"], "text").groupBy(*key).agg(
        *[F.max(F.when(F.col("version") == i, F.col("lanes"))).alias(name) for i, name in enumerate(("lanes", "edited_lanes", "after_lanes"))])
    later = Window.partitionBy("range").orderBy("row")
    both = known.join(lanes, key).withColumns({
        "next_lanes": F.coalesce("after_lanes", F.lead("lanes").over(later)), "next_exact": F.coalesce("after_exact", F.lead("exact").over(later))})
    return both.select(
        F.col("id").alias(id_col), "n_chars", "edited_sha256",
        as_text(F.col("exact"), F.col("lanes")).alias("fingerprint"), as_text(F.col("edited_exact"), F.col("edited_lanes")).alias("edited_fingerprint"),
        likeness(F.col("lanes"), F.col("edited_lanes"), F.col("exact"), F.col("edited_exact")).alias("near_edited"),
        likeness(F.col("lanes"), F.col("next_lanes"), F.col("exact"), F.col("next_exact")).alias("near_next"))
