"""Groups of documents with the same text, by a tree-merge of sorted digest runs.

Every partition of the input reduces its documents to a run of digests, each with the
row to keep and a count.  The partitions then exchange runs in binomial rounds: in each
round, those whose numbers differ in one digit only share out the digests among them by
the same digit of the digest, and every partition merges the runs it gets.  After the
last round each digest is in one place.  A digest travels once from each partition, so a
text with very many copies weighs no more than any other.

Only digests, lengths and ids are exchanged, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crystalsieve.session import checkpoint_root

#: White space that doesn't count when texts are compared.
IGNORED = " \n\t\r\v\f"
#: Runs that a partition merges in one round, as a power of two.
FAN_IN_BITS = 4


def without_spaces(text: Column) -> Column:
    """``text`` without any of ``IGNORED``."""
    for space in IGNORED:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def merged_runs(rows: DataFrame, partitions: int) -> DataFrame:
    """One row (digest, n_bytes, best, size) for each digest of ``rows`` (digest, n_bytes, origin, rank).

    ``best`` is the least rank, and ``size`` the number of rows.  At every level two texts
    are the same only if digest and length agree.
    """
    rounds = max(1, -(-(partitions - 1).bit_length() // FAN_IN_BITS))
    home = F.xxhash64("digest").bitwiseAND(F.lit((1 << FAN_IN_BITS * rounds) - 1))
    runs = rows.select(F.col("origin").alias("place"), "digest", "n_bytes", F.col("rank").alias("best"), F.lit(1).cast("long").alias("size"))
    for number in range(rounds):
        exchanged = (1 << FAN_IN_BITS * (number + 1)) - 1
        place = home.bitwiseAND(F.lit(exchanged)).bitwiseOR(F.col("place").bitwiseAND(F.lit(~exchanged)))
        runs = runs.withColumn("place", place).groupBy("place", "digest", "n_bytes").agg(F.min("best").alias("best"), F.sum("size").alias("size"))
    return runs.drop("place")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (``id_col``, keep_id, group_size, kept, text_sha256), one for each row of ``docs``.

    Texts are the same if only white space tells them apart; a null text counts as empty.
    Of each group the row with the most code points stays, then the one with the smallest
    id, a null id coming last.  Where rows repeat an id and a text, one of them stays.
    ``text_sha256`` is the digest of the text without white space.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    squeezed = texts.select("id", F.length("text").alias("n_chars"), without_spaces(F.col("text")).alias("squeezed"))
    found = squeezed.select(
        F.monotonically_increasing_id().alias("row"), "id", "n_chars",
        F.unhex(F.sha2("squeezed", 256)).alias("digest"), F.octet_length("squeezed").alias("n_bytes")).checkpoint()
    rows = found.select(
        "id", "digest", "n_bytes", F.shiftright("row", 33).alias("origin"),
        F.struct((-F.col("n_chars")).alias("shortness"), F.col("id").isNull().alias("unnamed"), "id", "row").alias("rank"))

    last = rows.agg(F.max("origin")).first()[0] or 0
    shared = merged_runs(rows, last + 1).where("size > 1")
    # The answer for a digest goes once to each partition that holds it, and is looked up there.
    key = ["origin", "digest", "n_bytes"]
    answers = rows.select(*key).distinct().join(shared, ["digest", "n_bytes"])
    best = F.coalesce("best", "rank")
    return rows.join(answers, key, "left").select(
        F.col("id").alias(id_col), best["id"].alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (best["row"] == F.col("rank.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
