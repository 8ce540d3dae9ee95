"""Chat formatting of logged conversations, after collapsing cumulative snapshots.

Chat systems often log a conversation again after every turn, so most logged
conversations are the beginning of a longer one.  A rolling hash of each turn prefix
identifies them: a conversation whose whole hash equals a prefix hash of another is
left out by an anti-join.  Only hashes are shuffled for that; texts are read again for
the conversations that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def rendered_turn() -> Column:
    """The markup of one turn; markup inside its role or text is broken up with a space."""
    safe = lambda c: F.replace(c, F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit(TURN_START), safe(F.coalesce("role", F.lit("unknown"))), F.lit("\n"), safe(F.coalesce("text", F.lit(""))), F.lit(TURN_END + "\n"))


def _content(seed: int) -> Column:
    """Turns that are rendered alike are the same turn."""
    return F.xxhash64(rendered_turn(), F.lit(seed))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, n_turns): each longest version once, with the smallest id among equal ones."""
    marked = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", _content(1).alias("c1"), _content(2).alias("c2")).distinct()
    so_far = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "c1", "c2")
    hashed = marked.withColumn("place", F.row_number().over(so_far)) \
        .withColumn("p1", F.bit_xor(F.xxhash64("place", "c1")).over(so_far)) \
        .withColumn("p2", F.bit_xor(F.xxhash64("place", "c2")).over(so_far)) \
        .withColumn("n_turns", F.count(F.lit(1)).over(Window.partitionBy("conv_id")))
    key = ["place", "p1", "p2"]
    whole = hashed.where("place = n_turns").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    prefixes = hashed.where("place < n_turns").select(*key).distinct()
    return whole.join(prefixes, key, "left_anti").select("conv_id", F.col("place").alias("n_turns"))


def render_conversations(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, n_turns, text) of the maximal conversations in chat markup.

    Turns are in order of ``turn``, unnumbered ones last, and ties in a fixed order.  A
    turn logged twice in one conversation counts once.  A null text is empty, a null role
    is ``unknown``.  Turns without a conversation id are left out.  Markup that occurs
    inside a text or role is broken up with a space, so that it can't end a turn.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    entry = F.struct(F.col("turn").isNull().alias("last"), "turn", _content(1).alias("c1"), _content(2).alias("c2"), rendered_turn().alias("said"))
    return turns.join(maximal_conversations(turns), "conv_id").groupBy("conv_id", "n_turns").agg(
        F.array_join(F.transform(F.array_sort(F.collect_set(entry)), lambda t: t["said"]), "").alias("text"))
