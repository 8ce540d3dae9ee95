"""Repair of logged conversations with the fewest edits.

Turns can be blank, repeated, cut off or under the wrong role.  A repaired conversation
has an optional system turn and then user and assistant turns in alternation, the last
one by the assistant.  Every edit has a cost, and the cheapest repair is the cheapest path
through a graph with one node for each place between turns and each role so far.

Costs to the end are found for all places at once, by joining the steps of ever longer
stretches.  Several repairs often cost the same; the one whose list of edits comes first
in the alphabet is taken.  For that the nodes are ranked by the first edit of their least
list, then by two, four and so on, together with pointers to the node behind those edits.
The ranks choose the edits, and the doubled pointers lead along the path in a few steps.
So long conversations take no loop over their turns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.window import Window

#: Edits in alphabetical order: delete a turn, insert an empty one, keep a turn, give it another role.
EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = 2, 5, 0, 1
#: Cost of a truncated turn that isn't deleted.
TRUNCATED = 5

#: Roles so far: none, system, ends in user, ends in assistant.  A conversation may end with none or an assistant's turn.
_MAY_END = np.array([True, False, False, True])
#: The next role by roles so far: a user's turn, or an assistant's after a user's.
_NEXT = np.array([2, 2, 3, 2])
#: Where a kept turn leads, by its initial (other, s, u, a) and the roles so far; -1 if it can't follow.
_KEPT = np.array([[-1, -1, -1, -1], [1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1]])
_NEVER = 1 << 40
#: How a turn is coded for the search: its initial, and whether it must go or is truncated.
_MUST_GO, _CUT = 4, 8


def _least_costs(steps: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Least cost from every place and role to the end; ``steps`` lead to the next place, ``left`` counts the places after each."""
    hop = 1
    steps = steps.copy()
    while hop <= left.max(initial=0):
        near = np.flatnonzero(left >= hop)
        first, then = steps[near], steps[near + hop]
        steps[near] = np.min([first[:, :, k, None] + then[:, None, k, :] for k in range(4)], axis=0)
        hop *= 2
    return steps.min(axis=2)


def cheapest_repairs(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cost of each conversation, and the edits of all one after another.

    ``codes[bounds[i]:bounds[i + 1]]`` are the turns of conversation i.  Returns the costs,
    the bounds of each one's edits, and for every edit its number in ``EDITS``, the turn it
    is made on (counted from 0 in the conversation) and the role after it (2 user, 3 assistant).
    """
    size = np.diff(bounds)
    count = len(codes) + len(size)  # each conversation has a place before every turn and one at its end
    ends = np.cumsum(size + 1) - 1
    is_turn = np.ones(count, bool)
    is_turn[ends] = False
    code = np.zeros(count, np.int64)
    code[is_turn] = codes
    left = np.repeat(ends, size + 1) - np.arange(count)

    role = np.arange(4)
    stays, cut = is_turn & (code & _MUST_GO == 0), np.where(code & _CUT, TRUNCATED, 0)[:, None]
    kept = _KEPT[code & 3]
    cost = np.full((count, 4, 4), _NEVER)  # by place, role and edit, without what follows
    cost[is_turn, :, 0] = DELETE
    cost[:, :, 1] = INSERT
    cost[:, :, 2] = np.where(stays[:, None] & (kept >= 0), KEEP + cut, _NEVER)
    cost[:, :, 3] = np.where(stays[:, None], REROLE + cut, _NEVER)
    target = np.stack([np.broadcast_to(role, kept.shape), np.broadcast_to(_NEXT, kept.shape), np.maximum(kept, 0), np.broadcast_to(_NEXT, kept.shape)], axis=2)

    steps = np.full((count, 4, 4), _NEVER)
    for edit in (0, 2, 3):
        for r in role:
            at = np.arange(count), r, target[:, r, edit]
            steps[at] = np.minimum(steps[at], cost[:, r, edit])
    steps[ends] = np.where(_MAY_END, 0, _NEVER)[:, None]
    for _ in range(3):  # turns inserted before the step
        steps = np.minimum(steps, INSERT + steps[:, _NEXT, :])
    costs = _least_costs(steps, left)

    # Nodes are numbered by place and role; only edits on a cheapest path stay.
    place = np.arange(count)[:, None, None] + np.array([1, 0, 1, 1])
    place = np.minimum(place, count - 1)
    onward = place * 4 + target
    cheapest = (cost + costs.reshape(-1)[onward] == costs[:, :, None]).reshape(-1, 4)
    final = ~cheapest.any(axis=1)
    onward = np.where(cheapest, onward.reshape(-1, 4), np.arange(4 * count)[:, None])
    letter = np.where(final, 0, cheapest.argmax(axis=1) + 1)
    rank, jump = letter, onward[np.arange(4 * count), cheapest.argmax(axis=1)]
    length, jumps = (~final).astype(np.int64), []
    while True:
        jumps.append(jump)
        if final[jump].all():
            break
        rank = np.unique(rank * 4 * count + rank[jump], return_inverse=True)[1]
        length, jump = length + length[jump], jump[jump]
    edits = np.where(cheapest, np.arange(1, 5) * 4 * count + rank[onward], np.iinfo(np.int64).max).argmin(axis=1)

    starts = 4 * (ends - size)
    edit_bounds = np.append(0, np.cumsum(length[starts]))
    node = np.repeat(starts, length[starts])
    number = np.arange(len(node)) - np.repeat(edit_bounds[:-1], length[starts])
    for level, jump in enumerate(jumps):
        far = number >> level & 1 == 1
        node[far] = jump[node[far]]
    return costs[ends - size, 0], edit_bounds, edits[node], node // 4 - np.repeat(ends - size, length[starts]), onward[node, edits[node]] % 4


def described_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with place, blank, duplicate, truncated and illegal.

    Only a turn's first fault counts.  ``illegal`` tells that it can't follow the turn before it.
    """
    group = Window.partitionBy("conv_id")
    order = group.orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    initial = F.substring("role", 1, 1)
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    placed = filled.repartition("conv_id").withColumns({"place": F.row_number().over(order), "follows": F.concat(F.lag(initial).over(order), initial)})
    seen = F.min("place").over(Window.partitionBy("conv_id", "role", "text")) < F.col("place")
    return placed.withColumns({"last": last, "seen": seen}).withColumns({
        "blank": F.col("last") == "", "duplicate": (F.col("last") != "") & F.col("seen"),
        "truncated": (F.col("last") != "") & ~F.col("seen") & ~F.col("last").isin(".", "!", "?"),
        "illegal": F.coalesce(~F.col("follows").isin("su", "ua", "au"), F.lit(False))}).drop("last", "seen", "follows")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired), one for each ``conv_id``.

    Turns are taken by ``turn``, unnumbered ones first, and ties by role and text.  A null
    role or text counts as one space; rows without a ``conv_id`` form a conversation.
    Other columns are ignored.  ``gaps`` counts numbers missing between the first and last
    turn, the next four the faults found.  ``audit`` has one letter of ``EDITS`` for each edit and
    ``repaired`` the resulting turns as (role, text).  A conversation's result is one row, so
    all of its turns meet in one task; only a number for each turn is searched.
    """
    count = lambda c: F.count(F.when(F.col(c), True)).alias(c)
    code = F.array_position(F.array(*map(F.lit, "sua")), F.substring("role", 1, 1)) \
        + F.when(F.col("blank") | F.col("duplicate"), _MUST_GO).when(F.col("truncated"), _CUT).otherwise(0)
    gathered = described_turns(turns).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", code.cast("int").alias("code"), "role", "text"))).alias("turns"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        *map(count, ("blank", "duplicate", "truncated", "illegal")))
    faults = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal"]
    coded = gathered.select(*faults, F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"), F.col("turns.code").alias("codes"))
    keys = coded.schema.fields[:-1]
    added = StructType().add("cost", "long").add("audit", "string").add("edits", ArrayType(StructType().add("turn", "integer").add("role", "integer")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            codes = batch.column("codes")
            bounds = np.append(0, np.cumsum(codes.value_lengths().to_numpy()))
            cost, ends, edits, turn, role = cheapest_repairs(codes.flatten().to_numpy().astype(np.int64), bounds)
            letters = np.frombuffer(EDITS.encode(), np.uint8)[edits].tobytes()
            offsets = pa.array(ends, pa.int32())
            audit = pa.Array.from_buffers(pa.string(), batch.num_rows, [None, offsets.buffers()[1], pa.py_buffer(letters)])
            # An inserted turn has no number, a kept one no new role, and a deleted one neither.
            own, new = np.isin(edits, (2, 3)), np.isin(edits, (1, 3))
            made = pa.StructArray.from_arrays([pa.array(turn, pa.int32(), mask=~own), pa.array(role, pa.int32(), mask=~new)], names=["turn", "role"])
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in keys], pa.array(cost), audit, pa.ListArray.from_arrays(offsets, made)], names=[*[f.name for f in keys], *added.names])

    found = coded.mapInArrow(run, StructType([*keys, *added.fields]))
    stay = F.filter("edits", lambda e: e["turn"].isNotNull() | e["role"].isNotNull())
    repaired = F.transform(stay, lambda e: F.struct(
        F.when(e["role"] == 2, "user").when(e["role"] == 3, "assistant").otherwise(F.get("roles", e["turn"])).alias("role"),
        F.coalesce(F.get("texts", e["turn"]), F.lit("")).alias("text")))
    return found.select(*faults, "cost", "audit", repaired.alias("repaired"))
