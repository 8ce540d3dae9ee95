"""Exact groups of documents whose word-shingle sets have a high Jaccard similarity.

Two documents link when ``100 * |A & B| >= percent * |A | B|``.  The result is
exact: no link between different texts is missed and none is estimated.

1. *Families.*  Linked sets of size a <= b differ in at most
   ``D = a * (100 - percent) / percent`` shingles.  Dealing the hash range into
   more than D parts therefore leaves at least one part equal in both sets, so
   documents that share the hash of a part form a family that holds every link.
   Only the parts with most shingles are needed for that, and a passage that many
   documents share rarely fills such a part alone.  Where it does and chains unrelated
   documents, the large family is cut again with other hashes: linked documents stay
   together under any of them.
2. *Token-group matrix.*  Within a family, similar documents form groups, and each
   group keeps the union of its members' shingles.  A document can only link into
   a group if the union holds ``percent`` of its own shingles; only then is the
   group opened and compared member by member.
3. *Components.*  Each task reports links as a spanning forest, never as all pairs.

Equal sets count once, and repeated parts are merged in each batch before the
shuffle, so a third of all rows may be copies of one text.  A family too large for
one task is dealt into blocks, and every pair of blocks is one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crystalsieve.llm.arrow_text import slices, utf8_buffer
from crystalsieve.llm.shingles import mix, shingle_sets
from crystalsieve.operators.graph import connected_components
from crystalsieve.session import checkpoint_root

#: Shingles that one comparison task holds at most, unless a single pair of documents has more.
TASK_SHINGLES = 1_000_000
#: A family that fills fewer tasks is cheaper to compare in blocks than to cut again.
CUT_TASKS = 8
#: What a document weighs besides its shingles, so that a task holds a bounded number of short ones.
DOCUMENT_WEIGHT = 50
#: Documents of a group in the token-group matrix, and the shingles after which a group is closed.
GROUP_SIZE, GROUP_SHINGLES = 32, 100_000
#: Rows that are broadcast to find their texts.  They pass through the driver's memory, where they are built
#: into a hash table and served to all executors, so larger tables are joined by a shuffle.
SENT_MEMBERS = 200_000
#: Parts with so many shingles or more count as equally full.
_FULLEST = 15
#: Part hashes of a batch that are merged before they are sent.
MERGED_PARTS = 1_500_000


def size_classes(largest: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first size, most shingles that a linked pair differs in, parts) of each class of set sizes."""
    first = [1]
    while first[-1] <= largest:
        first.append(first[-1] * 4 // 3 + 1)
    first = np.array(first, np.int64)
    differ = (first[1:] - 1) * (100 - percent) // percent
    return first, differ, np.where(differ == 0, 1, (differ + 1) * 3 // 2)


def part_hashes(tokens: np.ndarray, at: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of the parts, the document that each belongs to).

    Sets are cut by the parts of their own size class and of each lower class that can
    hold a partner.  Parts have a fixed order, the fullest first.  At most D of them differ
    in a linked pair, so fewer than D + 1 come before the first equal one in either set, and
    it is enough to report the first D + 1.
    """
    sizes = np.diff(at)
    first, differ, parts = size_classes(int(sizes.max(initial=0)), percent)
    own = np.searchsorted(first, sizes, "right") - 1
    hashes, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for lower in range(len(first)):
        kind = own - lower
        chosen = (sizes > 0) & (kind >= 0)
        if lower:
            chosen &= (first[np.maximum(kind, 0) + 1] - 1) * 100 >= sizes * percent
        chosen = np.flatnonzero(chosen)
        if not len(chosen):
            break
        doc = np.repeat(chosen, sizes[chosen])
        value = tokens[np.repeat(at[chosen] - np.concatenate([[0], np.cumsum(sizes[chosen])[:-1]]), sizes[chosen]) + np.arange(len(doc))]
        part = (value >> np.uint64(32)) * parts[kind[doc]].astype(np.uint64) >> np.uint64(32)
        begin = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (part[1:] != part[:-1])]))
        total = np.add.reduceat(mix(value, 3), begin)
        full = np.minimum(np.diff(np.append(begin, len(doc))), _FULLEST)
        doc, part = doc[begin], part[begin]
        name = mix(total + mix(kind[doc].astype(np.uint64) << np.uint64(32) | part, 4), 5)
        order = np.lexsort(((_FULLEST - full).astype(np.uint64) << np.uint64(60) | name >> np.uint64(4), doc))
        filled = np.bincount(doc, minlength=len(sizes))
        place = np.arange(len(doc)) - np.repeat(np.cumsum(filled) - filled, filled)
        told = order[place <= differ[kind[doc]]]
        hashes.append(name[told])
        docs.append(doc[told])
        for d in chosen[filled[chosen] <= differ[kind[chosen]]]:  # empty parts come last in the order
            empty = np.setdiff1d(np.arange(parts[kind[d]]), part[doc == d].astype(np.int64)).astype(np.uint64)
            hashes.append(mix(mix(np.uint64(kind[d]) << np.uint64(32) | empty, 4), 5))
            docs.append(np.full(len(empty), d))
    return np.concatenate(hashes), np.concatenate(docs)


def _describe(width: int):
    """Per document: set size and a 128-bit hash of the set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            tokens, at = shingle_sets(*utf8_buffer(batch.column("text")), width)
            keys = []
            for salt in (6, 7):
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(tokens, salt), dtype=np.uint64)])
                keys.append(pa.array((total[at[1:]] - total[at[:-1]]).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(at)), *keys], names=["id", "n_shingles", "key1", "key2"])
    return run


def _parts(width: int, percent: int, seed: int):
    """Rows (part, id).  Of the documents with an equal part in a batch only the first reports it.

    Each of the others shares a part made up for the two of them with the first.
    """
    def flush(ids: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        part, index, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        first = ids[index]
        pairs = np.unique(np.stack([ids, first[inverse]], axis=1)[ids != first[inverse]], axis=0)
        made_up = mix(mix(pairs[:, 0].astype(np.uint64), 8) + pairs[:, 1].astype(np.uint64), 9)
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([part, made_up, made_up]).view(np.int64)), pa.array(np.concatenate([first, pairs[:, 0], pairs[:, 1]]))], names=["part", "id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches, "text"):
            hashes, docs = part_hashes(*shingle_sets(*utf8_buffer(batch.column("text")), width, seed), percent)
            held.append((batch.column("id").to_numpy(zero_copy_only=False)[docs], hashes))
            size += len(hashes)
            if size > MERGED_PARTS:
                yield flush(*map(np.concatenate, zip(*held)))
                held, size = [], 0
        if held:
            yield flush(*map(np.concatenate, zip(*held)))
    return run


def spanning_links(tokens: np.ndarray, at: np.ndarray, percent: int) -> np.ndarray:
    """For each set the lowest index that it reaches through links, by the token-group matrix.

    Sets should be ordered so that similar ones lie side by side.
    """
    sizes, m = np.diff(at), len(at) - 1
    label = np.arange(m)
    owner = np.repeat(label, sizes)
    values, token, spread = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = spread[token] > 1  # a shingle of one document adds to no overlap
    owner, token = owner[shared], token[shared]
    order = np.argsort(token, kind="stable")
    posted, begin = owner[order], np.concatenate([[0], np.cumsum(np.bincount(token, minlength=len(values)))])
    ends = np.searchsorted(owner, np.arange(m + 1))
    start = 0
    while start < m:
        end = min(m, start + GROUP_SIZE)
        while end > start + 1 and at[end] - at[start] > GROUP_SHINGLES:
            end -= 1
        union = np.unique(token[ends[start]:ends[end]])
        lengths = begin[union + 1] - begin[union]
        place = np.repeat(np.arange(len(union)), lengths)
        docs = posted[np.repeat(begin[union] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())] if len(union) else place
        overlap = np.bincount(docs, minlength=m)
        members = sizes[start:end]
        may = (overlap * 100 >= percent * sizes) & (sizes * percent <= 100 * members.max()) & (members.min() * percent <= 100 * sizes) & (overlap > 0)
        may[:start] = False  # an earlier group was open to this one's members already
        joined = np.unique(label[start:end])
        if len(joined) == 1:
            may &= label != joined[0]
        queries = np.flatnonzero(may)
        if len(queries):
            row = np.full(m, -1)
            group = np.zeros((end - start, len(union)), np.float32)
            inside = (docs >= start) & (docs < end)
            group[docs[inside] - start, place[inside]] = 1
            step = max(1, 8_000_000 // len(union))
            for k in range(0, len(queries), step):
                some = queries[k:k + step]
                row[:] = -1
                row[some] = np.arange(len(some))
                hit = row[docs] >= 0
                matrix = np.zeros((len(some), len(union)), np.float32)
                matrix[row[docs[hit]], place[hit]] = 1
                common = (matrix @ group.T).astype(np.int64)
                linked = common * 100 >= percent * (sizes[some][:, None] + members[None, :] - common)
                for y in range(end - start):
                    reach = np.unique(np.append(label[some[linked[:, y]]], label[start + y]))
                    if len(reach) > 1:
                        label[np.isin(label, reach)] = reach[0]
        start = end
    return label


def _compare(width: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids, tokens, sizes, families = [], [], [], []
        for batch in slices(iter(table.select(["id", "family", "text"]).to_batches()), "text"):
            t, a = shingle_sets(*utf8_buffer(batch.column("text")), width)
            ids.append(batch.column("id").to_numpy(zero_copy_only=False))
            families.append(batch.column("family").to_numpy(zero_copy_only=False))
            tokens.append(t)
            sizes.append(np.diff(a))
        ids, tokens, sizes, families = map(np.concatenate, (ids, tokens, sizes, families))
        at = np.concatenate([[0], np.cumsum(sizes)])
        lowest = np.where(sizes > 0, tokens[np.minimum(at[:-1], len(tokens) - 1)], 0)
        order = np.lexsort((lowest, families))
        moved = np.repeat(at[:-1][order] - np.concatenate([[0], np.cumsum(sizes[order])[:-1]]), sizes[order]) + np.arange(len(tokens))
        label = spanning_links(tokens[moved], np.concatenate([[0], np.cumsum(sizes[order])]), percent)
        ids = ids[order]
        other = label != np.arange(len(label))
        return pa.table({"src": ids[other], "dst": ids[label[other]]})
    return run


def _met(texts: DataFrame, width: int, percent: int, seed: int = 0) -> DataFrame:
    """Components (node, component) of documents that share a part."""
    parts = texts.where("id IS NOT NULL").select("id", "text").mapInArrow(_parts(width, percent, seed), "part long, id long")
    first = F.first("id").over(Window.partitionBy("part").orderBy("id"))
    return connected_components(parts.select(F.col("id").alias("src"), first.alias("dst")))


def _with_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """``members`` with their texts.  Up to ``SENT_MEMBERS`` are sent to the texts, which then stay where they are."""
    small = members.count() <= SENT_MEMBERS
    return texts.join(F.broadcast(members) if small else members, "id")


def _cut_large_families(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``members`` (id, family, weight) with families of many tasks cut by other hashes, for as long as that helps."""
    before, seed = None, 0
    while True:
        large = members.groupBy("family").agg(F.sum("weight").alias("total")).where(F.col("total") > CUT_TASKS * TASK_SHINGLES)
        inside = members.join(large, "family", "left_semi").checkpoint()
        count = inside.count()
        if count == 0 or before and count > 0.9 * before:
            return members
        before, seed = count, seed + 1
        met = _met(_with_texts(inside.select("id").distinct(), texts), width, percent, seed)
        again = inside.join(met, inside["id"] == met["node"])
        names = again.groupBy("family", "component").agg(F.min("id").alias("name"))
        cut = again.join(names, ["family", "component"]).select("id", F.col("name").alias("family"), "weight")
        members = members.join(large, "family", "left_anti").select("id", "family", "weight").unionByName(cut).checkpoint()


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (``id_col``, n_shingles, component_id), one for each row of ``docs``.

    ``component_id`` is the smallest id reachable through links, its own included.
    Texts that are null, empty or without words have no shingles and link with
    nothing.  Rows with a null id keep their shingle count and have a null component.
    Where an id repeats, its rows stand for one document with several texts.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = texts.mapInArrow(_describe(width), "id long, n_shingles long, key1 long, key2 long").checkpoint()
    known = sets.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    family = _met(texts, width, percent)

    distinct = known.groupBy("key1", "key2").agg(F.min("id").alias("id"), F.max("n_shingles").alias("n_shingles"))
    members = distinct.join(family.select(F.col("node").alias("id"), F.col("component").alias("family")), "id").select(
        "id", "family", (F.col("n_shingles") + DOCUMENT_WEIGHT).alias("weight")).checkpoint()
    members = _cut_large_families(members, texts, width, percent)
    weights = members.groupBy("family").agg(F.count(F.lit(1)).alias("members"), F.sum("weight").alias("total")) \
        .where("members > 1").withColumn("blocks", F.ceil(F.col("total") * 2 / TASK_SHINGLES)).checkpoint()
    small = weights.where("blocks <= 2").agg(F.sum("total")).first()[0] or 0
    bins = max(1, -(-2 * small // TASK_SHINGLES))
    dealt = members.join(weights, "family")
    whole = dealt.where("blocks <= 2").select("id", "family", F.pmod(F.xxhash64("family"), F.lit(bins)).alias("task"), F.lit(-1).cast("long").alias("one"), F.lit(-1).cast("long").alias("two"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    crossed = dealt.where("blocks > 2").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .where("block <> other").select("id", "family", F.col("family").alias("task"), F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    links = _with_texts(whole.unionByName(crossed), texts).groupBy("task", "one", "two").applyInArrow(_compare(width, percent), "src long, dst long")
    component = connected_components(links)

    copies = known.groupBy("key1", "key2").agg(F.min("id").alias("first"))
    found = copies.join(component, copies["first"] == component["node"], "left").select("key1", "key2", F.coalesce("component", "first").alias("component_id"))
    own = F.when(F.col("n_shingles") == 0, F.col("id")).when(F.col("id").isNotNull(), F.col("component_id"))
    return sets.select("id", "n_shingles", "key1", "key2").join(found, ["key1", "key2"], "left").select(
        F.col("id").alias(id_col), "n_shingles", own.alias("component_id"))


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id.

    Rows with a null id take part as well: each text among them is a document of its own,
    and gives way to documents with an id.  Rows alike in id and text are kept once; where
    an id has several texts, they stay or go together.
    """
    # Set apart from ordinary ids by being larger, and the same whenever the row is read.
    own = F.xxhash64(text_col).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    keyed = docs.withColumn("__key", F.coalesce(F.col(id_col).cast("long"), own))
    groups = jaccard_components(keyed, width, percent, "__key", text_col)
    kept = groups.where("__key = component_id").groupBy("__key").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    single = keyed.join(kept.where("rows = 1"), "__key", "left_semi")
    # Only rows that share a key are compared with each other, so other texts stay in place.
    repeated = keyed.join(kept.where("rows > 1"), "__key", "left_semi").dropDuplicates(["__key", text_col])
    return single.unionByName(repeated).drop("__key")
