"""Pack tokenised documents into sequences of fixed length with a grouping genetic algorithm.

Documents are dealt into shards.  In a shard, several islands each breed packings: a
crossover injects whole well-filled sequences of one packing into another, removes the
sequences that hold the same documents twice, and puts displaced documents where they
fit best.  After every epoch each island's best packing migrates to the next island.  A
shard is finished when its packing needs no more sequences than its tokens do.

The emptiest sequence of every shard is taken apart at the end and packed together
with those of the other shards, so dealing out costs next to nothing.
"""

from __future__ import annotations

import json
import os
import string
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crystalsieve.llm.arrow_text import slices, utf8_buffer
from crystalsieve.llm.byte_bpe import _NONE, PairMerger
from crystalsieve.llm.part_cache import PartCache
from crystalsieve.session import checkpoint_root

SEQUENCE_TOKENS, SEPARATOR_ID = 4096, 1
#: Text that is encoded at once: each distinct part of it is looked up once.
SLICE_BYTES = 1 << 23
#: Bytes of the longest words that are merged side by side, and how many words are at a time.
SHORT_WORD, WORDS_AT_ONCE = 24, 8192
#: Pieces of a shard, islands that work on it, packings on each, crossovers in an epoch, and epochs at most.
SHARD_PIECES, ISLANDS, POPULATION, CROSSOVERS, EPOCHS = 20_000, 3, 4, 12, 3

#: ASCII punctuation but for the apostrophe, which may begin a contraction.
_MARKS = string.punctuation.replace("'", "")

_TOKENIZERS: dict[int, WordTokens] = {}


def byte_signs() -> list[str]:
    """The printable sign that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class WordMerger(PairMerger):
    """Merges the bytes of short words side by side.

    Each word has a column with the rank of every pair of neighbours, so that one step takes
    the lowest of each column and merges it.
    """

    def __init__(self, pairs: dict[tuple[int, int], int], single: list[int], last: list[int]):
        super().__init__(pairs, single, last)
        first, second = np.repeat(self.single, 256), np.tile(self.single, 256)
        self.first_ranks, self.last_ranks = self._ranks(first, second), self._ranks(first, np.tile(self.last, 256))

    def _merge_columns(self, text: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids of each word) for words of at most ``SHORT_WORD`` bytes, but at least one."""
        count, width, column = len(start), int(length.max()), np.arange(len(start))
        # Row 0 and the rows behind a word hold no token (-1).  Arrays are flat: a row up is ``count`` places back.
        place = np.arange(width)[:, None]
        byte = text[np.minimum(start + place, len(text) - 1)].astype(np.int64)
        token = np.full((width + 2, count), -1)
        token[1:-1] = np.where(place < length, self.single[byte], -1)
        token[length, column] = self.last[byte[length - 1, column]]
        rank = np.full((width + 2, count), _NONE)
        pair = byte[:-1] << 8 | byte[1:]
        rank[1:-2] = np.where(place[1:] < length - 1, self.first_ranks[pair], np.where(place[1:] < length, self.last_ranks[pair], _NONE))
        key = np.where(rank == _NONE, _NONE, rank << 8 | np.arange(width + 2)[:, None])
        after = np.arange(token.size) + count
        before = after - 2 * count
        flat, keys = token.reshape(-1), key.reshape(-1)
        while True:
            best = key.min(axis=0)
            live = np.flatnonzero(best != _NONE)
            if not len(live):
                break
            best = best[live]
            row = best & 255
            at, joined = row * count + live, best >> 8
            gone = after[at]
            follower, left = after[gone], before[at]
            flat[at], flat[gone], keys[gone] = joined, -1, _NONE
            after[at], before[follower] = follower, at
            ranks = self._ranks(np.concatenate([joined, flat[left]]), np.concatenate([flat[follower], joined]))
            right, behind = ranks[:len(live)], ranks[len(live):]
            keys[at] = np.where(right == _NONE, _NONE, right << 8 | row)
            keys[left] = np.where(behind == _NONE, _NONE, behind << 8 | left // count)
        kept = token.T >= 0
        return token.T[kept], kept.sum(axis=1)

    def encode_column(self, words: pa.Array) -> pa.Array:
        """Ids of each word as little-endian unsigned 32-bit integers; an empty word has none."""
        text, at = utf8_buffer(words)
        length = np.diff(at)
        order = np.argsort(length, kind="stable")
        order = order[np.searchsorted(length[order], 1):]
        short = order[:np.searchsorted(length[order], SHORT_WORD, "right")]
        found, sizes = [np.zeros(0, np.int64)], np.zeros(len(words), np.int64)
        for k in range(0, len(short), WORDS_AT_ONCE):
            some = short[k:k + WORDS_AT_ONCE]
            ids, sizes[some] = self._merge_columns(text, at[some], length[some])
            found.append(ids)
        long = order[len(short):]
        matches = [text[at[i]:at[i + 1]].tobytes() for i in long.tolist()]
        merged = self.encode(matches)
        found += [np.frombuffer(merged[m], "<u4") for m in matches]
        sizes[long] = [len(merged[m]) // 4 for m in matches]
        by_length = binary_column(np.concatenate(found).astype("<u4").view(np.uint8), 4 * sizes[order])
        places = np.zeros(len(words), np.int64)
        places[order] = np.arange(len(order))
        return by_length.take(pa.array(places, mask=length == 0)).fill_null(b"")


def binary_column(data: np.ndarray, sizes: np.ndarray, kind: pa.DataType = pa.binary()) -> pa.Array:
    """A column of values that lie one after the other in ``data``."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(kind, len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])


class WordTokens:
    """Ids of texts by a tokenizer that lower-cases and drops white space.

    Each distinct part between white space is encoded once in a call.  Most are a plain word,
    whose bytes are merged side by side, with punctuation after it, which is always a token
    of its own.  The tokenizer itself encodes whatever it would change or split first.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.others = PartCache(self._encode)

        model = json.loads(tokenizer)["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = {(vocabulary[a], vocabulary[b]): vocabulary[a + b] for a, b in reversed(merges)}
        assert sorted(pairs.values()) == sorted(vocabulary[a + b] for a, b in merges)
        signs = byte_signs()
        self.merger = WordMerger(pairs, [vocabulary[c] for c in signs], [vocabulary[c + end] for c in signs])

    def _encode(self, parts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        words = pc.ascii_rtrim(parts, characters=_MARKS)
        # Some capitals turn into a letter and a mark, which belongs to the punctuation behind it.
        plain = pc.ascii_is_alpha(words).to_numpy(zero_copy_only=False).copy()
        accented = np.flatnonzero(pc.invert(pc.string_is_ascii(words)))
        plain[accented] = [w.isalpha() and w == w.lower() and unicodedata.is_normalized("NFC", w)
                           for w in words.take(pa.array(accented)).to_numpy(zero_copy_only=False).tolist()]
        words = pc.if_else(pa.array(plain), words, "").dictionary_encode()
        text, at = utf8_buffer(parts)
        total, head = np.diff(at), pc.binary_length(words.dictionary).to_numpy()[words.indices.to_numpy()]
        behind = np.repeat(np.tile([False, True], len(parts)), np.column_stack([head, total - head]).ravel())
        others = binary_column(text[behind], total - head, pa.string()).dictionary_encode()
        ids = pa.array(self.others.each(others.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.binary())
        return pc.binary_join_element_wise(self.merger.encode_column(words.dictionary).take(words.indices), ids.take(others.indices), b"")

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null counts as an empty text."""
        lower = pc.ascii_lower(texts.fill_null(""))  # A-Z only: the tokenizer does the rest
        split = pc.ascii_split_whitespace(lower)
        parts = split.values.dictionary_encode()
        # Wide offsets: the ids of one very long text may need more than 2 GB.
        ids = self._encode_parts(parts.dictionary).cast(pa.large_binary()).take(parts.indices)
        _, at, joined = ids.buffers()
        ends = np.frombuffer(at, np.int64)[split.offsets.to_numpy()].tolist()
        return [joined[a:b].to_pybytes() if b > a else b"" for a, b in zip(ends, ends[1:])]


def tokenised_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, piece, start, length, ids_crc32): every document's ids and a separator, cut at ``capacity``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    separator = np.array([SEPARATOR_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _TOKENIZERS:
            _TOKENIZERS.clear()
            _TOKENIZERS[key] = WordTokens(shared.value)
        for batch in slices(batches, "text", SLICE_BYTES):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), _TOKENIZERS[key].encode(batch.column("text"))):
                ids += separator
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(assigned: np.ndarray, lengths: np.ndarray, pieces: np.ndarray, capacity: int) -> np.ndarray:
    """``assigned`` (the sequence of each piece, -1 for none) with ``pieces`` put, in order, where the least room is left."""
    out = assigned.copy()
    placed = out >= 0
    load = np.bincount(out[placed], lengths[placed]).astype(np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_ = 0  # bit r is set if a sequence has room for exactly r more tokens
    for sequence, free in enumerate((capacity - load).tolist()):
        if free < capacity:
            room[free].append(sequence)
            open_ |= 1 << free
    new = len(load)
    for piece, size in zip(pieces.tolist(), lengths[pieces].tolist()):
        fitting = open_ >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            sequence = room[free].pop()
            if not room[free]:
                open_ ^= 1 << free
        else:
            free, sequence, new = capacity, new, new + 1
        out[piece] = sequence
        room[free - size].append(sequence)
        open_ |= 1 << free - size
    return np.unique(out, return_inverse=True)[1]


def crossover(receiver: np.ndarray, donor: np.ndarray, lengths: np.ndarray, capacity: int, random: np.random.Generator) -> np.ndarray:
    """``receiver`` with about half of ``donor``'s fullest sequences in place of those that hold the same pieces."""
    load = np.bincount(donor, lengths)
    good = (load >= np.quantile(load, 0.5)) & (random.random(len(load)) < 0.5)
    injected = good[donor]
    broken = np.zeros(receiver.max() + 1, bool)
    broken[receiver[injected]] = True
    child = np.where(injected, donor + len(broken), receiver)
    displaced = np.flatnonzero(broken[receiver] & ~injected)
    child[displaced] = -1
    kept = child >= 0
    child[kept] = np.unique(child[kept], return_inverse=True)[1]
    return best_fit(child, lengths, displaced[np.argsort(-lengths[displaced], kind="stable")], capacity)


def evolve(lengths: np.ndarray, packings: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """The best packing after an epoch on one island; ``packings`` are the ones that it starts from."""
    random = np.random.default_rng(seed)
    bound = -(-int(lengths.sum()) // capacity)
    empty, population = np.full(len(lengths), -1), list(packings)
    fitness = lambda p: (p.max() + 1, -float((np.bincount(p, lengths) ** 2).sum()))
    while len(population) < POPULATION:
        noise = 1 if not population and seed == 0 else random.uniform(0.9, 1.1, len(lengths))
        population.append(best_fit(empty, lengths, np.argsort(-lengths * noise, kind="stable"), capacity))
        if population[-1].max() < bound:
            return population[-1]
    for _ in range(CROSSOVERS):
        population.sort(key=fitness)
        if population[0].max() < bound:
            break
        a, b = random.choice(len(population), 2, replace=False)
        child = crossover(population[a], population[b], lengths, capacity, random)
        if fitness(child) < fitness(population[-1]):
            population[-1] = child
    return min(population, key=fitness)


def _pack_shards(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (with a column shard) plus sequence, numbered from 0 in each shard."""
    state = pieces.groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("doc_id", "piece", "length"))).alias("all")) \
        .select("shard", F.col("all.length").alias("lengths"), F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                F.array().cast("array<binary>").alias("packings"))

    def epoch(number: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    shard, lengths, island, packings = (batch.column(c)[row] for c in ("shard", "lengths", "island", "packings"))
                    sizes = lengths.values.to_numpy(zero_copy_only=False)
                    best = evolve(sizes, [np.frombuffer(p, np.int64) for p in packings.as_py()], capacity, number * ISLANDS + island.as_py())
                    yield pa.RecordBatch.from_pylist([{
                        "shard": shard.as_py(), "lengths": sizes, "island": island.as_py(), "best": best.tobytes(), "used": int(best.max()) + 1,
                        "done": int(best.max()) < -(-int(sizes.sum()) // capacity)}], schema=pa.schema([
                            ("shard", pa.int64()), ("lengths", pa.list_(pa.int64())), ("island", pa.int32()), ("best", pa.binary()), ("used", pa.int64()), ("done", pa.bool_())]))
        return run

    finished = []
    for number in range(EPOCHS):
        state = state.repartition("shard", "island").mapInArrow(
            epoch(number), "shard long, lengths array<long>, island int, best binary, used long, done boolean").checkpoint()
        left = state.groupBy("shard").agg(F.max("done").alias("finished")).withColumn("finished", F.col("finished") | F.lit(number == EPOCHS - 1))
        judged = state.join(left, "shard")
        finished.append(judged.where("finished").groupBy("shard").agg(F.min_by("best", F.struct("used", "island")).alias("best")))
        open_ = judged.where("NOT finished")
        if number == EPOCHS - 1 or open_.isEmpty():
            break
        migrants = open_.select("shard", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("best").alias("migrant"))
        state = open_.join(migrants, ["shard", "island"]).select("shard", "lengths", "island", F.array("best", "migrant").alias("packings"))
    best = finished[0]
    for more in finished[1:]:
        best = best.unionByName(more)

    def number_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, packing in zip(batch.column("shard").to_pylist(), batch.column("best").to_pylist()):
                sequence = np.frombuffer(packing, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(sequence), shard)), pa.array(np.arange(1, len(sequence) + 1)), pa.array(sequence)], names=["shard", "place", "sequence"])

    from pyspark.sql.window import Window
    placed = pieces.withColumn("place", F.row_number().over(Window.partitionBy("shard").orderBy("doc_id", "piece", "length")).cast("long"))
    return placed.join(best.mapInArrow(number_pieces, "shard long, place long, sequence long"), ["shard", "place"]).drop("place")


def pack_sequences(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, piece, start, length, ids_crc32, sequence_id, offset), one for each piece of a document.

    ``tokenizer`` is the content of a tokenizer file.  A document's tokens are its ids and
    a separator, so an empty or null text has one.  Only documents of more than
    ``capacity`` tokens are cut.  ``offset`` is the piece's place in its sequence, without gaps.
    """
    from pyspark.sql.window import Window
    checkpoint_root(docs.sparkSession)
    pieces = tokenised_pieces(docs, tokenizer, capacity, id_col, text_col).checkpoint()
    shards = max(1, -(-pieces.count() // SHARD_PIECES))
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    packed = _pack_shards(dealt, capacity)
    if shards > 1:
        packed = packed.checkpoint()
        loads = packed.groupBy("shard", "sequence").agg(F.sum("length").alias("load"))
        emptiest = loads.groupBy("shard").agg(F.min_by("sequence", F.struct("load", "sequence")).alias("sequence"))
        again = packed.join(emptiest, ["shard", "sequence"], "left_semi").withColumn("shard", -1 - F.floor(F.col("shard") / 256)).drop("sequence")
        packed = packed.join(emptiest, ["shard", "sequence"], "left_anti").unionByName(_pack_shards(again, capacity))
    before = Window.partitionBy("shard", "sequence").orderBy("doc_id", "piece").rowsBetween(Window.unboundedPreceding, -1)
    return packed.select(
        F.col("doc_id").alias(id_col), "piece", "start", "length", "ids_crc32",
        (F.col("shard") * F.lit(1 << 32) + F.col("sequence")).alias("sequence_id"), F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
