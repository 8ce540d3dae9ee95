"""Byte-level BPE with segment trees over byte positions.

A segment tree over the positions of a match stores the leftmost pair of lowest rank at
its root.  A merge joins that pair and updates three leaves: the merged pair's, its left
neighbour's and that of the position which went.  Trees of many short matches are held
side by side in arrays, so that one step merges a pair in each of them; where there are
few, as with very long matches, each has a tree of its own in plain lists.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from crystalsieve.llm.arrow_text import slices
from crystalsieve.llm.part_cache import PartCache

#: Unicode white space, spelled out because libraries differ over control characters.
_S = r"\t-\r \x85\xa0  -     　"
#: Contractions, then words, numbers and symbols with the space before them, then white space.
SPLIT_PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_S}\p{{L}}\p{{N}}]+|[{_S}]+(?![^{_S}])|[{_S}]+"
#: Positions in the trees that are processed side by side.
TREE_POSITIONS = 1 << 20
#: Matches of about one length from which on trees are held side by side.
SIDE_BY_SIDE = 24
_NONE = int(np.iinfo(np.int64).max)


def read_ranks(text: str) -> list[bytes]:
    """Tokens in order of rank from the lines ``<base64> <rank>`` of a rank file."""
    pairs = [line.split() for line in text.splitlines() if line]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PairMerger:
    """Merges the bytes of many short strings into tokens.

    ``pairs`` maps two tokens to the one that joins them; the lowest result is merged
    first.  ``single`` has the token of each byte, and ``last`` that of a final byte.
    """

    def __init__(self, pairs: dict[tuple[int, int], int], single: list[int], last: list[int] | None = None):
        merges = {left << 20 | right: token for (left, right), token in pairs.items()}
        self.merges = merges
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[p] for p in self.pairs.tolist()], np.int64)
        self.single, self.last = np.array(single, np.int64), np.array(last or single, np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, or ``_NONE``; -1 stands for no token."""
        pair = left << 20 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.merged[at], _NONE)

    def _merge(self, matches: list[bytes], width: int) -> list[bytes]:
        """Encode matches of at most ``width`` bytes, a power of two."""
        count = len(matches)
        lengths = np.fromiter(map(len, matches), np.int64, count)
        column = np.arange(count)
        place = np.arange(width)[:, None]
        token = np.full((width, count), -1, np.int64)
        token.T[place.T < lengths[:, None]] = self.single[np.frombuffer(b"".join(matches), np.uint8)]
        token[lengths - 1, column] = self.last[[m[-1] for m in matches]]
        after = np.where(place + 1 < lengths, place + 1, -1)
        before = np.broadcast_to(place - 1, token.shape).copy()
        bits = max(1, width.bit_length())
        keyed = lambda rank, at: np.where(rank == _NONE, _NONE, rank << bits | at)
        tree = np.full((2 * width, count), _NONE)
        tree[width:2 * width - 1] = keyed(self._ranks(token[:-1], token[1:]), place[:-1])
        for node in range(width - 1, 0, -1):
            np.minimum(tree[2 * node], tree[2 * node + 1], out=tree[node])

        def update(at: np.ndarray, value: np.ndarray, c: np.ndarray) -> None:
            node = at + width
            tree[node, c] = value
            while node[0] > 1:
                node = node >> 1
                tree[node, c] = np.minimum(tree[2 * node, c], tree[2 * node + 1, c])

        live = column
        while len(live := live[tree[1, live] != _NONE]):
            best = tree[1, live]
            at = best & (1 << bits) - 1
            gone = after[at, live]
            token[at, live] = best >> bits
            token[gone, live] = -1
            follower = after[gone, live]
            after[at, live] = follower
            has = follower >= 0
            before[follower[has], live[has]] = at[has]
            update(gone, np.full(len(live), _NONE), live)
            update(at, keyed(self._ranks(token[at, live], np.where(has, token[follower, live], -1)), at), live)
            left = before[at, live]
            has = left >= 0
            if has.any():
                left, c = left[has], live[has]
                update(left, keyed(self._ranks(token[left, c], token[at[has], c]), left), c)
        kept = token.T >= 0
        ids = token.T[kept].astype("<u4").tobytes()
        ends = np.cumsum(kept.sum(axis=1)) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _merge_one(self, match: bytes, width: int) -> bytes:
        """Encode one match of at most ``width`` bytes, a power of two."""
        count, joined, bits = len(match), self.merges.get, width.bit_length()
        token = self.single[np.frombuffer(match, np.uint8)].tolist()
        token[-1] = int(self.last[match[-1]])
        after, before = [*range(1, count), -1], list(range(-1, count - 1))
        tree = [_NONE] * (2 * width)

        def key(at: int) -> int:
            rank = joined(token[at] << 20 | token[after[at]]) if after[at] >= 0 else None
            return _NONE if rank is None else rank << bits | at

        def update(at: int, value: int) -> None:
            node = at + width
            tree[node] = value
            while node > 1:
                low, node = min(tree[node], tree[node ^ 1]), node >> 1
                if tree[node] == low:
                    break
                tree[node] = low

        tree[width:width + count] = map(key, range(count))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != _NONE:
            at = tree[1] & (1 << bits) - 1
            token[at], gone = tree[1] >> bits, after[at]
            after[at], token[gone] = after[gone], -1
            if after[at] >= 0:
                before[after[at]] = at
            update(gone, _NONE)
            update(at, key(at))
            if before[at] >= 0:
                update(before[at], key(before[at]))
        return np.array([t for t in token if t >= 0], "<u4").tobytes()

    def encode(self, matches: list[bytes]) -> dict[bytes, bytes]:
        """Ids of each match as little-endian unsigned 32-bit integers."""
        by_width: dict[int, list[bytes]] = {}
        for m in matches:
            by_width.setdefault(max(2, 1 << (len(m) - 1).bit_length()), []).append(m)
        out = {}
        for width, group in by_width.items():
            if len(group) < SIDE_BY_SIDE:
                out.update((m, self._merge_one(m, width)) for m in group)
                continue
            step = max(1, TREE_POSITIONS // width)
            for k in range(0, len(group), step):
                out.update(zip(group[k:k + step], self._merge(group[k:k + step], width)))
        return out


class BytePairEncoder:
    """Encodes texts to token ids and back."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        rank = {t: i for i, t in enumerate(tokens)}
        pairs = {(rank[t[:k]], rank[t[k:]]): i for i, t in enumerate(tokens) for k in range(1, len(t)) if t[:k] in rank and t[k:] in rank}
        self.merger = PairMerger(pairs, [rank[bytes([b])] for b in range(256)])
        self.split = regex.compile(SPLIT_PATTERN)
        self.cache = PartCache(self._encode_parts)

    def _encode_parts(self, parts: list[str]) -> list[bytes | None]:
        """Parts follow a single space.  Those with white space at an end depend on their neighbours."""
        alone = [bool(p) and not p[0].isspace() and not p[-1].isspace() for p in parts]
        found = [[m.encode() for m in self.split.findall(" " + p)] if ok else None for p, ok in zip(parts, alone)]
        ids = self.merger.encode(list({m for ms in found if ms for m in ms}))
        return [b"".join([ids[m] for m in ms]) if ms is not None else None for ms in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        parts = [t.split(" ") for t in texts]
        rest = self.cache.joined([p[1:] for p in parts])
        whole = [tail is None or p[0] == "" or p[0][-1].isspace() for p, tail in zip(parts, rest)]
        heads = [[m.encode() for m in self.split.findall(text if w else p[0])] for text, p, w in zip(texts, parts, whole)]
        ids = self.merger.encode(list(set().union(*heads)))
        return [b"".join([ids[m] for m in head]) + (b"" if w else tail) for head, tail, w in zip(heads, rest, whole)]

    def decode(self, ids: bytes) -> bytes:
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


_ENCODERS: dict[int, BytePairEncoder] = {}


def round_trip(docs: DataFrame, ranks: str, text_col: str = "text") -> DataFrame:
    """``docs`` without ``text_col``, plus the digests of its token ids and of the bytes decoded from them.

    ``ranks`` is the content of a rank file.  Adds n_tokens, ids_sha256 (of the ids as
    little-endian unsigned 32-bit integers) and decoded_sha256, replacing columns with those
    names.  A null text counts as empty, which has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    found = StructType().add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    keys = [f for f in docs.schema.fields if f.name not in (text_col, *found.names)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker runs many tasks: the tables and cached parts stay.
        key = hash(shared.value)
        if key not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[key] = BytePairEncoder(read_ranks(shared.value))
        encoder = _ENCODERS[key]
        for batch in slices(batches, text_col):
            ids = encoder.encode([t or "" for t in batch.column(text_col).to_pylist()])
            yield pa.RecordBatch.from_arrays([
                *[batch.column(f.name) for f in keys], pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                pa.array([hashlib.sha256(encoder.decode(x)).hexdigest() for x in ids], pa.string())],
                names=[*[f.name for f in keys], *found.names])
    return docs.mapInArrow(run, StructType([*keys, *found.fields]))
