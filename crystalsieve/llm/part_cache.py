"""Encode long texts through a bounded cache of the parts between spaces."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import accumulate, chain, repeat

#: Encoded parts that one Python worker keeps; it starts afresh when they are exceeded.
CACHED_PARTS = 600_000
_NEW = object()


class PartCache:
    """Maps the parts of texts to encoded bytes, encoding each new part once.

    ``encode`` takes a list of parts and returns the bytes of each, or None for parts
    that can't be encoded on their own.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes | None]], limit: int = CACHED_PARTS):
        self.encode, self.limit, self.known = encode, limit, {}

    def each(self, parts: list[str]) -> list[bytes | None]:
        """The bytes of each part."""
        known = self.known
        found = list(map(known.get, parts, repeat(_NEW)))
        if _NEW in found:
            new = {p for p, ids in zip(parts, found) if ids is _NEW}
            if len(known) + len(new) > self.limit:
                known.clear()
            encoded = dict(zip(new, self.encode(list(new))))
            known.update(encoded)
            found = [encoded[p] if ids is _NEW else ids for p, ids in zip(parts, found)]
        return found

    def joined(self, texts: list[list[str]]) -> list[bytes | None]:
        """The bytes of each list of parts; None where one of them can't be encoded alone."""
        found, ends = self.each(list(chain.from_iterable(texts))), list(accumulate(map(len, texts), initial=0))
        rows = [found[a:b] for a, b in zip(ends, ends[1:])]
        return [None if None in ids else b"".join(ids) for ids in rows]
