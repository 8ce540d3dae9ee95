"""Sets of word shingles as sorted 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20250801)
_ODD = np.uint64(1)
_LETTER = _RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64) << _ODD | _ODD
_WORD = _RANDOM.integers(0, 1 << 63, 64, dtype=np.uint64) << _ODD | _ODD
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finalizer: every input bit affects every output bit."""
    x = x + np.uint64((seed * _BASE + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, words in each text).

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    """
    n = len(text)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    inner = ~_SPACE[text]
    fresh = np.zeros(n + 1, bool)
    fresh[offsets] = True
    start = inner & fresh[:-1]
    start[1:] |= inner[1:] & ~inner[:-1]
    end = inner & fresh[1:]
    end[:-1] |= inner[:-1] & ~inner[1:]
    first, last = np.flatnonzero(start), np.flatnonzero(end) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_LETTER[_LOWER[text]] * _powers(_BASE, n)[:n], out=total[1:])
    words = (total[last] - total[first]) * _powers(_INVERSE, n)[first]
    return mix(words, 1), np.diff(np.searchsorted(first, offsets))


def shingle_sets(text: np.ndarray, offsets: np.ndarray, width: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(distinct shingle hashes of each text, sorted within it; offsets of the texts).

    A shingle is ``width`` successive words.  A text with fewer words has its
    whole sequence as the only shingle; one without words has none.  Another ``seed``
    gives the same sets with other hashes.
    """
    words, counts = word_hashes(text, offsets)
    docs = len(counts)
    begin = np.concatenate([[0], np.cumsum(counts)])
    full = max(0, len(words) - width + 1)
    rolled = np.zeros(full, np.uint64)
    for j in range(width):
        rolled += words[j:j + full] * _WORD[j]
    per = np.where(counts == 0, 0, np.maximum(1, counts - width + 1))
    at = np.concatenate([[0], np.cumsum(per)])
    doc = np.repeat(np.arange(docs), per)
    source = np.arange(at[-1]) - at[:-1][doc] + begin[:-1][doc]
    short = np.flatnonzero((counts > 0) & (counts < width))
    keep = counts[doc] >= width
    out = np.zeros(at[-1], np.uint64)
    out[keep] = rolled[source[keep]]
    for d in short:
        w = words[begin[d]:begin[d + 1]]
        out[at[d]] = (w * _WORD[:len(w)]).sum() + np.uint64(len(w))
    out = mix(out, 100 + seed)
    for d in np.flatnonzero(per > 1):
        out[at[d]:at[d + 1]].sort()
    fresh = np.ones(len(out), bool)
    fresh[1:] = (out[1:] != out[:-1]) | (doc[1:] != doc[:-1])
    sizes = np.bincount(doc[fresh], minlength=docs)
    return out[fresh], np.concatenate([[0], np.cumsum(sizes)])
