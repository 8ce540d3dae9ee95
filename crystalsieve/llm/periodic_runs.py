"""Stretches of text that repeat themselves, as models in a loop write them.

A run is a stretch of consecutive words with a smallest period that neither neighbouring
word continues, at least two periods long.  Runs are found among maximal pairs: two
places from which the same words follow, with different words before and after.  If the
places are no further apart than the words they share, the pair spans a run exactly, so
nothing has to be extended.

The suffixes of a document that share words form a tree of LCP intervals, which is walked
from the bottom up.  An interval holds the places where its words begin, in order, each
in the class of its left word.  When two parts of an interval are joined, places of
different classes pair up.  A run's second period begins at the next such place after its
start (a place between them would give it a smaller period), so it is enough to pair
neighbours, and the walk takes little more than linear time.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from crystalsieve.llm.arrow_text import slices, utf8_buffer

#: Words that a run has at least.
MIN_WORDS = 12
RUN_TYPE = ArrayType(StructType().add("start", "long").add("length", "long").add("period", "long"))

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True


class Words:
    """The words of many texts: ``letters`` holds their bytes, ``size`` the length of each, ``first`` each text's first word."""

    def __init__(self, texts: pa.Array):
        data, at = utf8_buffer(texts)
        letter = ~_IS_SPACE[data]
        begins = letter.copy()
        begins[1:] &= ~letter[:-1]
        starts = at[:-1][at[:-1] < at[1:]]
        begins[starts] = letter[starts]
        self.letters = data[letter]
        begins = np.flatnonzero(begins)
        before = np.concatenate([[0], np.cumsum(letter)])
        self.size = np.diff(np.append(before[begins], len(self.letters)))
        self.first = np.searchsorted(begins, at)

    def numbers(self) -> np.ndarray:
        """A number for each word, the same for equal words of one text only, with a unique one around every text."""
        offsets = np.concatenate([[0], np.cumsum(self.size)]).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_binary(), len(self.size), [None, pa.py_buffer(offsets), pa.py_buffer(self.letters)])
        codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        out = -1 - np.arange(len(codes) + len(self.first))
        out[np.arange(len(codes)) + text + 1] = text * (codes.max(initial=0) + 1) + codes
        return out

    def joined(self, kept: np.ndarray) -> pa.Array:
        """Each text's kept words with one space between them."""
        size, letters = self.size[kept], self.letters[np.repeat(kept, self.size)]
        out = np.full(len(letters) + len(size), 32, np.uint8)
        out[np.arange(len(letters)) + np.repeat(np.arange(len(size)), size)] = letters
        count = np.concatenate([[0], np.cumsum(kept)])[self.first]
        ends = np.concatenate([[0], np.cumsum(size + 1)])[count]
        last = ends[1:][np.diff(count) > 0] - 1  # the space after a text's last word
        offsets = ends - np.searchsorted(last, ends)
        return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.delete(out, last))])


def shared_suffixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that begin like another one, in lexical order, and how many words each shares with the one before.

    Numbers below ``least`` are given as 0.  Suffixes are ranked by their first words, of
    which each round doubles the number; those that are alone in their class are done.
    """
    count = len(words)
    rank, levels, width = np.zeros(count, np.int64), [], 1
    open_, following = np.arange(count), words
    while len(open_):
        order = np.lexsort((following, rank[open_])) if width == 1 else np.argsort(rank[open_] * count + following)
        places, classes, next_ = open_[order], rank[open_][order], following[order]
        new_class, at = np.append(True, classes[1:] != classes[:-1]), np.arange(len(order))
        new = new_class | np.append(True, next_[1:] != next_[:-1])
        begin = lambda marks: np.maximum.accumulate(np.where(marks, at, 0))
        rank = rank.copy()
        rank[places] = classes + begin(new) - begin(new_class)
        levels.append(rank)
        open_ = places[~(new & np.append(new[1:], True))]
        if width <= least:
            repeated = open_
        following = rank[open_ + width]
        width *= 2
    order = repeated[np.argsort(rank[repeated])]
    a, b, shared = order[:-1], order[1:], np.zeros(max(0, len(order) - 1), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        shared += (levels[level][a + shared] == levels[level][b + shared]) * (1 << level)
    return order, np.append(0, np.where(shared >= least, shared, 0))[:len(order)]


def maximal_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, end, period) of every run in ``words``, by start and then period; a unique number must come first and last."""
    order, shared = shared_suffixes(words, -(-min_words // 2))
    left = np.append(words[-1:], words[:-1]).tolist()
    found: dict[tuple[int, int], int] = {}
    parts: list[list[int]] = []
    seams: list[int] = []

    def join(length: int) -> None:
        small, large = parts.pop(), parts.pop()
        if len(small) > len(large):
            small, large = large, small
        for place in small:
            k = bisect(large, place)
            for other in large[max(0, k - 1):k + 1]:
                start, period = min(place, other), abs(place - other)
                if period <= length and period + length >= min_words and left[place] != left[other]:
                    span = start, start + period + length
                    found[span] = min(period, found.get(span, period))
        if len(small) < 16:
            for place in small:
                insort(large, place)
        else:
            large += small
            large.sort()
        parts.append(large)

    for place, length in zip(order.tolist(), shared.tolist()):
        while seams and seams[-1] >= length:
            join(seams.pop())
        if length:
            seams.append(length)
        else:
            parts.clear()
        parts.append([place])
    while seams:
        join(seams.pop())
    return sorted(((start, end, period) for (start, end), period in found.items()), key=lambda run: (run[0], run[2]))


def find_runs(docs: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without ``text_col``, plus runs and collapsed.

    ``runs`` lists every run of at least ``min_words`` words as (start, length, period), in
    words from 0, by start and then period.  ``collapsed`` is the text with only the first
    period of every run left, its words separated by one space.  Words are what ASCII
    white space separates.  A null or empty text has no runs and an empty ``collapsed``.
    Columns of ``docs`` with those names are replaced; ids may be null or repeat.
    """
    added = StructType().add("runs", RUN_TYPE).add("collapsed", "string")
    keys: list[StructField] = [f for f in docs.schema.fields if f.name not in (text_col, *added.names)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            words = Words(batch.column(text_col))
            kept, runs = np.ones(len(words.size), bool), [[] for _ in range(batch.num_rows)]
            found = maximal_runs(words.numbers(), min_words)
            bounds = words.first + np.arange(len(words.first))  # the unique number before each text
            for (start, end, period), text in zip(found, np.searchsorted(bounds, [s for s, _, _ in found]) - 1):
                kept[start + period - text - 1:end - text - 1] = False
                runs[text].append({"start": start - int(bounds[text]) - 1, "length": end - start, "period": period})
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in keys],
                 pa.array(runs, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))), words.joined(kept).cast(pa.string())],
                names=[*[f.name for f in keys], *added.names])
    return docs.select(*[F.col(f"`{f.name}`") for f in keys], F.col(text_col)).mapInArrow(run, StructType([*keys, *added.fields]))
