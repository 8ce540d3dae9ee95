"""Language identification with bit-sliced Bloom filters of n-grams.

One table of bit masks holds a Bloom filter for every language: bit l of each mask
belongs to language l.  Looking up an n-gram combines a few masks with AND, which
returns all languages that contain the n-gram at once.  A text's hits are counted per
language, corrected for the filter's false positives, and the best share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from crystalsieve.llm.arrow_text import slices, utf8_buffer

#: Bytes in an n-gram.
NGRAM = 5
#: Labelled texts that each language is learned from, about, where it has more, and n-grams kept for each.
TRAINING_TEXTS, LANGUAGE_NGRAMS = 8_000, 30_000
#: An n-gram is left out of a language if another one uses it so many times as often.
FOREIGN = 5
#: N-grams added to a language's total where it is that other one: a few texts say little about how often it uses a word.
FEW_NGRAMS = 20_000
#: Masks in the table, masks looked up for an n-gram, and languages that one mask holds.
MASKS, LOOKUPS, PLANE = 1 << 18, 3, 64
UNKNOWN = "und"

_LETTER = np.zeros(256, bool)
_LETTER[list(range(97, 123)) + list(range(128, 256))] = True


def ngrams(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(packed n-grams of lower-cased texts, the text that each belongs to).

    Runs of ASCII characters other than letters count as one space; every text
    begins and ends with one, so that short words have n-grams too.
    """
    docs = len(offsets) - 1
    padded = np.full(len(text) + NGRAM * docs, 32, np.uint8)
    place = np.arange(len(text)) + np.repeat(np.arange(docs) * NGRAM + 1, np.diff(offsets))
    padded[place] = np.where(_LETTER[text], text, 32)
    doc = np.repeat(np.arange(docs), np.diff(offsets) + NGRAM)
    keep = padded != 32
    keep[1:] |= padded[:-1] != 32
    if docs:
        first = offsets[:-1] + np.arange(docs) * NGRAM
        keep[first] = True
        # Room for the last word of each text: a window may reach over its end.
        for j in range(1, NGRAM - 1):
            keep[first + np.diff(offsets) + NGRAM - j] = True
    padded, doc = padded[keep].astype(np.uint64), doc[keep]
    n = max(0, len(padded) - NGRAM + 1)
    packed = np.zeros(n, np.uint64)
    for j in range(NGRAM):
        packed |= padded[j:j + n] << np.uint64(8 * j)
    inside = (doc[:n] == doc[NGRAM - 1:]) & (padded[1:n + 1] != 32) if n else np.zeros(0, bool)
    return packed[inside], doc[:n][inside]


def positions(packed: np.ndarray) -> Iterator[np.ndarray]:
    """The places of an n-gram in the table of masks, one array for each lookup."""
    mixed = packed * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    for j in range(LOOKUPS):
        yield (mixed >> np.uint64(10 + 18 * j) & np.uint64(MASKS - 1)).astype(np.int64)


@dataclass
class LanguageFilters:
    """``masks[plane, position]``: which of up to 64 languages set the position."""

    languages: list[str]
    masks: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        """``grams``: packed n-grams by language, the most frequent language first."""
        masks = np.zeros((max(1, -(-len(grams) // PLANE)), MASKS), np.uint64)
        for i, packed in enumerate(grams.values()):
            for at in positions(packed):
                masks[i // PLANE, np.unique(at)] |= np.uint64(1 << i % PLANE)
        return cls(list(grams), masks)

    def shares(self, text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text and language the share of n-grams that the language contains, false positives taken off."""
        docs = len(offsets) - 1
        packed, doc = ngrams(text, offsets)
        total = np.maximum(np.bincount(doc, minlength=docs), 1)
        out = np.zeros((docs, len(self.languages)))
        for plane, table in enumerate(self.masks):
            found = np.full(len(packed), ~np.uint64(0))
            for at in positions(packed):
                found &= table[at]
            for i in range(plane * PLANE, min(len(self.languages), (plane + 1) * PLANE)):
                bit = np.uint64(i % PLANE)
                wrong = ((table >> bit & np.uint64(1)).mean()) ** LOOKUPS
                hits = np.bincount(doc[(found >> bit & np.uint64(1)) == 1], minlength=docs) / total
                out[:, i] = np.clip((hits - wrong) / (1 - wrong), 0, 1)
        return out


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageFilters:
    """Learn the filters from rows with a text and a language.

    Every language with a labelled text is learned, however rare.  Where one has more than
    ``TRAINING_TEXTS``, about as many are read: those with the smallest hashed ids.  Each
    language keeps its ``LANGUAGE_NGRAMS`` most frequent n-grams.
    """
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("rank"))
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"), F.min("rank").alias("first")).orderBy(F.desc("texts"), "lang").collect()
    if not sizes:
        return LanguageFilters.build({})
    # Hashes are spread evenly, so a part of their range holds the same part of a language's texts.
    last = [(r["lang"], max(r["first"], min(1 << 64, (TRAINING_TEXTS << 64) // r["texts"]) - (1 << 63) - 1)) for r in sizes]
    sample = usable.join(F.broadcast(labelled.sparkSession.createDataFrame(last, "lang string, last long")), "lang").where("rank <= last")

    def count(batches):
        for batch in slices(batches, "text"):
            languages = batch.column("lang").dictionary_encode()
            packed, doc = ngrams(*utf8_buffer(pc.utf8_lower(batch.column("text"))))
            kind = languages.indices.to_numpy(zero_copy_only=False)[doc]
            for i, name in enumerate(languages.dictionary.to_pylist()):
                gram, n = np.unique(packed[kind == i], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(gram), pa.string()), pa.array(gram.view(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    counts = sample.select("text", "lang") \
        .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # Stray passages in other languages leave n-grams behind: drop those far more frequent elsewhere.
    rates = counts.withColumn("total", F.sum("n").over(Window.partitionBy("lang")))
    most = F.max(F.col("n") / (F.col("total") + FEW_NGRAMS)).over(Window.partitionBy("gram"))
    typical = rates.withColumn("most", most).where(F.col("n") / F.col("total") * FOREIGN >= F.col("most"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= LANGUAGE_NGRAMS).toPandas()
    grams = {x: rows.to_numpy(np.int64).view(np.uint64) for x, rows in top.groupby("lang")["gram"]}
    return LanguageFilters.build({r["lang"]: grams[r["lang"]] for r in sizes if r["lang"] in grams})


def identify(docs: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """``docs`` without ``text_col``, plus lang_pred, score and known_share for the whole text.

    Columns of ``docs`` with those names are replaced.
    ``lang_pred`` is ``und`` with score 0 if the text is null or has no letter, and the
    most frequent language with score 0 if no n-gram is known.  ``score`` is the winner's part
    of all languages' shares, ``known_share`` the part of the text's n-grams that it contains.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(filters)
    found = StructType().add("lang_pred", "string").add("score", "double").add("known_share", "double")
    keys = [f for f in docs.schema.fields if f.name not in (text_col, *found.names)]

    def run(batches):
        filters = shared.value
        names = np.array([*filters.languages, UNKNOWN], object)
        for batch in slices(batches, text_col):
            text = batch.column(text_col)
            letters = pc.match_substring_regex(text, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
            best, score, share = np.full(len(text), len(names) - 1), np.zeros(len(text)), np.zeros(len(text))
            if filters.languages:
                shares = filters.shares(*utf8_buffer(pc.utf8_lower(text)))
                best = np.where(letters, shares.argmax(axis=1), best)
                share = np.where(letters, shares.max(axis=1), 0)
                weight = shares ** 2  # sets the winner off from languages that share common n-grams
                score = share ** 2 / np.maximum(weight.sum(axis=1), 1e-12)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in keys], pa.array(names[best], pa.string()), pa.array(score), pa.array(share)],
                names=[*[f.name for f in keys], *found.names])

    return docs.mapInArrow(run, StructType([*keys, *found.fields]))


def keep_identified(docs: DataFrame, filters: LanguageFilters, least_share: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in a learned language, unchanged.

    Texts without a letter go, and those of whose n-grams no language contains ``least_share``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches):
        for batch in slices(batches, text_col):
            text = batch.column(text_col)
            letters = pc.match_substring_regex(text, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
            shares = shared.value.shares(*utf8_buffer(pc.utf8_lower(text)))
            yield batch.filter(pa.array(letters & (shares.max(axis=1, initial=0) >= least_share)))
    return docs.mapInArrow(run, docs.schema)
