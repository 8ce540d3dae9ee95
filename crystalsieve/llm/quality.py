"""Document quality from a byte-level convolutional network in numpy.

A document is cut into overlapping chunks that cover all of it.  Learned filters slide
over the bytes of each chunk, the strongest response of every filter is kept, a small
layer turns these into a score for the chunk, and the average over all chunks, weighted
by length, gives one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crystalsieve.llm.arrow_text import slices, utf8_buffer

#: Bytes of a chunk, and how far the next one begins after it.
CHUNK, STEP = 512, 480
#: Bytes under a filter, bytes it moves on, filters, and units of the layer above.
WINDOW, STRIDE, FILTERS, HIDDEN = 8, 4, 24, 16
#: Labelled documents to learn from at most, and chunks of each in one epoch; the next epoch takes others.
TRAINING_TEXTS, TRAINING_CHUNKS = 6_000, 8
EPOCHS, BATCH, RATE, DECAY = 12, 64, 0.01, 1e-4
_PAD = 256


def chunks(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes of all chunks with ``_PAD`` behind the end of a text, the text of each, its length).

    An empty text has one chunk of padding.
    """
    sizes = np.diff(offsets)
    count = np.maximum(1, -(-(sizes - (CHUNK - STEP)) // STEP))
    doc = np.repeat(np.arange(len(sizes)), count)
    place = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    start = offsets[:-1][doc] + place * STEP
    length = np.minimum(CHUNK, offsets[1:][doc] - start)
    data = np.append(text, np.uint8(0))[np.minimum(start[:, None] + np.arange(CHUNK), len(text))]
    return padded(data, length), doc, np.maximum(length, 1)


def padded(data: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``data`` with ``_PAD`` from ``length`` on in each row."""
    return np.where(np.arange(CHUNK) < length[:, None], data.astype(np.int16), _PAD)


@dataclass
class ByteNetwork:
    """``filters[j, byte]``: what a byte at place j of a window adds to each filter."""

    filters: np.ndarray
    bias: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray

    @classmethod
    def random(cls, seed: int = 1) -> ByteNetwork:
        r = np.random.default_rng(seed)
        filters = r.normal(0, 0.3, (WINDOW, 257, FILTERS)).astype(np.float32)
        filters[:, _PAD] = 0
        return cls(filters, np.zeros(FILTERS, np.float32), r.normal(0, 0.2, (FILTERS + 1, HIDDEN)).astype(np.float32),
                   np.zeros(HIDDEN, np.float32), r.normal(0, 0.2, HIDDEN).astype(np.float32), np.zeros(1, np.float32))

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Of every filter at every place of the chunks."""
        places = (CHUNK - WINDOW) // STRIDE + 1
        out = np.zeros((len(data), places, FILTERS), np.float32)
        for j in range(WINDOW):
            out += np.take(self.filters[j], data[:, j:j + (places - 1) * STRIDE + 1:STRIDE], axis=0)
        return out

    def units(self, pooled: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(inputs, outputs) of the layer above: the filters' best responses and how full the chunk is."""
        inputs = np.column_stack([np.maximum(pooled + self.bias, 0), length / np.float32(CHUNK)]).astype(np.float32)
        return inputs, np.maximum(inputs @ self.inner + self.inner_bias, 0)

    def probabilities(self, text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        data, doc, length = chunks(text, offsets)
        pooled = np.empty((len(data), FILTERS), np.float32)
        for k in range(0, len(data), 16):  # keeps the responses in the processor's cache
            pooled[k:k + 16] = self.responses(data[k:k + 16]).max(axis=1)
        n = len(offsets) - 1
        score = np.bincount(doc, (self.units(pooled, length)[1] @ self.outer + self.outer_bias) * length, n) / np.bincount(doc, length, n)
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))

    def gradients(self, data: np.ndarray, doc: np.ndarray, length: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over the documents, for each parameter in order."""
        response = self.responses(data)
        place = response.argmax(axis=1)
        inputs, hidden = self.units(np.take_along_axis(response, place[:, None], axis=1)[:, 0], length)
        weight = length / np.bincount(doc, length, len(label))[doc]
        score = np.bincount(doc, (hidden @ self.outer + self.outer_bias) * weight, len(label))
        error = ((1 / (1 + np.exp(-score)) - label) / len(label))[doc] * weight
        error = error.astype(np.float32)
        to_hidden = error[:, None] * self.outer * (hidden > 0)
        to_pooled = (to_hidden @ self.inner.T * (inputs > 0))[:, :FILTERS]
        to_filters = np.zeros_like(self.filters)
        rows, column = np.arange(len(data))[:, None], np.arange(FILTERS)
        for j in range(WINDOW):
            under = data[rows, place * STRIDE + j].astype(np.int64)
            to_filters[j] = np.bincount((under * FILTERS + column).ravel(), to_pooled.ravel(), 257 * FILTERS).reshape(257, FILTERS)
        to_filters[:, _PAD] = 0
        return [to_filters, to_pooled.sum(0), inputs.T @ to_hidden, to_hidden.sum(0), hidden.T @ error, np.array([error.sum()])]


def fit(data: np.ndarray, doc: np.ndarray, length: np.ndarray, label: np.ndarray, seed: int = 1) -> ByteNetwork:
    """Learn from chunks (single bytes, in order of their documents) with Adam and a falling rate.

    Each epoch goes on in a document's chunks where the last one stopped, and begins again after all of them.
    """
    net, r = ByteNetwork.random(seed), np.random.default_rng(seed)
    parameters = list(vars(net).values())
    first, second, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
    begin = np.searchsorted(doc, np.arange(len(label) + 1))
    count = np.diff(begin)
    for epoch in range(EPOCHS):
        order = r.permutation(len(label))
        for k in range(0, len(order), BATCH):
            some = order[k:k + BATCH]
            taken = np.minimum(count[some], TRAINING_CHUNKS)
            rows = np.concatenate([begin[d] + (epoch * TRAINING_CHUNKS + np.arange(n)) % count[d] for d, n in zip(some, taken)])
            own = np.repeat(np.arange(len(some)), taken)
            step += 1
            rate = RATE * (1 - epoch / EPOCHS) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for p, g, m, v in zip(parameters, net.gradients(padded(data[rows], length[rows]), own, length[rows], label[some]), first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * m / (np.sqrt(v) + 1e-8) + RATE * DECAY * p
    return net


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> ByteNetwork | None:
    """Learn from rows with a text and a label 0 or 1; None if there are none.

    At most about ``TRAINING_TEXTS`` rows are read, those with the smallest hashed ids.
    Every epoch learns from other chunks of a text, drawn from all of it, so texts of up to
    ``EPOCHS * TRAINING_CHUNKS`` chunks (some 46,000 bytes) are learned from whole.
    """
    rank = F.xxhash64(id_col)
    usable = labelled.where(F.col(label_col).isin(0, 1))
    last = usable.select(rank.alias("rank")).orderBy("rank").limit(TRAINING_TEXTS).agg(F.max("rank")).first()[0]
    if last is None:
        return None

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, doc, length = chunks(*utf8_buffer(batch.column("text")))
            ends = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            chosen = [a + np.random.default_rng(rank % (1 << 64)).permutation(b - a)[:EPOCHS * TRAINING_CHUNKS]
                      for a, b, rank in zip(ends[:-1], ends[1:], batch.column("rank").to_pylist())]
            yield pa.RecordBatch.from_arrays([
                batch.column("rank"), batch.column("label"), pa.array([data[c].astype(np.uint8).tobytes() for c in chosen], pa.binary()),
                pa.array([length[c].astype(np.int64).tobytes() for c in chosen], pa.binary())], names=["rank", "label", "data", "length"])

    rows = usable.where((rank <= last) & F.col(text_col).isNotNull()).select(
        rank.alias("rank"), F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text")) \
        .mapInArrow(cut, "rank long, label int, data binary, length binary").toArrow().sort_by([("rank", "ascending"), ("label", "ascending")])
    if rows.num_rows == 0:
        return None
    lengths = [np.frombuffer(x, np.int64) for x in rows["length"].to_pylist()]
    data = np.frombuffer(b"".join(x.as_buffer() for x in rows["data"]), np.uint8).reshape(-1, CHUNK)
    label = rows["label"].to_numpy().astype(float)
    del rows
    return fit(data, np.repeat(np.arange(len(lengths)), [len(x) for x in lengths]), np.concatenate(lengths), label)


def score_quality(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """``docs`` without ``text_col``, plus score (0 to 1) and predicted (1 from 0.5 on) for the whole text.

    A null text counts as empty; without a network every score is 0.5.  Columns of ``docs``
    with those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    found = StructType().add("score", "double").add("predicted", "integer")
    keys = [f for f in docs.schema.fields if f.name not in (text_col, *found.names)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in slices(batches, text_col):
            score = network.probabilities(*utf8_buffer(batch.column(text_col))) if network else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in keys], pa.array(score), pa.array((score >= 0.5).astype(np.int32))], names=[*[f.name for f in keys], *found.names])
    return docs.mapInArrow(run, StructType([*keys, *found.fields]))


def keep_good(docs: DataFrame, network: ByteNetwork | None, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, unchanged; all of them without a network."""
    if network is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            yield batch.filter(pa.array(shared.value.probabilities(*utf8_buffer(batch.column(text_col))) >= least))
    return docs.mapInArrow(run, docs.schema)
