"""Nearest neighbours by cosine: a block matrix join on 8-bit tiles with error bounds.

Queries and candidates are packed into tiles of 8-bit vectors.  A tile product gives
every similarity together with a bound on its quantisation error; only pairs whose
upper bound reaches the k-th best lower bound are computed again from the original
vectors in double precision.  The result is exact.

Candidate tiles are dealt into lanes and the query blocks are copied to every lane, so
no pair of vectors is ever a row.  Each task keeps a heap of the k best per query across its tiles, and the heaps
of all tasks are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Vectors in a tile.
TILE_ROWS = 2048
_TILE = "dims int, count int, ids binary, vectors binary"


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack usable vectors: at least one component, all finite, not all zero."""
    held: dict[int, list] = {}

    def flush(dims: int, rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{
            "dims": dims, "count": len(rows), "ids": np.array([r[0] for r in rows], np.int64).tobytes(),
            "vectors": np.stack([r[1] for r in rows]).tobytes()}], schema=pa.schema(
                [("dims", pa.int32()), ("count", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())]))

    for batch in batches:
        vectors = batch.column("vector")
        for i, key in enumerate(batch.column("id").to_pylist()):
            if key is None or not vectors[i].is_valid or vectors[i].values.null_count:
                continue
            vector = vectors[i].values.to_numpy(zero_copy_only=False)
            if not len(vector) or not np.isfinite(vector).all() or not vector.any():
                continue
            rows = held.setdefault(len(vector), [])
            rows.append((key, vector))
            if len(rows) == TILE_ROWS:
                yield flush(len(vector), held.pop(len(vector)))
    for dims, rows in held.items():
        yield flush(dims, rows)


def _unpack(ids: bytes, vectors: bytes, dims: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.float64).reshape(-1, dims)


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(8-bit vectors, scales, lengths of the errors) of the vectors brought to length 1."""
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.sqrt(((unit - small * scale[:, None]) ** 2).sum(axis=1))


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``, the same for equal rows wherever they stand."""
    a, b = (x / np.abs(x).max(axis=1, keepdims=True) for x in (a, b))
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of 8-bit rows, in slices that single precision holds without rounding."""
    out = np.zeros((len(a), len(b)))
    for k in range(0, a.shape[1], 1024):
        out += a[:, k:k + 1024].astype(np.float32) @ b[:, k:k + 1024].astype(np.float32).T
    return out


class _Heaps:
    """The k best (score, id) of each query of one block, every id once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.small, self.scale, self.error = quantise(vectors)
        self.score = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), -1, np.int64)

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        small, scale, error = quantise(vectors)
        near = product(self.small, small) * self.scale[:, None] * scale
        # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|, and |x'| <= 1 + |x - x'|
        slack = self.error[:, None] + (1 + self.error[:, None]) * error + 1e-9
        near[self.ids[:, None] == ids] = -np.inf
        lower = near - slack
        order = np.argsort(ids, kind="stable")
        first = np.flatnonzero(np.diff(ids[order], prepend=ids[order[0]] - 1))
        if len(first) < len(ids):  # the k-th best of different ids
            lower = np.maximum.reduceat(lower[:, order], first, axis=1)
        n = lower.shape[1]
        least = np.partition(lower, n - self.k, axis=1)[:, n - self.k] if n >= self.k else np.full(len(self.ids), -np.inf)
        least = np.maximum(least, self.score[:, -1] - 1e-9)
        query, other = np.nonzero((near + slack >= least[:, None]) & np.isfinite(near))
        for start in range(0, len(query), 1 << 16):
            q, c = query[start:start + (1 << 16)], other[start:start + (1 << 16)]
            self._merge(q, ids[c], cosine(self.vectors[q], vectors[c]))

    def _merge(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        """``query`` is ascending."""
        for q, start, count in zip(*np.unique(query, return_index=True, return_counts=True)):
            s = np.concatenate([self.score[q], score[start:start + count]])
            i = np.concatenate([self.found[q], ids[start:start + count]])
            order = np.lexsort((i, -s))
            best = order[:self.k]
            if len(set(i[best].tolist())) < self.k:  # repeated ids, or places still free
                order = order[np.isfinite(s[order])]
                best = order[np.sort(np.unique(i[order], return_index=True)[1])][:self.k]
                self.score[q], self.found[q] = -np.inf, -1
            self.score[q, :len(best)], self.found[q, :len(best)] = s[best], i[best]

    def rows(self) -> pa.RecordBatch:
        query, place = np.nonzero(np.isfinite(self.score))
        return pa.RecordBatch.from_arrays([pa.array(self.ids[query]), pa.array(self.found[query, place]), pa.array(self.score[query, place])], names=["query_id", "id", "score"])


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, heaps = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                r = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                if r["block"] != block:
                    if heaps:
                        yield heaps.rows()
                    block, heaps = r["block"], _Heaps(*_unpack(r["query_ids"], r["query_vectors"], r["dims"]), k)
                heaps.offer(*_unpack(r["ids"], r["vectors"], r["dims"]))
        if heaps:
            yield heaps.rows()
    return run


def grid(tasks: int, queries: int, vectors: int) -> tuple[int, int]:
    """Rows and lanes of a grid of about ``tasks`` cells that copies the least.

    Each vector goes to all rows of its lane, and each query to all lanes of its row.
    """
    rows = min(tasks, max(1, round((tasks * queries / max(1, vectors)) ** 0.5)))
    return rows, -(-tasks // rows)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Rows (query_id, rank, ``id_col``, score): the k rows of ``vectors`` nearest to each query.

    Nearest first, ties to the smaller id; a query never finds its own id.  Rows with
    a null id and vectors that are null, empty, all zero or hold a null or non-finite
    component take no part.  Vectors meet only vectors of the same length.  A query
    with fewer than k candidates finds all of them.  Rows that share an id are one item
    with several vectors: it is found once, and its nearest pair of vectors counts.
    """
    pick = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")]
    wanted = queries.select(*pick).mapInArrow(_tiles, _TILE).withColumn("block", F.xxhash64("ids", "vectors")) \
        .select("dims", "block", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    tiles = vectors.select(*pick).mapInArrow(_tiles, _TILE)
    rows, lanes = grid(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), queries.count(), vectors.count())
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    dealt = tiles.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes))).withColumn("row", every(rows))
    copied = wanted.withColumn("row", F.pmod("block", F.lit(rows))).withColumn("lane", every(lanes))
    # A merge join hands on the tiles for one block of queries after the other, so nothing is sorted again.
    pairs = copied.join(dealt.hint("merge"), ["dims", "row", "lane"])
    found = pairs.select("block", "dims", "query_ids", "query_vectors", "ids", "vectors").mapInArrow(_search(k), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
