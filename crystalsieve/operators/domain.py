"""How far a structure's composition lies from the nearest labelled one.

The distance of two compositions is half the sum of the absolute differences of their
element fractions, which is 1 less what they share: the sum of the smaller fractions.
Equal compositions are looked up once.  The distinct ones are dealt into blocks, and each
task compares one block of them with one block of labelled compositions.  There a
composition is looked up under its own elements, those first that are rare or make up much
of it.  Whatever holds none
of the elements looked up so far shares at most the fractions that are left, so the search
ends once a neighbour shares more; and no neighbour's fraction of any element differs by
more than the distance, so only that range of each element's list is compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crystalsieve.session import checkpoint_root

#: Distinct compositions of a task: those asked about, and labelled ones.
ASKED_BLOCK, LABELLED_BLOCK = 20_000, 50_000
_KEY = pa.list_(pa.field("element", pa.struct([("element", pa.string()), ("x", pa.float64())])))
#: Room for rounding errors of fractions.
TOLERANCE = 1e-9


def _entries(keys: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """(row, element, fraction) of every entry of ``keys``."""
    entries = keys.flatten()
    return np.repeat(np.arange(len(keys)), keys.value_lengths().to_numpy(zero_copy_only=False)), entries.field("element"), entries.field("x").to_numpy(zero_copy_only=False)


def _nearest_of_block(asked: pa.Table, labelled: pa.Table) -> pa.Table:
    """Rows (key, distance, labelled_path): the nearest of ``labelled`` for each of ``asked`` that shares an element with any."""
    labelled = labelled.sort_by("labelled_path")  # so that the first of equally near ones has the smallest path
    keys, known = (pa.concat_arrays(t["key"].chunks) if t.num_rows else None for t in (asked, labelled))
    nearest, shares = np.full(asked.num_rows, -1), np.zeros(asked.num_rows)
    if keys is not None and known is not None:
        (row, names, x), (known_row, known_names, known_x) = _entries(keys), _entries(known)
        codes = pa.concat_arrays([names, known_names]).dictionary_encode()
        code, known_code = np.split(codes.indices.to_numpy(), [len(names)])
        given, known_given = np.isfinite(x), np.isfinite(known_x)
        row, code, x = row[given], code[given], x[given]
        known_row, known_code, known_x = known_row[known_given], known_code[known_given], known_x[known_given]
        fraction = np.zeros((len(codes.dictionary), len(known)))
        fraction[known_code, known_row] = known_x
        order = np.lexsort((known_x, known_code))
        listed, listed_x = known_row[order], known_x[order]
        begin = np.searchsorted(known_code[order], np.arange(len(fraction) + 1))
        ends = np.searchsorted(row, np.arange(len(keys) + 1))
        for i in range(len(keys)):
            own, own_x = code[ends[i]:ends[i + 1]], x[ends[i]:ends[i + 1]]
            best, at, left = 0.0, -1, own_x.sum()
            for k in np.argsort((begin[own + 1] - begin[own]) / np.maximum(own_x, TOLERANCE), kind="stable"):
                if left < best - TOLERANCE:
                    break
                lo, hi, reach = begin[own[k]], begin[own[k] + 1], 1 - best + TOLERANCE
                first, last = np.searchsorted(listed_x[lo:hi], (own_x[k] - reach, own_x[k] + reach))
                near = listed[lo + first:lo + last]
                if len(near):
                    shared = np.zeros(len(near))
                    for e, value in zip(own, own_x):
                        shared += np.minimum(fraction[e][near], value)
                    top = shared.max()
                    if top >= best and top > 0:
                        found = near[shared == top].min()
                        best, at = top, found if top > best else min(at, found)
                left -= own_x[k]
            nearest[i], shares[i] = at, best
    found = np.flatnonzero(nearest >= 0)
    return pa.table({"key": asked["key"].take(pa.array(found)).cast(_KEY), "distance": np.maximum(0.0, 1.0 - shares[found]),
                     "labelled_path": labelled["labelled_path"].take(pa.array(nearest[found]))})


def _nearest(asked: DataFrame, known: DataFrame) -> DataFrame:
    """Rows (key, nearest) for every key of ``asked`` that shares an element with a composition of ``known``."""
    asked_blocks, known_blocks = max(1, -(-asked.count() // ASKED_BLOCK)), max(1, -(-known.count() // LABELLED_BLOCK))
    block = lambda n: F.pmod(F.xxhash64("key"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    one = asked.select("key", block(asked_blocks).alias("one"), every(known_blocks).alias("two"))
    two = known.select("key", "labelled_path", every(asked_blocks).alias("one"), block(known_blocks).alias("two"))
    found = one.groupBy("one", "two").cogroup(two.groupBy("one", "two")).applyInArrow(
        _nearest_of_block, "key array<struct<element: string, x: double>>, distance double, labelled_path string")
    return found.groupBy("key").agg(F.min(F.struct("distance", "labelled_path")).alias("nearest"))


def nearest_labelled(fractions: DataFrame, labelled: DataFrame) -> DataFrame:
    """Rows (path, nearest_distance, nearest_path) for every path of ``fractions`` that isn't in ``labelled``.

    ``fractions`` has one row for each path, with its element fractions as an array of
    (element, x); ``labelled`` lists paths.  Equal compositions are looked up once.
    """
    checkpoint_root(fractions.sparkSession)
    mixed = fractions.select("path", F.array_sort("fractions").alias("key")).join(
        labelled.select("path").distinct().withColumn("known", F.lit(True)), "path", "left").checkpoint()
    known = mixed.where("known").groupBy("key").agg(F.min("path").alias("labelled_path")).checkpoint()
    asked = mixed.where("known IS NULL").select("key").distinct()
    same = F.struct(F.lit(0.0).alias("distance"), "labelled_path").alias("nearest")
    other = asked.join(known, "key", "left_anti").checkpoint()
    all_found = asked.join(known, "key").select("key", same).unionByName(_nearest(other, known))

    # What shares no element with any labelled structure is at distance 1 from all of them.
    anyone = F.lit(known.agg(F.min("labelled_path")).first()[0]).cast("string")
    return mixed.where("known IS NULL").select("path", "key").join(all_found, "key", "left").select(
        "path", F.round(F.coalesce("nearest.distance", F.when(anyone.isNotNull(), 1.0)), 12).alias("nearest_distance"),
        F.coalesce("nearest.labelled_path", anyone).alias("nearest_path"))
