"""Orbits of sites under symmetry operations, computed per Arrow batch with NumPy.

A high-symmetry structure maps every site by up to 192 operations and must
compare each image with all earlier ones; interpreted array lambdas make that
quadratic step slow, so it runs here, vectorised per site.  The same few
operations occur in all structures, listed in any order, so each parsed
operation is memoised per Python worker.

Rules: every operation maps every site and the image is wrapped into [0, 1);
an image within ``tol`` of an earlier image of the same site, in all three
coordinates and periodically, is dropped; images of different sites are never
merged; an empty or unreadable operation list means the identity.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

DEFAULT_TOLERANCE = 1e-3

ORBIT_SCHEMA = ("struct<orbit: array<int>, start: array<int>, x: array<double>, y: array<double>, "
                "z: array<double>>")

# Largest number of image pairs compared at once, to bound worker memory: about 10 MB with all intermediate arrays.
_PAIR_BUDGET = 100_000

# One term of a component: a sign, then a number or fraction, a variable, or both.
_TERM = re.compile(r"([+-]?)(?:([0-9]+\.?[0-9]*|\.[0-9]+)(?:/([0-9]+\.?[0-9]*|\.[0-9]+))?)?\*?([xyz]?)")


def _component(text: str):
    """Coefficients of x, y and z and the constant; None if the text can't be read.

    Every term after the first needs a sign, so each character is looked at once.
    """
    text = re.sub(r"\s", "", text.lower())
    row, at = [0.0, 0.0, 0.0, 0.0], 0
    while at < len(text) or at == 0:
        term = _TERM.match(text, at)
        sign, number, below, var = term.groups()
        if not (number or var) or at and not sign or below and float(below) == 0:
            return None
        value = float(number or 1) / float(below or 1)
        if not np.isfinite(value):
            return None
        row["xyz".index(var) if var else 3] += -value if sign == "-" else value
        at = term.end()
    return row


@lru_cache(maxsize=4096)
def _operation(op: str):
    """The three components of an operation; None if it can't be read."""
    parts = op.split(",")
    rows = [_component(p) for p in parts] if len(parts) == 3 else [None]
    return None if None in rows else rows


def parse_operations(ops: tuple[str, ...]) -> np.ndarray:
    """Readable operations as an (n, 3, 4) array; the identity when none are readable."""
    parsed = [rows for op in ops if op is not None and (rows := _operation(op)) is not None]
    return np.asarray(parsed or [[[1.0, 0, 0, 0], [0, 1.0, 0, 0], [0, 0, 1.0, 0]]], dtype=float)


def site_orbits(ops: np.ndarray, xyz: np.ndarray, tol: float = DEFAULT_TOLERANCE):
    """Kept images per site: (orbit sizes, stacked kept images in site order)."""
    if len(xyz) == 0:
        return np.zeros(0, dtype=np.int32), np.zeros((0, 3))
    rot, trans = ops[:, :, :3], ops[:, :, 3]
    images = np.einsum("oij,sj->soi", rot, xyz) + trans[None, :, :]
    images = np.mod(images, 1.0)
    images[images >= 1.0] = 0.0
    n_ops = images.shape[1]
    if n_ops == 1:
        return np.ones(len(xyz), dtype=np.int32), images[:, 0, :]
    earlier = np.tril(np.ones((n_ops, n_ops), dtype=bool), k=-1)
    chunk = max(1, _PAIR_BUDGET // (n_ops * n_ops))
    keep = np.empty(images.shape[:2], dtype=bool)
    for lo in range(0, len(xyz), chunk):
        part = images[lo:lo + chunk]
        d = np.abs(part[:, :, None, :] - part[:, None, :, :])
        close = np.all(np.minimum(d, 1.0 - d) <= tol, axis=-1)
        keep[lo:lo + chunk] = ~np.any(close & earlier[None, :, :], axis=2)
    return keep.sum(axis=1).astype(np.int32), images[keep]


def make_orbit_udf(tol: float = DEFAULT_TOLERANCE):
    @pandas_udf(ORBIT_SCHEMA)
    def orbits(symops: pd.Series, xs: pd.Series, ys: pd.Series, zs: pd.Series) -> pd.DataFrame:
        out_orbit, out_start, out_x, out_y, out_z = [], [], [], [], []
        for ops, x, y, z in zip(symops, xs, ys, zs):
            key = tuple(ops) if ops is not None else ()
            xyz = np.column_stack([np.asarray(x, float), np.asarray(y, float), np.asarray(z, float)]) \
                if x is not None and len(x) else np.zeros((0, 3))
            sizes, kept = site_orbits(parse_operations(key), xyz, tol)
            out_orbit.append(sizes)
            out_start.append((np.cumsum(sizes) - sizes).astype(np.int32))
            out_x.append(kept[:, 0])
            out_y.append(kept[:, 1])
            out_z.append(kept[:, 2])
        return pd.DataFrame({"orbit": out_orbit, "start": out_start, "x": out_x, "y": out_y, "z": out_z})
    return orbits


_DEFAULT_UDF = None


def orbit_column(symops: Column, sites: Column, tol: float = DEFAULT_TOLERANCE) -> Column:
    """struct<orbit, start, x, y, z>: orbit size and first image per site, kept images flattened."""
    global _DEFAULT_UDF
    if tol == DEFAULT_TOLERANCE:
        if _DEFAULT_UDF is None:
            _DEFAULT_UDF = make_orbit_udf()
        udf = _DEFAULT_UDF
    else:
        udf = make_orbit_udf(tol)
    return udf(symops, F.transform(sites, lambda s: s["x"]), F.transform(sites, lambda s: s["y"]),
               F.transform(sites, lambda s: s["z"]))
