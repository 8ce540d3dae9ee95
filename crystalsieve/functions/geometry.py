"""Cell geometry: lattice vectors, lengths and angles, and interatomic distances."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Largest number of atom pairs handled at once when searching distances.
_PAIR_BUDGET = 20_000
# So few pairs are cheaper to compare in all cells than to sort out.
_FEW_PAIRS = 500


def lattice_matrix(a, b, c, alpha, beta, gamma) -> np.ndarray:
    """Rows a, b, c with a along x and b in the xy plane (angles in degrees)."""
    ca, cb, cg = np.cos(np.radians([alpha, beta, gamma]))
    sg = np.sin(np.radians(gamma))
    cx = cb
    cy = (ca - cb * cg) / sg
    cz = np.sqrt(max(1.0 - cx * cx - cy * cy, 0.0))
    return np.array([[a, 0.0, 0.0], [b * cg, b * sg, 0.0], [c * cx, c * cy, c * cz]])


def minimum_distance(lattice: np.ndarray, frac: np.ndarray) -> float:
    """Smallest distance between two atoms, or an atom and its own image, over 27 cells.

    Atoms are at least as far apart as the lattice planes through them, so only pairs whose
    planes lie nearer than the smallest distance so far are compared in all 27 cells.
    """
    shifts = np.array([[i, j, k] for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)], dtype=float)
    translations = shifts @ lattice
    nonzero = np.any(shifts != 0, axis=1)
    best = float(np.min(np.linalg.norm(translations[nonzero], axis=1)))
    cart = frac @ lattice
    n = len(cart)
    if n < 2:
        return best
    faces = np.linalg.norm(np.cross(lattice[[1, 2, 0]], lattice[[2, 0, 1]]), axis=1)
    spacing = np.abs(np.prod(np.diag(lattice))) / np.maximum(faces, np.finfo(float).tiny)
    rows = max(1, _PAIR_BUDGET // n)
    for lo in range(0, n - 1, rows):
        i, j = np.triu_indices(min(rows, n - lo), 1, n - lo)
        apart = cart[lo + j] - cart[lo + i]
        if len(apart) > _FEW_PAIRS:
            best = min(best, float(np.sqrt(np.min(np.sum(apart ** 2, axis=1)))))
            steps = frac[lo + j] - frac[lo + i]
            between = np.abs(steps - np.clip(np.rint(steps), -1, 1)) * spacing
            apart = apart[np.all(between <= best * (1 + 1e-6), axis=1)]
            if not len(apart):
                continue
        squares = np.zeros((len(apart), len(translations)))
        for axis in range(3):
            moved = apart[:, axis, None] + translations[:, axis]
            squares += moved * moved
        best = min(best, float(np.sqrt(squares.min())))
    return best


def _min_distance(a: pd.Series, b: pd.Series, c: pd.Series, alpha: pd.Series, beta: pd.Series,
                      gamma: pd.Series, xs: pd.Series, ys: pd.Series, zs: pd.Series) -> pd.Series:
    out = []
    for row in zip(a, b, c, alpha, beta, gamma, xs, ys, zs):
        lat = lattice_matrix(*row[:6])
        frac = np.column_stack([np.asarray(v, float) for v in row[6:]]) if len(row[6]) else np.zeros((0, 3))
        out.append(minimum_distance(lat, frac))
    return pd.Series(out, dtype=float)


_MIN_DISTANCE_UDF = None


def _min_distance_udf(*cols):
    global _MIN_DISTANCE_UDF
    if _MIN_DISTANCE_UDF is None:
        _MIN_DISTANCE_UDF = pandas_udf(_min_distance, DoubleType())
    return _MIN_DISTANCE_UDF(*cols)


def min_periodic_distance(a: Column, b: Column, c: Column, alpha: Column, beta: Column, gamma: Column,
                          expanded: Column) -> Column:
    """Minimum interatomic distance (angstrom) of a structure's expanded atoms."""
    images = F.flatten(F.transform(expanded, lambda s: s["images"]))
    return _min_distance_udf(a, b, c, alpha, beta, gamma, F.transform(images, lambda p: p["x"]),
                             F.transform(images, lambda p: p["y"]), F.transform(images, lambda p: p["z"]))


def vector_length(v: Column) -> Column:
    return F.sqrt(v.getItem(0) * v.getItem(0) + v.getItem(1) * v.getItem(1) + v.getItem(2) * v.getItem(2))


def angle_between(u: Column, v: Column) -> Column:
    dot = u.getItem(0) * v.getItem(0) + u.getItem(1) * v.getItem(1) + u.getItem(2) * v.getItem(2)
    cosine = dot / (vector_length(u) * vector_length(v))
    return F.degrees(F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine))))


def inverse_3x3(m: Column) -> Column:
    """Inverse of a 3x3 matrix held as nine numbers in row order, as nine numbers."""
    e = [m.getItem(i) for i in range(9)]
    a, b, c, d, f, g, h, i, j = e
    det = a * (f * j - g * i) - b * (d * j - g * h) + c * (d * i - f * h)
    cof = [f * j - g * i, c * i - b * j, b * g - c * f,
           g * h - d * j, a * j - c * h, c * d - a * g,
           d * i - f * h, b * h - a * i, a * f - b * d]
    return F.when(det != 0, F.array(*[x / det for x in cof]))
