"""Frames to structures: lattice matrix to cell parameters, Cartesian to fractional."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crystalsieve.functions.stages import materialize
from crystalsieve.functions.geometry import angle_between, inverse_3x3, vector_length


def frames_to_structures(frames: DataFrame) -> DataFrame:
    """Complete frames with cell lengths, angles and wrapped fractional sites.

    Output: path, frame, a, b, c, alpha, beta, gamma and ``sites``
    (array<struct<element, label, x, y, z>>, file order, labels numbered per
    element from 1).
    """
    ok = frames.where("ok")
    lat = F.col("lattice")
    va = F.array(lat.getItem(0), lat.getItem(1), lat.getItem(2))
    vb = F.array(lat.getItem(3), lat.getItem(4), lat.getItem(5))
    vc = F.array(lat.getItem(6), lat.getItem(7), lat.getItem(8))
    step = ok.select("path", "frame", "atoms", inverse_3x3(lat).alias("_inv"),
                     vector_length(va).alias("a"), vector_length(vb).alias("b"), vector_length(vc).alias("c"),
                     angle_between(vb, vc).alias("alpha"), angle_between(va, vc).alias("beta"),
                     angle_between(va, vb).alias("gamma"))
    inv = F.col("_inv")

    def frac(atom, k):
        # fractional = cartesian x inverse(L), wrapped into [0, 1)
        v = atom["x"] * inv.getItem(k) + atom["y"] * inv.getItem(3 + k) + atom["z"] * inv.getItem(6 + k)
        return F.pmod(F.pmod(v, F.lit(1.0)), F.lit(1.0))  # the first can round up to 1

    elements = F.transform("atoms", lambda a: a["element"])
    sites = F.transform("atoms", lambda a, i: F.struct(
        a["element"].alias("element"),
        F.concat(a["element"], F.size(F.filter(F.slice(F.col("_el"), 1, i + 1),
                                               lambda e: e == a["element"])).cast("string")).alias("label"),
        frac(a, 0).alias("x"), frac(a, 1).alias("y"), frac(a, 2).alias("z")))
    return materialize(step).where(inv.isNotNull()).withColumn("_el", elements).select(
        "path", "frame", "a", "b", "c", "alpha", "beta", "gamma", sites.alias("sites"))


def frame_site_rows(structures: DataFrame) -> DataFrame:
    return structures.select("path", "frame", "a", "b", "c", "alpha", "beta", "gamma",
                             F.posexplode("sites").alias("pos", "s")).select(
        "path", "frame", F.col("pos").cast("int"), "s.element", "s.label", "s.x", "s.y", "s.z",
        "a", "b", "c", "alpha", "beta", "gamma")
