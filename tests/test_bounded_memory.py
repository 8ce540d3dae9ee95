"""Helpers that run on large batches hold little memory at once, with the same results as plain rules."""

import tracemalloc

import numpy as np
import pyarrow as pa

from crystalsieve.functions import cif, orbits


def peak_mb(work):
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_orbits_of_many_operations_take_little_memory():
    ops = orbits.parse_operations(tuple(f"x+{i}/192,y,z" for i in range(192)))
    xyz = np.random.default_rng(4).random((60, 3))
    assert peak_mb(lambda: orbits.site_orbits(ops, xyz)) < 30
    assert orbits.site_orbits(ops, xyz)[0].tolist() == [192] * 60


def test_files_are_read_in_slices():
    """Made-up files: a batch of many holds the words of few at once."""
    sites = "".join(f"Fe Fe{i} 1 0.{i:04d} 0.5 0.25 1\n" for i in range(40))
    text = "data_made_up\nloop_\n" + "".join(f"{tag}\n" for tag in cif.SITE_COLUMNS.values()) + sites
    contents = pa.array([text.encode()] * 4000 + [None])
    found = []
    held = peak_mb(lambda: found.append(cif.read_in_slices(contents)))
    assert len(found[0]) == 4001 and found[0].field("site_rows").value_lengths().to_pylist() == [40] * 4000 + [0]
    assert held < 40
