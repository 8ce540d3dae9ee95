"""Interatomic distances against a plain search over all neighbouring cells."""

import itertools

import numpy as np

from crystalsieve.functions import geometry
from tests.test_bounded_memory import peak_mb


def test_distances_equal_plain_search_in_little_memory():
    rng = np.random.default_rng(3)
    lattice = geometry.lattice_matrix(5.0, 6.0, 7.0, 80.0, 95.0, 110.0)
    for n in (1, 2, 9):
        frac = rng.random((n, 3))
        shifts = [np.array(s) for s in itertools.product((-1, 0, 1), repeat=3)]
        plain = min(np.linalg.norm((frac[j] + s - frac[i]) @ lattice) for i in range(n) for j in range(i, n) for s in shifts if i != j or s.any())
        assert np.isclose(geometry.minimum_distance(lattice, frac), plain, atol=1e-12)
    assert peak_mb(lambda: geometry.minimum_distance(lattice, rng.random((900, 3)))) < 20
