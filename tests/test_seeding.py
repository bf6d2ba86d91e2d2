"""Test k-means centroid initialization on a large grid."""

import numpy as np

from lintel.operators import seeding
from tests.support import measure_peak_memory


def test_init_centroids_does_not_materialize_full_distance_matrix(monkeypatch):
    monkeypatch.setattr(seeding, "MAX_STEPS", 2)
    cells = np.random.default_rng(0).random((50_000, 2))
    weights = np.ones(50_000)
    centroids, peak_bytes = measure_peak_memory(
        lambda: seeding.init_centroids(cells, weights, 30, 1)
    )
    assert peak_bytes < 8 * len(cells) * len(centroids)
    monkeypatch.setattr(seeding, "RUN_CELLS", len(cells))
    assert seeding.init_centroids(cells, weights, 30, 1) == centroids
