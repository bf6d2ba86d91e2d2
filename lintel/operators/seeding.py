"""Initialize k-means centroids within a task from one group's weighted grid cells."""

import numpy as np

RESTARTS = 3
MAX_STEPS = 100

# Cells per batch, which bounds the size of the in-memory cell-to-centroid distance matrix.
RUN_CELLS = 4096


def _find_nearest_centroids(
    cells: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labels = np.empty(len(cells), int)
    min_sq_dists = np.empty(len(cells))
    for start in range(0, len(cells), RUN_CELLS):
        batch = slice(start, start + RUN_CELLS)
        sq_dists = (cells[batch, :1] - centres[:, 0]) ** 2 + (
            cells[batch, 1:] - centres[:, 1]
        ) ** 2
        labels[batch], min_sq_dists[batch] = sq_dists.argmin(axis=1), sq_dists.min(
            axis=1
        )
    return labels, min_sq_dists


def _kmeans_plus_plus(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means++ (Arthur and Vassilvitskii, 2007); stop early if every cell is a centroid."""
    indices, sampling_weights = [], weights
    while len(indices) < k and sampling_weights.sum() > 0:
        indices.append(
            rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _find_nearest_centroids(cells, cells[indices])[1]
    return cells[indices]


def _run_lloyd(
    cells: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    for _ in range(MAX_STEPS):
        labels, _ = _find_nearest_centroids(cells, centres)
        sizes = np.bincount(labels, weights)
        sums = np.column_stack(
            [np.bincount(labels, weights * coords) for coords in cells.T]
        )
        means = sums[sizes > 0] / sizes[sizes > 0, None]
        if np.array_equal(means, centres):
            break
        centres = means
    return centres


def init_centroids(
    cells: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> list[list[float]]:
    """Return the lowest-inertia centroids across restarts, regardless of the order of ``cells``."""
    order = np.lexsort(cells.T)
    cells, weights = cells[order], weights[order].astype(float)
    rng = np.random.default_rng(seed)
    candidates = [
        _run_lloyd(cells, weights, _kmeans_plus_plus(cells, weights, k, rng))
        for _ in range(RESTARTS)
    ]
    best = min(
        candidates,
        key=lambda centres: (
            weights * _find_nearest_centroids(cells, centres)[1]
        ).sum(),
    )
    return sorted(best.tolist())
