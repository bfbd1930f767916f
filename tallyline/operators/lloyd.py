"""Weighted k-means on bounded-size arrays, used for the cell summaries produced by `kmeans`."""

import numpy as np

MAX_ITERATIONS = 20


def _squared_distances(positions: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared distances in degrees, with one row per centre."""
    return (positions[:, 0] - centres[:, :1]) ** 2 + (
        positions[:, 1] - centres[:, 1:]
    ) ** 2


def find_nearest_centres(positions: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each position's nearest centre, breaking ties by lowest index."""
    return _squared_distances(positions, centres).argmin(axis=0)


def cost(positions: np.ndarray, weights: np.ndarray, centres: np.ndarray) -> float:
    """Return the weighted sum of squared distances to the nearest centre."""
    return float((weights * _squared_distances(positions, centres).min(axis=0)).sum())


def compute_cluster_means(
    positions: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the weighted mean position of each non-empty cluster, in label order."""
    sizes = np.bincount(labels, weights)
    sums = np.column_stack(
        [np.bincount(labels, weights * axis) for axis in positions.T]
    )
    return sums[sizes > 0] / sizes[sizes > 0, None]


def run_lloyd(
    positions: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm until convergence or `MAX_ITERATIONS`. Empty clusters are dropped."""
    for _ in range(MAX_ITERATIONS):
        new_centres = compute_cluster_means(
            positions, weights, find_nearest_centres(positions, centres)
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres


def fit(
    positions: np.ndarray, weights: np.ndarray, k: int, seed: int, num_runs: int = 1
) -> np.ndarray:
    """Return up to `k` centres from the lowest-cost run, seeding each with k-means++ (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng(seed)
    runs = [
        run_lloyd(
            positions, weights, _choose_initial_centres(positions, weights, k, rng)
        )
        for _ in range(num_runs)
    ]
    return (
        runs[0]
        if num_runs == 1
        else min(runs, key=lambda centres: cost(positions, weights, centres))
    )


def _choose_initial_centres(
    positions: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centre_indices = []
    cumulative_weights = weights.cumsum()
    while len(centre_indices) < k and cumulative_weights[-1] > 0:
        centre_indices.append(
            cumulative_weights.searchsorted(
                rng.random() * cumulative_weights[-1], side="right"
            )
        )
        cumulative_weights = (
            weights
            * _squared_distances(positions, positions[centre_indices]).min(axis=0)
        ).cumsum()
    return positions[centre_indices]
