"""K-means on unprojected coordinates in degrees, with results independent of row order and partitioning.

Each iteration is one Spark aggregation over all points. It assigns each point to its nearest centre, then
aggregates per cell of a polar grid around each centre rather than per cluster as standard k-means does. The
cells give every cluster's exact size, mean and radius, and are fine enough to estimate where the centres will
converge. A fit therefore takes a few passes over the data instead of twenty. The rings widen with distance,
so a cluster has at most about 4,000 cells regardless of its size, scale or outliers.

Spark ML's estimator is also available, but is not the default: its centres depend on the partitioning, and it
supports neither custom initial centres nor fitting multiple groups at once.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.geo import CENTRE_COLUMNS, POSITION, small_angle_km
from tallyline.functions.totals import mean_degrees
from tallyline.operators import lloyd
from tallyline.operators.assignment import assign_clusters_by_group

CELL_SORT_KEYS = ["cluster", "ring", "sector"]

_RINGS_PER_DOUBLING = 4
_NUM_SECTORS = 32
_MIN_RADIUS_DEGREES = 1e-7
# A centre has converged when its distance to the cluster mean is within this fraction of the points' RMS distance.
_CONVERGENCE_TOLERANCE = 0.06
_SEEDING_ATTEMPTS = 3


class Summary(NamedTuple):
    """Mean positions, weights and cluster labels of the cells, sorted by `CELL_SORT_KEYS`."""

    positions: np.ndarray
    weights: np.ndarray
    labels: np.ndarray

    def of(self, cluster: int) -> "Summary":
        return Summary(*(values[self.labels == cluster] for values in self))


@dataclass(frozen=True)
class Clustering:
    """Cluster centres and the per-cell summaries of their assigned points."""

    centres: np.ndarray
    cells: pd.DataFrame

    def cells_of(self, cluster: int) -> pd.DataFrame:
        return self.cells[self.cells["cluster"] == cluster]

    @property
    def summary(self) -> Summary:
        cells = self.cells.sort_values(CELL_SORT_KEYS)
        return Summary(
            cells[list(POSITION)].to_numpy(),
            cells["weight"].to_numpy(float),
            cells["cluster"].to_numpy(),
        )

    @property
    def sizes(self) -> list[int]:
        return [
            int(self.cells_of(cluster)["weight"].sum())
            for cluster in range(len(self.centres))
        ]


@cache
def _cell_expressions() -> tuple[list[Column], list[Column]]:
    delta_lat, delta_lon = (
        F.col(axis) - F.col(centre) for axis, centre in zip(POSITION, CENTRE_COLUMNS)
    )
    squared_distance = delta_lat * delta_lat + delta_lon * delta_lon
    ring = F.floor(
        F.log2(F.greatest(squared_distance, F.lit(_MIN_RADIUS_DEGREES**2)))
        * (_RINGS_PER_DOUBLING / 2)
    )
    sector = F.floor(F.atan2(delta_lat, delta_lon) * (_NUM_SECTORS / math.tau))
    cell_aggs = [
        F.sum("weight").alias("weight"),
        *(mean_degrees(axis, F.col("weight")).alias(axis) for axis in POSITION),
        F.sum(squared_distance * F.col("weight")).alias("cost"),
        F.max(small_angle_km(POSITION, CENTRE_COLUMNS)).alias("radius_km"),
    ]
    return [ring.alias("ring"), sector.alias("sector")], cell_aggs


def summarise_cells(
    assigned_points: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate assigned, weighted points into each cell's weight, mean position, cost and maximum distance."""
    cell_keys, cell_aggs = _cell_expressions()
    return assigned_points.groupBy(*keys, "cluster", *cell_keys).agg(
        *cell_aggs, *extra_aggs
    )


def init_centres(cells: Summary, k: int, seed: int) -> np.ndarray:
    """Choose initial centres for clustering the points summarised by `cells`."""
    return lloyd.fit(cells.positions, cells.weights, k, seed, _SEEDING_ATTEMPTS)


def update_centres(
    centres: np.ndarray, cells: Summary, k: int, seed: int
) -> np.ndarray | None:
    """Return the centres for the next iteration, or None if they have converged."""
    positions, weights, labels = cells
    nonempty_clusters, labels = np.unique(labels, return_inverse=True)
    centres = centres[nonempty_clusters]
    costs = np.bincount(
        labels, weights * ((positions - centres[labels]) ** 2).sum(axis=1)
    )

    # Centres initialised from a much coarser summary can converge with too few clusters or at a poor local optimum.
    reseeded_centres = lloyd.fit(positions, weights, k, seed, _SEEDING_ATTEMPTS)
    cost_tolerance = weights.sum() * _MIN_RADIUS_DEGREES**2
    reseeding_halves_cost = (
        lloyd.cost(positions, weights, reseeded_centres) + cost_tolerance
        < costs.sum() / 2
    )
    if len(reseeded_centres) > len(centres) or reseeding_halves_cost:
        return reseeded_centres

    means = lloyd.compute_cluster_means(positions, weights, labels)
    allowed_shift = (
        _CONVERGENCE_TOLERANCE * np.sqrt(costs / np.bincount(labels, weights))
        + _MIN_RADIUS_DEGREES
    )
    if np.all(np.linalg.norm(means - centres, axis=1) <= allowed_shift):
        return None
    return lloyd.run_lloyd(positions, weights, means)


def _with_default_weight(points: DataFrame) -> DataFrame:
    return (
        points if "weight" in points.columns else points.withColumn("weight", F.lit(1))
    )


def mean_centre(points: DataFrame) -> np.ndarray | None:
    """Return the mean position as a one-centre array that can initialise any fit, or None if there are no points."""
    mean = (
        _with_default_weight(points)
        .agg(*(mean_degrees(axis, F.col("weight")) for axis in POSITION))
        .first()
    )
    return None if mean[0] is None else np.array([mean])


def _assign_and_summarise(
    points: DataFrame, centres: Sequence[np.ndarray]
) -> dict[int, Clustering]:
    """Assign points to clusters and summarise every non-empty group in a single pass."""
    summary = (
        summarise_cells(
            assign_clusters_by_group(_with_default_weight(points), centres), ["group"]
        )
        .toArrow()
        .to_pandas()
    )
    return {
        int(group): Clustering(centres[group], cells)
        for group, cells in summary.groupby("group")
    }


def fit_groups(
    points: DataFrame,
    initial_centres: Sequence[np.ndarray],
    k_per_group: Sequence[int],
    seed: int,
) -> list[Clustering]:
    """Cluster a few groups of points in shared passes. The `group` column indexes `initial_centres` and `k_per_group`.

    Points are weighted by the `weight` column, if present.
    """
    centres = list(initial_centres)
    clusterings = {}
    unconverged_points = points
    for _ in range(lloyd.MAX_ITERATIONS):
        unconverged_groups = []
        for group, clustering in _assign_and_summarise(
            unconverged_points, centres
        ).items():
            clusterings[group] = clustering
            new_centres = update_centres(
                clustering.centres, clustering.summary, k_per_group[group], seed
            )
            if new_centres is not None:
                centres[group] = new_centres
                unconverged_groups.append(group)
        if not unconverged_groups:
            break
        unconverged_points = points.filter(F.col("group").isin(unconverged_groups))
    return [clusterings[group] for group in range(len(initial_centres))]


def fit_with_spark_ml(points: DataFrame, k: int, seed: int) -> Clustering | None:
    """Fit Spark ML's `KMeans` with its default settings. Return None if there are no points."""
    if points.isEmpty():
        return None
    vectors = VectorAssembler(inputCols=list(POSITION), outputCol="features").transform(
        points.select(*POSITION)
    )
    centres = np.array(KMeans(k=k, seed=seed).fit(vectors).clusterCenters())
    return _assign_and_summarise(points.withColumn("group", F.lit(0)), [centres])[0]


def fit(
    points: DataFrame, k: int, seed: int, initial_centres: np.ndarray | None = None
) -> Clustering | None:
    """Fit `k` clusters, or fewer only if there are fewer distinct positions. Return None if there are no points."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    initial_centres = (
        mean_centre(points) if initial_centres is None else initial_centres
    )
    return (
        None
        if initial_centres is None
        else fit_groups(
            points.withColumn("group", F.lit(0)), [initial_centres], [k], seed
        )[0]
    )
