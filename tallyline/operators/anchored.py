"""Iteratively reduce a set of points to a compact cluster around an anchor building.

Each pass splits the remaining points with k-means and keeps the cluster containing the anchor, until all of its
members are within a given radius of its centre. A split depends only on the points, so
`splitting.subdivide_around_anchors`, which processes many anchors at once, produces the same cluster for each anchor.
"""

import logging
from dataclasses import astuple, dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import optimization_barrier
from tallyline.functions.geo import CENTRE_COLUMNS, POSITION, small_angle_km
from tallyline.functions.totals import percent
from tallyline.operators import kmeans, lloyd
from tallyline.operators.assignment import assign_clusters_by_group
from tallyline.operators.splitting import ClusteringError, SplitRule
from tallyline.scratch import materialize, create_small_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PassSummary:
    """Summary of one clustering pass. The centre of the anchor's cluster comes first in `centres`."""

    iteration: int
    k: int
    centres: list[list[float]]
    buildings_before: int
    buildings_after: int
    radius_km: float


@dataclass(frozen=True)
class AnchoredCluster:
    """The final cluster's points and the passes that produced it."""

    passes: list[PassSummary]
    points: DataFrame

    def log(self) -> DataFrame:
        """Return one row per pass, with enough detail to replay the run without refitting."""
        schema = (
            "iteration int, k int, centres array<array<double>>, "
            "buildings_before bigint, buildings_after bigint, radius_km double"
        )
        return create_small_df(
            self.points.sparkSession, map(astuple, self.passes), schema
        )

    def members(self) -> DataFrame:
        """Return the points with the cluster centre and their distance to it."""
        centre = dict(zip(CENTRE_COLUMNS, map(F.lit, self.passes[-1].centres[0])))
        return self.points.withColumns(centre).withColumn(
            "distance_km", small_angle_km(POSITION, CENTRE_COLUMNS)
        )

    def share(self, postal_code: str) -> DataFrame:
        """Return one row with the cluster's extent and the count and percentage of members with this exact postal code."""
        last_pass = self.passes[-1]
        counts = self.points.agg(
            F.lit(last_pass.iteration).alias("passes"),
            *(
                F.lit(value).alias(name)
                for name, value in zip(CENTRE_COLUMNS, last_pass.centres[0])
            ),
            F.lit(last_pass.radius_km).alias("radius_km"),
            F.count("*").alias("buildings"),
            F.count_if(F.col("postal_code") == str(postal_code)).alias(
                "matching_buildings"
            ),
        )
        return counts.withColumn(
            "matching_percent", percent("matching_buildings", "buildings")
        )


def anchor_positions(points: DataFrame) -> DataFrame:
    """Return each building's minimum position, ordered by latitude and then longitude."""
    return points.groupBy("building_id").agg(
        F.min(F.struct(*POSITION)).alias("position")
    )


def find_anchor(points: DataFrame, building_id: str) -> tuple[float, float] | None:
    """Return the minimum position of a building, or None if it has no points."""
    rows = anchor_positions(
        points.filter(F.col("building_id") == building_id)
    ).collect()
    return tuple(rows[0].position) if rows else None


def find_anchored_cluster(
    points: DataFrame,
    anchor_id: str,
    rule: SplitRule = SplitRule(),
    spark_ml: bool = False,
) -> AnchoredCluster:
    """Find a compact cluster around one building, in at least one pass. Set `spark_ml` to use Spark ML's k-means."""
    position = find_anchor(points, anchor_id)
    if position is None:
        raise ClusteringError(
            f"anchor building {anchor_id} is unknown or has no usable coordinates"
        )
    passes, initial_centres = [], None
    for iteration in count(1):
        k = rule.k_after(iteration - 1)
        model = (
            kmeans.fit_with_spark_ml(points, k, rule.seed)
            if spark_ml
            else kmeans.fit(points, k, rule.seed, initial_centres)
        )
        anchor_cluster = lloyd.find_nearest_centres(
            np.array([position]), model.centres
        ).item()
        centres = model.centres.tolist()
        sizes = model.sizes
        centres.insert(0, centres.pop(anchor_cluster))
        n_before = sum(sizes)
        n_after = sizes[anchor_cluster]
        radius_km = float(model.cells_of(anchor_cluster)["radius_km"].max())
        passes.append(PassSummary(iteration, k, centres, n_before, n_after, radius_km))
        message = f"anchor {anchor_id}, pass {iteration}, k={k}: {n_before} -> {n_after} buildings, radius {radius_km:.2f} km"
        log.info(message)

        assigned = assign_clusters_by_group(points, [model.centres]).withColumn(
            "cluster", optimization_barrier("cluster")
        )
        points = assigned.filter(F.col("cluster") == anchor_cluster).select(
            *points.columns
        )
        if radius_km <= rule.radius_km:
            return AnchoredCluster(passes, points)
        if n_after == n_before:
            raise ClusteringError(
                f"the cluster is too wide but has stopped shrinking ({message})"
            )
        points = materialize(points)
        initial_centres = kmeans.init_centres(
            model.summary.of(anchor_cluster), rule.k_after(iteration), rule.seed
        )
