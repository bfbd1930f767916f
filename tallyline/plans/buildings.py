"""Jobs on the building register: clusters, postal areas and sites.

The jobs operate on points (rows with valid coordinates) and do not deduplicate them. With `spark_ml`, a job
clusters with Spark ML's estimator, whose result depends on how the rows are partitioned.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.geo import (
    POSITION,
    great_circle_km,
    has_valid_coordinates,
    small_angle_km,
)
from tallyline.operators import anchored, areas, clusters, settlements, sites
from tallyline.operators.site_clusters import compute_site_clusters
from tallyline.operators.splitting import SplitRule, subdivide
from tallyline.scratch import new_scratch_path
from tallyline.sources.stored import publish
from tallyline.sources.tables import ANCHOR_SITES, BUILDINGS

log = logging.getLogger(__name__)

# The default anchor building and its postal code.
ANCHOR, POSTAL_CODE = "900000001A", "33720"
RADIUS_KM = SplitRule.radius_km
FIRST_K = SplitRule.first_k
SEED = SplitRule.seed


def _load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return BUILDINGS.load(spark, data_dir).filter(has_valid_coordinates())


def buildings_load(
    spark: SparkSession, data_dir: str, set_aside_dir: str | None = None
) -> DataFrame:
    """Load the buildings with valid coordinates, adding the coordinates as a `features` array.

    Invalid rows are counted in the log and quarantined in `set_aside_dir` if it is given.
    """
    buildings = BUILDINGS.load(spark, data_dir)
    invalid_buildings = buildings.filter(~has_valid_coordinates())
    if set_aside_dir:
        invalid_buildings = publish(invalid_buildings, set_aside_dir)
    log.info(
        "set aside %d buildings without usable coordinates", invalid_buildings.count()
    )
    return buildings.filter(has_valid_coordinates()).withColumn(
        "features", F.array(*POSITION)
    )


def anchored_cluster_share(
    spark: SparkSession,
    data_dir: str,
    anchor: str = ANCHOR,
    postal_code: str = POSTAL_CODE,
    radius_km: float = RADIUS_KM,
    first_k: int = FIRST_K,
    seed: int = SEED,
    spark_ml: bool = False,
) -> DataFrame:
    """Compute the share of buildings in the anchor's compact cluster that have the given postal code."""
    rule = SplitRule(radius_km, first_k, seed)
    return anchored.find_anchored_cluster(
        _load_points(spark, data_dir), anchor, rule, spark_ml
    ).share(postal_code)


def anchored_cluster_members(
    spark: SparkSession,
    data_dir: str,
    anchor: str = ANCHOR,
    radius_km: float = RADIUS_KM,
    first_k: int = FIRST_K,
    seed: int = SEED,
    spark_ml: bool = False,
) -> DataFrame:
    """Return the buildings in the compact cluster around an anchor building."""
    rule = SplitRule(radius_km, first_k, seed)
    return anchored.find_anchored_cluster(
        _load_points(spark, data_dir), anchor, rule, spark_ml
    ).members()


def anchored_cluster_log(
    spark: SparkSession,
    data_dir: str,
    anchor: str = ANCHOR,
    radius_km: float = RADIUS_KM,
    first_k: int = FIRST_K,
    seed: int = SEED,
    spark_ml: bool = False,
) -> DataFrame:
    """Return the iteration log of the anchor's cluster, so that the run can be audited and reproduced."""
    rule = SplitRule(radius_km, first_k, seed)
    return anchored.find_anchored_cluster(
        _load_points(spark, data_dir), anchor, rule, spark_ml
    ).log()


def multi_anchor_clusters(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = RADIUS_KM,
    first_k: int = FIRST_K,
    seed: int = SEED,
) -> DataFrame:
    """Find the compact cluster of each site in `anchor_sites` and count the members matching its postal code."""
    rule = SplitRule(radius_km, first_k, seed)
    return compute_site_clusters(
        _load_points(spark, data_dir), ANCHOR_SITES.load(spark, data_dir), rule
    )


def radius_bounded_clusters(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = RADIUS_KM,
    first_k: int = FIRST_K,
    seed: int = SEED,
) -> DataFrame:
    """Split the buildings into clusters until every cluster lies within `radius_km` of its centroid."""
    return subdivide(_load_points(spark, data_dir), SplitRule(radius_km, first_k, seed))


def built_up_areas(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    gap_km: float = 0.2,
) -> DataFrame:
    """Write the buildings labelled by built-up area, and return each area's size, centroid and postal code.

    An area is a connected component of buildings linked by gaps of at most `gap_km`.
    """
    labelled = settlements.with_areas(_load_points(spark, data_dir), gap_km)
    return settlements.summarize_areas(
        publish(labelled, table_dir or new_scratch_path(spark, "areas"))
    )


def building_clusters(
    spark: SparkSession,
    data_dir: str,
    k: int = FIRST_K,
    seed: int = SEED,
    spark_ml: bool = False,
) -> DataFrame:
    """Assign each building to a cluster with a single k-means run on the coordinates."""
    return clusters.cluster_points(_load_points(spark, data_dir), k, seed, spark_ml)


def cluster_model_publish(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    k: int = FIRST_K,
    seed: int = SEED,
    fit: bool = True,
) -> DataFrame:
    """Fit and save a Spark ML clustering model of the buildings, then use it to assign the sites to clusters.

    With `fit=False`, the existing model in `model_dir` is used and the buildings are not read.
    """
    model_dir = model_dir or new_scratch_path(spark, "cluster-model")
    if fit:
        publish(clusters.fit_model(_load_points(spark, data_dir), k, seed), model_dir)
    site_locations = ANCHOR_SITES.load(spark, data_dir, ["site_id", *POSITION])
    return clusters.assign_sites_to_clusters(
        site_locations, spark.read.parquet(model_dir)
    )


def building_cluster_radii(
    spark: SparkSession,
    data_dir: str,
    anchor: str = ANCHOR,
    k: int = FIRST_K,
    seed: int = SEED,
) -> DataFrame:
    """Return each cluster's centroid, size and radius from a single k-means run, flagging the anchor's cluster."""
    return clusters.cluster_radii(building_clusters(spark, data_dir, k, seed), anchor)


def cluster_count_sweep(
    spark: SparkSession, data_dir: str, greatest_k: int = FIRST_K, seed: int = SEED
) -> DataFrame:
    """Compute the clustering cost and silhouette score for each k from 2 to `greatest_k`, to help choose k."""
    return clusters.score_cluster_counts(
        _load_points(spark, data_dir), range(2, greatest_k + 1), seed
    )


def kmeans_from_sites(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Fit districts with deterministic k-means, using the sites as initial centroids."""
    return sites.fit_districts(
        _load_points(spark, data_dir), ANCHOR_SITES.load(spark, data_dir), iterations
    )


def site_catchment_shares(
    spark: SparkSession, data_dir: str, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Count the buildings within `radius_km` of each site and compute the share matching its postal code."""
    return sites.compute_catchment_shares(
        _load_points(spark, data_dir), ANCHOR_SITES.load(spark, data_dir), radius_km
    )


def distance_to_anchor(
    spark: SparkSession, data_dir: str, anchor: str = ANCHOR
) -> DataFrame:
    """Compute each building's small-angle and great-circle distances to the anchor.

    Both are null if the building or the anchor has no valid coordinates.
    """
    buildings = BUILDINGS.load(spark, data_dir)
    anchor_position = anchored.find_anchor(
        buildings.filter(has_valid_coordinates()), anchor
    ) or (None, None)
    anchor_cols = tuple(F.lit(degrees).cast("double") for degrees in anchor_position)
    return buildings.select(
        "building_id",
        "postal_code",
        F.when(has_valid_coordinates(), small_angle_km(POSITION, anchor_cols)).alias(
            "distance_km"
        ),
        F.when(has_valid_coordinates(), great_circle_km(POSITION, anchor_cols)).alias(
            "great_circle_km"
        ),
    )


def postal_area_radii(
    spark: SparkSession, data_dir: str, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Compute each postal area's centroid and radius, and count its buildings within `radius_km` of the centroid."""
    return areas.area_radii(_load_points(spark, data_dir), radius_km)


def approx_postal_area_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 95th percentile distance to each area's centroid, a size measure robust to outliers."""
    return areas.area_distance_quantiles(_load_points(spark, data_dir))


def postal_code_fill(
    spark: SparkSession, data_dir: str, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Impute missing or invalid postal codes from the nearest building that has a valid one."""
    return areas.impute_postal_codes(_load_points(spark, data_dir), radius_km)
