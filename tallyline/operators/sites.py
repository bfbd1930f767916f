"""Spatial operations on points and sites: catchments, nearest-site lookup, and k-means districts seeded from sites.

A short list of sites is inlined into the query to avoid shuffling the points. A longer list remains a DataFrame
and is searched with a grid index. Sites without valid coordinates are assigned no points.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.geo import (
    CENTRE_COLUMNS,
    EARTH_RADIUS_KM,
    LATITUDE,
    LONGITUDE,
    POSITION,
    cartesian_km,
    position_from_struct,
    great_circle_km,
    has_valid_coordinates,
)
from tallyline.functions.totals import mean_degrees, percent
from tallyline.operators import lloyd
from tallyline.operators.assignment import HAVERSINE_SQL, assign_clusters_by_group
from tallyline.operators.lookup import Lookup
from tallyline.operators.neighbours import (
    AXES,
    cell_of,
    neighbouring_cells,
    find_nearest_candidates,
)
from tallyline.scratch import materialize, materialize_as_table, create_small_df
from tallyline.session import inline_sites

# Well above the rounding error of a coordinate, in kilometres or degrees, and well below the size of a building.
_TOLERANCE = 1e-7


def _collect_inline_sites(sites: DataFrame) -> tuple[list[int], np.ndarray] | None:
    """Collect the ids and positions of valid sites, sorted by id, or return None if there are too many to inline."""
    max_sites = inline_sites(sites.sparkSession)
    site_rows = sorted(
        sites.filter(has_valid_coordinates())
        .select("site_id", *POSITION)
        .limit(max_sites + 1)
        .collect()
    )
    if len(site_rows) > max_sites:
        return None
    return [site.site_id for site in site_rows], np.array(
        [site[1:] for site in site_rows]
    )


def _search_nearest_site(
    positions: DataFrame,
    sites: DataFrame,
    coordinates: dict[str, Column],
    max_distance: float,
    distance: Column,
) -> DataFrame:
    """Add a `nearest` struct with the distance and id of the nearest site to each of the distinct positions."""
    queries = positions.withColumns(
        {"query": F.struct(*positions.columns), **coordinates}
    )
    distinct_sites = (
        sites.filter(has_valid_coordinates())
        .groupBy(*POSITION)
        .agg(F.min("site_id").alias("site_id"))
    )
    targets = distinct_sites.withColumns(
        {"target": F.struct(*POSITION, "site_id"), **coordinates}
    ).select("target", *AXES)
    candidates = find_nearest_candidates(
        queries, materialize(targets), max_distance, _TOLERANCE
    )
    nearest = F.min(F.struct(distance.alias("distance"), "target.site_id"))
    return (
        candidates.groupBy("query")
        .agg(nearest.alias("nearest"))
        .select("query.*", "nearest")
    )


def compute_catchment_shares(
    points: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Count the points within a great-circle radius of each site, and the percentage that match its postal code."""
    cell_size = 2.0 * (radius_km + _TOLERANCE)
    coordinates = cartesian_km()
    site_cells = (
        sites.filter(has_valid_coordinates())
        .withColumns(coordinates)
        .select(
            "site_id",
            F.struct(*POSITION, "postal_code").alias("site"),
            F.explode(neighbouring_cells(cell_size)).alias("cell"),
        )
    )
    candidates = Lookup(site_cells, ["cell"]).join_to(
        points.withColumns(coordinates).withColumn("cell", cell_of(cell_size))
    )
    counts = (
        candidates.filter(
            great_circle_km(POSITION, position_from_struct("site")) <= radius_km
        )
        .groupBy("site_id")
        .agg(
            F.count("*").alias("buildings"),
            F.count_if(F.col("postal_code") == F.col("site.postal_code")).alias(
                "matching_buildings"
            ),
        )
    )
    all_site_counts = sites.select("site_id").join(counts, "site_id", "left").fillna(0)
    return all_site_counts.withColumn(
        "matching_percent", percent("matching_buildings", "buildings")
    )


def with_nearest_site(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the `site_id` of the nearest site (lowest on ties) and the great-circle `distance_km` to it."""
    inline_sites = _collect_inline_sites(sites)
    if inline_sites is None:
        distance = great_circle_km(
            position_from_struct("query"), position_from_struct("target")
        )
        positions = points.select(*POSITION).distinct()
        nearest_sites = _search_nearest_site(
            positions, sites, cartesian_km(), 2 * EARTH_RADIUS_KM, distance
        )
        assigned = Lookup(nearest_sites, POSITION).join_to(points)
        return assigned.select(
            *points.columns,
            "nearest.site_id",
            F.col("nearest.distance").alias("distance_km"),
        )

    site_ids, positions = inline_sites
    if not site_ids:
        return points.selectExpr(
            "*", "bigint(NULL) AS site_id", "double(NULL) AS distance_km"
        )
    return assign_clusters_by_group(points, [positions], HAVERSINE_SQL).select(
        *points.columns,
        F.get(F.lit(site_ids), "cluster").cast("long").alias("site_id"),
        great_circle_km(POSITION, CENTRE_COLUMNS).alias("distance_km"),
    )


def fit_districts(
    points: DataFrame, sites: DataFrame, max_iterations: int = lloyd.MAX_ITERATIONS
) -> DataFrame:
    """Run standard k-means on unprojected degrees, initialised from the sites so that it is deterministic.

    Each iteration assigns points to the nearest centre (lowest `site_id` on ties) and moves each centre to the mean
    of its points; empty clusters keep their centre. `buildings` is the point count from the last iteration.
    """
    inline_sites = _collect_inline_sites(sites)
    if inline_sites is None:
        return _fit_districts_by_search(points, sites, max_iterations)
    (site_ids, centres), sizes = inline_sites, {}
    agg_exprs = [F.count("*"), *map(mean_degrees, POSITION)]
    positions = points.select(*POSITION).persist()
    try:
        for _ in range(max_iterations if site_ids else 0):
            previous_centres, sizes = centres.copy(), {}
            cluster_stats = (
                assign_clusters_by_group(positions, [previous_centres])
                .groupBy("cluster")
                .agg(*agg_exprs)
            )
            for cluster, size, *mean in cluster_stats.collect():
                sizes[cluster], centres[cluster] = size, mean
            if np.array_equal(previous_centres, centres):
                break
    finally:
        positions.unpersist()
    rows = [
        (site_id, *centres[index].tolist(), sizes.get(index, 0))
        for index, site_id in enumerate(site_ids)
    ]
    schema = "site_id bigint, centre_latitude double, centre_longitude double, buildings bigint"
    return create_small_df(points.sparkSession, rows, schema)


def _fit_districts_by_search(
    points: DataFrame, sites: DataFrame, max_iterations: int
) -> DataFrame:
    planar_coordinates = dict(
        zip(AXES, (F.col(LATITUDE), F.col(LONGITUDE), F.lit(0.0)))
    )
    delta_lat, delta_lon = (
        F.col(query_axis) - F.col(target_axis)
        for query_axis, target_axis in zip(
            position_from_struct("query"), position_from_struct("target")
        )
    )
    means = [
        mean_degrees(axis, F.col("count")).alias(name)
        for axis, name in zip(POSITION, CENTRE_COLUMNS)
    ]
    positions = materialize(points.groupBy(*POSITION).count())
    centres = sites.filter(has_valid_coordinates()).select(
        "site_id", *POSITION, F.lit(0).cast("long").alias("buildings")
    )
    for _ in range(max_iterations):
        assigned = _search_nearest_site(
            positions,
            centres,
            planar_coordinates,
            math.hypot(180, 360),
            delta_lat * delta_lat + delta_lon * delta_lon,
        )
        cluster_stats = assigned.groupBy("nearest.site_id").agg(
            *means, F.sum("count").alias("size")
        )
        updated_centres = centres.join(cluster_stats, "site_id", "left").select(
            "site_id",
            *(
                F.coalesce(mean, axis).alias(axis)
                for axis, mean in zip(POSITION, CENTRE_COLUMNS)
            ),
            F.coalesce("size", F.lit(0)).alias("buildings"),
            F.greatest(
                *(
                    F.col(axis) != F.col(mean)
                    for axis, mean in zip(POSITION, CENTRE_COLUMNS)
                )
            ).alias("has_moved"),
        )
        centres = materialize_as_table(updated_centres)
        if centres.filter("has_moved").isEmpty():
            break
    return centres.withColumnsRenamed(dict(zip(POSITION, CENTRE_COLUMNS))).drop(
        "has_moved"
    )
