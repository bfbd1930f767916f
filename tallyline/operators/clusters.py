"""Flat k-means clustering of all points: labels, radii, and scores for choosing the number of clusters."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.geo import (
    CENTRE_COLUMNS,
    LATITUDE,
    LONGITUDE,
    POSITION,
    has_valid_coordinates,
    small_angle_km,
)
from tallyline.operators import kmeans
from tallyline.operators.assignment import array_literal, assign_clusters_by_group
from tallyline.scratch import create_small_df


def fit_model(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Fit Spark ML k-means and return one row per `cluster` with its centre and number of `buildings`."""
    model = kmeans.fit_with_spark_ml(points, k, seed)
    rows = [
        (cluster, *model.centres[cluster].tolist(), size)
        for cluster, size in enumerate(model.sizes if model else [])
    ]
    schema = (
        "cluster int, centre_latitude double, centre_longitude double, buildings bigint"
    )
    return create_small_df(points.sparkSession, rows, schema).coalesce(1)


def assign_sites_to_clusters(sites: DataFrame, model: DataFrame) -> DataFrame:
    """Return each site's nearest `cluster` in a `fit_model` table, along with that cluster's size.

    Both are null if the site has no valid coordinates or the model is empty.
    """
    clusters = sorted(model.select("cluster", *CENTRE_COLUMNS, "buildings").collect())
    centres = np.array([cluster[1:3] for cluster in clusters]).reshape(-1, 2)
    sizes = [cluster.buildings for cluster in clusters]
    nearest_cluster = F.when(
        has_valid_coordinates() & F.lit(bool(clusters)), F.col("cluster")
    )
    return assign_clusters_by_group(
        sites, [centres if clusters else np.zeros((1, 2))]
    ).select(
        "site_id",
        F.lit(sum(sizes)).cast("bigint").alias("training_points"),
        array_literal(centres).cast("array<array<double>>").alias("centres"),
        nearest_cluster.alias("cluster"),
        F.get(F.lit(sizes).cast("array<bigint>"), nearest_cluster).alias("buildings"),
    )


def cluster_points(
    points: DataFrame, k: int, seed: int, spark_ml: bool = False
) -> DataFrame:
    """Label each point with its k-means `cluster` and that cluster's centre."""
    model = (
        kmeans.fit_with_spark_ml(points, k, seed)
        if spark_ml
        else kmeans.fit(points, k, seed)
    )
    centres = model.centres if model else np.zeros((1, 2))
    return assign_clusters_by_group(points, [centres])


def cluster_radii(labelled_points: DataFrame, anchor_id: str) -> DataFrame:
    """Return each cluster's centre, size and maximum member distance, and whether it contains the anchor building."""
    return labelled_points.groupBy("cluster", *CENTRE_COLUMNS).agg(
        F.count("*").alias("buildings"),
        F.max(small_angle_km(POSITION, CENTRE_COLUMNS)).alias("radius_km"),
        F.bool_or(F.col("building_id") == anchor_id).alias("holds_anchor"),
    )


def score_cluster_counts(
    points: DataFrame, k_values: Sequence[int], seed: int
) -> DataFrame:
    """Return the centres, sizes, cost and silhouette score for each k. All values of k share the same data passes."""
    k_values = list(k_values)
    replicated = points.select(
        *POSITION,
        F.explode(F.sequence(F.lit(0), F.lit(len(k_values) - 1))).alias("group"),
    )
    initial_centre = kmeans.mean_centre(points)
    models = (
        []
        if initial_centre is None
        else kmeans.fit_groups(
            replicated, [initial_centre] * len(k_values), k_values, seed
        )
    )
    silhouettes = _silhouette_scores(replicated, models) if models else {}
    rows = [
        (
            k,
            model.centres.tolist(),
            model.sizes,
            float(model.cells["cost"].sum()),
            silhouettes[group],
        )
        for group, (k, model) in enumerate(zip(k_values, models))
    ]
    schema = "k int, centres array<array<double>>, sizes array<bigint>, cost double, silhouette double"
    return create_small_df(points.sparkSession, rows, schema)


def _cluster_moments(model: kmeans.Clustering, cluster: int) -> list[float]:
    """Return a cluster's mean latitude, mean longitude, variance and size, or an empty list if the cluster is empty."""
    cells = model.cells_of(cluster)
    if cells.empty:
        return []
    size = cells["weight"].sum()
    mean = np.average(cells[list(POSITION)], axis=0, weights=cells["weight"])
    variance = cells["cost"].sum() / size - ((mean - model.centres[cluster]) ** 2).sum()
    return [*mean, max(variance, 0.0), size]


def _silhouette_scores(
    points: DataFrame, models: Sequence[kmeans.Clustering]
) -> dict[int, float | None]:
    """Return each group's mean silhouette score using squared distances, or None for a group with a single cluster.

    A point's mean squared distance to a cluster's members equals its squared distance to their mean plus their
    variance, so no pairwise distances are needed.
    """
    moments = [
        [_cluster_moments(model, cluster) for cluster in range(len(model.centres))]
        for model in models
    ]

    def build_mean_sq_distance_sql(cluster: int | str) -> str:
        moments_sql = f"get(moments, {cluster})"
        return f"(pow({LATITUDE} - get({moments_sql}, 0), 2) + pow({LONGITUDE} - get({moments_sql}, 1), 2) + get({moments_sql}, 2))"

    inter_cluster_exprs = [
        f"if(cluster = {index}, NULL, {build_mean_sq_distance_sql(index)})"
        for index in range(max(map(len, moments)))
    ]
    distances = (
        assign_clusters_by_group(points, [model.centres for model in models])
        .withColumn("moments", array_literal(moments)[F.col("group")])
        .withColumn("size", F.expr("moments[cluster][3]"))
        .selectExpr(
            "group",
            f"try_divide({build_mean_sq_distance_sql('cluster')} * size, size - 1) AS own",
            f"least(NULL, {', '.join(inter_cluster_exprs)}) AS other",
        )
    )
    silhouette_sql = "if(other IS NULL, NULL, coalesce(try_divide(other - own, greatest(own, other)), 0))"
    return dict(distances.groupBy("group").agg(F.avg(F.expr(silhouette_sql))).collect())
