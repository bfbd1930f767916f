import logging

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tallyline.functions.geo import POSITION, has_valid_coordinates
from tallyline.operators.anchored import find_anchored_cluster
from tallyline.operators.site_clusters import compute_site_clusters
from tallyline.operators.splitting import ClusteringError, SplitRule
from tallyline.plans import buildings
from tallyline.sources.tables import ANCHOR_SITES, BUILDINGS
from tests.support import (
    assert_converged,
    assert_rows_equal,
    cluster_distance_km,
    make_df,
    make_points_df,
    read_table,
    collect_sorted_rows,
    squared_distances,
    read_valid_points,
)


def test_replaying_iteration_log_reproduces_members_and_share(spark, data_dir, caplog):
    rows, positions = read_valid_points(data_dir)
    with caplog.at_level(logging.INFO, "tallyline"):
        log = buildings.anchored_cluster_log(spark, data_dir).collect()
    assert len(
        [message for message in caplog.messages if "buildings, radius" in message]
    ) == len(log)

    member_indices = np.arange(len(rows))
    for iteration, step in enumerate(log, 1):
        assert (step.iteration, step.k, step.buildings_before) == (
            iteration,
            max(8 - iteration, 2),
            len(member_indices),
        )
        assert_converged(positions[member_indices], step.centres)
        member_indices = member_indices[
            squared_distances(positions[member_indices], step.centres).argmin(axis=1)
            == 0
        ]
        distances = cluster_distance_km(positions[member_indices], step.centres[0])
        assert (step.buildings_after, step.radius_km) == (
            len(member_indices),
            pytest.approx(distances.max()),
        )
        assert (step.radius_km <= 3) == (iteration == len(log))

    centroid = log[-1].centres[0]
    members = [rows[index] for index in member_indices]
    anchor = min(
        tuple(position)
        for row, position in zip(rows, positions)
        if row["building_id"] == buildings.ANCHOR
    )
    assert anchor in map(tuple, positions[member_indices])
    assert centroid == pytest.approx(positions[member_indices].mean(axis=0), abs=0.004)
    expected = [
        (*member.values(), *centroid, distance)
        for member, distance in zip(members, distances)
    ]
    assert_rows_equal(buildings.anchored_cluster_members(spark, data_dir), expected)

    match_count = sum(
        member["postal_code"] == buildings.POSTAL_CODE for member in members
    )
    summary = (
        len(log),
        *centroid,
        distances.max(),
        len(member_indices),
        match_count,
        round(100 * match_count / len(member_indices) + 1e-9, 2),
    )
    assert_rows_equal(buildings.anchored_cluster_share(spark, data_dir), [summary])


def test_multi_anchor_clusters_match_single_anchor_results(spark, awkward_dir):
    clusters_by_site = {
        row.site_id: row
        for row in buildings.multi_anchor_clusters(spark, awkward_dir).collect()
    }
    sites = {site["site_id"]: site for site in read_table(awkward_dir, ANCHOR_SITES)}
    assert set(clusters_by_site) == set(sites)
    assert clusters_by_site[1][1:] == (None,) * 6
    assert clusters_by_site[2][1:] == (*clusters_by_site[5][1:-1], 0)

    shuffled_df = (
        BUILDINGS.load(spark, awkward_dir)
        .filter(has_valid_coordinates())
        .repartition(5)
    )
    for site_id in (4, 5):
        single_anchor_df = find_anchored_cluster(
            shuffled_df, sites[site_id]["building_id"]
        ).share(sites[site_id]["postal_code"])
        assert clusters_by_site[site_id][1:] == single_anchor_df.first()[:-1]


def test_site_clusters_do_not_depend_on_site_count(spark):
    points_df = make_points_df(
        spark, np.random.default_rng(2).normal([61, 24], 0.05, (600, 2))
    )
    sites = [
        {"site_id": i, "building_id": f"b{i}", "postal_code": "33720"}
        for i in range(500)
    ]
    all_clusters = collect_sorted_rows(
        compute_site_clusters(points_df, make_df(spark, ANCHOR_SITES, sites))
    )
    for site_count in (1, 64, 65):
        assert (
            collect_sorted_rows(
                compute_site_clusters(
                    points_df, make_df(spark, ANCHOR_SITES, sites[:site_count])
                )
            )
            == all_clusters[:site_count]
        )
    for site_id in (0, 499):
        assert (
            all_clusters[site_id][1:]
            == find_anchored_cluster(points_df, f"b{site_id}")
            .share("33720")
            .first()[:-1]
        )
    assert max(passes for _, passes, *_ in all_clusters) > 1


def test_compact_points_are_still_split_once_for_every_site(spark):
    points_df = make_points_df(
        spark, np.random.default_rng(2).normal([61, 24], 0.001, (70, 2))
    )
    sites_df = make_df(
        spark, ANCHOR_SITES, [{"site_id": i, "building_id": f"b{i}"} for i in range(70)]
    )
    assert all(
        site.passes == 1 and site.buildings < 70
        for site in compute_site_clusters(points_df, sites_df).collect()
    )


def test_site_with_unknown_building_returns_nulls(spark):
    sites_df = make_df(spark, ANCHOR_SITES, [{"site_id": 1, "building_id": "unknown"}])
    assert_rows_equal(
        compute_site_clusters(make_points_df(spark, [(61, 24)]), sites_df),
        [(1, *[None] * 6)],
    )


def test_spark_ml_splits_match_kmeans_estimator(spark):
    points_df = make_points_df(
        spark, np.random.default_rng(3).normal([61, 24], 0.04, (400, 2))
    )
    cluster = find_anchored_cluster(points_df, "b0", spark_ml=True)
    expected_df = points_df.withColumn("features", array_to_vector(F.array(*POSITION)))
    for step in cluster.passes:
        labelled_df = KMeans(k=step.k, seed=1).fit(expected_df).transform(expected_df)
        anchor_label = labelled_df.filter("building_id = 'b0'").first().prediction
        expected_df = labelled_df.filter(F.col("prediction") == anchor_label).drop(
            "prediction"
        )
    assert len(cluster.passes) > 1
    assert_rows_equal(cluster.points, collect_sorted_rows(expected_df.drop("features")))


def test_radius_and_first_k_are_configurable_and_k_is_at_least_two(spark):
    points_df = make_points_df(spark, [(61, 24 + step / 100) for step in range(64)])
    passes = find_anchored_cluster(
        points_df, "b0", SplitRule(radius_km=1.5, first_k=3, seed=9)
    ).passes
    assert [step.k for step in passes] == [3, 2, 2]
    assert passes[-2].radius_km > 1.5 >= passes[-1].radius_km


def test_single_building_takes_one_pass(spark):
    assert_rows_equal(
        find_anchored_cluster(make_points_df(spark, [(61, 24)]), "b0").share("x"),
        [(1, 61.0, 24.0, 0.0, 1, 0, 0.0)],
    )


def test_raises_when_anchor_is_missing(spark):
    with pytest.raises(ClusteringError, match="anchor building b9 is unknown"):
        find_anchored_cluster(make_points_df(spark, [(61, 24)]), "b9")


def test_raises_when_cluster_stops_shrinking(spark):
    near_duplicates_df = make_points_df(spark, [(61, 24), (61 + 1e-11, 24)])
    with pytest.raises(ClusteringError, match="stopped shrinking"):
        find_anchored_cluster(near_duplicates_df, "b0", SplitRule(radius_km=1e-12))
