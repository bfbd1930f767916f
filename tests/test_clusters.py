"""Tests for single k-means splits, verified by brute force from the reported centroids."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from tallyline.operators import clusters, kmeans
from tallyline.plans import buildings
from tests.support import (
    assert_converged,
    assert_rows_equal,
    cluster_distance_km,
    make_points_df,
    collect_sorted_rows,
    squared_distances,
    read_valid_points,
)


def test_cluster_assignments_and_radii_match_brute_force(spark, data_dir):
    rows, positions = read_valid_points(data_dir)
    radii = sorted(buildings.building_cluster_radii(spark, data_dir).collect())
    centroids = [row[1:3] for row in radii]
    assert [row.cluster for row in radii] == list(range(7))
    assert_converged(positions, centroids)

    labels = squared_distances(positions, centroids).argmin(axis=1)
    expected = [
        (*row.values(), label, *centroids[label]) for row, label in zip(rows, labels)
    ]
    assert_rows_equal(buildings.building_clusters(spark, data_dir), expected)
    anchor_labels = {
        label
        for row, label in zip(rows, labels)
        if row["building_id"] == buildings.ANCHOR
    }
    for row in radii:
        members = positions[labels == row.cluster]
        assert (row.buildings, row.holds_anchor) == (
            len(members),
            row.cluster in anchor_labels,
        )
        assert row.radius_km == pytest.approx(
            cluster_distance_km(members, row[1:3]).max()
        )


def test_centroids_do_not_depend_on_row_order_or_partitioning(spark):
    rng = np.random.default_rng(0)
    positions = rng.normal([61, 24], 1, (3000, 2))
    shuffled_dfs = [
        make_points_df(spark, rng.permutation(positions)).repartition(num_partitions)
        for num_partitions in (1, 4, 7)
    ]
    assert (
        len({kmeans.fit(df, 5, seed=1).centres.tobytes() for df in shuffled_dfs}) == 1
    )


def test_kmeans_cost_is_comparable_to_spark_ml(spark, sample_dir):
    points_df = buildings.buildings_load(spark, sample_dir)
    model = KMeans(k=7, seed=1).fit(
        points_df.select(array_to_vector("features").alias("features"))
    )
    assert (
        kmeans.fit(points_df, 7, seed=1).cells["cost"].sum()
        <= 1.1 * model.summary.trainingCost
    )


def test_distant_outliers_do_not_merge_nearby_clusters(spark):
    town_centres = np.array(
        [[61, 24], [61, 24.2], [61.2, 24], [61.2, 24.2], [61.4, 24.4]]
    )
    positions = np.random.default_rng(0).normal(
        np.repeat(town_centres, 200, axis=0), 0.003
    )
    model = kmeans.fit(
        make_points_df(spark, [*positions, *[(0, 0)] * 500, (24, 61)]), 7, seed=1
    )
    assert sorted(model.sizes) == [1, *[200] * 5, 500]


@pytest.mark.parametrize(
    "positions", [[], [(61, 24)] * 3, [(61, 24), (61, 24), (61.00001, 24), (10, 10)]]
)
def test_fewer_than_k_distinct_positions_get_one_cluster_each(spark, positions):
    labelled_df = clusters.cluster_points(make_points_df(spark, positions), 7, seed=1)
    assert_rows_equal(
        labelled_df.select("centre_latitude", "centre_longitude"),
        [tuple(map(float, position)) for position in positions],
    )


def brute_force_silhouette(positions: np.ndarray, labels: np.ndarray) -> float:
    sq_distances = squared_distances(positions, positions)
    scores = []
    for distances, label in zip(sq_distances, labels):
        peer_count = (labels == label).sum() - 1
        intra_distance = distances[labels == label].sum() / max(peer_count, 1)
        inter_distance = min(
            distances[labels == other_label].mean()
            for other_label in set(labels.tolist()) - {label}
        )
        scores.append(
            (inter_distance - intra_distance) / max(intra_distance, inter_distance)
            if peer_count
            else 0
        )
    return np.mean(scores)


def test_sweep_scores_match_brute_force(spark, awkward_dir):
    _, positions = read_valid_points(awkward_dir)
    sweep = buildings.cluster_count_sweep(spark, awkward_dir).collect()
    assert [(row.k, len(row.centres)) for row in sweep] == [(k, k) for k in range(2, 8)]
    for row in sweep:
        assert_converged(positions, row.centres)
        sq_distances = squared_distances(positions, row.centres)
        assert row.sizes == np.bincount(sq_distances.argmin(axis=1)).tolist()
        assert row.cost == pytest.approx(sq_distances.min(axis=1).sum())
        assert row.silhouette == pytest.approx(
            brute_force_silhouette(positions, sq_distances.argmin(axis=1))
        )


def test_silhouette_handles_empty_input_single_cluster_and_singletons(spark):
    def compute_silhouettes(positions):
        return collect_sorted_rows(
            clusters.score_cluster_counts(
                make_points_df(spark, positions), [2], seed=1
            ).select("silhouette")
        )

    assert compute_silhouettes([]) == []
    assert compute_silhouettes([(61, 24)] * 2) == [(None,)]
    assert compute_silhouettes([(61, 24), (62, 25)]) == [(0.0,)]
    assert compute_silhouettes([*[(61, 24)] * 3, (62, 25)]) == [(0.75,)]
