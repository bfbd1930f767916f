"""Tests for connected components, built-up areas and the persisted cluster model."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.operators.components import (
    connected_components,
    reduce_to_spanning_edges,
)
from tallyline.plans import buildings
from tallyline.scratch import Scratch, create_small_df
from tallyline.sources.tables import ANCHOR_SITES, BUILDINGS
from tests.support import (
    assert_converged,
    assert_rows_equal,
    read_table,
    collect_sorted_rows,
    squared_distances,
    read_valid_points,
    write_table,
)


def label_connected_components(num_nodes: int, get_neighbours) -> np.ndarray:
    labels = np.full(num_nodes, -1)
    for root in range(num_nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if labels[node] < 0:
                labels[node] = root
                stack += [
                    neighbour
                    for neighbour in get_neighbours(node)
                    if labels[neighbour] < 0
                ]
    return labels


def brute_force_areas(data_dir) -> list[tuple]:
    rows, positions = read_valid_points(data_dir)
    latitudes, longitudes = np.radians(positions).T

    def get_neighbours(idx: int) -> np.ndarray:
        lon_term = (
            np.cos(latitudes)
            * np.cos(latitudes[idx])
            * np.sin((longitudes - longitudes[idx]) / 2) ** 2
        )
        haversine = np.minimum(
            np.sin((latitudes - latitudes[idx]) / 2) ** 2 + lon_term, 1
        )
        return np.flatnonzero(2 * 6378.1 * np.arcsin(np.sqrt(haversine)) < 0.2000005)

    labels = label_connected_components(len(rows), get_neighbours)
    areas = []
    for members in (np.flatnonzero(labels == label) for label in set(labels)):
        code_counts = Counter(
            code
            for member in members
            if (code := rows[member]["postal_code"]) is not None
        )
        most_common = min(
            code_counts.items(), key=lambda item: (-item[1], item[0]), default=(None, 0)
        )
        areas.append(
            (
                *min(map(tuple, positions[members])),
                len(members),
                *positions[members].mean(axis=0),
                *most_common,
            )
        )
    return areas


def test_connected_components_on_chains_stars_and_random_edges(spark):
    rng = Random(3)
    shuffled = rng.sample(range(100, 140), 40)
    edges = [
        *zip(range(1, 40), range(40)),
        *zip(shuffled, shuffled[1:]),
        *((299, leaf) for leaf in range(200, 299)),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    with Scratch(spark) as scratch:
        actual = dict(
            connected_components(
                create_small_df(spark, edges, "a bigint, b bigint"), scratch
            ).collect()
        )
    expected = label_connected_components(
        400, lambda node: [sum(edge) - node for edge in edges if node in edge]
    )
    assert actual == {node: root for node, root in enumerate(expected) if node != root}


def test_spanning_edges_sparsify_dense_graph_and_preserve_components(spark):
    edges = [
        (a, b) for a in range(400) for b in range(a + 1, a + 20) if a // 200 == b // 200
    ]
    with Scratch(spark) as scratch:
        spanning_df = scratch.store(
            reduce_to_spanning_edges(
                create_small_df(spark, edges, "a bigint, b bigint"), F.expr("a div 120")
            )
        )
        assert spanning_df.count() < 500 < len(edges) / 10
        actual = dict(connected_components(spanning_df, scratch).collect())
    assert actual == {node: node - node % 200 for node in range(400) if node % 200}


def test_built_up_areas_match_brute_force(spark, data_dir, tmp_path):
    assert_rows_equal(
        buildings.built_up_areas(spark, data_dir, str(tmp_path)),
        brute_force_areas(data_dir),
    )
    assert spark.read.parquet(str(tmp_path)).count() == len(
        read_valid_points(data_dir)[0]
    )


def test_gap_threshold_has_millimetre_precision_between_dense_clusters_and_handles_antimeridian(
    spark, tmp_path
):
    degrees_per_metre = np.degrees(0.001 / 6378.1)
    rng = np.random.default_rng(5)
    positions = [(10, 179.9995), (10, -179.9995), (90, 0), (90, 77)]
    for longitude, gap_m in ((24, 200.0004), (25, 200.0006)):
        for boundary_latitude, direction in (
            (61, -1),
            (61 + gap_m * degrees_per_metre, 1),
        ):
            offsets = (
                rng.uniform([0.01, -60], [60, 60], (200, 2))
                * degrees_per_metre
                * direction
            )
            positions += [
                (boundary_latitude, longitude),
                *(offsets + (boundary_latitude, longitude)),
            ]
    rows = [
        dict(zip(BUILDINGS.columns, ("b", [None, "2", "10"][i % 3], *point)))
        for i, point in enumerate(positions)
    ]
    result_df = buildings.built_up_areas(spark, write_table(tmp_path, BUILDINGS, rows))
    assert_rows_equal(result_df, brute_force_areas(tmp_path))
    assert collect_sorted_rows(result_df.select("buildings")) == [
        (2,),
        (2,),
        (201,),
        (201,),
        (402,),
    ]


def test_sites_are_assigned_to_clusters_using_only_persisted_model(
    spark, data_dir, tmp_path
):
    assignments = collect_sorted_rows(
        buildings.cluster_model_publish(spark, data_dir, str(tmp_path / "model"), k=5)
    )
    positions = read_valid_points(data_dir)[1]
    centres = assignments[0][2]
    assert len(centres) == 5
    assert_converged(positions, centres)
    sites, site_positions = read_valid_points(data_dir, ANCHOR_SITES)
    labels, site_labels = (
        squared_distances(points, centres).argmin(axis=1)
        for points in (positions, site_positions)
    )
    sizes = np.bincount(labels)
    expected = {
        site["site_id"]: (label, sizes[label])
        for site, label in zip(sites, site_labels)
    }
    assert all(
        row[1:] == (len(positions), centres, *expected.get(row[0], (None, None)))
        for row in assignments
    )

    sites_only_dir = write_table(
        tmp_path / "sites", ANCHOR_SITES, read_table(data_dir, ANCHOR_SITES)
    )
    assert (
        collect_sorted_rows(
            buildings.cluster_model_publish(
                spark, sites_only_dir, str(tmp_path / "model"), fit=False
            )
        )
        == assignments
    )
    labelled_df = buildings.building_clusters(spark, data_dir, k=5, spark_ml=True)
    assert collect_sorted_rows(labelled_df.groupBy("cluster").count()) == list(
        enumerate(sizes)
    )


@pytest.mark.parametrize(
    "job, expected",
    [
        (buildings.built_up_areas, []),
        (buildings.cluster_model_publish, [(1, 0, [], None, None)]),
    ],
)
def test_handles_input_without_valid_points(spark, tmp_path, job, expected):
    write_table(
        tmp_path,
        ANCHOR_SITES,
        [{"site_id": 1, "latitude_wgs84": 61, "longitude_wgs84": 24}],
    )
    assert (
        collect_sorted_rows(
            job(spark, write_table(tmp_path, BUILDINGS, [{"building_id": "nowhere"}]))
        )
        == expected
    )
