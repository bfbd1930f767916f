from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tallyline.operators.splitting import subdivide
from tallyline.plans.buildings import radius_bounded_clusters
from tallyline.session import BLOCK_ROWS_KEY, BROADCAST_BYTES_KEY, overridden
from tests.support import (
    cluster_distance_km,
    make_points_df,
    collect_sorted_rows,
    read_valid_points,
)


def are_linearly_separable(left: np.ndarray, right: np.ndarray) -> bool:
    """Return whether a line separates two point sets, i.e. their difference vectors span less than 180 degrees."""
    differences = (np.unique(left, axis=0)[:, None] - np.unique(right, axis=0)).reshape(
        -1, 2
    )
    angles = np.sort(np.arctan2(*differences.T))
    return (
        differences.any(axis=1).all()
        and np.diff(angles, append=angles[0] + 2 * np.pi).max() > np.pi
    )


def assert_valid_subdivision(rows: list[tuple]) -> None:
    members, children = defaultdict(list), defaultdict(set)
    for _, _, latitude, longitude, path, *_ in rows:
        while path:
            members[path].append((latitude, longitude))
            parent = path.rpartition(".")[0]
            children[parent].add(path)
            path = parent
    members = {path: np.array(positions) for path, positions in members.items()}
    centroids = {path: positions.mean(axis=0) for path, positions in members.items()}
    assert children.pop("") == {"0"}

    for path, positions in members.items():
        assert (cluster_distance_km(positions, centroids[path]).max() > 3) == (
            path in children
        )
    for path, child_paths in children.items():
        assert 2 <= len(child_paths) <= max(7 - path.count("."), 2)
        assert child_paths == {f"{path}.{i}" for i in range(len(child_paths))}
        assert all(
            are_linearly_separable(members[left], members[right])
            for left, right in combinations(child_paths, 2)
        )
    for _, _, latitude, longitude, path, *centre, distance in rows:
        assert path not in children
        assert centre == pytest.approx(centroids[path], abs=1e-8)
        assert distance == pytest.approx(
            cluster_distance_km(np.array([[latitude, longitude]]), centre)[0], abs=1e-9
        )


def test_clusters_are_split_iff_they_exceed_max_radius(spark, data_dir):
    result = collect_sorted_rows(radius_bounded_clusters(spark, data_dir))
    points = [tuple(row.values()) for row in read_valid_points(data_dir)[0]]
    assert sorted((row[:4] for row in result), key=repr) == sorted(points, key=repr)
    assert_valid_subdivision(result)


def test_clusters_are_independent_of_config_and_partitioning(spark):
    positions = np.random.default_rng(4).normal([61, 24], 0.04, (500, 2))
    points_df = make_points_df(spark, [*positions, *[(61, 24)] * 250])
    result = collect_sorted_rows(subdivide(points_df))
    conf_overrides = {
        BLOCK_ROWS_KEY: 25,
        BROADCAST_BYTES_KEY: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with overridden(spark, conf_overrides):
        assert collect_sorted_rows(subdivide(points_df.repartition(3))) == result
    assert len({row[0] for row in result}) == len(result) == 750
    assert_valid_subdivision(result)


@pytest.mark.parametrize("positions", [[], [(61, 24), (61.01, 24)]])
def test_points_within_max_radius_are_not_split(spark, positions):
    assert collect_sorted_rows(
        subdivide(make_points_df(spark, positions)).select("cluster_path")
    ) == [("0",)] * len(positions)
