"""Tests for postal areas, nearest-neighbour search and site assignment."""

import logging

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.functions.geo import has_valid_coordinates
from tallyline.operators import areas, sites
from tallyline.operators.lookup import Lookup
from tallyline.operators.neighbours import find_nearest_candidates
from tallyline.plans import buildings
from tallyline.plans.buildings_sql import (
    NEAREST_SITES,
    POSTAL_AREA_DISTANCES,
    POSTAL_CODE_FILL,
)
from tallyline.scratch import create_small_df
from tallyline.session import (
    BLOCK_ROWS_KEY,
    BROADCAST_BYTES_KEY,
    INLINE_SITES_KEY,
    overridden,
)
from tallyline.sources.tables import ANCHOR_SITES, BUILDINGS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    make_points_df,
    collect_sorted_rows,
    run_sql,
    squared_distances,
    read_valid_points,
    write_table,
)


def test_valid_and_quarantined_rows_reconcile_with_source(
    spark, awkward_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "tallyline"):
        valid_df = buildings.buildings_load(
            spark, awkward_dir, set_aside_dir=str(tmp_path)
        )
    quarantined_df = spark.read.parquet(str(tmp_path))
    assert f"set aside {quarantined_df.count()} buildings" in caplog.text
    assert_rows_equal(
        valid_df.drop("features").union(quarantined_df),
        collect_sorted_rows(BUILDINGS.load(spark, awkward_dir)),
    )


def test_area_spread_quantiles_are_within_rank_error(spark, data_dir):
    query = f"SELECT postal_code, list(distance_km) FROM ({POSTAL_AREA_DISTANCES}) GROUP BY 1"
    exact_distances = dict(run_sql(data_dir, query).fetchall())
    estimates = buildings.approx_postal_area_spread(spark, data_dir).collect()
    assert {area.postal_code: area.buildings for area in estimates} == {
        code: len(exact_distances[code]) for code in exact_distances
    }
    for area in estimates:
        distances = np.array(exact_distances[area.postal_code])
        for estimate, quantile in ((area.median_km, 0.5), (area.p95_km, 0.95)):
            assert (distances < estimate - 1e-6).mean() <= quantile + 0.002
            assert (distances <= estimate + 1e-6).mean() >= quantile - 0.002


def test_imputes_nearest_postal_code_and_breaks_ties_by_lowest_code(spark):
    rows = [
        ("tied", None, 61.0, 24.0),
        ("east", "00200", 61.0, 24.01),
        ("west", "00100", 61.0, 23.99),
        ("north", "00001", 61.005, 24.0),
        ("remote", "1234", 62.0, 24.0),
        ("same", "12345\n", 63.0, 24.0),
        ("same", "54321", 63.0, 24.0),
    ]
    imputed_df = areas.impute_postal_codes(
        create_small_df(spark, rows * 2, BUILDINGS.schema), 3.0
    )
    assert_rows_equal(
        imputed_df.select("building_id", "proposed_code", "distance_km"),
        [("tied", "00100", 0.539684), ("remote", None, None), ("same", "54321", 0.0)],
    )


def test_neighbour_search_avoids_all_pairs_comparison_on_dense_points(spark):
    rng = np.random.default_rng(6)
    targets = rng.normal([0, 0, 0], [0.05, 0.05, 0], (20_000, 3))
    queries = rng.normal([[0, 0, 0]] * 150 + [[1.5, 0, 0]] * 150, [0.05, 0.05, 0])

    def make_xyz_df(id_col, positions):
        rows = [(i, *position) for i, position in enumerate(positions.tolist())]
        return create_small_df(
            spark, rows, f"{id_col} int, x double, y double, z double"
        )

    candidate_pairs = set(
        collect_sorted_rows(
            find_nearest_candidates(
                make_xyz_df("query", queries), make_xyz_df("target", targets), 3.0, 1e-6
            )
        )
    )
    nearest_ids = [((targets - query) ** 2).sum(axis=1).argmin() for query in queries]
    assert candidate_pairs >= set(enumerate(nearest_ids))
    assert len(candidate_pairs) < 100 * len(queries)


def test_spatial_hotspot_is_spread_across_partitions_in_every_join(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(7)
    dense_points = rng.normal([61, 24], 0.0005, (600, 2))
    sparse_points = rng.uniform([60, 23], [62, 25], (1200, 2))
    rows = [
        dict(zip(BUILDINGS.columns, (f"b{i}", f"{i:05}" if i % 2 else None, *position)))
        for i, position in enumerate([*dense_points, *sparse_points])
    ]
    original_join_to = Lookup.join_to
    max_partition_shares = []

    def join_and_record_skew(lookup, *args):
        joined_df = original_join_to(lookup, *args)
        partition_sizes = np.bincount(
            joined_df.select(F.spark_partition_id()).toArrow()[0]
        )
        max_partition_shares.append(partition_sizes.max() / partition_sizes.sum())
        return joined_df

    monkeypatch.setattr(Lookup, "join_to", join_and_record_skew)
    shuffle_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 24,
    }
    with overridden(
        spark, {BLOCK_ROWS_KEY: 20, BROADCAST_BYTES_KEY: 0, **shuffle_conf}
    ):
        imputed_df = buildings.postal_code_fill(
            spark, write_table(tmp_path, BUILDINGS, rows)
        )
    assert_matches_sql(imputed_df, tmp_path, POSTAL_CODE_FILL)
    assert len(max_partition_shares) >= 6 and max(max_partition_shares) < 0.3


@pytest.mark.parametrize("inline_sites", [64, 1])
def test_nearest_site_matches_sql_for_inline_and_search_strategies(
    spark, awkward_dir, inline_sites
):
    points_df = BUILDINGS.load(spark, awkward_dir).filter(has_valid_coordinates())
    with overridden(spark, {INLINE_SITES_KEY: inline_sites}):
        assigned_df = sites.with_nearest_site(
            points_df, ANCHOR_SITES.load(spark, awkward_dir)
        )
    assert_matches_sql(assigned_df, awkward_dir, NEAREST_SITES)


def test_inline_and_search_strategies_agree_for_many_sites(spark):
    rng = np.random.default_rng(9)
    points_df = make_points_df(spark, rng.normal([61, 24], 1, (500, 2)))
    rows = [
        (i, *position)
        for i, position in enumerate(rng.normal([61, 24], 0.5, (200, 2)).tolist())
    ]
    sites_df = create_small_df(
        spark, rows, "site_id bigint, latitude_wgs84 double, longitude_wgs84 double"
    )
    nearest_sites = collect_sorted_rows(sites.with_nearest_site(points_df, sites_df))
    districts = collect_sorted_rows(sites.fit_districts(points_df, sites_df, 1))
    with overridden(spark, {INLINE_SITES_KEY: 100}):
        assert_rows_equal(sites.with_nearest_site(points_df, sites_df), nearest_sites)
        assert_rows_equal(sites.fit_districts(points_df, sites_df, 1), districts)


def test_nearest_site_breaks_ties_by_lowest_site_id(spark):
    schema = "site_id bigint, latitude_wgs84 double, longitude_wgs84 double"
    sites_df = create_small_df(
        spark, [(9, 61.0, 24.0), (4, 61.0, 25.0), (7, 61.0, 26.0)], schema
    )
    equidistant_df = make_points_df(spark, [(62, 24.5), (60, 25.5)])
    assert collect_sorted_rows(
        sites.with_nearest_site(equidistant_df, sites_df).select("site_id")
    ) == [(4,), (4,)]


def test_site_operators_handle_no_valid_sites(spark):
    points_df = make_points_df(spark, [(61, 24)])
    invalid_sites_df = make_df(
        spark, ANCHOR_SITES, [{"site_id": 1, "latitude_wgs84": 99}]
    )
    assert collect_sorted_rows(
        sites.with_nearest_site(points_df, invalid_sites_df).select(
            "site_id", "distance_km"
        )
    ) == [(None, None)]
    assert collect_sorted_rows(
        sites.compute_catchment_shares(points_df, invalid_sites_df, 3.0)
    ) == [(1, 0, 0, None)]
    assert collect_sorted_rows(sites.fit_districts(points_df, invalid_sites_df)) == []


def test_unknown_anchor_returns_null_distances(spark, awkward_dir):
    distances_df = buildings.distance_to_anchor(spark, awkward_dir, anchor="unknown")
    assert_rows_equal(
        distances_df.agg(
            F.count("*") > 0, F.count("distance_km"), F.count("great_circle_km")
        ),
        [(True, 0, 0)],
    )


def brute_force_districts(data_dir: str, iterations: int) -> list[tuple]:
    _, positions = read_valid_points(data_dir)
    initial_sites = sorted(
        (site["site_id"], *position)
        for site, position in zip(*read_valid_points(data_dir, ANCHOR_SITES))
    )
    centroids = np.array(initial_sites)[:, 1:]
    for _ in range(iterations):
        labels = squared_distances(positions, centroids).argmin(axis=1)
        for label in set(labels):
            centroids[label] = positions[labels == label].mean(axis=0)
    return [
        (site[0], *centroids[index], (labels == index).sum())
        for index, site in enumerate(initial_sites)
    ]


def test_districts_match_brute_force_kmeans(spark, data_dir):
    assert_rows_equal(
        buildings.kmeans_from_sites(spark, data_dir),
        brute_force_districts(data_dir, 20),
    )


def test_districts_match_brute_force_above_inline_site_limit(spark, awkward_dir):
    with overridden(spark, {INLINE_SITES_KEY: 1}):
        assert_rows_equal(
            buildings.kmeans_from_sites(spark, awkward_dir, 3),
            brute_force_districts(awkward_dir, 3),
        )
