import math
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyline.functions.geo import (
    great_circle_km,
    has_valid_coordinates,
    small_angle_km,
)
from tallyline.functions.totals import (
    rounded_sum,
    count_ids,
    id_bitmask,
    id_block,
    mean_degrees,
    percent,
)
from tallyline.scratch import create_small_df
from tests.support import assert_rows_equal

NAN, INFINITY = float("nan"), float("inf")


def test_rounded_sum_is_exact_and_ignores_null_and_non_finite_values(spark):
    amounts = {
        "half": [0.7, 0.1, 0.005],
        "fine": [0.0025, 0.0025],
        "negative": [-1.005],
        "mixed": [1.0, None, NAN, INFINITY, -INFINITY],
        "nothing": [None, NAN],
        "huge": [1e300, 1e300],
    }
    df = create_small_df(
        spark,
        [(case, value) for case in amounts for value in amounts[case]],
        "case string, x double",
    )
    expected = {
        "half": 0.81,
        "fine": 0.01,
        "negative": -1.01,
        "mixed": 1.0,
        "nothing": None,
        "huge": 2e300,
    }
    assert_rows_equal(df.groupBy("case").agg(rounded_sum("x")), expected.items())


def test_mean_degrees_is_bitwise_identical_across_partitionings(spark):
    rng = Random(1)
    values = [rng.uniform(-180, 180) for _ in range(3000)]
    df = create_small_df(spark, zip(values), "x double")
    (mean,) = {
        df.repartition(num_partitions).agg(mean_degrees("x")).first()[0]
        for num_partitions in (1, 4, 7)
    }
    assert mean == pytest.approx(math.fsum(values) / len(values), abs=1e-9)


def test_percent_is_rounded_half_up(spark):
    df = create_small_df(
        spark, [(1, 800), (669, 757), (0, 0)], "part bigint, whole bigint"
    )
    assert_rows_equal(df.select(percent("part", "whole")), [(0.13,), (88.38,), (None,)])


def test_id_bitmasks_give_exact_distinct_counts(spark):
    ids = [*range(-130, 130), *range(0, 50), 2**63 - 1, -(2**63), 2**40]
    blocks = create_small_df(spark, zip(ids), "id bigint").groupBy(id_block("id"))
    masks_df = blocks.agg(
        id_bitmask("id").alias("every"),
        id_bitmask("id", F.col("id") < 0).alias("negative"),
    )
    assert_rows_equal(
        masks_df.agg(count_ids("every"), count_ids("negative")), [(263, 131)]
    )


@pytest.mark.parametrize(
    "end, small_angle, great_circle",
    [
        ((61.45, 23.85), 0.0, 0.0),
        ((61.46, 23.86), 1.2337520901, 1.2337520886),
        ((61.9, 24.9), 74.7319622411, 74.7313000827),
        ((63.0, 27.0), 237.6063530748, 237.5883939585),
    ],
)
def test_small_angle_and_great_circle_distances(spark, end, small_angle, great_circle):
    distances_df = spark.range(1).select(
        small_angle_km((61.45, 23.85), end), great_circle_km((61.45, 23.85), end)
    )
    assert tuple(distances_df.first()) == pytest.approx(
        (small_angle, great_circle), abs=1e-9
    )


def test_out_of_domain_distance_falls_back_to_half_earth_circumference(spark):
    distance_cols = [
        small_angle_km((0.0, -120.0), (0.0, 120.0)),
        small_angle_km((-45.0, 0.0), (45.0, 140.0)),
    ]
    distances = (
        spark.range(1)
        .select(*distance_cols, great_circle_km((10.0, 20.0), (-10.0, -160.0)))
        .first()
    )
    assert tuple(distances) == pytest.approx([math.pi * 6378.1] * 3)


def test_has_valid_coordinates(spark):
    cases = [
        (0, 0, True),
        (90, -180, True),
        (90.1, 0, False),
        (0, 181, False),
        (NAN, 0, False),
        (0, None, False),
    ]
    df = create_small_df(
        spark, cases, "latitude_wgs84 double, longitude_wgs84 double, expected boolean"
    )
    assert all(
        actual is expected
        for actual, expected in df.select(has_valid_coordinates(), "expected").collect()
    )
