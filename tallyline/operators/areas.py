"""Compute postal area centres and sizes, and impute missing postal codes. Codes are compared as exact strings."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyline.functions.geo import (
    CENTRE_COLUMNS,
    POSITION,
    cartesian_km,
    position_from_struct,
    great_circle_km,
    small_angle_km,
)
from tallyline.functions.totals import mean_degrees
from tallyline.operators.lookup import Lookup
from tallyline.operators.neighbours import AXES, find_nearest_candidates
from tallyline.scratch import materialize

_POSTAL_CODE_PATTERN = r"\A[0-9]{5}\z"
_DISTANCE_DECIMALS = 6
_QUANTILE_ACCURACY = 1000


def _distances_by_area(points: DataFrame) -> GroupedData:
    """Add each point's `distance_km` to its postal area's mean position, and group the points by area."""
    with_code = points.dropna(subset=["postal_code"]).select("postal_code", *POSITION)
    centres = with_code.groupBy("postal_code").agg(
        F.count("*").alias("buildings"),
        *(
            mean_degrees(axis).alias(name)
            for axis, name in zip(POSITION, CENTRE_COLUMNS)
        )
    )
    with_centres = Lookup(centres, ["postal_code"]).join_to(with_code)
    return with_centres.withColumn(
        "distance_km", small_angle_km(POSITION, CENTRE_COLUMNS)
    ).groupBy(*centres.columns)


def area_radii(points: DataFrame, max_distance_km: float) -> DataFrame:
    """Return each area's centre, its radius to the farthest point, and the number of points within `max_distance_km`."""
    return _distances_by_area(points).agg(
        F.round(F.max("distance_km"), 2).alias("radius_km"),
        F.count_if(F.col("distance_km") <= max_distance_km).alias("buildings_within"),
    )


def area_distance_quantiles(points: DataFrame) -> DataFrame:
    """Return each area's centre and the approximate median and 95th percentile of its points' distances to it."""
    quantiles = F.percentile_approx("distance_km", [0.5, 0.95], _QUANTILE_ACCURACY)
    return _distances_by_area(points).agg(
        quantiles[0].alias("median_km"), quantiles[1].alias("p95_km")
    )


def impute_postal_codes(points: DataFrame, max_distance_km: float) -> DataFrame:
    """For each building and position without a five-digit code, propose the code of the nearest point that has one.

    Great-circle distances are compared to the millimetre, and ties are broken by the lowest code. The code and the
    distance are null if no point with a valid code is within `max_distance_km`.
    """
    has_valid_code = F.coalesce(
        F.col("postal_code").rlike(_POSTAL_CODE_PATTERN), F.lit(False)
    )
    missing_codes = (
        points.filter(~has_valid_code).select("building_id", *POSITION).distinct()
    )
    known_codes = (
        points.filter(has_valid_code)
        .groupBy(*POSITION)
        .agg(F.min(F.col("postal_code").cast("int")).alias("code"))
    )
    cartesian_cols = cartesian_km()
    queries = (
        missing_codes.select(*POSITION)
        .distinct()
        .withColumns({"query": F.struct(*POSITION), **cartesian_cols})
    )
    targets = known_codes.withColumns(
        {"target": F.struct(*POSITION, "code"), **cartesian_cols}
    ).select("target", *AXES)

    pairs = find_nearest_candidates(
        queries,
        materialize(targets),
        max_distance_km,
        slack=2 * 10.0**-_DISTANCE_DECIMALS,
    )
    distance = F.round(
        great_circle_km(position_from_struct("query"), position_from_struct("target")),
        _DISTANCE_DECIMALS,
    )
    candidates = pairs.select(
        "query.*", F.struct(distance.alias("distance_km"), "target.code").alias("offer")
    )
    nearest = (
        candidates.groupBy(*POSITION)
        .agg(F.min("offer").alias("offer"))
        .filter(F.col("offer.distance_km") <= max_distance_km)
    )
    proposed_codes = nearest.select(
        *POSITION,
        F.lpad("offer.code", 5, "0").alias("proposed_code"),
        "offer.distance_km"
    )
    imputed = Lookup(proposed_codes, POSITION).join_to(missing_codes, "left")
    return imputed.select(*missing_codes.columns, "proposed_code", "distance_km")
