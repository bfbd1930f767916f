"""Positions and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LATITUDE, LONGITUDE = POSITION = ("latitude_wgs84", "longitude_wgs84")
CENTRE_COLUMNS = ("centre_latitude", "centre_longitude")
# Equatorial radius, used for all distance calculations.
EARTH_RADIUS_KM = 6378.1

Position = tuple[Column | str | float, Column | str | float]
"""Latitude and longitude in degrees, each a column, a column name or a number."""


def _position_columns(position: Position) -> list[Column]:
    return [
        F.col(coord) if isinstance(coord, str) else F.lit(coord) for coord in position
    ]


def position_from_struct(struct: str) -> Position:
    """Return the latitude and longitude field paths of a struct column."""
    return f"{struct}.{LATITUDE}", f"{struct}.{LONGITUDE}"


def has_valid_coordinates() -> Column:
    """Check that latitude is in [-90, 90] and longitude in [-180, 180]. Null or NaN yields false, never null."""
    latitude, longitude = _position_columns(POSITION)
    not_null = latitude.isNotNull() & longitude.isNotNull()
    return not_null & latitude.between(-90, 90) & longitude.between(-180, 180)


def _haversine_terms(start: Position, end: Position) -> tuple[Column, Column, Column]:
    """Return half the latitude and longitude deltas in radians, and the product of the latitude cosines."""
    start_latitude, start_longitude = _position_columns(start)
    end_latitude, end_longitude = _position_columns(end)
    cos_product = F.cos(F.radians(start_latitude)) * F.cos(F.radians(end_latitude))
    dlat = F.radians(end_latitude - start_latitude)
    dlon = F.radians(end_longitude - start_longitude)
    return dlat / 2, dlon / 2, cos_product


def _haversine_to_km(haversine: Column) -> Column:
    """Convert a haversine to an arc length. Values outside [0, 1] map to half the Earth's circumference."""
    return F.nanvl(F.asin(F.sqrt(haversine)), F.pi() / 2) * (2 * EARTH_RADIUS_KM)


def great_circle_km(start: Position, end: Position) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    half_dlat, half_dlon, cos_product = _haversine_terms(start, end)
    return _haversine_to_km(
        F.pow(F.sin(half_dlat), 2) + cos_product * F.pow(F.sin(half_dlon), 2)
    )


def small_angle_km(start: Position, end: Position) -> Column:
    """Approximate the haversine distance by substituting sin(x^2) for sin^2(x).

    Cluster and area radii are defined in terms of this distance. It is within a millimetre of the great-circle
    distance up to 3 km and within a few metres up to 100 km, but is unsuitable for intercontinental distances.
    """
    half_dlat, half_dlon, cos_product = _haversine_terms(start, end)
    return _haversine_to_km(
        F.sin(half_dlat * half_dlat) + cos_product * F.sin(half_dlon * half_dlon)
    )


def cartesian_km(position: Position = POSITION) -> dict[str, Column]:
    """Return Earth-centred `x`, `y` and `z` columns, which avoid grid discontinuities at the antimeridian and poles."""
    latitude, longitude = (F.radians(coord) for coord in _position_columns(position))
    axis_distance = F.cos(latitude) * EARTH_RADIUS_KM
    return {
        "x": axis_distance * F.cos(longitude),
        "y": axis_distance * F.sin(longitude),
        "z": F.sin(latitude) * EARTH_RADIUS_KM,
    }
