"""DuckDB reference queries for the building jobs expressible in SQL. The tests compare each job with its query.

The spatial searches use brute force, so they are only suitable for test data.
"""

_HAS_VALID_COORDINATES = (
    "latitude_wgs84 BETWEEN -90 AND 90 AND longitude_wgs84 BETWEEN -180 AND 180"
)
_LOCATION_CTES = f"""
points AS (SELECT *, row_number() OVER () AS point_no FROM buildings WHERE {_HAS_VALID_COORDINATES}),
sites AS (SELECT * FROM anchor_sites WHERE {_HAS_VALID_COORDINATES})"""


def _distance_sql(haversine_template: str) -> str:
    """Build SQL for the distance in kilometres between rows `a` and `b`. `{}` in the template is the angle."""
    lat_term = haversine_template.format("radians(b.latitude_wgs84 - a.latitude_wgs84)")
    lon_term = haversine_template.format(
        "radians(b.longitude_wgs84 - a.longitude_wgs84)"
    )
    haversine = f"({lat_term} + cos(radians(a.latitude_wgs84)) * cos(radians(b.latitude_wgs84)) * {lon_term})"
    return f"2 * 6378.1 * asin(sqrt(CASE WHEN {haversine} NOT BETWEEN 0 AND 1 THEN 1 ELSE {haversine} END))"


_SMALL_ANGLE_KM = _distance_sql("sin(pow({}, 2) / 4)")
_GREAT_CIRCLE_KM = _distance_sql("pow(sin({} / 2), 2)")

BUILDING_POINTS = f"""
SELECT building_id, postal_code, latitude_wgs84, longitude_wgs84, [latitude_wgs84, longitude_wgs84] AS features
FROM buildings
WHERE {_HAS_VALID_COORDINATES}
"""

DISTANCE_TO_ANCHOR = f"""
WITH {_LOCATION_CTES},
anchor AS (SELECT * FROM points WHERE building_id = '900000001A' ORDER BY latitude_wgs84, longitude_wgs84 LIMIT 1)
SELECT a.building_id, a.postal_code, {_SMALL_ANGLE_KM} AS distance_km, {_GREAT_CIRCLE_KM} AS great_circle_km
FROM points a LEFT JOIN anchor b ON true
UNION ALL
SELECT building_id, postal_code, NULL, NULL FROM buildings WHERE ({_HAS_VALID_COORDINATES}) IS NOT TRUE
"""

POSTAL_AREA_DISTANCES = f"""
WITH {_LOCATION_CTES},
centres AS (
    SELECT postal_code, count(*) AS buildings, avg(latitude_wgs84) AS latitude_wgs84,
           avg(longitude_wgs84) AS longitude_wgs84
    FROM points
    GROUP BY postal_code
)
SELECT postal_code, buildings, b.latitude_wgs84 AS centre_latitude, b.longitude_wgs84 AS centre_longitude,
       {_SMALL_ANGLE_KM} AS distance_km
FROM points a JOIN centres b USING (postal_code)
"""

POSTAL_AREA_RADII = f"""
SELECT * EXCLUDE (distance_km), round(max(distance_km), 2) AS radius_km,
       count(*) FILTER (distance_km <= 3) AS buildings_within
FROM ({POSTAL_AREA_DISTANCES})
GROUP BY ALL
"""

SITE_CATCHMENT_SHARES = f"""
WITH {_LOCATION_CTES},
near AS (SELECT site_id, point_no, a.postal_code AS code FROM points a JOIN sites b ON {_GREAT_CIRCLE_KM} <= 3)
SELECT site_id, count(point_no) AS buildings, count(*) FILTER (code = postal_code) AS matching_buildings,
       ((20000 * matching_buildings + buildings) // nullif(2 * buildings, 0)) / 100 AS matching_percent
FROM anchor_sites LEFT JOIN near USING (site_id)
GROUP BY site_id
"""

POSTAL_CODE_FILL = f"""
WITH {_LOCATION_CTES},
coded AS (SELECT * FROM points WHERE regexp_full_match(postal_code, '[0-9]{{5}}')),
uncoded AS (SELECT DISTINCT building_id, latitude_wgs84, longitude_wgs84 FROM points ANTI JOIN coded USING (point_no)),
offers AS (
    SELECT a.*, b.postal_code AS proposed_code, round({_GREAT_CIRCLE_KM}, 6) AS distance_km
    FROM uncoded a JOIN coded b ON b.latitude_wgs84 BETWEEN a.latitude_wgs84 - 0.03 AND a.latitude_wgs84 + 0.03
    WHERE distance_km <= 3
)
SELECT DISTINCT ON (building_id, latitude_wgs84, longitude_wgs84) *
FROM uncoded LEFT JOIN offers USING (building_id, latitude_wgs84, longitude_wgs84)
ORDER BY distance_km, proposed_code
"""

NEAREST_SITES = f"""
WITH {_LOCATION_CTES}
SELECT a.building_id, a.postal_code, a.latitude_wgs84, a.longitude_wgs84, site_id, {_GREAT_CIRCLE_KM} AS distance_km
FROM points a LEFT JOIN sites b ON true
QUALIFY row_number() OVER (PARTITION BY point_no ORDER BY distance_km, site_id) = 1
"""
