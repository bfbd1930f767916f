"""Assign each point to its nearest centre without a join or a shuffle."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.geo import CENTRE_COLUMNS, LATITUDE, LONGITUDE

# SQL templates for metrics that increase monotonically with the distance from a point to the centre at ({0}, {1}).
SQUARED_EUCLIDEAN_SQL = f"pow({LATITUDE} - {{0}}, 2) + pow({LONGITUDE} - {{1}}, 2)"
HAVERSINE_SQL = (
    f"pow(sin(radians({{0}} - {LATITUDE}) / 2), 2)"
    f" + cos(radians({LATITUDE})) * cos(radians({{0}})) * pow(sin(radians({{1}} - {LONGITUDE}) / 2), 2)"
)

# Short centre lists use unrolled code, which is several times faster than a loop. Lists of up to seven centres share
# the same generated code, and above sixteen the code would be too large for the JVM to compile.
_LEAST_UNROLLED, _MOST_UNROLLED = 7, 16


def array_literal(values: Sequence | np.ndarray) -> Column:
    """Build a nested array of doubles as a single expression, avoiding a JVM call per element."""

    def to_sql(value: Sequence | float) -> str:
        return (
            f"{float(value)!r}D"
            if np.isscalar(value)
            else f"array({', '.join(map(to_sql, value))})"
        )

    return F.expr(to_sql(values))


def assign_clusters(
    points: DataFrame,
    centres: Column,
    max_centres: int,
    distance_sql: str = SQUARED_EUCLIDEAN_SQL,
) -> DataFrame:
    """Add the index (`cluster`) and coordinates of each point's nearest centre, breaking ties by lowest index.

    `centres` is a flat array of interleaved latitudes and longitudes and may vary by row.
    """

    def build_centre_sql(index: int | str) -> list[str]:
        return [f"get(_centres, 2 * {index} + {axis})" for axis in (0, 1)]

    if max_centres <= _MOST_UNROLLED:
        indices = range(max(max_centres, _LEAST_UNROLLED))
        distances = f"array({', '.join(distance_sql.format(*build_centre_sql(index)) for index in indices)})"
    else:
        distances = f"transform(sequence(0, {max_centres - 1}), index -> {distance_sql.format(*build_centre_sql('index'))})"
    columns = [f"`{name}`" for name in points.columns]
    return (
        points.withColumn("_centres", centres)
        .selectExpr("*", f"{distances} AS _measures")
        .selectExpr(
            "*",
            "coalesce(int(array_position(_measures, array_min(_measures))) - 1, 0) AS cluster",
        )
        .selectExpr(
            *columns,
            "cluster",
            *(
                f"{value} AS {name}"
                for value, name in zip(build_centre_sql("cluster"), CENTRE_COLUMNS)
            ),
        )
    )


def assign_clusters_by_group(
    points: DataFrame,
    centres: Sequence[np.ndarray],
    distance_sql: str = SQUARED_EUCLIDEAN_SQL,
) -> DataFrame:
    """Apply `assign_clusters` using `centres[group]` for each point. A single-entry list applies to all points.

    The centres are passed to the query as data rather than inlined as constants in the generated code, so every
    iteration reuses the code that the JVM has already compiled.
    """
    all_centres = array_literal([group_centres.ravel() for group_centres in centres])
    group_centres = (
        F.explode(all_centres) if len(centres) == 1 else F.get(all_centres, "group")
    )
    return assign_clusters(points, group_centres, max(map(len, centres)), distance_sql)
