"""Helpers for building small test inputs and comparing results."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyline.scratch import create_small_df
from tallyline.sources.tables import BUILDINGS, Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_parquet_file(path: Path | str, table: Table, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file, filling missing columns with null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_table(data_dir: Path | str, table: Table, rows: Iterable[Mapping]) -> str:
    write_parquet_file(table.path_in(data_dir), table, rows)
    return str(data_dir)


def read_table(data_dir: Path | str, table: Table) -> list[dict]:
    return pq.read_table(table.path_in(data_dir), columns=table.columns).to_pylist()


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return create_small_df(
        spark, [[row.get(name) for name in table.columns] for row in rows], table.schema
    )


def write_lines(output_dir: Path, lines: Iterable[Mapping], path_template: str) -> str:
    """Write line records to text files, formatting `path_template` with each record's columns to get its path."""
    lines_by_path = defaultdict(list)
    for line in sorted(lines, key=lambda line: line["line_no"]):
        lines_by_path[output_dir / path_template.format(**line)].append(
            line["line_text"] + "\n"
        )
    output_dir.mkdir(parents=True, exist_ok=True)
    for path, texts in lines_by_path.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(texts), encoding="utf-8")
    return str(output_dir)


def run_sql(data_dir: Path | str, query: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.sql(query)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return _sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if value is None or value != value:
            return 1, str(value)
        return 0, round(value, 6) if isinstance(value, float) else value

    return sorted(map(tuple, rows), key=lambda row: tuple(map(sort_key, row)))


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, with a relative or absolute tolerance of 1e-9 for doubles."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: Path | str, query: str) -> None:
    """Assert that the column names, types and rows match the result of the DuckDB query."""
    expected = run_sql(data_dir, query)
    duckdb_to_spark = {
        "INTEGER": "int",
        "VARCHAR": "string",
        "DOUBLE[]": "array<double>",
        "TIMESTAMP": "timestamp_ntz",
    }
    expected_types = [
        duckdb_to_spark.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, expected_types)
    ), f"got {df.dtypes}, wanted {expected_types}"
    assert_rows_equal(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_points_df(
    spark: SparkSession, positions: Iterable, postal_code: str = "33720"
) -> DataFrame:
    """Create a DataFrame of buildings at the given positions, with IDs `b0`, `b1` and so on."""
    rows = [
        (f"b{i}", postal_code, *map(float, position))
        for i, position in enumerate(positions)
    ]
    return create_small_df(spark, rows, BUILDINGS.schema)


def read_valid_points(
    data_dir: Path | str, table: Table = BUILDINGS
) -> tuple[list[dict], np.ndarray]:
    """Return the rows with valid coordinates and an array of those coordinates."""
    rows = read_table(data_dir, table)
    positions = np.array(
        [[row["latitude_wgs84"], row["longitude_wgs84"]] for row in rows], float
    )
    valid_mask = (np.abs(positions) <= [90, 180]).all(axis=1)
    return [row for row, is_valid in zip(rows, valid_mask) if is_valid], positions[
        valid_mask
    ]


def squared_distances(positions: np.ndarray, centroids: Iterable) -> np.ndarray:
    """Return the squared Euclidean distance from every position to every centroid."""
    return ((positions[:, None, :] - np.array(centroids)[None, :, :]) ** 2).sum(axis=2)


def cluster_distance_km(positions: np.ndarray, centroid: Iterable[float]) -> np.ndarray:
    """Return distances to the centroid using the small-angle approximation that defines cluster radii."""
    (latitudes, longitudes), (latitude, longitude) = np.radians(
        positions
    ).T, np.radians(list(centroid))
    a = np.sin((latitudes - latitude) ** 2 / 4)
    a = a + np.cos(latitudes) * np.cos(latitude) * np.sin(
        (longitudes - longitude) ** 2 / 4
    )
    return 2 * 6378.1 * np.arcsin(np.sqrt(np.where((a < 0) | (a > 1), 1, a)))


def assert_converged(positions: np.ndarray, centroids: Iterable) -> None:
    """Assert that moving each centroid to its cluster mean would lower the k-means cost by at most 1%."""
    sq_distances = squared_distances(positions, centroids)
    labels = sq_distances.argmin(axis=1)
    updated_cost = sum(
        positions[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )
    assert updated_cost >= 0.99 * sq_distances.min(axis=1).sum() - 1e-12
