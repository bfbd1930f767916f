"""Schemas of the Parquet input tables, and readers that validate them before processing starts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.sources.files import Location

_LOSSLESS_CASTS = {
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"smallint", "tinyint"},
    "double": {"float"},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


@dataclass(frozen=True)
class Table:
    """An input table definition: column types, column aliases used by exports, and non-nullable columns."""

    name: str
    types: Mapping[str, str]
    aliases: Mapping[str, str] = field(default_factory=dict)
    never_null: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    def path_in(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`. A path ending in `.parquet` is treated as the table itself."""
        path = str(data_dir).rstrip("/")
        return path if path.endswith(".parquet") else f"{path}/{self.name}.parquet"

    def load(
        self, spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the table from a data directory."""
        return self.read(spark, self.path_in(data_dir), columns)

    def read(
        self, spark: SparkSession, path: str, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the given columns (default: all) from a Parquet file or directory, upcasting narrower numeric types.

        Raises `SchemaError` listing every required column that is missing or has the wrong type.
        """
        df = spark.read.parquet(str(path))
        return df.selectExpr(*self._declared(dict(df.dtypes), path, columns))

    def _declared(
        self, actual_types: Mapping[str, str], path: str, columns: Sequence[str] | None
    ) -> list[str]:
        """Validate the source schema and build expressions that apply the declared column names and types."""
        select_exprs, errors = [], []
        for name in columns or self.types:
            expected_type = self.types[name]
            source_name = name if name in actual_types else self.aliases.get(name)
            if source_name not in actual_types:
                errors.append(f"{name} is missing")
            elif actual_types[source_name] != expected_type and actual_types[
                source_name
            ] not in _LOSSLESS_CASTS.get(expected_type, ()):
                errors.append(
                    f"{name} is {actual_types[source_name]}, not {expected_type}"
                )
            else:
                select_exprs.append(
                    f"CAST(`{source_name}` AS {expected_type}) AS {name}"
                )
        if errors:
            raise SchemaError(f"{self.name} at {path}: {'; '.join(errors)}")
        return select_exprs

    def stream(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str] | None = None,
        **options: str,
    ) -> DataFrame:
        """Read a Parquet directory or single file as a stream, with the same validation as `read`.

        Column names are resolved from the files present at startup. Spark reads a column missing from a later file
        as null, so a null in a non-nullable column fails the stream.
        """
        location = Location(spark, path)
        schema = StructType.fromDDL(self.schema)
        if spark.read.schema(schema).parquet(location.path).inputFiles():
            schema = spark.read.parquet(location.path).schema
        # The file stream source accepts a single file only as a glob pattern.
        pattern = (
            f"{location.path[:-1]}[{location.path[-1]}]"
            if location.is_file()
            else location.path
        )
        raw_df = spark.readStream.schema(schema).options(**options).parquet(pattern)
        df = raw_df.selectExpr(*self._declared(dict(raw_df.dtypes), path, columns))

        def require_not_null(name: str) -> Column:
            return F.coalesce(
                name,
                F.raise_error(
                    f"{self.name} at {path}: {name} is null or missing in a file"
                ),
            )

        return df.withColumns(
            {
                name: require_not_null(name)
                for name in self.never_null
                if name in df.columns
            }
        )


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` if the table fits in a single input split, to parallelize expensive per-row work."""
    spark = rows.sparkSession
    size_bytes = int(
        rows._jdf.queryExecution()
        .optimizedPlan()
        .collectLeaves()
        .head()
        .stats()
        .sizeInBytes()
    )
    is_single_split = (
        size_bytes < spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        rows.repartition(spark.sparkContext.defaultParallelism, key)
        if is_single_split
        else rows
    )


SHOTS = Table(
    "shots",
    {
        "shot_id": "bigint",
        "home_team_code": "string",
        "away_team_code": "string",
        "season": "int",
        "is_playoff_game": "int",
        "game_id": "bigint",
        "game_time": "int",
        "game_period": "int",
        "team": "string",
        "shot_location": "string",
        "shot_event": "string",
        "home_team_goals": "int",
        "away_team_goals": "int",
        "home_team_won": "int",
        "shot_type": "string",
    },
    # Column names used in raw shot exports.
    aliases={
        "shot_id": "shotID",
        "home_team_code": "homeTeamCode",
        "away_team_code": "awayTeamCode",
        "is_playoff_game": "isPlayOffGame",
        "game_time": "time",
        "game_period": "period",
        "shot_location": "location",
        "shot_event": "event",
        "home_team_goals": "homeTeamGoals",
        "away_team_goals": "awayTeamGoals",
        "home_team_won": "homeTeamWon",
        "shot_type": "shotType",
    },
    never_null=(
        "shot_id",
        "season",
        "game_id",
        "home_team_code",
        "away_team_code",
        "is_playoff_game",
    ),
)
LATE_SHOTS = Table(
    "late_shots",
    {"delivery_id": "bigint", **SHOTS.types, "received_at": "timestamp_ntz"},
    SHOTS.aliases,
    never_null=("delivery_id", *SHOTS.never_null, "received_at"),
)
LOOKUP_REQUESTS = Table(
    "lookup_requests",
    {
        "request_id": "bigint",
        "season": "int",
        "game_id": "bigint",
        "team_code": "string",
    },
)
TITLE_SALES = Table(
    "title_sales",
    {
        "sales_rank": "bigint",
        "title": "string",
        "platform": "string",
        "release_year": "int",
        "genre": "string",
        "publisher": "string",
        "na_sales": "double",
        "eu_sales": "double",
        "jp_sales": "double",
        "other_sales": "double",
        "global_sales": "double",
    },
)
CHART_CSV_LINES = Table(
    "chart_csv_lines", {"file_id": "bigint", "line_no": "int", "line_text": "string"}
)
ARTICLE_LINES = Table(
    "article_lines",
    {"article_id": "bigint", "line_no": "int", "lang": "string", "line_text": "string"},
)
LANGUAGE_RULES = Table(
    "language_rules",
    {
        "lang": "string",
        "language_name": "string",
        "letters": "string",
        "one_letter_words": "array<string>",
        "prohibited_text": "string",
    },
)
_LOCATION_COLUMN_TYPES = {
    "building_id": "string",
    "postal_code": "string",
    "latitude_wgs84": "double",
    "longitude_wgs84": "double",
}
BUILDINGS = Table("buildings", _LOCATION_COLUMN_TYPES, never_null=("building_id",))
ANCHOR_SITES = Table("anchor_sites", {"site_id": "bigint", **_LOCATION_COLUMN_TYPES})
