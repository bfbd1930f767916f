"""Intermediate data, stored in the cluster's shared checkpoint directory so that it survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline.session import overridden
from tallyline.sources.files import Location

# Shuffle files are not read again once a table is written, and splitting a skewed join is worth an extra shuffle.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to compute it once and truncate its lineage."""
    get_scratch_dir(rows.sparkSession)
    # toDF assigns new expression IDs to the columns; with the old ones, a join back to the source can fail to resolve.
    return rows.toDF(*rows.columns).checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet, for iterative jobs that join a result back to its source.

    A checkpoint inherits Spark's size estimate, which such a join squares in every iteration until query planning
    stalls on the arithmetic. A Parquet table reports its actual size.
    """
    path = new_scratch_path(rows.sparkSession, "iteration")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Scratch:
    """Context manager that stores one operator's intermediate tables in a new shared directory, deleted on exit.

    Unlike a checkpoint, a table gives Spark accurate size statistics and allows skew join optimization.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        Location(self._spark, self._folder).delete()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize the DataFrame as a temporary table that is readable until the context exits."""
        return self._write(rows, f"{self._folder}/{uuid.uuid4().hex}")

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize the DataFrame as a result that remains readable after the context exits."""
        return self._write(rows, new_scratch_path(self._spark, "result"))

    def _write(self, rows: DataFrame, path: str) -> DataFrame:
        with overridden(self._spark, _MATERIALIZE_CONF):
            rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and return it with aggregate metrics observed in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    materialized_df = materialize(observed_df)
    return materialized_df, observation.get


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a fitted model. Uses Arrow to avoid a Python job."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
