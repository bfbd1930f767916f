"""SparkSession setup and tuning configuration for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

BLOCK_ROWS_KEY = "spark.tallyline.blockRows"
BROADCAST_BYTES_KEY = "spark.tallyline.broadcastBytes"
INLINE_SITES_KEY = "spark.tallyline.inlineSites"

_DEFAULT_BLOCK_ROWS = 100_000
_BLOCKS_PER_TASK = 5
# Rows take roughly 40x as much space in a sort as in a Parquet file.
_SORT_BYTES_PER_TASK = 8 * 1024 * 1024

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs run many short queries, so share the codegen cache and skip verbose plan descriptions.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Its defaults and the settings below are for tuning; the jobs do not require them."""
    builder = SparkSession.builder.appName("tallyline").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def block_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task for one group; larger groups are split across tasks."""
    return int(spark.conf.get(BLOCK_ROWS_KEY, str(_DEFAULT_BLOCK_ROWS)))


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate the partitions needed to sort or hash `df` in bounded memory; at least `spark.sql.shuffle.partitions`."""
    spark = df.sparkSession
    required_partitions = (
        df.count() // (_BLOCKS_PER_TASK * max(block_rows(spark), _DEFAULT_BLOCK_ROWS))
        + 1
    )
    return max(required_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def bounded_partition_conf(stored_df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that bounds the scan and shuffle partition sizes for a stored table."""
    settings = {
        "spark.sql.shuffle.partitions": estimate_num_partitions(stored_df),
        "spark.sql.files.maxPartitionBytes": _SORT_BYTES_PER_TASK,
    }
    return overridden(stored_df.sparkSession, settings)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 * 1024 * 1024)))


def inline_sites(spark: SparkSession) -> int:
    """Return the maximum number of sites to inline in a query rather than join as a table."""
    return int(spark.conf.get(INLINE_SITES_KEY, "1000"))
