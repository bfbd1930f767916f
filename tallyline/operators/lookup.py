"""Skew-tolerant joins against lookup tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tallyline.scratch import materialize_with_metrics
from tallyline.session import block_rows, get_broadcast_threshold

_PROBES_PER_BLOCK = 20
# A key outside the 10,000 largest holds under 0.01% of the rows, as does each of 10,000 salt buckets.
_MAX_SALTED_KEYS = 10_000
_MAX_SALTS = 10_000


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys appear in `keys_df`, which may contain duplicates. Null keys never match."""
    return df.join(keys_df.select(*keys).distinct(), list(keys), "left_semi")


def sample_for_skew(df: DataFrame, rows_per_block: int) -> tuple[DataFrame, int]:
    """Return a small random sample for planning partitions, and the number of sampled rows that represent one block."""
    samples_per_block = min(_PROBES_PER_BLOCK, rows_per_block)
    return df.sample(samples_per_block / rows_per_block, seed=0), samples_per_block


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys estimated to have too many rows for one task, with their estimated size in `blocks`."""
    sample_df, samples_per_block = sample_for_skew(
        df.select(*keys), block_rows(df.sparkSession)
    )
    return (
        sample_df.groupBy(*keys)
        .agg(F.ceil(F.count("*") / samples_per_block).alias("blocks"))
        .filter("blocks > 1")
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate row size as eight bytes per column, plus the length of strings and JSON-encoded nested values."""
    row_bytes = F.lit(8 * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, StringType | ArrayType | StructType):
            text = (
                F.col(field.name)
                if isinstance(field.dataType, StringType)
                else F.to_json(field.name)
            )
            row_bytes += F.coalesce(F.octet_length(text), F.lit(0))
    return row_bytes


class Lookup:
    """A lookup table with few rows per key, materialized and sized once for joins to large, skewed inputs.

    Additional aggregate metrics can be computed in the same pass and are available in `measured`.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], **metrics: Column):
        self.keys = list(keys)
        self.table, self.measured = materialize_with_metrics(
            table, size=F.sum(_estimate_row_bytes(table)), **metrics
        )
        self.is_empty = not self.measured["size"]
        self.is_small = self.is_empty or self.measured[
            "size"
        ] <= get_broadcast_threshold(table.sparkSession)

    def join_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to the lookup table. `how` must be inner, left, left_semi or left_anti.

        A small table is broadcast, which avoids shuffling `df`. Otherwise hot keys are salted to spread their
        rows over several tasks, and the matching lookup rows are replicated for each salt value.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)
        largest_keys = (
            find_hot_keys(df, self.keys)
            .orderBy(F.desc("blocks"))
            .limit(_MAX_SALTED_KEYS)
        )
        hot_keys = Lookup(
            largest_keys.select(
                *self.keys, F.least("blocks", F.lit(_MAX_SALTS)).alias("_salts")
            ),
            self.keys,
        )
        if hot_keys.is_empty:
            return df.join(self.table.hint("merge"), self.keys, how)

        def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
            return (
                input_df.join(F.broadcast(hot_keys.table), self.keys, "left")
                .withColumn("_salt", salt)
                .drop("_salts")
            )

        num_salts = F.coalesce("_salts", F.lit(1))
        # Hashing the partition id keeps exact duplicates as spread out as they were in the input. Unlike a random
        # salt, it is deterministic across task retries.
        salted_df = add_salt(
            df, F.pmod(F.xxhash64(*df.columns, F.spark_partition_id()), num_salts)
        )
        replicated_lookup = add_salt(
            self.table, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(
            replicated_lookup.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")
