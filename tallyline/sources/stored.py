"""Output tables stored as plain Parquet directories, with writes that are safe to retry after an interruption.

New files are written to a staging directory and then renamed into place, so the file system must support atomic renames,
as it must for streaming checkpoints. Replaced files are deleted only if the same table instance wrote them; files from
earlier runs are archived in `_replaced/` for their owner to expire. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Collection
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.operators.lookup import Lookup
from tallyline.scratch import materialize_with_metrics, create_small_df
from tallyline.session import bounded_partition_conf
from tallyline.sources.files import Location

DEFAULT_BUCKETS = 16


class StoredTable:
    """A table that is overwritten in full or, if `divided_by` names a partition column, by partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        divided_by: str | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.divided_by = divided_by
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._own_entries: set[str] = set()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return (self.root / "_SUCCESS").exists()

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the given micro-batch has already been committed to this table."""
        return (self.recover().root / f"_batch-{batch_id}").exists()

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. A missing table is read as an empty DataFrame."""
        names = sorted(
            self._data_entries()
            if partitions is None
            else self._data_entries() & self._names_of(partitions)
        )
        if not names:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root.path)
        return reader.parquet(*(f"{self.root.path}/{name}" for name in names)).select(
            *self.schema.names
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the whole table or, if `partitions` is given, only those and any others present in `df`."""
        self.recover()
        staging_dir = self.root / f"_draft-{uuid.uuid4().hex}"
        df.write.partitionBy(*filter(None, [self.divided_by])).parquet(staging_dir.path)
        markers = (
            {"_SUCCESS"} if batch_id is None else {"_SUCCESS", f"_batch-{batch_id}"}
        )
        for name in markers.difference(staging_dir.names()):
            (staging_dir / name).create_text("")
        new_entries = set(staging_dir.names())
        replaced_entries = new_entries | (
            self._data_entries() if partitions is None else self._names_of(partitions)
        )
        stale_entries = {
            name
            for name in self.root.names()
            if name in replaced_entries or name.startswith("_batch-")
        }
        (staging_dir / "_old/names").create_text("\n".join(stale_entries))
        staging_dir.rename(self.root / "_pending")

        archive_dir = self._swap()
        if stale_entries <= self._own_entries:
            archive_dir.delete()
        for name in stale_entries & self._own_entries:
            (archive_dir / f"_old/{name}").delete()
        self._own_entries = self._own_entries - stale_entries | new_entries

    def recover(self) -> Self:
        """Finish committing a write that was fully staged when its job was interrupted."""
        if (self.root / "_pending").exists():
            self._swap()
        return self

    def _swap(self) -> Location:
        """Replace the stale entries with the pending ones. Safe to retry after an interruption at any point."""
        pending_dir = self.root / "_pending"
        archive_dir = self.root / f"_replaced/{uuid.uuid4().hex}"
        for name in set(
            (pending_dir / "_old/names").read_text().splitlines()
        ).difference((pending_dir / "_old").names()):
            (self.root / name).move(pending_dir / f"_old/{name}")
        for name in sorted(set(pending_dir.names()) - {"_old"}, reverse=True):
            (pending_dir / name).move(self.root / name)
        pending_dir.move(archive_dir)
        return archive_dir

    def _data_entries(self) -> set[str]:
        prefix = f"{self.divided_by}=" if self.divided_by else "part-"
        return {name for name in self.root.names() if name.startswith(prefix)}

    def _names_of(self, partitions: Collection[int]) -> set[str]:
        return {f"{self.divided_by}={partition}" for partition in partitions}


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    table = StoredTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


class BucketedTable(StoredTable):
    """A table with one row per key, partitioned into buckets so that an update rewrites only the affected ones.

    Rows with the same `bucket_key`, a number derived from the key, share a bucket. If it groups consecutive ids,
    updates to recent rows affect few buckets. The first write fixes the number of `buckets`, which is encoded in the
    partition column name.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        bucket_key: Column,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, path, schema)
        entries = (self.root / "_pending").names() + self.root.names()
        bucket_columns = [
            name.partition("=")[0] for name in entries if name.startswith("bucket_of_")
        ]
        self.divided_by = (
            bucket_columns[0] if bucket_columns else f"bucket_of_{buckets}"
        )
        self.bucket = F.pmod(
            bucket_key, F.lit(int(self.divided_by.removeprefix("bucket_of_")))
        )

    def locate(self, df: DataFrame) -> tuple[DataFrame, list[int]]:
        """Materialize `df`, which must contain the table's key, and return it with the buckets its rows map to."""
        materialized_df, metrics = materialize_with_metrics(
            df, buckets=F.collect_set(self.bucket)
        )
        return materialized_df, metrics["buckets"]

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        batch_id: int | None = None,
    ) -> None:
        super().replace(
            df.withColumn(self.divided_by, self.bucket), partitions, batch_id
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by bucket to write few files per bucket; large buckets are still split across tasks."""
        return (
            df.withColumn(self.divided_by, self.bucket)
            .hint("rebalance", self.divided_by)
            .drop(self.divided_by)
        )

    def upsert(
        self, df: DataFrame, delete_keys_df: DataFrame, buckets: Collection[int]
    ) -> None:
        """Within the given buckets, delete the rows that match `delete_keys_df` and insert `df`."""
        if buckets:
            existing_df = self.read(buckets)
            delete_lookup = Lookup(delete_keys_df, delete_keys_df.columns)
            with bounded_partition_conf(existing_df):
                unchanged_df = delete_lookup.join_to(existing_df, "left_anti")
                self.replace(
                    self.clustered(df.select(*self.schema.names)).unionByName(
                        unchanged_df
                    ),
                    buckets,
                )

    def merge(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame], batch_id: int
    ) -> None:
        """Merge a micro-batch with one row per key; `combine` reduces rows sharing a key. Replays are skipped."""
        if self.has_batch(batch_id):
            return
        buckets = None
        if self.exists():
            df, buckets = self.locate(df)
            df = combine(df.unionByName(self.read(buckets)))
        self.replace(self.clustered(df), buckets, batch_id)
