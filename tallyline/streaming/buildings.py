"""Streaming jobs for building data."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyline.functions.geo import CENTRE_COLUMNS, POSITION, has_valid_coordinates
from tallyline.operators import kmeans
from tallyline.operators.sites import with_nearest_site
from tallyline.operators.splitting import SplitRule
from tallyline.scratch import create_small_df
from tallyline.sources.stored import StoredTable
from tallyline.sources.tables import ANCHOR_SITES, BUILDINGS
from tallyline.streaming.job import StreamJob

_CELL_SCHEMA = (
    "cluster int, centre_latitude double, centre_longitude double, "
    "latitude_wgs84 double, longitude_wgs84 double, weight bigint"
)


class NearestSites(StreamJob):
    """Assign each incoming point to its nearest site and append it to the `buildings` Parquet directory.

    The sites are reloaded for each micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        sites_path: str,
        target: str | None = None,
        **options: int,
    ):
        super().__init__(spark, source, target, **options)
        self.sites_path = sites_path
        schema = f"{BUILDINGS.schema}, site_id bigint, distance_km double"
        self.output = StoredTable(
            spark, f"{self.target}/buildings", schema, divided_by="batch"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.output.has_batch(batch_id):
            sites_df = ANCHOR_SITES.read(
                self.spark, self.sites_path, ["site_id", *POSITION]
            )
            self.output.replace(
                with_nearest_site(batch_df, sites_df).withColumn(
                    "batch", F.lit(batch_id)
                ),
                [],
                batch_id,
            )

    def writer(self) -> DataStreamWriter:
        points_df = BUILDINGS.stream(
            self.spark, self.source, **self.source_options
        ).filter(has_valid_coordinates())
        return points_df.writeStream.foreachBatch(self.process)

    def result(self) -> DataFrame:
        return self.output.read()


class ClusterCentres(StreamJob):
    """Incrementally fit k-means centres to all points seen so far, without rereading earlier batches.

    The weighted summary cells from the previous fit represent all earlier points (as in Guha et al., 2003). Each
    batch is clustered together with them, warm-starting from the previous centres. Unlike a running mean per centre,
    this lets the centres redistribute when buildings arrive region by region. Every point is counted once, but
    earlier points are reassigned a whole cell at a time, so cluster sizes are approximate after the first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str | None = None,
        k: int = SplitRule.first_k,
        seed: int = SplitRule.seed,
        **options: int,
    ):
        super().__init__(spark, source, target, **options)
        self.k, self.seed = k, seed
        self.table = StoredTable(spark, f"{self.target}/table", _CELL_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return
        previous_centres = sorted(
            self.result().select("cluster", *CENTRE_COLUMNS).collect()
        )
        points_df = batch_df.withColumn("weight", F.lit(1)).unionByName(
            self.table.read().select(*POSITION, "weight")
        )
        model = kmeans.fit(
            points_df,
            self.k,
            self.seed,
            np.array(previous_centres)[:, 1:] if previous_centres else None,
        )
        if model:
            cells = model.cells[["cluster", *POSITION, "weight"]].itertuples(
                index=False
            )
            rows = [
                (cluster, *model.centres[cluster].tolist(), *cell)
                for cluster, *cell in cells
            ]
            self.table.replace(
                create_small_df(self.spark, rows, _CELL_SCHEMA).coalesce(1),
                batch_id=batch_id,
            )

    def writer(self) -> DataStreamWriter:
        points_df = BUILDINGS.stream(
            self.spark, self.source, POSITION, **self.source_options
        ).filter(has_valid_coordinates())
        return points_df.writeStream.foreachBatch(self.process)

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .groupBy("cluster", *CENTRE_COLUMNS)
            .agg(F.sum("weight").alias("buildings"))
        )


def stream_nearest_site(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign the points in new `buildings` files to their nearest site and return all assignments."""
    return NearestSites(
        spark, BUILDINGS.path_in(data_dir), ANCHOR_SITES.path_in(data_dir), target
    ).catch_up()


def stream_cluster_centres(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    k: int = SplitRule.first_k,
) -> DataFrame:
    """Update the cluster centres and sizes from new `buildings` files."""
    return ClusterCentres(spark, BUILDINGS.path_in(data_dir), target, k).catch_up()
