"""Jobs that maintain the stored shot, game and team record tables.

Tables are plain Parquet directories. Each job is idempotent and safe to rerun after an interruption. If no output
path is given, tables are written to a new directory under `spark.checkpoint.dir`, which is useful for trial runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import corrections, standings
from tallyline.operators.games import (
    DEFAULT_RULE,
    GAME_KEYS,
    SHOT_COLUMNS,
    game_results,
    game_id_block,
    games_by_running_score,
)
from tallyline.operators.result_history import build_result_history
from tallyline.scratch import materialize_with_metrics, new_scratch_path
from tallyline.session import bounded_partition_conf
from tallyline.sources.stored import (
    DEFAULT_BUCKETS,
    BucketedTable,
    StoredTable,
    publish,
)
from tallyline.sources.tables import LATE_SHOTS, SHOTS

_SHOTS_PER_BUCKET = 20_000_000


def season_tables_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: str = DEFAULT_RULE,
) -> DataFrame:
    """Write `games`, `playoff_records` and `regular_season_records` partitioned by season and return control totals.

    Only partitions for seasons present in the shots are overwritten. Totals are computed from the written tables.
    """
    output_dir = output_dir or new_scratch_path(spark, "seasons")
    results = game_results(SHOTS.load(spark, data_dir, SHOT_COLUMNS), rule)
    results, metrics = materialize_with_metrics(
        results, seasons=F.collect_set("season")
    )

    def publish_table(name: str, df: DataFrame) -> DataFrame:
        table = StoredTable(
            spark, f"{output_dir}/{name}", df.schema, divided_by="season"
        )
        table.replace(df.hint("rebalance", "season"), metrics["seasons"])
        return table.read()

    totals = (
        publish_table("games", results)
        .groupBy("season")
        .agg(F.count("*").alias("games"))
    )
    playoff_records = publish_table(
        "playoff_records", standings.playoff_records(results)
    )
    regular_records = publish_table(
        "regular_season_records", standings.regular_season_records(results)
    )
    for records, game_type, measure in (
        (playoff_records, "playoff", "wins"),
        (regular_records, "regular", "points"),
    ):
        agg_exprs = F.count("*").alias(f"{game_type}_teams"), F.sum(measure).alias(
            f"{game_type}_{measure}"
        )
        totals = totals.join(
            records.groupBy("season").agg(*agg_exprs), "season", "left"
        )
    return totals.fillna(0)


def late_shots_upsert(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Upsert `late_shots` into the stored shot table and return the table. The first run loads it from `shots`.

    The table tracks each shot's version, so deliveries can be batched and ordered arbitrarily. It is bucketed by
    shot ID range; only buckets with changed shots are rewritten, and rerunning with the same input writes nothing.
    """
    shots = SHOTS.load(spark, data_dir)
    schema = (
        f"{SHOTS.schema}, origin string, received_at timestamp_ntz, delivery_id bigint"
    )
    table_path = table_dir or new_scratch_path(spark, "shots")
    table = BucketedTable(
        spark, table_path, schema, corrections.shot_run(), _compute_bucket_count(shots)
    )
    if not table.recover().exists():
        table.replace(corrections.build_initial_versions(shots, table.bucket))
    latest_versions, buckets = table.locate(
        corrections.get_latest_versions(LATE_SHOTS.load(spark, data_dir))
    )
    existing_shots = table.read(buckets)
    with bounded_partition_conf(existing_shots):
        changes, buckets = table.locate(
            corrections.find_unapplied_versions(
                latest_versions, existing_shots, "origin"
            )
        )
    table.upsert(
        corrections.with_change_type(changes), changes.select("shot_id"), buckets
    )
    return table.read().drop(*corrections.VERSION_COLUMNS)


def games_incremental_refresh(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Recompute the stored games affected by new deliveries in `late_shots` and return the game table.

    The first run builds the table and a shot ID index from `shots`. Applied versions are stored alongside the table,
    so deliveries can be batched and ordered arbitrarily, and rerunning with the same input writes nothing. The
    `shots` export must not change between runs; `status` shows how each game differs from that baseline.
    """
    table_path = table_dir or new_scratch_path(spark, "games")
    shots = SHOTS.load(spark, data_dir, ["shot_id", *SHOT_COLUMNS])
    deliveries = LATE_SHOTS.load(
        spark, data_dir, [*shots.columns, *corrections.VERSION_COLUMNS]
    )
    baseline_games = games_by_running_score(shots).withColumn("status", F.lit("same"))
    id_index = corrections.build_id_index(shots)
    num_buckets = _compute_bucket_count(shots)
    shot_bucket_key = corrections.shot_run
    games_table = BucketedTable(
        spark, table_path, baseline_games.schema, game_id_block(), num_buckets
    )
    index_table = BucketedTable(
        spark,
        f"{table_path}/_exported_ids",
        id_index.schema,
        shot_bucket_key(F.col("id_block") * 64),
        num_buckets,
    )
    applied_table = BucketedTable(
        spark,
        f"{table_path}/_applied_versions",
        deliveries.schema,
        shot_bucket_key(),
        num_buckets,
    )
    if not games_table.recover().exists():
        index_table.replace(index_table.clustered(id_index))
        games_table.replace(games_table.clustered(baseline_games))

    latest_versions, buckets = applied_table.recover().locate(
        corrections.get_latest_versions(deliveries)
    )
    changes, buckets = applied_table.locate(
        corrections.find_unapplied_versions(
            latest_versions, applied_table.read(buckets), *GAME_KEYS
        )
    )
    if buckets:
        changed_ids = changes.select("shot_id")
        versions = changes.drop("former").unionByName(
            applied_table.read().join(changed_ids, "shot_id", "left_anti")
        )
        affected_games, game_buckets = games_table.locate(
            corrections.find_affected_games(changes, index_table.read(buckets))
        )
        games_table.upsert(
            corrections.recompute_games(affected_games, shots, versions),
            affected_games,
            game_buckets,
        )
        # Commit versions last: if interrupted here, the next run sees them as unapplied and recomputes their games.
        applied_table.upsert(changes, changed_ids, buckets)
    return games_table.read()


def game_result_history(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Write each game's result history across `late_shots` deliveries, with validity intervals (SCD Type 2)."""
    shots = SHOTS.load(spark, data_dir, ["shot_id", *SHOT_COLUMNS])
    deliveries = LATE_SHOTS.load(
        spark, data_dir, [*shots.columns, *corrections.VERSION_COLUMNS]
    )
    return publish(
        build_result_history(shots, deliveries),
        table_dir or new_scratch_path(spark, "history"),
    )


def _compute_bucket_count(shots: DataFrame) -> int:
    return max(DEFAULT_BUCKETS, shots.count() // _SHOTS_PER_BUCKET)
