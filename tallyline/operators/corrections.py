"""Handle late-arriving and corrected shots. Each delivery is a full version of its shot; the latest received wins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.totals import id_bitmask, id_block
from tallyline.operators.games import (
    FIXTURE_COLUMNS,
    GAME_KEYS,
    RESULT_COLUMNS,
    finalise_results,
    merge_partial_scores,
    aggregate_partial_scores,
)
from tallyline.operators.history import deduplicate_within_groups
from tallyline.operators.lookup import Lookup
from tallyline.operators.ranking import top_n_per_group

VERSION_COLUMNS = ["received_at", "delivery_id"]


def shot_run(shot_id: Column | str = "shot_id") -> Column:
    """Return the index of the shot's id range. Each range covers 32,768 consecutive ids and is stored together."""
    return F.shiftright(shot_id, 15)


def get_latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each shot by `received_at`, breaking ties by the highest `delivery_id`."""
    return top_n_per_group(
        deliveries, ["shot_id"], [F.desc(column) for column in VERSION_COLUMNS], 1
    ).drop("place")


def build_initial_versions(shots: DataFrame, bucket: Column) -> DataFrame:
    """Prepare exported shots for storage: deduplicate within each bucket and assign a version older than any delivery."""
    null_version = {
        "received_at": F.lit(None).cast("timestamp_ntz"),
        "delivery_id": F.lit(None).cast("long"),
    }
    deduplicated = deduplicate_within_groups(
        shots.withColumn("bucket", bucket), ["bucket"], ["shot_id"]
    ).drop("bucket")
    return deduplicated.withColumns({"origin": F.lit("kept"), **null_version})


def find_unapplied_versions(
    latest: DataFrame, stored: DataFrame, *previous_cols: str
) -> DataFrame:
    """Return the latest versions that are new or supersede a stored one, with its `previous_cols` in the `former` struct."""
    previous = stored.select(
        "shot_id",
        F.struct(*previous_cols, F.struct(*VERSION_COLUMNS).alias("version")).alias(
            "former"
        ),
    )
    previous = Lookup(latest.select("shot_id"), ["shot_id"]).join_to(
        previous, "left_semi"
    )
    is_newer = F.isnull("former") | (
        F.struct(*VERSION_COLUMNS) > F.col("former.version")
    )
    return latest.join(previous, "shot_id", "left").filter(is_newer)


def with_change_type(changes: DataFrame) -> DataFrame:
    """Set `origin` on `find_unapplied_versions` rows: `updated` if the shot is in the export, otherwise `inserted`."""
    origin = F.when(
        F.col("former.origin").isin("kept", "updated"), "updated"
    ).otherwise("inserted")
    return changes.withColumn("origin", origin)


def build_id_index(shots: DataFrame) -> DataFrame:
    """Build a bitmap index of shot ids, with one `exported` bitmask per game and `id_block` of 64 ids."""
    return shots.groupBy(*GAME_KEYS, id_block("shot_id")).agg(
        id_bitmask("shot_id").alias("exported")
    )


def find_affected_games(changes: DataFrame, id_index: DataFrame) -> DataFrame:
    """Return the games affected by unapplied versions: each shot's new game, exported game and last delivered game."""
    changed_blocks = changes.groupBy(id_block("shot_id")).agg(
        id_bitmask("shot_id").alias("delivered")
    )
    exported_games = (
        id_index.join(changed_blocks, "id_block")
        .filter("(exported & delivered) <> 0")
        .select(*GAME_KEYS)
    )
    previous_games = changes.filter("former IS NOT NULL").select(
        *(f"former.{key}" for key in GAME_KEYS)
    )
    return (
        exported_games.union(previous_games)
        .union(changes.select(*GAME_KEYS))
        .distinct()
    )


def recompute_games(
    games: DataFrame, shots: DataFrame, versions: DataFrame
) -> DataFrame:
    """Recompute the results of `games` from the exported `shots` and the latest delivered `versions` of all shots.

    `status` compares each result with the one from the exported shots alone: `same`, `changed` or `new`. Games with
    no remaining shots are omitted. Filtering on the games' key range lets Parquet skip most other shots.
    """
    game_lookup = Lookup(
        games,
        GAME_KEYS,
        seasons=F.collect_set("season"),
        ids=F.array(F.min("game_id"), F.max("game_id")),
    )
    in_range = F.col("season").isin(game_lookup.measured["seasons"]) & F.col(
        "game_id"
    ).between(*game_lookup.measured["ids"])
    exported, delivered = (
        game_lookup.join_to(df.filter(in_range), "left_semi")
        for df in (shots, versions)
    )
    replaced_lookup = Lookup(
        versions.select("shot_id", F.lit(True).alias("is_replaced")), ["shot_id"]
    )

    # Scan the exported shots once for both results: all count towards "before", and unreplaced ones towards "after".
    partial_scores = aggregate_partial_scores(
        replaced_lookup.join_to(exported, "left"), split_by=["is_replaced"]
    )
    partial_scores = partial_scores.withColumn(
        "is_after", F.expr("explode(if(is_replaced, array(false), array(false, true)))")
    )
    partial_scores = partial_scores.drop("is_replaced").unionByName(
        aggregate_partial_scores(delivered).withColumn("is_after", F.lit(True))
    )
    results = finalise_results(
        merge_partial_scores(partial_scores, split_by=["is_after"])
    )

    def select_result(is_after: bool) -> Column:
        return F.max(
            F.when(
                F.col("is_after") == is_after,
                F.struct(*FIXTURE_COLUMNS, *RESULT_COLUMNS),
            )
        )

    comparison = results.groupBy(*GAME_KEYS).agg(
        select_result(False).alias("before"), select_result(True).alias("after")
    )
    status = F.expr(
        "CASE WHEN before IS NULL THEN 'new' WHEN before = after THEN 'same' ELSE 'changed' END"
    )
    return comparison.filter("after IS NOT NULL").select(
        *GAME_KEYS, "after.*", status.alias("status")
    )
