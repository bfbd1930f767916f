"""Streaming jobs for shots and shot corrections."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyline.functions.columns import aggregate_columns
from tallyline.operators.corrections import get_latest_versions, shot_run
from tallyline.operators.games import (
    GAME_KEYS,
    SHOT_COLUMNS,
    finalise_results,
    game_id_block,
    merge_partial_scores,
    aggregate_partial_scores,
)
from tallyline.operators.shots import build_goal_feed
from tallyline.operators.standings import TEAM_KEY, compute_match_points
from tallyline.session import overridden
from tallyline.sources.stored import DEFAULT_BUCKETS, BucketedTable
from tallyline.sources.tables import LATE_SHOTS, SHOTS
from tallyline.streaming.job import RunningAggregate, StreamJob

_GOAL_SUM_COLUMNS = ("goals_scored", "goals_conceded")
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class Scoreboard(RunningAggregate):
    """Maintain each game's current result based on its running score."""

    def arrivals(self) -> DataFrame:
        return SHOTS.stream(
            self.spark, self.source, SHOT_COLUMNS, **self.source_options
        )

    def run_of_key(self) -> Column:
        return game_id_block()

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return aggregate_partial_scores(batch_df)

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return merge_partial_scores(partials_df)

    def result(self) -> DataFrame:
        return finalise_results(super().result())


class Standings(Scoreboard):
    """Maintain regular-season team records alongside the scoreboard.

    For each game in a micro-batch, the previous result is retracted from the team records and the updated
    result is added.
    """

    @cached_property
    def records(self) -> BucketedTable:
        schema = _sum_record_deltas(
            _compute_record_deltas(self.table.read([]), 1)
        ).schema
        return BucketedTable(
            self.spark,
            f"{self.target}/records",
            schema,
            F.xxhash64(*TEAM_KEY),
            self.buckets,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return
        batch_scores_df, buckets = self.table.locate(aggregate_partial_scores(batch_df))
        previous_df = self.table.read(buckets).join(
            batch_scores_df, GAME_KEYS, "left_semi"
        )
        updated_df = merge_partial_scores(previous_df.unionByName(batch_scores_df))
        deltas_df = _sum_record_deltas(
            _compute_record_deltas(updated_df, 1).unionByName(
                _compute_record_deltas(previous_df, -1)
            )
        )
        # Commit the team records first: if the job stops between the writes, the replay still sees the previous scores.
        self.records.merge(deltas_df, _sum_record_deltas, batch_id)
        self.table.merge(batch_scores_df, self.combine, batch_id)

    def result(self) -> DataFrame:
        goal_totals = [
            F.when(F.col(f"games_with_{name}") > 0, F.col(name)).alias(name)
            for name in _GOAL_SUM_COLUMNS
        ]
        return (
            self.records.read()
            .filter("games > 0")
            .select(*TEAM_KEY, "games", "wins", "losses", *goal_totals, "points")
        )


def _compute_record_deltas(partial_scores_df: DataFrame, sign: int) -> DataFrame:
    """Compute each game's contribution to its teams' records, or its retraction if `sign` is negative."""
    metric_exprs = {"games": "1", "wins": "win", "losses": "loss", "points": "points"}
    for name in _GOAL_SUM_COLUMNS:
        metric_exprs |= {name: name, f"games_with_{name}": f"int({name} IS NOT NULL)"}
    delta_exprs = [f"{sign} * {expr} AS {name}" for name, expr in metric_exprs.items()]
    return compute_match_points(finalise_results(partial_scores_df)).selectExpr(
        *TEAM_KEY, *delta_exprs
    )


def _sum_record_deltas(credits: DataFrame) -> DataFrame:
    return credits.groupBy(*TEAM_KEY).agg(
        *aggregate_columns(
            F.sum, *(name for name in credits.columns if name not in TEAM_KEY)
        )
    )


class LatestShotVersions(RunningAggregate):
    """Maintain the latest version of each corrected shot."""

    def arrivals(self) -> DataFrame:
        return LATE_SHOTS.stream(self.spark, self.source, **self.source_options)

    def run_of_key(self) -> Column:
        return shot_run()

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return get_latest_versions(batch_df)

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return get_latest_versions(partials_df)


class GoalFeed(StreamJob):
    """Deduplicate incoming goals and append them to the `goals` Parquet directory."""

    def _goals(self) -> DataFrame:
        return build_goal_feed(
            SHOTS.stream(
                self.spark,
                self.source,
                ["shot_id", *SHOT_COLUMNS],
                **self.source_options,
            )
        )

    def writer(self) -> DataStreamWriter:
        return (
            self._goals()
            .writeStream.format("parquet")
            .option("path", f"{self.target}/goals")
        )

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query. Goal ids stay in state indefinitely, so use RocksDB unless a state store is configured."""
        with overridden(
            self.spark,
            {
                _STATE_STORE_PROVIDER_KEY: self.spark.conf.get(
                    _STATE_STORE_PROVIDER_KEY, None
                )
                or _ROCKSDB_PROVIDER
            },
        ):
            return super().start(**trigger)

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._goals().schema).parquet(
            f"{self.target}/goals"
        )


def stream_game_scores(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Update the scoreboard from new `shots` files."""
    return Scoreboard(spark, SHOTS.path_in(data_dir), target, buckets).catch_up()


def stream_regular_standings(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Update the regular-season standings from new `shots` files."""
    return Standings(spark, SHOTS.path_in(data_dir), target, buckets).catch_up()


def stream_goal_feed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish new goals from the `shots` files and return all goals published so far."""
    return GoalFeed(spark, SHOTS.path_in(data_dir), target).catch_up()


def stream_latest_shot_versions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Update the latest version of each corrected shot from new `late_shots` files."""
    return LatestShotVersions(
        spark, LATE_SHOTS.path_in(data_dir), target, buckets
    ).catch_up()
