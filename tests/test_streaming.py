"""Check that streaming results match batch results regardless of micro-batch boundaries or failure points."""

import os
from random import Random

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tallyline.plans import (
    buildings_sql,
    games_sql,
    shots_sql,
    standings_sql,
    warehouse_sql,
)
from tallyline.sources.tables import (
    ANCHOR_SITES,
    ARTICLE_LINES,
    BUILDINGS,
    CHART_CSV_LINES,
    LATE_SHOTS,
    SHOTS,
    SchemaError,
)
from tallyline.streaming import buildings, shots
from tests.stopping import stop_at_commit
from tests.support import (
    assert_matches_sql,
    read_table,
    collect_sorted_rows,
    squared_distances,
    read_valid_points,
    write_parquet_file,
)


def split_into_batches(rows: list[dict], num_batches: int) -> list[list[dict]]:
    shuffled = Random(5).sample(rows, len(rows))
    return [shuffled[start::num_batches] for start in range(num_batches)]


def catch_up_with_commit_failure(job, commit_number: int, just_after: bool) -> None:
    with pytest.raises(StreamingQueryException, match="Stopped"), stop_at_commit(
        commit_number, just_after
    ):
        job.catch_up()


@pytest.mark.parametrize(
    "job, statement",
    [
        (shots.stream_game_scores, games_sql.GAMES_RUNNING_SCORE),
        (shots.stream_regular_standings, standings_sql.REGULAR_SEASON_RECORDS),
        (shots.stream_goal_feed, shots_sql.GOAL_FEED),
        (shots.stream_latest_shot_versions, warehouse_sql.LATEST_SHOT_VERSIONS),
        (buildings.stream_nearest_site, buildings_sql.NEAREST_SITES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_streaming_job_matches_reference_sql(spark, sample_dir, job, statement):
    assert_matches_sql(job(spark, sample_dir), sample_dir, statement)


@pytest.mark.parametrize(
    "kind, table, statement",
    [
        (shots.Scoreboard, SHOTS, games_sql.GAMES_RUNNING_SCORE),
        (shots.Standings, SHOTS, standings_sql.REGULAR_SEASON_RECORDS),
        (shots.LatestShotVersions, LATE_SHOTS, warehouse_sql.LATEST_SHOT_VERSIONS),
        (buildings.NearestSites, BUILDINGS, buildings_sql.NEAREST_SITES),
    ],
    ids=["scoreboard", "standings", "versions", "sites"],
)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, awkward_dir, tmp_path, kind, table, statement
):
    def create_job():
        site_args = (
            [ANCHOR_SITES.path_in(awkward_dir)]
            if kind is buildings.NearestSites
            else []
        )
        return kind(
            spark,
            tmp_path / "arrivals",
            *site_args,
            target=tmp_path / "target",
            files_per_batch=1,
        )

    *early_batches, late_batch = split_into_batches(read_table(awkward_dir, table), 4)
    for i, rows in enumerate(early_batches):
        write_parquet_file(tmp_path / "arrivals" / f"{i}.parquet", table, rows)
    catch_up_with_commit_failure(create_job(), 2, just_after=True)
    catch_up_with_commit_failure(create_job(), 1, just_after=False)
    catch_up_with_commit_failure(create_job(), 1, just_after=True)
    write_parquet_file(tmp_path / "arrivals" / "late.parquet", table, late_batch)
    assert_matches_sql(create_job().catch_up(), awkward_dir, statement)


@pytest.mark.parametrize(
    "kind, table, keys",
    [
        (shots.Scoreboard, SHOTS, ["season", "game_id"]),
        (shots.LatestShotVersions, LATE_SHOTS, ["shot_id"]),
    ],
    ids=["scoreboard", "versions"],
)
def test_target_table_has_one_row_per_key_after_every_batch(
    spark, awkward_dir, tmp_path, kind, table, keys
):
    seen_keys = set()
    for i, rows in enumerate(split_into_batches(read_table(awkward_dir, table), 3)):
        write_parquet_file(tmp_path / "arrivals" / f"{i}.parquet", table, rows)
        kind(spark, tmp_path / "arrivals", tmp_path / "target").catch_up()
        seen_keys |= {tuple(row[key] for key in keys) for row in rows}
        assert collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "target" / "table")).select(*keys)
        ) == sorted(seen_keys)


def test_standings_batch_reads_only_affected_buckets(spark, tmp_path):
    shot = {
        "season": 2016,
        "is_playoff_game": 0,
        "home_team_code": "H",
        "away_team_code": "A",
        "away_team_goals": 0,
    }
    job = shots.Standings(spark, tmp_path / "arrivals", tmp_path / "target")
    write_parquet_file(
        tmp_path / "arrivals" / "1.parquet",
        SHOTS,
        [shot | {"game_id": game_id} for game_id in (1, 2000, 9000)],
    )
    job.catch_up()
    # Deliberately corrupt the bucket holding game 2000 so that reading it would fail.
    (unaffected_file,) = (tmp_path / "target" / "table" / "bucket_of_16=1").glob(
        "part-*"
    )
    unaffected_file.write_bytes(b"unreadable")
    late_shots = [
        shot | {"game_id": game_id, "home_team_goals": 1} for game_id in (1, 9000)
    ]
    write_parquet_file(tmp_path / "arrivals" / "2.parquet", SHOTS, late_shots)
    assert collect_sorted_rows(job.catch_up()) == [
        (2016, "A", 3, 0, 3, 0, 2, 0),
        (2016, "H", 3, 2, 1, 2, 0, 6),
    ]


@pytest.mark.parametrize(
    "job, statement",
    [
        (shots.stream_game_scores, games_sql.GAMES_RUNNING_SCORE),
        (shots.stream_regular_standings, standings_sql.REGULAR_SEASON_RECORDS),
        (shots.stream_goal_feed, shots_sql.GOAL_FEED),
    ],
    ids=["scoreboard", "standings", "goals"],
)
def test_streaming_raw_export_matches_batch_result(
    spark, awkward_dir, tmp_path, job, statement
):
    SHOTS.load(spark, awkward_dir).withColumnsRenamed(SHOTS.aliases).write.parquet(
        SHOTS.path_in(tmp_path)
    )
    assert_matches_sql(job(spark, str(tmp_path)), awkward_dir, statement)


def test_stream_fails_on_missing_column(spark, awkward_dir, tmp_path):
    shots_df = SHOTS.load(spark, awkward_dir)
    shots_df.drop("team").write.parquet(str(tmp_path / "incomplete"))
    with pytest.raises(SchemaError, match="team is missing"):
        shots.Scoreboard(spark, tmp_path / "incomplete").catch_up()

    (tmp_path / "arrivals").mkdir()
    query = shots.Scoreboard(spark, tmp_path / "arrivals").start()
    shots_df.drop("home_team_code").write.mode("append").parquet(
        str(tmp_path / "arrivals")
    )
    with pytest.raises(
        StreamingQueryException, match="home_team_code is null or missing"
    ):
        query.awaitTermination(120)


def test_standings_retract_superseded_points_and_teams(spark, tmp_path):
    base_goal = {
        "season": 2022,
        "game_id": 1,
        "is_playoff_game": 0,
        "shot_event": "GOAL",
        "away_team_code": "AWAY",
    }
    job = shots.Standings(spark, tmp_path / "arrivals", tmp_path / "target")

    first_goal = {
        "home_team_code": "TYPO",
        "team": "HOME",
        "home_team_goals": 0,
        "away_team_goals": 0,
        "game_time": 5,
    }
    write_parquet_file(
        tmp_path / "arrivals" / "1.parquet", SHOTS, [base_goal | first_goal]
    )
    assert collect_sorted_rows(job.catch_up()) == [
        (2022, "AWAY", 1, 0, 1, 0, 1, 0),
        (2022, "TYPO", 1, 1, 0, 1, 0, 3),
    ]

    write_parquet_file(tmp_path / "arrivals" / "2.parquet", SHOTS, [])
    job.catch_up()
    overtime_goal = {
        "home_team_code": "HOME",
        "team": "AWAY",
        "home_team_goals": 1,
        "away_team_goals": 1,
        "game_time": 3700,
    }
    write_parquet_file(
        tmp_path / "arrivals" / "3.parquet", SHOTS, [base_goal | overtime_goal]
    )
    assert collect_sorted_rows(job.catch_up()) == [
        (2022, "AWAY", 1, 1, 0, 2, 1, 2),
        (2022, "HOME", 1, 0, 1, 1, 2, 1),
    ]


def test_goal_feed_deduplicates_across_restarts(spark, awkward_dir, tmp_path):
    first_batch, second_batch = split_into_batches(read_table(awkward_dir, SHOTS), 2)
    for i, rows in enumerate([first_batch, second_batch + first_batch]):
        write_parquet_file(tmp_path / "arrivals" / f"{i}.parquet", SHOTS, rows)
        feed_df = shots.GoalFeed(
            spark, tmp_path / "arrivals", tmp_path / "target"
        ).catch_up()
    assert_matches_sql(feed_df, awkward_dir, shots_sql.GOAL_FEED)


def test_goal_feed_publishes_exactly_once_after_mid_batch_failure(
    spark, awkward_dir, tmp_path
):
    batches = split_into_batches(read_table(awkward_dir, SHOTS), 3)
    for i, rows in enumerate(batches):
        write_parquet_file(tmp_path / "arrivals" / f"{i}.parquet", SHOTS, rows)
        os.utime(tmp_path / "arrivals" / f"{i}.parquet", (i + 1, i + 1))
    # Deliberately corrupt the newest file so that its micro-batch fails.
    corrupt_file = tmp_path / "arrivals" / "2.parquet"
    original_bytes = corrupt_file.read_bytes()
    corrupt_file.write_bytes(bytes(len(original_bytes)))
    feed = shots.GoalFeed(
        spark, tmp_path / "arrivals", tmp_path / "target", files_per_batch=2
    )
    with pytest.raises(StreamingQueryException):
        feed.catch_up()
    assert feed.result().count() > 0

    corrupt_file.write_bytes(original_bytes)
    assert_matches_sql(feed.catch_up(), awkward_dir, shots_sql.GOAL_FEED)


@pytest.mark.parametrize(
    "kind",
    [
        shots.Scoreboard,
        shots.Standings,
        shots.GoalFeed,
        buildings.ClusterCentres,
    ],
)
def test_empty_source_returns_no_rows(spark, tmp_path, kind):
    (tmp_path / "arrivals").mkdir()
    assert (
        collect_sorted_rows(
            kind(spark, tmp_path / "arrivals", tmp_path / "target").catch_up()
        )
        == []
    )


def test_centres_adapt_when_each_batch_adds_a_new_cluster(spark, tmp_path):
    true_centres = np.array([[61, 23], [61, 26], [63, 24.5]])
    rng = np.random.default_rng(8)
    target = str(tmp_path / "target")
    for i, true_centre in enumerate(true_centres):
        positions = [*rng.normal(true_centre, 0.05, (400, 2)), (None, 24)]
        rows = [
            {"latitude_wgs84": latitude, "longitude_wgs84": longitude}
            for latitude, longitude in positions
        ]
        write_parquet_file(
            f"{BUILDINGS.path_in(tmp_path)}/{i}.parquet", BUILDINGS, rows
        )
        if i == 1:
            catch_up_with_commit_failure(
                buildings.ClusterCentres(
                    spark, BUILDINGS.path_in(tmp_path), target, k=3
                ),
                1,
                True,
            )
        clusters = collect_sorted_rows(
            buildings.stream_cluster_centres(spark, str(tmp_path), target, k=3)
        )
        assert len(clusters) == 3 and sum(size for *_, size in clusters) == 400 * (
            i + 1
        )

    centres = [cluster[1:3] for cluster in clusters]
    assert squared_distances(true_centres, centres).min(axis=1).max() < 0.01**2
    labels = squared_distances(read_valid_points(tmp_path)[1], centres).argmin(axis=1)
    assert [size for *_, size in clusters] == np.bincount(labels).tolist()
