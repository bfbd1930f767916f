"""Check that warehouse tables reach the same state after reruns, failures and multi-batch deliveries."""

from datetime import datetime

import pytest

from tallyline.plans import games_sql, standings_sql, warehouse, warehouse_sql
from tallyline.sources.tables import LATE_SHOTS, SHOTS
from tests.stopping import Stopped, stop_at_commit
from tests.support import (
    assert_matches_sql,
    read_table,
    collect_sorted_rows,
    write_table,
)

PUBLISHED_TABLE_SQL = {
    "games": games_sql.GAMES_RUNNING_SCORE,
    "playoff_records": standings_sql.PLAYOFF_RECORDS,
    "regular_season_records": standings_sql.REGULAR_SEASON_RECORDS,
}
MERGE_JOB_SQL = {
    warehouse.late_shots_upsert: warehouse_sql.CORRECTED_SHOTS,
    warehouse.games_incremental_refresh: warehouse_sql.REFRESHED_GAMES,
}


def read_published_table(spark, path):
    df = spark.read.parquet(str(path))
    return df.select("season", *df.drop("season").columns)


def test_publish_overwrites_only_input_season_partitions(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "published")
    warehouse.season_tables_publish(spark, awkward_dir, output_dir)

    shots = read_table(awkward_dir, SHOTS)
    regular_2021_shots = [
        shot for shot in shots if (shot["season"], shot["is_playoff_game"]) == (2021, 0)
    ]
    update_dir = write_table(tmp_path / "update", SHOTS, regular_2021_shots)
    with pytest.raises(Stopped), stop_at_commit(2):
        warehouse.season_tables_publish(spark, update_dir, output_dir)
    totals_df = warehouse.season_tables_publish(spark, update_dir, output_dir)

    other_season_shots = [shot for shot in shots if shot["season"] != 2021]
    reference_dir = write_table(
        tmp_path / "whole", SHOTS, other_season_shots + regular_2021_shots
    )
    assert_matches_sql(totals_df, reference_dir, warehouse_sql.SEASON_CONTROL_TOTALS)
    for name, statement in PUBLISHED_TABLE_SQL.items():
        assert_matches_sql(
            read_published_table(spark, f"{output_dir}/{name}"),
            reference_dir,
            statement,
        )


def test_publish_applies_game_rule(spark, awkward_dir, tmp_path):
    warehouse.season_tables_publish(
        spark, awkward_dir, str(tmp_path), rule="gap_tolerant"
    )
    assert_matches_sql(
        read_published_table(spark, tmp_path / "games"),
        awkward_dir,
        games_sql.GAMES_GAP_TOLERANT,
    )


@pytest.mark.parametrize("job", MERGE_JOB_SQL)
def test_merge_handles_out_of_order_batches_and_replay_is_noop(
    spark, awkward_dir, tmp_path, job
):
    input_dir = write_table(tmp_path / "inputs", SHOTS, read_table(awkward_dir, SHOTS))
    table_dir = tmp_path / "table"
    deliveries = read_table(awkward_dir, LATE_SHOTS)
    for start, commit_number, just_after in ((2, 2, False), (0, 1, True)):
        write_table(input_dir, LATE_SHOTS, deliveries[start::3])
        with pytest.raises(Stopped), stop_at_commit(commit_number, just_after):
            job(spark, input_dir, str(table_dir))
        job(spark, input_dir, str(table_dir))
    write_table(input_dir, LATE_SHOTS, deliveries[1::3])
    assert_matches_sql(
        job(spark, input_dir, str(table_dir)), awkward_dir, MERGE_JOB_SQL[job]
    )

    files_before = set(table_dir.rglob("*"))
    assert_matches_sql(
        job(spark, awkward_dir, str(table_dir)), awkward_dir, MERGE_JOB_SQL[job]
    )
    assert set(table_dir.rglob("*")) == files_before


@pytest.mark.parametrize("job", MERGE_JOB_SQL)
def test_correction_rewrites_one_bucket_and_removes_reassigned_shot_from_old_game(
    spark, tmp_path, job
):
    shot = {
        "season": 2020,
        "home_team_code": "H",
        "away_team_code": "A",
        "is_playoff_game": 0,
    }
    initial_shots = [
        {**shot, "shot_id": 40_000 * i, "game_id": 2000 * i} for i in range(4)
    ]
    input_dir = write_table(tmp_path / "inputs", SHOTS, initial_shots)
    table_dir = str(tmp_path / "table")

    def apply_correction(day: int, **changes):
        delivery = {
            **initial_shots[1],
            **changes,
            "delivery_id": day,
            "received_at": datetime(2024, 1, day),
        }
        return job(spark, write_table(input_dir, LATE_SHOTS, [delivery]), table_dir)

    files_before = set(
        job(spark, write_table(input_dir, LATE_SHOTS, []), table_dir).inputFiles()
    )
    assert (
        len(files_before) == 4
        and len(files_before - set(apply_correction(1, game_time=7).inputFiles())) == 1
    )
    assert collect_sorted_rows(apply_correction(2, game_id=77).select("game_id")) == [
        (0,),
        (77,),
        (4000,),
        (6000,),
    ]
    assert collect_sorted_rows(apply_correction(3, game_id=88).select("game_id")) == [
        (0,),
        (88,),
        (4000,),
        (6000,),
    ]


def test_result_history_matches_hand_computed_versions(spark, tmp_path):
    shot = {
        "season": 2020,
        "game_id": 1,
        "team": "HOME",
        "home_team_goals": 0,
        "away_team_goals": 0,
        "shot_id": 1,
    }
    timestamps = [datetime(2024, 1, i + 1, microsecond=7) for i in range(5)]
    versions = [
        (timestamps[0], {"shot_event": "GOAL", "game_time": 99}),
        (timestamps[0], {"shot_event": "GOAL", "game_time": 50}),
        (timestamps[1], {"shot_event": "GOAL", "game_time": 50, "shot_type": "Tip"}),
        (timestamps[3], {"shot_event": "GOAL", "game_time": 50}),
        (timestamps[2], {"game_id": 2, "home_team_goals": None}),
        (timestamps[4], {"shot_event": "MISS"}),
    ]
    write_table(tmp_path, SHOTS, [shot, shot, shot | {"shot_id": 2, "game_id": 3}])
    deliveries = [
        shot | changes | {"delivery_id": i, "received_at": ts}
        for i, (ts, changes) in enumerate(versions)
    ]
    assert collect_sorted_rows(
        warehouse.game_result_history(
            spark, write_table(tmp_path, LATE_SHOTS, deliveries * 2)
        )
    ) == [
        (2020, 1, 1, 0, 0, 0, None, timestamps[0]),
        (2020, 1, 2, 1, 0, 50, timestamps[0], timestamps[2]),
        (2020, 1, 3, 1, 0, 50, timestamps[3], timestamps[4]),
        (2020, 1, 4, 0, 0, 0, timestamps[4], None),
        (2020, 2, 1, None, 0, 0, timestamps[2], timestamps[3]),
        (2020, 3, 1, 0, 0, 0, None, None),
    ]
