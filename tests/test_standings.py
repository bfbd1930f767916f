import numpy as np
import pytest

from tallyline.operators import standings
from tallyline.operators.ratings import strength_ratings
from tallyline.plans import standings as jobs
from tallyline.plans.games_sql import TEAM_FIXTURES
from tallyline.scratch import create_small_df
from tests.support import assert_rows_equal, run_sql

GAMES_SCHEMA = (
    "season int, game_id bigint, is_playoff_game int, "
    "home_team_code string, away_team_code string, home_goals int, away_goals int, last_goal_time int"
)


def games(spark, results, is_playoff_game=0, season=2022):
    rows = [
        (season, game_id, is_playoff_game, *result)
        for game_id, result in enumerate(results)
    ]
    return create_small_df(spark, rows, GAMES_SCHEMA)


@pytest.mark.parametrize(
    "scored, conceded, last_goal_time, regular, playoff",
    [
        (3, 1, 3600, (3, 1, 0), (1, 0)),
        (2, 1, 3601, (2, 1, 0), (1, 0)),
        (1, 2, 3601, (1, 0, 1), (0, 1)),
        (1, 2, 3600, (0, 0, 1), (0, 1)),
        (0, 0, 0, (1, 0, 1), (0, 0)),
        (2, 2, 3700, (1, 0, 1), (0, 0)),
        (None, 1, 3700, (0, 0, 1), (0, 0)),
    ],
)
def test_game_result_maps_to_points_wins_and_losses(
    spark, scored, conceded, last_goal_time, regular, playoff
):
    results = [("US", "THEM", scored, conceded, last_goal_time)]
    points_df = standings.compute_match_points(games(spark, results)).filter(
        "team_code = 'US'"
    )
    assert_rows_equal(points_df.select("points", "win", "loss"), [regular])
    record_df = standings.playoff_records(
        games(spark, results, is_playoff_game=1)
    ).filter("team_code = 'US'")
    assert_rows_equal(record_df, [(2022, "US", 1, *playoff)])


def test_all_tied_teams_are_returned_even_without_a_win(spark):
    draws = [("A", "B", 1, 1, 100)]
    assert_rows_equal(
        standings.find_best_playoff_teams(games(spark, draws, 1)),
        [(2022, "A", 1, 0, 0), (2022, "B", 1, 0, 0)],
    )
    assert_rows_equal(
        standings.find_worst_regular_season_teams(games(spark, draws)).select(
            "team_code"
        ),
        [("A",), ("B",)],
    )


def test_draw_ends_win_streak_and_earliest_longest_streak_is_returned(spark):
    results = [("A", "B", goals, 1, 100) for goals in (2, 2, 1, 2, 2, 0)]
    assert_rows_equal(
        standings.find_longest_win_streaks(games(spark, results)),
        [(2022, "A", 2, 0, 1), (2022, "B", 1, 5, 5)],
    )


@pytest.mark.parametrize("job", [jobs.best_playoff_teams, jobs.worst_regular_teams])
def test_results_are_sorted_by_season(spark, sample_dir, job):
    seasons = [row.season for row in job(spark, sample_dir).collect()]
    assert len(set(seasons)) > 1 and seasons == sorted(seasons)


@pytest.mark.parametrize("rule", ["running_score", "goal_count", "gap_tolerant"])
def test_season_totals_reconcile_under_every_rule(spark, sample_dir, rule):
    totals = (
        jobs.regular_season_records(spark, sample_dir, rule)
        .toPandas()
        .groupby("season")
        .sum(numeric_only=True)
    )
    assert (totals.goals_scored == totals.goals_conceded).all()
    assert (totals.games == totals.wins + totals.losses).all()
    assert (totals.points >= 3 * totals.wins).all() and (
        2 * totals.points <= 3 * totals.games
    ).all()


def test_ratings_match_direct_linear_solve(spark, data_dir):
    fixtures_sql = f"FROM ({TEAM_FIXTURES}) WHERE is_playoff_game = 0 AND goals_scored + goals_conceded IS NOT NULL"
    expected = []
    for season, team_games in run_sql(data_dir, fixtures_sql).df().groupby("season"):
        team_codes = sorted(set(team_games.team_code))
        matrix, records = 2.0 * np.eye(len(team_codes)), np.zeros(
            (len(team_codes), 3), int
        )
        for row in team_games.itertuples():
            team_idx = team_codes.index(row.team_code)
            matrix[team_idx, team_idx] += 1
            matrix[team_idx, team_codes.index(row.opponent_code)] -= 1
            records[team_idx] += (
                1,
                row.goals_scored > row.goals_conceded,
                row.goals_scored < row.goals_conceded,
            )
        ratings = np.linalg.solve(matrix, 1 + (records[:, 1] - records[:, 2]) / 2)
        expected += [
            (season, code, *record, rating)
            for code, record, rating in zip(team_codes, records, ratings)
        ]
    assert_rows_equal(jobs.team_strength_ratings(spark, data_dir), expected)


def test_ratings_match_hand_computed_values(spark):
    pair_df = games(
        spark, [("A", "B", 1, 0, 9), ("A", "B", None, 0, 9), ("C", "C", 1, 0, 9)]
    )
    chain_df = games(spark, [("A", "B", 1, 0, 9), ("B", "C", 1, 0, 9)], season=2021)
    ratings_df = strength_ratings(
        pair_df.union(chain_df).union(
            games(spark, [("B", "A", 1, 0, 9)], is_playoff_game=1)
        )
    )
    expected = [(2022, "A", 5 / 8), (2022, "B", 3 / 8), (2022, "C", 0.5)]
    expected += [(2021, "A", 2 / 3), (2021, "B", 0.5), (2021, "C", 1 / 3)]
    assert_rows_equal(ratings_df.select("season", "team_code", "rating"), expected)
    assert_rows_equal(strength_ratings(games(spark, [])), [])


def test_ratings_converge_on_a_long_chain_of_teams(spark):
    num_teams, games_per_pair = 40, 10
    chain_df = games(
        spark,
        [(f"T{team:02}", f"T{team + 1:02}", 1, 0, 9) for team in range(num_teams - 1)]
        * games_per_pair,
    )
    adjacency = games_per_pair * (np.eye(num_teams, k=1) + np.eye(num_teams, k=-1))
    net_wins = np.array([games_per_pair, *[0] * (num_teams - 2), -games_per_pair])
    expected = np.linalg.solve(
        np.diag(2 + adjacency.sum(axis=1)) - adjacency, 1 + net_wins / 2
    )
    assert_rows_equal(strength_ratings(chain_df).select("rating"), zip(expected))
