from collections import defaultdict
from functools import reduce

import numpy as np
import pytest

from tallyline.operators.expectation import forecast_game
from tallyline.plans.games_sql import GAMES_RUNNING_SCORE
from tallyline.plans.standings import expected_standings
from tests.support import assert_rows_equal, run_sql

GOAL_PROBABILITIES_SQL = f"""
WITH games AS (FROM ({GAMES_RUNNING_SCORE}) WHERE is_playoff_game = 0), attempts AS (
    SELECT season, game_id, team,
           avg((shot_event = 'GOAL')::int) OVER (PARTITION BY season, shot_type, shot_location) AS chance
    FROM (SELECT DISTINCT * FROM shots) SEMI JOIN games USING (season, game_id)
    WHERE team IN ('HOME', 'AWAY') AND shot_event IN ('GOAL', 'SHOT', 'MISS') AND game_time <= 3600
)
SELECT season, home_team_code, away_team_code, list(chance) FILTER (team = 'HOME'), list(chance) FILTER (team = 'AWAY')
FROM games LEFT JOIN attempts USING (season, game_id)
GROUP BY season, game_id, home_team_code, away_team_code
"""


def compute_goal_distribution(goal_probs: list[float]) -> np.ndarray:
    return reduce(np.convolve, ([1 - prob, prob] for prob in goal_probs), np.ones(1))


def test_expected_standings_match_per_attempt_convolution(spark, data_dir):
    records = defaultdict(lambda: np.zeros(6))
    for season, home, away, *probs_by_side in run_sql(
        data_dir, GOAL_PROBABILITIES_SQL
    ).fetchall():
        home_probs, away_probs = (probs or [] for probs in probs_by_side)
        for team, team_probs, opponent_probs in (
            (home, home_probs, away_probs),
            (away, away_probs, home_probs),
        ):
            score_probs = np.outer(
                compute_goal_distribution(team_probs),
                compute_goal_distribution(opponent_probs),
            )
            win_prob = np.tril(score_probs, -1).sum()
            draw_prob = np.trace(score_probs)
            records[season, team] += (
                1,
                sum(team_probs),
                sum(opponent_probs),
                win_prob,
                draw_prob,
                3 * win_prob + draw_prob,
            )
    assert_rows_equal(
        expected_standings(spark, data_dir),
        [(*key, *record) for key, record in records.items()],
    )


@pytest.mark.parametrize(
    "chances, attempts, expected",
    [
        ([0.5, 0.25], [2, 1], [1, 0.25, 0.625, 0.0625, 0.3125]),
        ([1.0, 0.0], [3, 9], [3, 0, 1, 0, 0]),
        ([0.5, 0.5], [0, 0], [0, 0, 0, 0, 1]),
        # For evenly matched teams, the draw probability approaches 1 / sqrt(4 pi n p q).
        ([0.1, 0.1], [10**8, 10**8], [1e7, 1e7, 0.49995298, 0.49995298, 0.00009403]),
    ],
)
def test_forecast_game_matches_hand_computed_values(chances, attempts, expected):
    forecast = forecast_game(
        np.array([True, False]), np.array(chances), np.array(attempts)
    )
    assert forecast == pytest.approx(expected, abs=1e-7)
