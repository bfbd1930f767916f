"""Expected standings from an expected goals (xG) model that uses the average scoring rate per shot type and zone."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import aggregate_columns
from tallyline.functions.scoring import (
    HOME,
    REGULATION_SECONDS,
    SIDES,
    is_attempt,
    is_goal,
)
from tallyline.functions.totals import count_ids, id_bitmask, id_block
from tallyline.operators.games import FIXTURE_COLUMNS, GAME_KEYS, aggregate_by_game
from tallyline.operators.lookup import Lookup
from tallyline.operators.standings import TEAM_KEY
from tallyline.scratch import materialize


def expected_records(shots: DataFrame) -> DataFrame:
    """Return each team's expected goals, wins, draws and points in regulation time of the regular season.

    A win is worth 3 points and a draw 1. An attempt is a distinct goal, saved shot or miss by either side in such a
    game. Its goal probability is the scoring rate of that season's attempts with the same type and zone, and attempts
    are treated as independent.
    """
    is_eligible = (
        is_attempt()
        & F.col("team").isin(*SIDES)
        & (F.col("game_time") <= REGULATION_SECONDS)
    )
    group_cols = ["team", "shot_type", "shot_location"]
    bitmasks = shots.groupBy(
        *GAME_KEYS, *FIXTURE_COLUMNS, *group_cols, id_block("shot_id")
    ).agg(
        id_bitmask("shot_id", is_eligible).alias("attempts"),
        id_bitmask("shot_id", is_eligible & is_goal()).alias("goals"),
    )
    shot_counts = materialize(
        bitmasks.groupBy(*GAME_KEYS, *FIXTURE_COLUMNS, *group_cols).agg(
            *aggregate_columns(count_ids, "attempts", "goals")
        )
    )
    games = aggregate_by_game(
        shot_counts, *aggregate_columns(F.min, *FIXTURE_COLUMNS)
    ).filter("is_playoff_game = 0")

    # A struct join key is never null, so attempts with a null type or zone still match their goal probability.
    join_key = F.struct("season", "shot_type", "shot_location")
    regular_season = (
        shot_counts.filter("attempts > 0")
        .join(games, GAME_KEYS, "left_semi")
        .withColumn("kind", join_key)
    )
    goal_probs = Lookup(
        regular_season.groupBy("kind").agg(
            (F.sum("goals") / F.sum("attempts")).alias("chance")
        ),
        ["kind"],
    )
    is_home = (F.col("team") == HOME).alias("is_home")
    attempts_by_prob = (
        goal_probs.join_to(regular_season)
        .groupBy(*GAME_KEYS, is_home, "chance")
        .agg(*aggregate_columns(F.sum, "attempts"))
    )
    attempts_by_game = aggregate_by_game(
        attempts_by_prob,
        F.sort_array(F.collect_list(F.struct("is_home", "chance", "attempts"))).alias(
            "kinds"
        ),
    )

    forecast = F.arrow_udf(_forecast_games, "array<double>")("kinds").alias("outlook")
    team_games = (
        games.join(attempts_by_game, GAME_KEYS, "left")
        .select("*", forecast)
        .selectExpr(
            "season",
            """stack(2, home_team_code, outlook[0], outlook[1], outlook[2],
                    away_team_code, outlook[1], outlook[0], outlook[3])
           AS (team_code, expected_scored, expected_conceded, expected_wins)""",
            "outlook[4] AS expected_draws",
        )
    )
    records = team_games.groupBy(*TEAM_KEY).agg(
        F.count("*").alias("games"),
        *aggregate_columns(F.sum, *team_games.drop(*TEAM_KEY).columns)
    )
    return records.withColumn(
        "expected_points", 3 * F.col("expected_wins") + F.col("expected_draws")
    )


def _forecast_games(games: pa.Array) -> pa.Array:
    fields = [
        np.asarray(games.values.field(name))
        for name in ("is_home", "chance", "attempts")
    ]
    offsets = games.offsets.to_pylist()
    forecasts = [
        forecast_game(*(field[start:end] for field in fields))
        for start, end in zip(offsets, offsets[1:])
    ]
    return pa.array(forecasts, pa.list_(pa.float64()))


def forecast_game(
    is_home: np.ndarray, goal_probs: np.ndarray, attempts: np.ndarray
) -> list[float]:
    """Return a game's expected home and away goals, and the probabilities of a home win, an away win and a draw.

    Home goals plus away misses form a sum of binomials, whose PMF is the inverse Fourier transform of the product of
    their transforms. The support is truncated to within twelve standard deviations plus forty goals of the mean. The
    remaining mass is negligible at double precision, so even a game with a billion attempts needs little memory.
    """
    home_xg, away_xg = (
        float(goal_probs[mask] @ attempts[mask]) for mask in (is_home, ~is_home)
    )
    success_probs = np.where(is_home, goal_probs, 1 - goal_probs)
    draw_total = attempts[~is_home].sum()
    mean = success_probs @ attempts
    half_width = 40 + 12 * np.sqrt((success_probs * (1 - success_probs)) @ attempts)
    totals = np.arange(
        max(int(mean - half_width), 0), min(int(mean + half_width), attempts.sum()) + 1
    )
    roots = np.exp(-2j * np.pi * np.fft.rfftfreq(len(totals)))
    transform = (
        (1 - success_probs[:, None] + success_probs[:, None] * roots)
        ** attempts[:, None]
    ).prod(axis=0)
    pmf = np.fft.irfft(transform, len(totals))[totals % len(totals)]
    return [
        home_xg,
        away_xg,
        *(
            max(pmf[mask].sum(), 0.0)
            for mask in (totals > draw_total, totals < draw_total, totals == draw_total)
        ),
    ]
