"""Shooting statistics and data quality checks for the shot feed.

Rows with the same `shot_id` are exact duplicates, and every metric here counts each shot once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import aggregate_columns
from tallyline.functions.scoring import (
    AWAY,
    HOME,
    MISSED,
    SCORE_BEFORE_COLUMNS,
    SIDES,
    goal_for,
    goal_time,
    is_attempt,
    is_goal,
    is_on_target,
    score_after,
)
from tallyline.functions.totals import count_ids, id_bitmask, id_block
from tallyline.operators.games import (
    FIXTURE_COLUMNS,
    GAME_KEYS,
    GAME_SORT_KEYS,
    aggregate_by_game,
)
from tallyline.operators.history import with_history
from tallyline.scratch import materialize

_NULL_TIME_SENTINEL = 2**31
_QUANTILE_ACCURACY = 1000


def compute_team_shooting_stats(shots: DataFrame) -> DataFrame:
    """Compute attempts, shots on target and goals for and against, plus shooting and save rates, by team and season."""
    metrics = {
        "attempts": is_attempt(),
        "on_target": is_on_target(),
        "goals": is_goal(),
    }
    side_conditions = {
        f"{side}_{metric}": (F.col("team") == side) & condition
        for side in SIDES
        for metric, condition in metrics.items()
    }
    team_columns = ["home_team_code", "away_team_code"]
    bitmasks = shots.groupBy(*GAME_KEYS, *team_columns, id_block("shot_id")).agg(
        *(
            id_bitmask("shot_id", condition).alias(name)
            for name, condition in side_conditions.items()
        )
    )
    games = aggregate_by_game(
        bitmasks,
        *aggregate_columns(F.min, *team_columns),
        *aggregate_columns(count_ids, *side_conditions),
    )

    def build_team_stats(team_column: str, side: str, opponent_side: str) -> Column:
        return F.struct(
            F.col(team_column).alias("team_code"),
            *(F.col(f"{side}_{metric}").alias(f"{metric}_for") for metric in metrics),
            *(
                F.col(f"{opponent_side}_{metric}").alias(f"{metric}_against")
                for metric in metrics
            ),
        )

    team_games = games.select(
        "season",
        F.inline(
            F.array(
                build_team_stats(team_columns[0], HOME, AWAY),
                build_team_stats(team_columns[1], AWAY, HOME),
            )
        ),
    )
    team_totals = team_games.groupBy("season", "team_code").agg(
        *aggregate_columns(F.sum, *team_games.columns[2:])
    )
    return team_totals.withColumns(
        {
            "shooting_rate": F.try_divide("goals_for", "on_target_for"),
            "save_rate": 1 - F.try_divide("goals_against", "on_target_against"),
        }
    )


def compute_shot_conversion(shots: DataFrame) -> DataFrame:
    """Compute the attempt share and goal rate per season and shot type, ignoring case and surrounding spaces."""
    bitmasks = (
        shots.filter(is_attempt())
        .groupBy("season", "shot_type", id_block("shot_id"))
        .agg(
            id_bitmask("shot_id").alias("attempts"),
            id_bitmask("shot_id", is_goal()).alias("goals"),
            id_bitmask("shot_id", F.col("shot_event") == MISSED).alias("misses"),
        )
    )
    normalised_type = F.coalesce(
        F.nullif(F.upper(F.trim("shot_type")), F.lit("")), F.lit("UNKNOWN")
    )
    type_totals = bitmasks.withColumn("shot_type", normalised_type).groupBy(
        "season", "shot_type"
    )
    type_totals = materialize(
        type_totals.agg(*aggregate_columns(count_ids, "attempts", "goals", "misses"))
    )
    season_totals = type_totals.groupBy("season").agg(
        F.sum("attempts").alias("season_attempts")
    )
    return type_totals.join(season_totals, "season").select(
        *type_totals.columns,
        (F.col("goals") / F.col("attempts")).alias("goal_rate"),
        (F.col("attempts") / F.col("season_attempts")).alias("attempt_share"),
    )


def estimate_goal_time_quantiles(
    shots: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the given percentiles of goal time, with a rank error of at most 0.1 percentage points."""
    group_keys = ["season", "is_playoff_game"]
    goals = shots.filter(is_goal() & F.col("game_time").isNotNull()).select(
        *group_keys, "shot_id", "game_time"
    )
    fractions = [percentile / 100 for percentile in percentiles]
    aggregated = (
        goals.distinct()
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("goals"),
            F.percentile_approx("game_time", fractions, _QUANTILE_ACCURACY).alias(
                "goal_time"
            ),
            F.lit(list(percentiles)).alias("percent_level"),
        )
    )
    quantiles = aggregated.select(
        *group_keys, "goals", F.inline(F.arrays_zip("percent_level", "goal_time"))
    )
    return quantiles.select(*group_keys, "percent_level", "goals", "goal_time")


def build_goal_feed(shots: DataFrame) -> DataFrame:
    """Return deduplicated goals with the scoring team and resulting score. Also supports streaming input."""
    team = F.col("team")
    scoring_team = F.when(team == HOME, F.col("home_team_code")).when(
        team == AWAY, F.col("away_team_code")
    )
    goals = shots.filter(is_goal()).select(
        "shot_id",
        *GAME_KEYS,
        "game_time",
        scoring_team.alias("scoring_team_code"),
        score_after(HOME).alias("home_score"),
        score_after(AWAY).alias("away_score"),
    )
    return goals.dropDuplicates(["shot_id"])


def find_game_anomalies(shots: DataFrame) -> DataFrame:
    """Find games with duplicate, incomplete, mislabelled or conflicting rows, or multiple goals in the same second."""
    required_columns = [
        "game_time",
        "team",
        "shot_event",
        *SCORE_BEFORE_COLUMNS.values(),
    ]
    bitmasks = shots.groupBy(
        *GAME_KEYS,
        *FIXTURE_COLUMNS,
        goal_time().alias("goal_time"),
        id_block("shot_id"),
    ).agg(
        F.count("*").alias("rows"),
        id_bitmask("shot_id").alias("shots"),
        id_bitmask("shot_id", F.greatest(*map(F.isnull, required_columns))).alias(
            "incomplete_shots"
        ),
        id_bitmask("shot_id", ~F.col("team").isin(*SIDES) | ~is_attempt()).alias(
            "mislabelled_shots"
        ),
    )
    anomaly_counts = {
        "repeated_rows": F.sum("rows") - count_ids("shots"),
        "incomplete_shots": count_ids("incomplete_shots"),
        "mislabelled_shots": count_ids("mislabelled_shots"),
        "same_second_goals": F.when(F.isnull("goal_time"), 0).otherwise(
            count_ids("shots") - 1
        ),
    }
    by_goal_time = aggregate_by_game(
        bitmasks,
        *(count.alias(name) for name, count in anomaly_counts.items()),
        F.min(F.struct(*FIXTURE_COLUMNS)).alias("least"),
        F.max(F.struct(*FIXTURE_COLUMNS)).alias("greatest"),
        split_by=["goal_time"],
    )
    has_conflict = (F.min("least") != F.max("greatest")).alias("conflicting")
    games = aggregate_by_game(
        by_goal_time, *aggregate_columns(F.sum, *anomaly_counts), has_conflict
    )
    return games.filter((F.greatest(*anomaly_counts) > 0) | F.col("conflicting"))


def _select_score_columns(shots: DataFrame) -> DataFrame:
    """Select the numeric columns needed to track the score, keeping text labels out of the shuffle."""
    goal_flags = [goal_for(side).alias(f"{side}_goal") for side in SIDES]
    return shots.select(
        "shot_id", *GAME_KEYS, "game_time", *SCORE_BEFORE_COLUMNS.values(), *goal_flags
    )


def find_missing_goal_gaps(shots: DataFrame) -> DataFrame:
    """Find shots where a side's score is higher than expected from the previous shot, with the time range between them.

    Shots are ordered by time and then id; those with a null time or score are excluded.
    """
    score_events = _select_score_columns(shots).dropna(
        subset=["game_time", *SCORE_BEFORE_COLUMNS.values()]
    )
    lag_columns = {
        f"{side}_expected": F.col(SCORE_BEFORE_COLUMNS[side]) + F.col(f"{side}_goal")
        for side in SIDES
    }
    lag_columns["after_time"] = F.col("game_time")
    with_previous = with_history(
        score_events,
        GAME_SORT_KEYS,
        ["game_time", "shot_id"],
        previous=lag_columns,
        drop_copies=True,
    )

    def build_score_gap(side: str) -> Column:
        missing_goals = F.col(SCORE_BEFORE_COLUMNS[side]) - F.col(f"{side}_expected")
        return F.struct(
            F.lit(side).alias("side"), *GAME_KEYS, missing_goals.alias("missing_goals")
        )

    gaps = with_previous.fillna(0, list(lag_columns)).select(
        "shot_id",
        F.inline(F.array(*map(build_score_gap, SIDES))),
        "after_time",
        F.col("game_time").alias("before_time"),
    )
    return gaps.filter("missing_goals > 0")


def rebuild_running_scores(shots: DataFrame) -> DataFrame:
    """Recompute the score before each shot from earlier goal rows, and flag whether the recorded score matches.

    Shots are ordered by time (nulls last) and then by id.
    """
    score_events = _select_score_columns(shots).withColumn(
        "moment", F.coalesce("game_time", F.lit(_NULL_TIME_SENTINEL))
    )
    running_sums = {
        "home_before": F.col(f"{HOME}_goal"),
        "away_before": F.col(f"{AWAY}_goal"),
    }
    running_scores = with_history(
        score_events,
        GAME_SORT_KEYS,
        ["moment", "shot_id"],
        sums=running_sums,
        drop_copies=True,
    )
    scores_match = F.expr(
        "home_before <=> home_team_goals AND away_before <=> away_team_goals"
    )
    return running_scores.select(
        "shot_id", *GAME_KEYS, "game_time", *running_sums, scores_match.alias("agrees")
    )
