"""Aggregate shots into game results, using rules that differ in how they handle missing and duplicate goals.

A game is keyed by season and game id. If its rows have conflicting team codes or playoff flags, the minimum
value is used. All rules give the same results on complete, clean data.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.columns import aggregate_columns
from tallyline.functions.scoring import (
    AWAY,
    HOME,
    SIDES,
    goal_for,
    goal_time,
    is_goal,
    score_after,
)
from tallyline.functions.totals import count_ids, id_bitmask, id_block

GAME_KEYS = ["season", "game_id"]
# Spark sorts faster with a high-cardinality leading key, and there are only about a dozen seasons.
GAME_SORT_KEYS = ["game_id", "season"]
FIXTURE_COLUMNS = ["home_team_code", "away_team_code", "is_playoff_game"]
RESULT_COLUMNS = ["home_goals", "away_goals", "last_goal_time"]
SHOT_COLUMNS = [
    *GAME_KEYS,
    *FIXTURE_COLUMNS,
    "team",
    "shot_event",
    "game_time",
    "home_team_goals",
    "away_team_goals",
]


def game_id_block() -> Column:
    """Return the game's block of 1,024 consecutive game ids within its season. Each block is stored together."""
    return F.shiftright("game_id", 10) + F.col("season")


def aggregate_by_game(
    df: DataFrame, *aggs: Column, split_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by game and any additional `split_by` columns."""
    games = df.groupBy(*GAME_SORT_KEYS, *split_by).agg(*aggs)
    return games.select(*GAME_KEYS, *games.columns[len(GAME_KEYS) :])


def aggregate_partial_scores(
    shots: DataFrame, split_by: Sequence[str] = ()
) -> DataFrame:
    """Return the maximum scores and last goal time (null if there are no goals) seen in each game.

    The team codes are grouping keys in the first aggregation. Spark cannot hold strings in a hash aggregation
    buffer, so taking the minimum code directly would sort every shot; this way it sorts about one row per game.
    """
    by_fixture = shots.groupBy(*GAME_KEYS, *split_by, *FIXTURE_COLUMNS).agg(
        F.max(score_after(HOME)).alias("home_goals"),
        F.max(score_after(AWAY)).alias("away_goals"),
        F.max(goal_time()).alias("last_goal_time"),
    )
    return merge_partial_scores(by_fixture, split_by)


def merge_partial_scores(
    partial_scores: DataFrame, split_by: Sequence[str] = ()
) -> DataFrame:
    """Merge `aggregate_partial_scores` results from any subsets of the shots into one row per game."""
    return aggregate_by_game(
        partial_scores,
        *aggregate_columns(F.min, *FIXTURE_COLUMNS),
        *aggregate_columns(F.max, *RESULT_COLUMNS),
        split_by=split_by,
    )


def finalise_results(scores: DataFrame) -> DataFrame:
    """Fill null last goal times with 0."""
    return scores.fillna({"last_goal_time": 0})


def games_by_running_score(shots: DataFrame) -> DataFrame:
    """Compute game results from each side's maximum score after any shot.

    Duplicate goal rows count once, and a goal with no row still counts if a later score reflects it.
    """
    return finalise_results(aggregate_partial_scores(shots))


def games_by_goal_count(shots: DataFrame) -> DataFrame:
    """Compute game results by counting each side's goal rows, including duplicates. Recorded scores are ignored."""
    by_fixture = shots.groupBy(*GAME_KEYS, *FIXTURE_COLUMNS).agg(
        F.sum(goal_for(HOME)).alias("home_goals"),
        F.sum(goal_for(AWAY)).alias("away_goals"),
        F.max(goal_time()).alias("last_goal_time"),
    )
    merge_aggs = [
        *aggregate_columns(F.min, *FIXTURE_COLUMNS),
        *aggregate_columns(F.sum, "home_goals", "away_goals"),
        *aggregate_columns(F.max, "last_goal_time"),
    ]
    return finalise_results(aggregate_by_game(by_fixture, *merge_aggs))


def games_from_goal_rows(shots: DataFrame) -> DataFrame:
    """Like `games_by_goal_count`, but take team codes and the playoff flag only from goal rows if a game has any."""
    by_fixture = shots.groupBy(*GAME_KEYS, *FIXTURE_COLUMNS).agg(
        F.max(is_goal().eqNullSafe(True)).alias("has_goal")
    )
    games = aggregate_by_game(
        by_fixture,
        *aggregate_columns(F.min, *FIXTURE_COLUMNS),
        *aggregate_columns(F.max, "has_goal"),
    )
    goalless = games.filter("NOT has_goal").select(
        *GAME_KEYS, *FIXTURE_COLUMNS, *(F.lit(0).alias(name) for name in RESULT_COLUMNS)
    )
    return games_by_goal_count(shots.filter(is_goal())).unionByName(goalless)


def games_gap_tolerant(shots: DataFrame) -> DataFrame:
    """Compute game results from the pre-shot score with the highest total, plus the goal rows at that score.

    If the last goal has no row, its time falls back to that of the last shot before the score changed. Games
    in which no row has both scores are excluded.
    """
    return (
        score_by_all_rules(shots)
        .filter(F.col("tolerant_home").isNotNull())
        .withColumnsRenamed(
            {"tolerant_home": "home_goals", "tolerant_away": "away_goals"}
        )
        .select(*GAME_KEYS, *FIXTURE_COLUMNS, *RESULT_COLUMNS)
    )


DEFAULT_RULE = "running_score"
GAME_RULES = {
    "running_score": games_by_running_score,
    "goal_count": games_by_goal_count,
    "gap_tolerant": games_gap_tolerant,
}


def game_results(shots: DataFrame, rule: str = DEFAULT_RULE) -> DataFrame:
    """Return one result per game, using the named rule from `GAME_RULES`."""
    if rule not in GAME_RULES:
        raise ValueError(
            f"unknown game rule {rule!r}; choose one of {', '.join(GAME_RULES)}"
        )
    return GAME_RULES[rule](shots)


def find_score_discrepancies(shots: DataFrame) -> DataFrame:
    """Return the games whose score differs between rules, with the score under each rule."""
    score_cols = {
        rule: [f"{rule}_home", f"{rule}_away"]
        for rule in ("running", "counted", "tolerant")
    }
    running, counted, tolerant = (
        F.array(*cols).cast("array<bigint>") for cols in score_cols.values()
    )
    discrepancies = score_by_all_rules(shots).filter(
        (running != counted) | (counted != tolerant)
    )
    return discrepancies.select(*GAME_KEYS, *chain(*score_cols.values()))


def _aggregate_score_states(shots: DataFrame) -> DataFrame:
    """Aggregate to one row per game and pre-shot goal total, regardless of the number of shots."""
    total_goals_before = F.col("home_team_goals").cast("long") + F.col(
        "away_team_goals"
    )
    max_inputs = {
        "home_before": F.col("home_team_goals"),
        "away_before": F.col("away_team_goals"),
        "home_after": score_after(HOME),
        "away_after": score_after(AWAY),
        "goal_time": goal_time(),
        "end_time": F.col("game_time"),
        "has_other_shot": ~is_goal().eqNullSafe(True),
    }
    by_fixture = shots.groupBy(
        *GAME_KEYS, *FIXTURE_COLUMNS, total_goals_before.alias("fallen")
    ).agg(
        *(F.max(expr).alias(name) for name, expr in max_inputs.items()),
        F.sum(goal_for(HOME)).alias("home_rows"),
        F.sum(goal_for(AWAY)).alias("away_rows"),
    )
    merge_aggs = [
        *aggregate_columns(F.min, *FIXTURE_COLUMNS),
        *aggregate_columns(F.max, *max_inputs),
        *aggregate_columns(F.sum, "home_rows", "away_rows"),
    ]
    return aggregate_by_game(by_fixture, *merge_aggs, split_by=["fallen"])


def score_by_all_rules(shots: DataFrame) -> DataFrame:
    """Compute each game's score under all three rules in a single scan of the shots.

    `last_goal_time` follows the gap-tolerant rule; `last_goal_row_time` follows the other two.
    """
    is_final = F.col("fallen") == F.max("fallen").over(
        Window.partitionBy(*GAME_SORT_KEYS)
    )
    score_states = _aggregate_score_states(shots).withColumn("is_final", is_final)

    def get_final_value(expr: Column) -> Column:
        return F.max(F.when(F.col("is_final"), expr))

    score_aggs = []
    for side in ("home", "away"):
        score_aggs += [
            F.max(f"{side}_after").alias(f"running_{side}"),
            F.sum(f"{side}_rows").alias(f"counted_{side}"),
            get_final_value(F.col(f"{side}_before") + F.col(f"{side}_rows")).alias(
                f"tolerant_{side}"
            ),
        ]
    fallback_goal_time = F.when(
        get_final_value(F.col("has_other_shot")),
        F.max(F.when(~F.col("is_final"), F.col("end_time"))),
    )
    last_goal_time = F.greatest(
        get_final_value(F.col("goal_time")), fallback_goal_time
    ).alias("last_goal_time")
    last_goal_row_time = F.zeroifnull(F.max("goal_time")).alias("last_goal_row_time")
    return finalise_results(
        aggregate_by_game(
            score_states,
            *aggregate_columns(F.min, *FIXTURE_COLUMNS),
            *score_aggs,
            last_goal_time,
            last_goal_row_time,
        )
    )


def goalless_games(shots: DataFrame) -> DataFrame:
    """Return the games with no goal rows. `score_moved` flags those whose recorded score still shows a goal."""
    flags = {
        "has_goal": is_goal(),
        "score_moved": F.greatest("home_team_goals", "away_team_goals") > 0,
    }
    by_fixture = shots.groupBy(*GAME_KEYS, *FIXTURE_COLUMNS, id_block("shot_id")).agg(
        id_bitmask("shot_id").alias("shots"),
        *(F.max(flag.eqNullSafe(True)).alias(name) for name, flag in flags.items()),
    )
    merge_aggs = [
        *aggregate_columns(F.min, *FIXTURE_COLUMNS),
        *aggregate_columns(F.max, *flags),
    ]
    games = aggregate_by_game(
        by_fixture, count_ids("shots").alias("shot_count"), *merge_aggs
    )
    return games.filter(~F.col("has_goal")).select(
        *GAME_KEYS, *FIXTURE_COLUMNS, "shot_count", "score_moved"
    )


def comeback_wins(shots: DataFrame) -> DataFrame:
    """Return the games won from behind, with the winner's largest deficit and the last time it was recorded."""
    home_lead = (F.col("home_team_goals") - F.col("away_team_goals")).alias("home_lead")
    leads = shots.groupBy(
        *GAME_KEYS, "home_team_code", "away_team_code", home_lead
    ).agg(
        F.max(score_after(HOME)).alias("home_goals"),
        F.max(score_after(AWAY)).alias("away_goals"),
        F.max("game_time").alias("deficit_time"),
    )

    def summarise_team(side: str, deficit: Column) -> Column:
        # Structs compare field by field, so putting goals first makes the winner's struct the greater one.
        return F.struct(
            F.max(f"{side}_goals").alias("goals"),
            F.min(f"{side}_team_code").alias("code"),
            F.max(F.struct(deficit.alias("deficit"), "deficit_time")).alias(
                "low_point"
            ),
        ).alias(side)

    games = aggregate_by_game(
        leads,
        summarise_team("home", -F.col("home_lead")),
        summarise_team("away", F.col("home_lead")),
    )
    games_with_winner = games.filter("home.goals <> away.goals").select(
        *GAME_KEYS,
        F.greatest("home", "away").alias("winner"),
        F.least("home", "away").alias("loser"),
    )
    return games_with_winner.filter("winner.low_point.deficit > 0").selectExpr(
        *GAME_KEYS,
        "winner.code AS winner_code",
        "loser.code AS loser_code",
        "winner.goals AS winner_goals",
        "loser.goals AS loser_goals",
        "winner.low_point.*",
    )


def to_team_games(games: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot each game into one row per team, retaining any `passthrough_cols`."""

    def build_team_struct(side: str) -> Column:
        team, opponent = ("home", "away") if side == HOME else ("away", "home")
        return F.struct(
            F.lit(side).alias("side"),
            "is_playoff_game",
            F.col(f"{team}_team_code").alias("team_code"),
            F.col(f"{opponent}_team_code").alias("opponent_code"),
            F.col(f"{team}_goals").alias("goals_scored"),
            F.col(f"{opponent}_goals").alias("goals_conceded"),
        )

    return games.select(
        *GAME_KEYS,
        F.inline(F.array(*map(build_team_struct, SIDES))),
        "last_goal_time",
        *passthrough_cols,
    )
