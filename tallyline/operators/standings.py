"""Team records, league tables and recent form, computed from one result row per game.

In the playoffs a drawn or unknown result is neither a win nor a loss. In the regular season every game that
is not won is a loss, although it may earn a point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.columns import aggregate_columns
from tallyline.functions.scoring import (
    HOME,
    has_overtime_goal,
    is_defeat,
    is_win,
    points_earned,
)
from tallyline.operators.games import (
    FIXTURE_COLUMNS,
    GAME_KEYS,
    score_by_all_rules,
    to_team_games,
)
from tallyline.operators.history import with_history, with_rolling_sum
from tallyline.operators.lookup import Lookup, filter_by_keys
from tallyline.operators.ranking import (
    best_per_group,
    top_n_per_group,
    with_rank,
    worst_per_group,
)
from tallyline.scratch import materialize

TEAM_KEY = ["season", "team_code"]
_SCHEDULE_ORDER = ["game_id", "side"]


def _is_playoff() -> Column:
    return F.col("is_playoff_game") == 1


def _is_regular_season() -> Column:
    return F.col("is_playoff_game") == 0


def playoff_records(games: DataFrame) -> DataFrame:
    """Count each team's playoff games, wins and losses per season."""
    return (
        to_team_games(games.filter(_is_playoff()))
        .groupBy(*TEAM_KEY)
        .agg(
            F.count("*").alias("games"),
            F.count_if(is_win()).alias("wins"),
            F.count_if(is_defeat()).alias("losses"),
        )
    )


def compute_match_points(games: DataFrame) -> DataFrame:
    """Return one row per team and regular-season game, with points earned and win/loss flags."""
    win = (F.col("points") >= 2).cast("int")
    team_games = to_team_games(games.filter(_is_regular_season())).drop(
        "is_playoff_game", "opponent_code"
    )
    return team_games.withColumn("points", points_earned()).withColumns(
        {"win": win, "loss": 1 - win}
    )


def regular_season_records(games: DataFrame, split_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate each team's regular-season games, wins, losses, goals and points per season."""
    return (
        compute_match_points(games)
        .groupBy(*TEAM_KEY, *split_by)
        .agg(
            F.count("*").alias("games"),
            F.sum("win").alias("wins"),
            F.sum("loss").alias("losses"),
            *aggregate_columns(F.sum, "goals_scored", "goals_conceded", "points"),
        )
    )


def find_best_playoff_teams(games: DataFrame) -> DataFrame:
    """Return the teams with the most playoff wins in each season."""
    return best_per_group(playoff_records(games), ["season"], "wins")


def find_worst_regular_season_teams(games: DataFrame) -> DataFrame:
    """Return the teams with the fewest regular-season points in each season."""
    return worst_per_group(regular_season_records(games), ["season"], "points")


def compute_season_awards(games: DataFrame) -> DataFrame:
    """Find each season's best playoff teams and worst regular-season teams in one pass over the games."""
    award = F.when(_is_playoff(), "best_playoff").when(
        _is_regular_season(), "worst_regular"
    )
    is_loss = F.when(_is_playoff(), is_defeat()).otherwise(points_earned() < 2)
    regular_metrics = {
        name: F.col(name) for name in ("goals_scored", "goals_conceded")
    } | {"points": points_earned()}
    records = (
        to_team_games(games.filter(award.isNotNull()))
        .groupBy(award.alias("award"), *TEAM_KEY)
        .agg(
            F.count("*").alias("games"),
            F.count_if(is_win()).alias("wins"),
            F.count_if(is_loss).alias("losses"),
            *(
                F.sum(F.when(_is_regular_season(), value)).alias(name)
                for name, value in regular_metrics.items()
            ),
        )
    )
    ranking_score = F.when(F.col("award") == "best_playoff", F.col("wins")).otherwise(
        -F.col("points")
    )
    return best_per_group(
        records.withColumn("claim", ranking_score), ["award", "season"], "claim"
    ).drop("claim")


def compute_awards_by_rule(shots: DataFrame) -> DataFrame:
    """Compute points, playoff wins (null without such games) and award flags per team and game rule.

    `rule_dependent` flags teams that are the worst or the best under only some of the rules.
    """
    time_cols = {
        "running": "last_goal_row_time",
        "counted": "last_goal_row_time",
        "tolerant": "last_goal_time",
    }
    stack_args = ", ".join(
        f"'{rule}', bigint({rule}_home), bigint({rule}_away), {col}"
        for rule, col in time_cols.items()
    )
    games = score_by_all_rules(shots).selectExpr(
        *GAME_KEYS,
        *FIXTURE_COLUMNS,
        f"stack({len(time_cols)}, {stack_args}) AS (game_rule, home_goals, away_goals, last_goal_time)",
    )
    records = (
        to_team_games(games, "game_rule")
        .groupBy(*TEAM_KEY, "game_rule")
        .agg(
            F.sum(F.when(_is_regular_season(), points_earned())).alias("points"),
            F.sum(F.when(_is_playoff(), is_win().eqNullSafe(True).cast("int"))).alias(
                "playoff_wins"
            ),
        )
    )
    extremes = records.groupBy("season", "game_rule").agg(
        F.min("points").alias("fewest"), F.max("playoff_wins").alias("most")
    )
    flagged = records.join(extremes, ["season", "game_rule"]).selectExpr(
        *records.columns,
        "(points = fewest) IS TRUE AS is_worst",
        "(playoff_wins = most) IS TRUE AS is_best",
    )
    outcomes = F.collect_set(F.struct("is_worst", "is_best")).over(
        Window.partitionBy(*TEAM_KEY)
    )
    return flagged.withColumn("rule_dependent", F.size(outcomes) > 1)


def lookup_team_records(games: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up playoff and regular-season records for requests with a team code, filling missing metrics with 0."""
    is_playoff = _is_playoff()
    is_regular = _is_regular_season()
    metrics = {
        "playoff_games": F.count_if(is_playoff),
        "playoff_wins": F.count_if(is_playoff & is_win()),
        "playoff_losses": F.count_if(is_playoff & is_defeat()),
        "regular_games": F.count_if(is_regular),
        "regular_wins": F.count_if(is_regular & is_win()),
        "regular_losses": F.count_if(is_regular & ~is_win().eqNullSafe(True)),
        "points": F.sum(F.when(is_regular, points_earned())),
    }
    team_requests = requests.filter(F.col("team_code").isNotNull()).select(
        "request_id", *TEAM_KEY
    )
    records = (
        to_team_games(games)
        .groupBy(*TEAM_KEY)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    joined = Lookup(filter_by_keys(records, team_requests, TEAM_KEY), TEAM_KEY).join_to(
        team_requests, "left"
    )
    return joined.select("request_id", *TEAM_KEY, *metrics).fillna(0, list(metrics))


def build_league_table(games: DataFrame) -> DataFrame:
    """Rank the teams in each regular season by points, then wins, then goal difference."""
    goal_difference = F.coalesce(
        F.col("goals_scored").cast("long") - F.col("goals_conceded"), F.lit(0)
    )
    records = (
        compute_match_points(games)
        .groupBy(*TEAM_KEY)
        .agg(
            F.count("*").alias("games"),
            F.sum("win").alias("wins"),
            F.sum("points").alias("points"),
            F.sum(goal_difference).alias("goal_difference"),
        )
    )
    records = materialize(records)
    ranked = with_rank(
        records, ["season"], ["points", "wins", "goal_difference"], "place"
    )
    max_points = records.groupBy("season").agg(F.max("points").alias("most_points"))
    return ranked.join(max_points, "season").select(
        *records.columns,
        F.col("place").cast("int"),
        (F.col("most_points") - F.col("points")).alias("points_behind"),
    )


def compute_points_progression(games: DataFrame, window_size: int = 5) -> DataFrame:
    """Compute each team's cumulative regular-season points and a rolling sum over its last `window_size` games."""
    results = materialize(
        compute_match_points(games).select(*GAME_KEYS, "side", "team_code", "points")
    )
    prior_sums = {"earlier_games": F.lit(1), "earlier_points": F.col("points")}
    running_totals = with_history(
        results, TEAM_KEY, _SCHEDULE_ORDER, sums=prior_sums
    ).select(
        *results.columns,
        (F.col("earlier_games") + 1).cast("int").alias("game_no"),
        (F.col("earlier_points") + F.col("points")).alias("total_points"),
    )
    return with_rolling_sum(
        running_totals, TEAM_KEY, "game_no", "points", window_size, "form_points"
    )


def find_longest_win_streaks(games: DataFrame) -> DataFrame:
    """Return each team's longest win streak per regular season, keeping the earliest on ties."""
    results = materialize(
        compute_match_points(games).select(*GAME_KEYS, "side", "team_code", "loss")
    )
    wins = with_history(
        results, TEAM_KEY, _SCHEDULE_ORDER, sums={"earlier_losses": F.col("loss")}
    ).filter("loss = 0")
    streaks = wins.groupBy(*TEAM_KEY, "earlier_losses").agg(
        F.count("*").alias("streak_length"),
        F.min("game_id").alias("first_game_id"),
        F.max("game_id").alias("last_game_id"),
    )
    longest_streaks = top_n_per_group(
        streaks, TEAM_KEY, [F.desc("streak_length"), "earlier_losses"], 1
    )
    return longest_streaks.drop("earlier_losses", "place")


def compute_head_to_head_records(games: DataFrame) -> DataFrame:
    """Compute each team's record against each opponent per season, separately for playoffs and regular season."""
    return (
        to_team_games(games)
        .groupBy("season", "is_playoff_game", "team_code", "opponent_code")
        .agg(
            F.count("*").alias("games"),
            F.count_if(F.col("side") == HOME).alias("home_games"),
            F.count_if(is_win()).alias("wins"),
            F.count_if(is_defeat()).alias("losses"),
            *aggregate_columns(F.sum, "goals_scored", "goals_conceded"),
        )
    )


def summarize_seasons(games: DataFrame) -> DataFrame:
    """Summarize home and away wins, draws, overtime goals and goals per game by season and playoff flag."""
    home_goals = F.col("home_goals").cast("long")
    away_goals = F.col("away_goals")
    return games.groupBy("season", "is_playoff_game").agg(
        F.count("*").alias("games"),
        F.count_if(home_goals > away_goals).alias("home_wins"),
        F.count_if(home_goals < away_goals).alias("away_wins"),
        F.count_if(home_goals == away_goals).alias("draws"),
        F.count_if((home_goals + away_goals).isNull()).alias("unknown_results"),
        F.count_if(has_overtime_goal()).alias("overtime_goal_games"),
        F.avg(home_goals + away_goals).alias("goals_per_game"),
    )
