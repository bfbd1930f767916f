"""Team record and standings jobs. The `rule` argument must be one of `operators.games.GAME_RULES`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import standings
from tallyline.operators.expectation import expected_records
from tallyline.operators.games import DEFAULT_RULE, SHOT_COLUMNS, game_results
from tallyline.operators.ratings import strength_ratings
from tallyline.sources.tables import LOOKUP_REQUESTS, SHOTS

DEFAULT_SEASON = 2022


def _load_games(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    return game_results(SHOTS.load(spark, data_dir, SHOT_COLUMNS), rule)


def playoff_records(
    spark: SparkSession, data_dir: str, rule: str = DEFAULT_RULE
) -> DataFrame:
    """Count each team's playoff games, wins and losses per season."""
    return standings.playoff_records(_load_games(spark, data_dir, rule))


def best_playoff_teams(
    spark: SparkSession, data_dir: str, rule: str = DEFAULT_RULE
) -> DataFrame:
    """Return the teams with the most playoff wins in each season, ordered by season."""
    return standings.find_best_playoff_teams(
        _load_games(spark, data_dir, rule)
    ).orderBy(*standings.TEAM_KEY)


def match_points(
    spark: SparkSession, data_dir: str, rule: str = DEFAULT_RULE
) -> DataFrame:
    """Compute points and win/loss flags for both teams in each regular-season game."""
    return standings.compute_match_points(_load_games(spark, data_dir, rule))


def regular_season_records(
    spark: SparkSession, data_dir: str, rule: str = DEFAULT_RULE
) -> DataFrame:
    """Aggregate regular-season games, wins, losses, goals and points per team and season."""
    return standings.regular_season_records(_load_games(spark, data_dir, rule))


def gap_tolerant_standings(
    spark: SparkSession, data_dir: str, rule: str = "gap_tolerant"
) -> DataFrame:
    """Compute regular-season records, defaulting to the game rule that tolerates missing goal rows."""
    return regular_season_records(spark, data_dir, rule)


def home_away_records(
    spark: SparkSession, data_dir: str, rule: str = DEFAULT_RULE
) -> DataFrame:
    """Compute each team's regular-season record separately for home and away games."""
    return standings.regular_season_records(
        _load_games(spark, data_dir, rule), split_by=["side"]
    )


def worst_regular_teams(
    spark: SparkSession, data_dir: str, rule: str = DEFAULT_RULE
) -> DataFrame:
    """Return the teams with the fewest points in each regular season, ordered by season."""
    return standings.find_worst_regular_season_teams(
        _load_games(spark, data_dir, rule)
    ).orderBy(*standings.TEAM_KEY)


def season_report(
    spark: SparkSession,
    data_dir: str,
    season: int = DEFAULT_SEASON,
    rule: str = DEFAULT_RULE,
) -> DataFrame:
    """Return a season's best playoff teams and worst regular-season teams. Only that season's shots are read."""
    return standings.compute_season_awards(
        _load_games(spark, data_dir, rule).filter(F.col("season") == season)
    )


def team_records_at_keys(
    spark: SparkSession, data_dir: str, rule: str = DEFAULT_RULE
) -> DataFrame:
    """Look up the playoff and regular-season records for each team request in `lookup_requests`."""
    requests = LOOKUP_REQUESTS.load(
        spark, data_dir, ["request_id", *standings.TEAM_KEY]
    )
    return standings.lookup_team_records(_load_games(spark, data_dir, rule), requests)


def league_table(
    spark: SparkSession, data_dir: str, rule: str = DEFAULT_RULE
) -> DataFrame:
    """Build each regular season's league table, with each team's rank and points behind the leader."""
    return standings.build_league_table(_load_games(spark, data_dir, rule))


def points_progression(
    spark: SparkSession, data_dir: str, form_games: int = 5, rule: str = DEFAULT_RULE
) -> DataFrame:
    """Compute each team's cumulative regular-season points by game, with a rolling sum over `form_games` games."""
    return standings.compute_points_progression(
        _load_games(spark, data_dir, rule), form_games
    )


def longest_win_streaks(
    spark: SparkSession, data_dir: str, rule: str = DEFAULT_RULE
) -> DataFrame:
    """Find each team's longest win streak in each regular season."""
    return standings.find_longest_win_streaks(_load_games(spark, data_dir, rule))


def head_to_head_records(
    spark: SparkSession, data_dir: str, rule: str = DEFAULT_RULE
) -> DataFrame:
    """Compute head-to-head records per season. For playoff games, these are the series results."""
    return standings.compute_head_to_head_records(_load_games(spark, data_dir, rule))


def season_summary(
    spark: SparkSession, data_dir: str, rule: str = DEFAULT_RULE
) -> DataFrame:
    """Summarize home advantage, draws, overtime goals and goals per game for each regular season and playoff."""
    return standings.summarize_seasons(_load_games(spark, data_dir, rule))


def award_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's points and playoff wins under all three game rules and flag rule-dependent awards."""
    return standings.compute_awards_by_rule(SHOTS.load(spark, data_dir, SHOT_COLUMNS))


def expected_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected regular-season records from the average conversion rate for each shot type and zone."""
    columns = [name for name in SHOT_COLUMNS if not name.endswith("_team_goals")]
    return expected_records(
        SHOTS.load(spark, data_dir, ["shot_id", *columns, "shot_type", "shot_location"])
    )


def team_strength_ratings(
    spark: SparkSession, data_dir: str, rule: str = DEFAULT_RULE
) -> DataFrame:
    """Rate teams on regular-season results, adjusting for opponent strength because schedules are unbalanced."""
    return strength_ratings(_load_games(spark, data_dir, rule))
