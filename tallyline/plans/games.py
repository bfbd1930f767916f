"""Jobs that aggregate shots into game results. Any `rule` argument must be one of `operators.games.GAME_RULES`."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import games
from tallyline.operators.lookup import filter_by_keys
from tallyline.sources.tables import LOOKUP_REQUESTS, SHOTS


def shots_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all shot rows, selecting only the ten columns needed for games and standings."""
    return SHOTS.load(spark, data_dir, games.SHOT_COLUMNS)


def games_running_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one result per game from the running score. This is the base table for all standings."""
    return games.games_by_running_score(shots_load(spark, data_dir))


def games_goal_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one result per game by counting goal rows, ignoring the recorded scores."""
    return games.games_by_goal_count(shots_load(spark, data_dir))


def games_from_goal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one result per game from its goal rows only, adding goalless games as 0-0."""
    return games.games_from_goal_rows(
        SHOTS.load(spark, data_dir, ["shot_id", *games.SHOT_COLUMNS])
    )


def games_gap_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one result per game, estimating the last goal's time when its row is missing."""
    return games.games_gap_tolerant(shots_load(spark, data_dir))


def game_result_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games whose score differs between the three scoring rules."""
    return games.find_score_discrepancies(shots_load(spark, data_dir))


def goalless_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games with no goal rows, distinguishing true goalless games from those with missing rows."""
    return games.goalless_games(
        SHOTS.load(spark, data_dir, ["shot_id", *games.SHOT_COLUMNS])
    )


def games_at_keys(
    spark: SparkSession, data_dir: str, rule: str = games.DEFAULT_RULE
) -> DataFrame:
    """Look up the result of each distinct game in `lookup_requests`."""
    requests = LOOKUP_REQUESTS.load(spark, data_dir, games.GAME_KEYS)
    return filter_by_keys(
        games.game_results(shots_load(spark, data_dir), rule), requests, games.GAME_KEYS
    )


def comeback_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games won by a team that had trailed, with its largest deficit."""
    return games.comeback_wins(shots_load(spark, data_dir))


def team_games(
    spark: SparkSession, data_dir: str, rule: str = games.DEFAULT_RULE
) -> DataFrame:
    """Return two rows per game, one for each team."""
    return team_fixtures(spark, data_dir, rule).drop("opponent_code")


def team_fixtures(
    spark: SparkSession, data_dir: str, rule: str = games.DEFAULT_RULE
) -> DataFrame:
    """Return two rows per game, one for each team, including its opponent."""
    return games.to_team_games(games.game_results(shots_load(spark, data_dir), rule))
