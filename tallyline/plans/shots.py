"""Shot-level jobs: shooting statistics, data quality checks and probability models."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import forecasts, shots
from tallyline.operators.games import SHOT_COLUMNS
from tallyline.scratch import create_small_df
from tallyline.sources.tables import SHOTS

PERCENT_LEVELS = (10, 25, 50, 75, 95)


def _load_shots(spark: SparkSession, data_dir: str, *further: str) -> DataFrame:
    return SHOTS.load(spark, data_dir, ["shot_id", *SHOT_COLUMNS, *further])


def _build_goal_forecast(spark: SparkSession, data_dir: str) -> forecasts.Forecast:
    return forecasts.goal_forecast(
        _load_shots(spark, data_dir, "shot_type", "shot_location", "game_period")
    )


def _build_home_win_forecast(spark: SparkSession, data_dir: str) -> forecasts.Forecast:
    return forecasts.home_win_forecast(_load_shots(spark, data_dir, "home_team_won"))


def team_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shots for and against, shooting rate and save rate per team and season."""
    return shots.compute_team_shooting_stats(_load_shots(spark, data_dir))


def shot_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shot type's share of attempts and conversion rate per season."""
    return shots.compute_shot_conversion(
        SHOTS.load(spark, data_dir, ["shot_id", "season", "shot_event", "shot_type"])
    )


def approx_goal_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate goal time quantiles per season, separately for playoff and regular-season games."""
    return shots.estimate_goal_time_quantiles(
        _load_shots(spark, data_dir), PERCENT_LEVELS
    )


def shot_anomalies_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games with duplicate, incomplete or conflicting rows, or multiple goals in the same second."""
    return shots.find_game_anomalies(_load_shots(spark, data_dir))


def missing_goal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate missing goal rows by finding score jumps between consecutive shots."""
    return shots.find_missing_goal_gaps(_load_shots(spark, data_dir))


def running_score_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the running score at each shot from the goal rows and flag mismatches with the recorded score."""
    return shots.rebuild_running_scores(_load_shots(spark, data_dir))


def goal_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier seasons and predict each attempt's goal probability. Logs the holdout log loss."""
    return _build_goal_forecast(spark, data_dir).scored


def home_win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier seasons and predict the home win probability at each shot. Logs the holdout log loss."""
    return _build_home_win_forecast(spark, data_dir).scored


def model_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's log loss with its baseline on the latest season, to help decide whether to use it."""
    forecasts_by_model = {
        "goal": _build_goal_forecast(spark, data_dir),
        "home_win": _build_home_win_forecast(spark, data_dir),
    }
    rows = [
        (name, forecast.holdout_shots, forecast.log_loss, forecast.baseline_log_loss)
        for name, forecast in forecasts_by_model.items()
    ]
    return create_small_df(
        spark,
        rows,
        "model string, holdout_shots bigint, log_loss double, baseline_log_loss double",
    )
