import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.operators.forecasts import goal_forecast, home_win_forecast
from tallyline.plans import shots as jobs
from tallyline.session import overridden
from tallyline.sources.tables import SHOTS
from tests.support import run_sql

# Model name -> (job, allowed feature columns, query for its examples with their label and baseline stratum).
MODELS = {
    "goal": (
        jobs.goal_probability_model,
        "shot_type, shot_location, team, game_time, game_period, home_team_goals, away_team_goals, is_playoff_game",
        """SELECT DISTINCT *, (shot_event = 'GOAL')::int AS label, coalesce('=' || shot_type, 'none') AS stratum
           FROM shots WHERE shot_event IN ('GOAL', 'SHOT', 'MISS')""",
    ),
    "home_win": (
        jobs.home_win_probability_model,
        "game_time, home_team_goals, away_team_goals, is_playoff_game",
        """SELECT DISTINCT *, if(home_team_won IN (0, 1), home_team_won, NULL) AS label,
                  sign(home_team_goals - away_team_goals) AS stratum
           FROM shots WHERE game_time + home_team_goals + away_team_goals IS NOT NULL""",
    ),
}


def score_examples(spark, data_dir, model):
    job, feature_cols, query = MODELS[model]
    examples_pdf = run_sql(
        data_dir,
        f"SELECT shot_id, label, stratum, ({feature_cols})::text AS inputs FROM ({query})",
    ).df()
    scored_pdf = job(spark, data_dir).toPandas()
    assert sorted(scored_pdf.shot_id) == sorted(examples_pdf.shot_id)
    return scored_pdf.rename(columns={scored_pdf.columns[-1]: "probability"}).merge(
        examples_pdf, on="shot_id"
    )


def log_loss(labels, probabilities) -> float:
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


@pytest.mark.parametrize("model", MODELS)
def test_every_shot_is_scored_once_using_only_allowed_features(
    spark, awkward_dir, model
):
    scored_pdf = score_examples(spark, awkward_dir, model)
    assert scored_pdf.probability.between(0, 1, inclusive="neither").all()
    assert (
        scored_pdf.is_holdout == (scored_pdf.season == scored_pdf.season.max())
    ).all()
    assert (scored_pdf.groupby("inputs").probability.nunique() == 1).all()


def test_models_beat_baselines_on_holdout_season(spark, sample_dir):
    for report in jobs.model_holdout_scores(spark, sample_dir).collect():
        labelled_pdf = score_examples(spark, sample_dir, report.model).dropna(
            subset="label"
        )
        train_labels = labelled_pdf[~labelled_pdf.is_holdout].groupby("stratum").label
        holdout_pdf = labelled_pdf[labelled_pdf.is_holdout]
        baseline = holdout_pdf.stratum.map(
            (train_labels.sum() + 1) / (train_labels.count() + 2)
        ).fillna(0.5)
        assert report.holdout_shots == len(holdout_pdf)
        assert report.log_loss == pytest.approx(
            log_loss(holdout_pdf.label, holdout_pdf.probability)
        )
        assert report.baseline_log_loss == pytest.approx(
            log_loss(holdout_pdf.label, baseline)
        )
        assert report.log_loss < report.baseline_log_loss


@pytest.mark.parametrize("forecast", [goal_forecast, home_win_forecast])
def test_holdout_labels_do_not_leak_into_training(spark, awkward_dir, forecast):
    shots_df = SHOTS.load(spark, awkward_dir)
    outcomes = {"shot_event": "GOAL", "home_team_won": 1}
    relabelled_df = shots_df.withColumns(
        {
            name: F.when(F.col("season") == 2022, value).otherwise(F.col(name))
            for name, value in outcomes.items()
        }
    )
    assert forecast(relabelled_df).coefficients == pytest.approx(
        forecast(shots_df).coefficients
    )


@pytest.mark.parametrize("forecast", [goal_forecast, home_win_forecast])
@pytest.mark.parametrize(
    "condition", ["false", "season = 2022", "shot_event = 'MISS' AND home_team_won = 0"]
)
def test_shots_are_scored_with_empty_or_single_class_training_data(
    spark, awkward_dir, forecast, condition
):
    scored_rows = forecast(
        SHOTS.load(spark, awkward_dir).filter(condition)
    ).scored.collect()
    assert bool(scored_rows) == (condition != "false")
    assert all(0 < row[-1] < 1 for row in scored_rows)


def test_scoring_large_input_keeps_partition_size_bounded(spark):
    constant_cols = (
        "game_time",
        "home_team_goals",
        "away_team_goals",
        "season",
        "game_id",
        "home_team_won",
    )
    shots_df = spark.range(1_200_000).selectExpr(
        "id % 1100000 AS shot_id", *(f"1 AS {name}" for name in constant_cols)
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": 1}):
        partition_sizes = [
            size
            for _, size in home_win_forecast(shots_df)
            .scored.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 1_100_000 and max(partition_sizes) < 500_000
