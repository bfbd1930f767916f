"""Goal and home win probability models, trained on all seasons except the latest, which is the holdout set.

Both models are logistic regressions on low-cardinality features. Shots are aggregated once per combination of
feature values, so training and validation cost does not depend on the number of shots, and scoring is a plain
column expression. Each model is compared with a baseline: the smoothed positive rate of the shot's stratum.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import aggregate_columns
from tallyline.functions.scoring import (
    REGULATION_SECONDS,
    SCORE_BEFORE_COLUMNS,
    is_attempt,
    is_goal,
)
from tallyline.functions.totals import count_ids, id_bitmask, id_block
from tallyline.operators import logistic
from tallyline.operators.history import repartition_distinct
from tallyline.operators.lookup import Lookup
from tallyline.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

_PRIOR_SHOTS = 20


@dataclass(frozen=True)
class _ModelSpec:
    """A model defined by SQL expressions over a shot. Null labels are excluded from training; null features become 0."""

    output: str
    label: str
    stratum: str
    features: Mapping[str, str]
    starts_from_stratum_rate: bool
    prior_precision: float


_HOME_LEAD_SQL = "(bigint(home_team_goals) - away_team_goals)"
_MINUTES_LEFT_SQL = (
    f"least(greatest(ceil(({REGULATION_SECONDS}L - game_time) / 60), 0), 60)"
)

_GOAL_MODEL = _ModelSpec(
    output="goal_probability",
    label="int(is_goal)",
    # Wrap the join key in a struct so that null shot types still match.
    stratum="struct(shot_type)",
    features={
        "intercept": "1",
        "neutral_zone": "shot_location = 'Neu. Zone'",
        "own_zone": "shot_location = team || 'ZONE'",
        "home_side": "team = 'HOME'",
        "shooter_ahead": f"sign({_HOME_LEAD_SQL}) * CASE team WHEN 'HOME' THEN 1 WHEN 'AWAY' THEN -1 END",
        "overtime": f"coalesce(game_time > {REGULATION_SECONDS}, game_period > 3)",
        "playoff": "is_playoff_game = 1",
    },
    starts_from_stratum_rate=True,
    prior_precision=2.0,
)

_HOME_WIN_MODEL = _ModelSpec(
    output="win_probability",
    label="if(home_team_won IN (0, 1), home_team_won, NULL)",
    stratum=f"int(sign({_HOME_LEAD_SQL}))",
    features={
        "intercept": "1",
        # The standard deviation of the remaining goals scales with the square root of the time left.
        "lead_for_time_left": f"greatest(least({_HOME_LEAD_SQL}, 4), -4) / sqrt(({_MINUTES_LEFT_SQL} + 2) / 60)",
    },
    starts_from_stratum_rate=False,
    # The roughly 60 shots in a game share one outcome, so they amount to one independent observation.
    prior_precision=60.0,
)


@dataclass(frozen=True)
class Forecast:
    """Scored shots, model coefficients, and holdout log loss for both the model and the baseline."""

    scored: DataFrame
    coefficients: dict[str, float]
    holdout_shots: int
    log_loss: float | None
    baseline_log_loss: float | None


def goal_forecast(shots: DataFrame) -> Forecast:
    """Predict the goal probability of each attempt. The baseline uses only the exact shot type."""
    attempts = shots.filter(is_attempt()).withColumn("is_goal", is_goal())
    return _fit_and_score(attempts, ["shot_id", "season", "is_goal"], _GOAL_MODEL)


def home_win_forecast(shots: DataFrame) -> Forecast:
    """Predict the home team's win probability at each shot. The baseline uses only which team is leading."""
    game_states = shots.dropna(subset=["game_time", *SCORE_BEFORE_COLUMNS.values()])
    return _fit_and_score(
        game_states, ["shot_id", "season", "game_id", "home_team_won"], _HOME_WIN_MODEL
    )


def _fit_and_score(
    shots: DataFrame, passthrough_cols: Sequence[str], model: _ModelSpec
) -> Forecast:
    features = [
        f"coalesce(double({sql}), 0) AS {name}" for name, sql in model.features.items()
    ]
    examples = shots.selectExpr(
        *passthrough_cols,
        f"{model.label} AS label",
        f"{model.stratum} AS stratum",
        *features,
    )
    counts, season_metrics = materialize_with_metrics(
        _count_outcomes(examples, model), latest=F.max("season")
    )
    is_holdout = F.col("season") == F.lit(season_metrics["latest"])

    stratum_aggs = F.sum("hits").alias("stratum_hits"), F.sum("trials").alias(
        "stratum_trials"
    )
    stratum_totals = counts.filter(~is_holdout).groupBy("stratum").agg(*stratum_aggs)
    strata = Lookup(
        stratum_totals,
        ["stratum"],
        hits=F.sum("stratum_hits"),
        trials=F.sum("stratum_trials"),
    )
    hits = strata.measured["hits"] or 0
    trials = strata.measured["trials"] or 0
    overall_rate = (hits + 1) / (trials + 2)
    counts = strata.join_to(counts.filter("trials > 0"), "left")
    prior = F.lit(0.5)
    if model.starts_from_stratum_rate:
        examples = strata.join_to(examples, "left")
        prior = _smoothed_stratum_rate(towards=overall_rate, weight=_PRIOR_SHOTS)

    coefficients = {}
    if 0 < hits < trials:
        reg_param = model.prior_precision / (trials * overall_rate * (1 - overall_rate))
        coefficients = logistic.fit(
            materialize(counts.filter(~is_holdout)),
            list(model.features),
            prior,
            reg_param,
        )
    probability = logistic.probability(coefficients, prior)

    loss_aggs = logistic.log_loss(probability), logistic.log_loss(
        _smoothed_stratum_rate(towards=0.5, weight=2)
    )
    holdout_count, loss, baseline_loss = (
        counts.filter(is_holdout).agg(F.sum("trials"), *loss_aggs).first()
    )
    log.info("%s: holdout log loss %s, baseline %s", model.output, loss, baseline_loss)
    scored = examples.select(
        *passthrough_cols,
        is_holdout.alias("is_holdout"),
        probability.alias(model.output),
    )
    return Forecast(
        repartition_distinct(scored, ["shot_id"]),
        coefficients,
        holdout_count or 0,
        loss,
        baseline_loss,
    )


def _count_outcomes(examples: DataFrame, model: _ModelSpec) -> DataFrame:
    """Count labelled shots (`trials`) and positive labels (`hits`) per season, stratum and feature combination."""
    keys = ["season", "stratum", *model.features]
    bitmasks = examples.groupBy(*keys, id_block("shot_id")).agg(
        id_bitmask("shot_id", F.col("label") == 1).alias("hits"),
        id_bitmask("shot_id", F.isnotnull("label")).alias("trials"),
    )
    return bitmasks.groupBy(*keys).agg(*aggregate_columns(count_ids, "hits", "trials"))


def _smoothed_stratum_rate(towards: float, weight: int) -> Column:
    """Return the stratum's positive rate in training, smoothed with `weight` pseudo-observations at rate `towards`."""
    return (F.zeroifnull("stratum_hits") + weight * towards) / (
        F.zeroifnull("stratum_trials") + weight
    )
