"""Logistic regression on aggregated binomial data: feature values with counts of `trials` and successes (`hits`)."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ODDS = 1000


def fit(
    counts: DataFrame, feature_cols: Sequence[str], prior: Column, reg_param: float
) -> dict[str, float]:
    """Fit L2-regularised coefficients, using the log odds of the `prior` probability as an offset."""
    training_df = counts.select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        (F.col("hits") / F.col("trials")).alias("label"),
        _log_odds(prior).alias("offset"),
        "trials",
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        fitIntercept=False,
        regParam=reg_param,
        weightCol="trials",
        offsetCol="offset",
        tol=1e-3,
    )
    return dict(
        zip(feature_cols, regression.fit(training_df).coefficients.toArray().tolist())
    )


def probability(coefficients: Mapping[str, float], prior: Column) -> Column:
    """Return the predicted probability, clipped so that it never reaches 0 or 1."""
    log_odds = sum(
        (F.col(feature) * weight for feature, weight in coefficients.items()),
        _log_odds(prior),
    )
    max_log_odds = F.lit(math.log(_MAX_ODDS))
    return 1 / (1 + F.exp(-F.greatest(F.least(log_odds, max_log_odds), -max_log_odds)))


def log_loss(predicted: Column) -> Column:
    """Return an aggregate expression for the mean log loss per trial."""
    hits, trials = F.col("hits"), F.col("trials")
    return -F.sum(
        hits * F.log(predicted) + (trials - hits) * F.log(1 - predicted)
    ) / F.sum(trials)


def _log_odds(prob: Column) -> Column:
    return F.log(prob / (1 - prob))
