"""Logistic regression that returns its prediction as a native column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RIDGE = 1e-3

# Round coefficients for reproducibility: further digits depend on task completion order.
_DIGITS = 5

# Clip log odds to this bound so that no probability is exactly 0 or 1.
_MAX_LOG_ODDS = 15.0


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[str], events: Column, trials: Column
) -> Column:
    """Fit on binomial counts (``events`` out of ``trials``) and return a probability expression.

    One pseudo-observation per class keeps the fit well defined when the training data is empty
    or contains only one class.
    """
    feature_array = F.array(*(F.col(name).cast("double") for name in features))
    observed = examples.select(
        feature_array.alias("features"),
        F.posexplode(F.array(trials - events, events)).alias("label", "weight"),
    )
    pseudo_observations = examples.sparkSession.range(0, 2, 1, 1).select(
        F.array_repeat(F.lit(0.0), len(features)), "id", F.lit(1)
    )
    training = observed.filter(F.col("weight") > 0).union(pseudo_observations)
    estimator = LogisticRegression(weightCol="weight", regParam=_RIDGE, tol=1e-5)
    model = estimator.fit(training.withColumn("features", array_to_vector("features")))

    intercept, *weights = (
        round(float(w), _DIGITS) for w in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        (F.col(name) * w for name, w in zip(features, weights)), F.lit(intercept)
    )
    bound = F.lit(_MAX_LOG_ODDS)
    return 1 / (1 + F.exp(-F.greatest(-bound, F.least(log_odds, bound))))
