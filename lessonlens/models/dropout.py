"""Dropout risk prediction for recently active learners."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.clocks import APRIL_15
from lessonlens.functions.times import DAY, floor_div, to_micros, micros_between
from lessonlens.models.logistic import fit_logistic_regression
from lessonlens.operators.frames import filter_not_null
from lessonlens.sources.inputs import read_inputs
from lessonlens.sources.scratch import materialize

# A learner active within RECENT_DAYS counts as a dropout if then inactive for INACTIVITY_DAYS.
RECENT_DAYS = 28
INACTIVITY_DAYS = 14

TRAINING_WEEKS = 8

FEATURES = (
    "idle_days",
    "log_idle_days",
    "momentum",
    "active_days",
    "volume",
    "tenure",
    "accuracy",
)


def build_learner_snapshots(
    answers: DataFrame, cutoff: datetime, training_weeks: int
) -> DataFrame:
    """Build features for recently active learners at ``cutoff`` (``lag`` 0) and each training lag.

    ``stopped`` is the label for training snapshots. Only answers before ``cutoff`` are used.
    """
    history = filter_not_null(answers, "user_id").filter(F.col("ts") < F.lit(cutoff))
    days_back = floor_div(micros_between("ts", F.lit(cutoff)) - 1, to_micros(DAY))
    daily_activity = history.groupBy("user_id", days_back.alias("days_back")).agg(
        F.count("*").alias("attempts"),
        F.count_if("is_correct").alias("correct"),
        F.max("ts").alias("ts"),
    )

    lags = range(INACTIVITY_DAYS, INACTIVITY_DAYS + 7 * training_weeks, 7)
    age_days = F.col("days_back") - F.col("lag")
    is_recent = age_days.between(0, RECENT_DAYS - 1)
    attempts = F.sum(F.when(is_recent, F.col("attempts")))
    idle_days = F.min(F.when(is_recent, age_days))
    return (
        daily_activity.withColumn("lag", F.explode(F.lit([0, *lags])))
        .groupBy("user_id", "lag")
        .agg(
            attempts.alias("recent_attempts"),
            F.max(F.when(is_recent, F.col("ts"))).alias("last_attempt_at"),
            (F.count_if(age_days.between(-INACTIVITY_DAYS, -1)) == 0).alias("stopped"),
            idle_days.alias("idle_days"),
            F.log1p(idle_days).alias("log_idle_days"),
            F.sum(F.when(is_recent, F.exp(-age_days / 7))).alias("momentum"),
            F.log1p(F.count_if(is_recent)).alias("active_days"),
            F.log(attempts).alias("volume"),
            F.log1p(F.max(age_days)).alias("tenure"),
            (F.sum(F.when(is_recent, F.col("correct"))) / attempts).alias("accuracy"),
        )
        .filter(F.col("recent_attempts").isNotNull())
    )


def predict_dropout_risk(
    answers: DataFrame, cutoff: datetime, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Predict each recently active learner's probability of dropping out as of ``cutoff``.

    The model is trained on the last ``training_weeks`` weekly snapshots with a known outcome, so
    each learner contributes at most that many labelled rows.
    """
    snapshots = materialize(
        build_learner_snapshots(answers, cutoff, training_weeks), "snapshots"
    )
    is_current = F.col("lag") == 0
    label = F.col("stopped").cast("int")
    risk = fit_logistic_regression(
        snapshots.filter(~is_current), FEATURES, label, F.lit(1)
    )
    current = snapshots.filter(is_current)
    return current.select(
        "user_id", "recent_attempts", "last_attempt_at", risk.alias("risk")
    )


def dropout_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = APRIL_15,
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Score dropout risk for learners active in the four weeks before ``cutoff``.

    Returns one row per learner. ``risk`` is the probability of no answers in any lane for the next
    two weeks. Training uses ``training_weeks`` earlier snapshots with outcomes known by ``cutoff``.
    """
    return predict_dropout_risk(
        read_inputs(spark, data_dir).answers(), cutoff, training_weeks
    )
