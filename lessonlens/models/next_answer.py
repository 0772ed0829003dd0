"""Predict the probability that a learner's next answer to a math question is correct."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.clocks import APRIL_1
from lessonlens.functions.times import DAY, MINUTE, time_bucket
from lessonlens.lanes import MATH
from lessonlens.models.logistic import fit_logistic_regression
from lessonlens.operators.frames import filter_not_null
from lessonlens.operators.running import with_running_aggregates
from lessonlens.operators.skew import detect_skewed_keys, join_lookup
from lessonlens.sources.inputs import read_inputs
from lessonlens.sources.scratch import materialize

# Pseudo-counts that smooth question accuracy and provide a default for questions with no history.
_PRIOR_CORRECT, _PRIOR_ATTEMPTS = 4, 6

# Partition keys for aggregating a learner's earlier answers: overall, per lesson and per question.
_SCOPES = {
    "overall": ["user_id"],
    "lesson": ["user_id", "lesson"],
    "question": ["user_id", "question_id"],
}
FEATURES = [
    "easiness",
    *(f"{scope}_{metric}" for scope in _SCOPES for metric in ("form", "practice")),
]


def build_answer_features(log: DataFrame) -> DataFrame:
    """Build one feature row per learner, question and timestamp from strictly earlier answers.

    ``easiness`` is the log odds of a correct answer to the question on earlier days. In each scope,
    ``form`` measures how far the learner has outperformed that baseline, and ``practice`` grows
    with their number of attempts.
    """
    answer_counts = materialize(
        filter_not_null(log, "user_id", "question_id", "ts", "is_correct")
        .groupBy("user_id", "question_id", "ts")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("is_correct").alias("correct"),
            F.struct(F.min("lesson_id").alias("id")).alias("lesson"),
        )
        .withColumn("day", time_bucket("ts", DAY)),
        "moments",
    )
    df = join_lookup(
        answer_counts, _daily_prior_accuracy(answer_counts), ["question_id", "day"]
    )
    is_skewed = detect_skewed_keys(answer_counts, ["user_id"])
    buckets = (
        {}
        if is_skewed is None
        else {"minute": F.when(is_skewed, time_bucket("ts", MINUTE))}
    )
    df = df.withColumns(buckets)

    attempts = F.col("attempts")
    p_baseline = F.col("chance")
    sum_exprs = {
        "tries": attempts,
        "surplus": F.col("correct") - attempts * p_baseline,
        "variance": attempts * p_baseline * (1 - p_baseline),
    }
    order_by = [F.unix_micros("ts")]
    for scope, keys in _SCOPES.items():
        with_sums = with_running_aggregates(
            df, keys, order_by, parts=list(buckets), sums=sum_exprs, skip_ties=True
        )
        features = {
            f"{scope}_form": F.col("surplus") / (F.col("variance") + 1),
            f"{scope}_practice": F.col("tries") / (F.col("tries") + 3),
        }
        df = with_sums.withColumns(features).drop(*sum_exprs)
    return df.withColumn("easiness", F.log(p_baseline / (1 - p_baseline))).select(
        "user_id", "question_id", "ts", "attempts", "correct", *FEATURES
    )


def predict_answers(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on answers before ``cutoff`` and predict ``p_correct`` for the remaining answers."""
    features = materialize(build_answer_features(log), "features")
    is_training = F.col("ts") < F.lit(cutoff)
    p_correct = fit_logistic_regression(
        features.filter(is_training), FEATURES, F.col("correct"), F.col("attempts")
    )
    return (
        features.filter(~is_training).withColumn("p_correct", p_correct).drop(*FEATURES)
    )


def next_answer_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = APRIL_1
) -> DataFrame:
    """Return predictions and actual outcomes for math answers at or after ``cutoff``.

    One row per learner, question and timestamp. ``p_correct`` uses only strictly earlier answers,
    so the rows form a leakage-free test set for evaluating it as a measure of weakness.
    """
    return predict_answers(read_inputs(spark, data_dir).log(MATH), cutoff)


def _daily_prior_accuracy(answer_counts: DataFrame) -> DataFrame:
    daily_counts = answer_counts.groupBy("question_id", "day").agg(
        F.sum("attempts").alias("attempts"), F.sum("correct").alias("correct")
    )
    sum_exprs = {"asked": F.col("attempts"), "solved": F.col("correct")}
    smoothed_accuracy = (F.col("solved") + _PRIOR_CORRECT) / (
        F.col("asked") + _PRIOR_ATTEMPTS
    )
    with_sums = with_running_aggregates(
        daily_counts, ["question_id"], ["day"], sums=sum_exprs
    )
    return with_sums.select("question_id", "day", smoothed_accuracy.alias("chance"))
