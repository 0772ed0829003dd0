"""Estimate current lesson mastery with Bayesian knowledge tracing (Corbett and Anderson, 1995)."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.lanes import MATH
from lessonlens.operators.sequences import with_sequence_history, position_block
from lessonlens.sources.inputs import read_inputs

LEARNER_LESSON = ("user_id", "lesson_id")


class Rates(NamedTuple):
    """Model probabilities: initial mastery, learning or forgetting after each answer, a correct
    answer without mastery (guess) and an incorrect answer despite mastery (slip)."""

    prior: float = 0.3
    learn: float = 0.1
    forget: float = 0.02
    guess: float = 0.25
    slip: float = 0.1


def trace_knowledge(log: DataFrame, rates: Rates = Rates()) -> DataFrame:
    """Compute ``p_known`` per learner and lesson after applying all graded answers in order.

    Each answer multiplies the (known, unknown) state vector by a 2x2 matrix. Matrix multiplication
    is associative, so long sequences are reduced in blocks using tree aggregation.
    """
    correct = _answer_matrix(rates, 1 - rates.slip, rates.guess)
    incorrect = _answer_matrix(rates, rates.slip, 1 - rates.guess)
    factors = with_sequence_history(log, LEARNER_LESSON).withColumns(
        {
            "matrix": F.when(F.col("is_correct"), correct).otherwise(incorrect),
            "graded_attempts": F.lit(1),
        }
    )
    ordered_matrices = F.sort_array(F.array_agg(F.struct("position", "matrix")))[
        "matrix"
    ]
    product = F.aggregate(
        ordered_matrices, _matrix(1.0, 0.0, 0.0, 1.0), _compose_matrices
    )
    for block in (position_block("position"), position_block("position"), F.lit(0)):
        factors = factors.groupBy(*LEARNER_LESSON, block.alias("position")).agg(
            F.sum("graded_attempts").alias("graded_attempts"), product.alias("matrix")
        )
    known = rates.prior * F.col("matrix.a") + (1 - rates.prior) * F.col("matrix.b")
    unknown = rates.prior * F.col("matrix.c") + (1 - rates.prior) * F.col("matrix.d")
    p_known = (known / (known + unknown)).alias("p_known")
    return factors.select(*LEARNER_LESSON, "graded_attempts", p_known)


def knowledge_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each learner's probability of knowing each math lesson after their latest answer.

    One row per learner and lesson, using the default ``Rates``. Unlike accuracy, ``p_known`` gives
    recent answers the most weight. Incorrect answers sort first when timestamps are tied.
    """
    return trace_knowledge(read_inputs(spark, data_dir).log(MATH))


def _matrix(*entries: float | Column) -> Column:
    """Build a struct column representing a 2x2 matrix with rows (a, b) and (c, d)."""
    return F.struct(*(F.lit(entry).alias(name) for name, entry in zip("abcd", entries)))


def _answer_matrix(
    rates: Rates, p_given_known: float, p_given_unknown: float
) -> Column:
    """Build the matrix that applies an answer's emission probabilities, then the transition."""
    return _matrix(
        p_given_known * (1.0 - rates.forget),
        p_given_unknown * rates.learn,
        p_given_known * rates.forget,
        p_given_unknown * (1.0 - rates.learn),
    )


def _compose_matrices(first: Column, then: Column) -> Column:
    """Return ``then @ first``, rescaled to avoid underflow; only ratios between entries matter."""
    scale = first.a + first.b + first.c + first.d
    return _matrix(
        (then.a * first.a + then.b * first.c) / scale,
        (then.a * first.b + then.b * first.d) / scale,
        (then.c * first.a + then.d * first.c) / scale,
        (then.c * first.b + then.d * first.d) / scale,
    )
