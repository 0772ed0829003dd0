"""Rasch model with a normal prior, estimating learner ability and question difficulty on one scale.

An answer is correct with probability ``1 / (1 + exp(difficulty - ability))``. With difficulties
fixed, abilities are independent of each other, so tasks solve them for blocks of learners. The
difficulties are then updated by a Newton step with Anderson acceleration over recent iterations.
Both sets of estimates stay distributed; each iteration collects only a few aggregates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from lessonlens.lanes import MATH
from lessonlens.operators.frames import cached, partition_into_blocks, filter_not_null
from lessonlens.operators.skew import join_lookup
from lessonlens.sources.inputs import read_inputs
from lessonlens.sources.scratch import materialize

_CELLS_PER_BLOCK = 1_000_000
_HISTORY_SIZE = 6
_MAX_PASSES = 200


def calibrate(log: DataFrame, tolerance: float = 0.015) -> DataFrame:
    """Return an ``estimate`` for each learner and question, within ``tolerance`` of the optimum.

    The prior makes the Hessian diagonally dominant by 1, so the largest absolute gradient bounds
    the error of every estimate. Iteration stops once that gradient is within the tolerance.
    """
    cells = materialize(
        filter_not_null(log, "user_id", "question_id", "is_correct")
        .groupBy("user_id", "question_id")
        .agg(F.count("*").alias("attempts"), F.count_if("is_correct").alias("correct")),
        "cells",
    )
    with cached(partition_into_blocks(cells, ["user_id"], _CELLS_PER_BLOCK)) as blocks:
        questions = _fit_difficulties(blocks, tolerance)
        learners = _with_difficulties(blocks, questions).applyInArrow(
            _learner_estimates, "entity_id long, attempts long, estimate double"
        )
        estimates = learners.select(F.lit("learner").alias("kind"), "*").union(
            questions.select(F.lit("question"), "question_id", "attempts", "difficulty")
        )
        return materialize(estimates, "calibration")


def ability_difficulty_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate math ability per learner and difficulty per question on a common scale.

    Raw accuracy overrates learners who were given easy questions. Returns one row per ``kind``
    (``learner`` or ``question``) and id. ``estimate`` is in log odds: a learner has a 50%
    probability of answering correctly when ability equals difficulty.
    """
    return calibrate(read_inputs(spark, data_dir).log(MATH))


def _fit_difficulties(blocks: DataFrame, tolerance: float) -> DataFrame:
    attempts = F.sum("attempts")
    correct = F.sum("correct")
    empty_history = F.array().cast("array<double>")
    questions = materialize(
        blocks.groupBy("question_id").agg(
            attempts.alias("attempts"),
            F.log((attempts - correct + 1) / (correct + 1)).alias("difficulty"),
            empty_history.alias("targets"),
            empty_history.alias("residuals"),
        ),
        "difficulties",
    )
    gram = np.empty((0, 0))
    for _ in range(_MAX_PASSES):
        questions = materialize(_newton_pass(blocks, questions), "difficulties")
        residuals = [F.get("residuals", lag) for lag in range(_HISTORY_SIZE)]
        max_gradient, *inner_products = questions.agg(
            F.max(F.abs("gradient")),
            *(F.sum(residuals[0] * other) for other in residuals),
        ).first()
        if max_gradient is None or max_gradient <= tolerance:
            return questions
        gram = _update_gram_matrix(
            gram, [value for value in inner_products if value is not None]
        )
        weighted_targets = F.zip_with(
            "targets", F.lit(_mixing_weights(gram)), lambda x, w: x * w
        )
        mixed_difficulty = F.aggregate(
            weighted_targets, F.lit(0.0), lambda acc, x: acc + x
        )
        questions = questions.withColumn("difficulty", mixed_difficulty)
    raise RuntimeError(
        f"Calibration still has a gradient of {max_gradient} after {_MAX_PASSES} passes"
    )


def _newton_pass(blocks: DataFrame, questions: DataFrame) -> DataFrame:
    """Add each question's gradient and prepend its update to ``targets`` and ``residuals``."""
    terms = _with_difficulties(blocks, questions).applyInArrow(
        _question_terms, "question_id long, excess double, information double"
    )
    sums = terms.groupBy("question_id").agg(
        F.sum("excess").alias("excess"), (F.sum("information") + 1).alias("curvature")
    )
    gradient = F.col("excess") - F.col("difficulty")
    step = F.signum(gradient) * F.log1p(F.abs(gradient) / F.col("curvature"))
    updates = {
        "targets": F.col("difficulty") + step,
        "residuals": gradient / F.sqrt("curvature"),
    }
    return questions.join(sums, "question_id").select(
        "question_id",
        "attempts",
        "difficulty",
        gradient.alias("gradient"),
        *(
            F.slice(F.array_prepend(name, value), 1, _HISTORY_SIZE).alias(name)
            for name, value in updates.items()
        ),
    )


def _with_difficulties(blocks: DataFrame, questions: DataFrame) -> GroupedData:
    difficulties = questions.select("question_id", "difficulty")
    return join_lookup(blocks, difficulties, ["question_id"]).groupBy("block")


def _update_gram_matrix(gram: np.ndarray, inner_products: list[float]) -> np.ndarray:
    """Return the updated Gram matrix of the residual history, most recent residual first."""
    num_retained = len(inner_products) - 1
    updated = np.pad(gram[:num_retained, :num_retained], (1, 0))
    updated[0, :] = updated[:, 0] = inner_products
    return updated


def _mixing_weights(gram: np.ndarray) -> list[float]:
    """Return the Anderson weights, summing to 1, that minimise the norm of the mixed residual."""
    regularised = gram + 1e-8 * np.diag(np.diag(gram))
    weights = np.linalg.solve(regularised, np.ones(len(gram)))
    return (weights / weights.sum()).tolist()


class _SolvedBlock:
    """MAP ability estimates for a block of learners, given the current difficulties."""

    def __init__(self, cells: pa.Table):
        self.user_ids, self.learner = np.unique(
            cells["user_id"].to_numpy(), return_inverse=True
        )
        self.attempts = cells["attempts"].to_numpy()
        correct = cells["correct"].to_numpy()
        difficulty = cells["difficulty"].to_numpy()

        num_attempts = self.per_learner(self.attempts)
        num_correct = self.per_learner(correct)
        mean_difficulty = self.per_learner(self.attempts * difficulty) / (
            num_attempts + 4
        )
        self.ability = mean_difficulty + np.log(
            (num_correct + 2) / (num_attempts - num_correct + 2)
        )
        for _ in range(_MAX_PASSES):
            p_correct = 1 / (1 + np.exp(difficulty - self.ability[self.learner]))
            self.excess = self.attempts * p_correct - correct
            self.variance = self.attempts * p_correct * (1 - p_correct)
            self.curvature = self.per_learner(self.variance) + 1
            step = -(self.per_learner(self.excess) + self.ability) / self.curvature
            if np.abs(step).max() < 1e-11:
                break
            # For logistic terms, this damped Newton step never overshoots the optimum.
            self.ability += np.sign(step) * np.log1p(np.abs(step))
        else:
            raise RuntimeError(f"Some abilities still move after {_MAX_PASSES} steps")

    def per_learner(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.learner, values)


def _question_terms(cells: pa.Table) -> pa.Table:
    solved = _SolvedBlock(cells)
    question_ids, question_idx = np.unique(
        cells["question_id"].to_numpy(), return_inverse=True
    )
    # Part of a change in difficulty is absorbed by the learner's ability.
    information = solved.variance * (
        1 - solved.variance / solved.curvature[solved.learner]
    )
    return pa.table(
        {
            "question_id": question_ids,
            "excess": np.bincount(question_idx, solved.excess),
            "information": np.bincount(question_idx, information),
        }
    )


def _learner_estimates(cells: pa.Table) -> pa.Table:
    solved = _SolvedBlock(cells)
    attempts = solved.per_learner(solved.attempts).astype(np.int64)
    return pa.table(
        {"entity_id": solved.user_ids, "attempts": attempts, "estimate": solved.ability}
    )
