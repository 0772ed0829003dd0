"""Fit per-lesson knowledge tracing rates on complete sequences by expectation-maximisation (EM).

Each EM step sums the exact expected counts of all of a lesson's sequences. Small lessons are fitted
within a single task. Larger ones are partitioned across tasks in pieces, which are merged at every
step. Both paths run the same steps, so the size settings affect the plan but not the result.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.functions.times import floor_div
from lessonlens.lanes import MATH
from lessonlens.models.tracing import LEARNER_LESSON, Rates
from lessonlens.models.tracing_counts import (
    TOTALS_SIZE,
    PairwiseMergePlan,
    answer_span_stats,
    sequence_totals,
)
from lessonlens.operators.frames import cached, empty_frame, partition_into_blocks
from lessonlens.operators.sequences import with_sequence_history
from lessonlens.operators.skew import join_lookup
from lessonlens.sources.inputs import read_inputs
from lessonlens.sources.schemas import BOOLEAN, LONG, DOUBLE, schema
from lessonlens.sources.scratch import materialize

# Smooth each rate with this many pseudo-observations of its default to regularise small lessons.
# Capping guess and slip at 0.5 prevents label switching between the two states.
_DEFAULT_WEIGHT = 4.0
_DEFAULTS = np.array([Rates()]).T
_CEILINGS = np.array([Rates(1.0, 1.0, 1.0, guess=0.5, slip=0.5)]).T

_TOLERANCE = 1e-9
_MAX_LOG_ODDS = 25.0

_ESTIMATES = (
    *(f"p_{name}" for name in Rates._fields),
    "log_likelihood",
    "default_log_likelihood",
)
_FIT_SCHEMA = schema(
    lesson_id=LONG, **dict.fromkeys(_ESTIMATES, DOUBLE), converged=BOOLEAN
)

# A row holds span statistics for one piece of a sequence, or lesson totals if ``user_id`` is null.
_PARTIAL_SCHEMA = (
    "lesson_id long, user_id long, piece long, pieces long, numbers array<double>"
)


def fit_rates(
    log: DataFrame,
    shard_size: int = 500_000,
    piece_length: int = 10_000,
    max_cycles: int = 2_000,
) -> DataFrame:
    """Return each lesson's fitted rates and its log-likelihood under the fitted and default rates.

    A task holds about ``shard_size`` answers and a row at most ``piece_length``. ``converged`` is
    false if a lesson's rates have not converged after ``max_cycles`` cycles of three EM steps.
    """
    if piece_length < 2:
        raise ValueError("A piece must have room for two answers")
    pieces = _pieces(log, piece_length)
    lessons = pieces.groupBy("lesson_id").agg(
        F.count_if(F.col("piece") == 0).alias("learners"),
        F.sum(F.size("outcomes")).alias("graded_attempts"),
        F.count("*").alias("all_pieces"),
        (F.sum(F.size("outcomes")) > shard_size).alias("large"),
    )
    lessons = materialize(lessons, "lessons")

    fits = empty_frame(log.sparkSession, _FIT_SCHEMA)
    size_classes = lessons.groupBy("large").sum("graded_attempts", "all_pieces")
    for is_large, num_answers, num_pieces in size_classes.collect():
        selected_lessons = lessons.filter(F.col("large") == is_large).select(
            "lesson_id"
        )
        selected_pieces = join_lookup(
            pieces, selected_lessons, ["lesson_id"], "left_semi"
        )
        rows_per_block = max(1, shard_size * num_pieces // num_answers)
        if is_large:
            fits = fits.union(
                _fit_across_tasks(
                    selected_pieces, rows_per_block, piece_length, max_cycles
                )
            )
        else:
            blocks = partition_into_blocks(
                selected_pieces, ["lesson_id"], rows_per_block
            ).groupBy("block")
            fits = fits.union(
                blocks.applyInArrow(lambda b: _fit_in_task(b, max_cycles), _FIT_SCHEMA)
            )
    count_cols = ["learners", "graded_attempts"]
    return fits.join(lessons, "lesson_id").select(
        *_FIT_SCHEMA.names[:6], *count_cols, *_FIT_SCHEMA.names[6:]
    )


def knowledge_tracing_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the prior, learn, forget, guess and slip rates of each math lesson.

    One row per lesson. ``log_likelihood`` minus ``default_log_likelihood`` measures the improvement
    in fit over the default rates, and ``converged`` indicates whether EM converged.
    """
    return fit_rates(read_inputs(spark, data_dir).log(MATH))


def _pieces(log: DataFrame, piece_length: int) -> DataFrame:
    """Split each sequence's ordered ``outcomes`` into numbered pieces of up to ``piece_length``."""
    piece = floor_div(F.col("position") - 1, piece_length).alias("piece")
    outcomes = F.sort_array(F.array_agg(F.struct("position", "is_correct")))[
        "is_correct"
    ]
    pieces = with_sequence_history(log, LEARNER_LESSON).groupBy(*LEARNER_LESSON, piece)
    return materialize(pieces.agg(outcomes.alias("outcomes")), "pieces")


def _fit(
    lesson_ids: np.ndarray,
    compute_totals: Callable[[np.ndarray], np.ndarray],
    max_cycles: int,
) -> pa.Table:
    """Run EM on each lesson's column of rates until convergence or ``max_cycles``.

    Each cycle takes two EM steps and extrapolates from them (SQUAREM; Varadhan and Roland, 2008).
    An extrapolation that worsens the objective is rejected.
    """

    def run_em_step(rates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        events, non_events, [log_likelihood] = np.split(compute_totals(rates), [5, 10])
        fitted = (events + _DEFAULT_WEIGHT * _DEFAULTS) / (
            events + non_events + _DEFAULT_WEIGHT
        )
        log_prior = _DEFAULTS * np.log(rates) + (1 - _DEFAULTS) * np.log1p(-rates)
        objective = log_likelihood + _DEFAULT_WEIGHT * log_prior.sum(axis=0)
        return np.minimum(fitted, _CEILINGS), objective, log_likelihood

    rates = np.repeat(_DEFAULTS, len(lesson_ids), axis=1)
    step1_rates, objective, default_log_likelihood = run_em_step(rates)
    log_likelihood, max_step_size = default_log_likelihood, np.ones(len(lesson_ids))
    for _ in range(max_cycles):
        if (converged := _has_converged(rates, step1_rates)).all():
            break
        step2_rates, *_ = run_em_step(step1_rates)
        trial_rates, trial_objective, _ = run_em_step(
            _extrapolate(rates, step1_rates, step2_rates, max_step_size)
        )
        accepted = trial_objective >= objective - _TOLERANCE * np.abs(objective)
        max_step_size = np.clip(
            np.where(accepted, 2 * max_step_size, max_step_size / 4), 1, 4096
        )
        rates = np.where(converged, rates, np.where(accepted, trial_rates, step2_rates))
        step1_rates, objective, log_likelihood = run_em_step(rates)
    columns = [
        lesson_ids,
        *rates,
        log_likelihood,
        default_log_likelihood,
        _has_converged(rates, step1_rates),
    ]
    return pa.table(columns, _FIT_SCHEMA.names)


def _has_converged(rates: np.ndarray, updated_rates: np.ndarray) -> np.ndarray:
    return np.abs(updated_rates - rates).max(axis=0) < _TOLERANCE


def _extrapolate(
    rates: np.ndarray,
    step1_rates: np.ndarray,
    step2_rates: np.ndarray,
    max_step_size: np.ndarray,
) -> np.ndarray:
    start, middle, end = (
        np.log(p / (1 - p)) for p in (rates, step1_rates, step2_rates)
    )
    first_diff = middle - start
    second_diff = end - 2 * middle + start
    ratio = np.linalg.norm(first_diff, axis=0) / (
        np.linalg.norm(second_diff, axis=0) + np.finfo(float).eps
    )
    step_size = np.clip(ratio, 1, max_step_size)
    log_odds = np.clip(
        start + 2 * step_size * first_diff + step_size**2 * second_diff,
        -_MAX_LOG_ODDS,
        _MAX_LOG_ODDS,
    )
    return np.minimum(1 / (1 + np.exp(-log_odds)), _CEILINGS)


def _fit_in_task(pieces: pa.Table, max_cycles: int) -> pa.Table:
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("lesson_id", "user_id", "piece")]
    )
    lesson_ids, lesson_idx = np.unique(
        pieces["lesson_id"].to_numpy(), return_inverse=True
    )
    sequence_starts = np.flatnonzero(pieces["piece"].to_numpy() == 0)
    symbols, lengths = _encode_answers(pieces, lesson_idx)
    merge_plan = PairwiseMergePlan(
        symbols, np.add.reduceat(lengths, sequence_starts), 2 * len(lesson_ids)
    )

    def compute_totals(rates: np.ndarray) -> np.ndarray:
        return _lesson_totals(
            merge_plan.join(answer_span_stats(rates)),
            lesson_idx[sequence_starts],
            rates,
        )

    return _fit(lesson_ids, compute_totals, max_cycles)


def _fit_across_tasks(
    pieces: DataFrame, rows_per_block: int, fan_in: int, max_cycles: int
) -> DataFrame:
    """Fit large lessons with one Spark job per EM step, collecting only per-lesson totals."""
    piece_counts = pieces.groupBy(*LEARNER_LESSON).agg(F.count("*").alias("pieces"))
    with_counts = materialize(
        join_lookup(pieces, piece_counts, LEARNER_LESSON), "large-lessons"
    )
    ids, max_piece_counts = zip(
        *sorted(with_counts.groupBy("lesson_id").max("pieces").collect())
    )
    lesson_ids = np.array(ids)
    sums = F.array(*(F.sum(F.col("numbers")[index]) for index in range(TOTALS_SIZE)))
    merge_cols = {
        "run": floor_div(F.col("piece"), fan_in),
        "pieces": F.ceil(F.col("pieces") / fan_in),
    }

    def compute_totals(rates: np.ndarray) -> np.ndarray:
        step = _DistributedStep(lesson_ids, rates)
        partials = blocks.groupBy("block").applyInArrow(
            lambda rows: step.summarise(rows), _PARTIAL_SCHEMA
        )
        max_pieces = max(max_piece_counts)
        while max_pieces > 1:
            runs = partials.withColumns(merge_cols).groupBy(*LEARNER_LESSON, "run")
            partials = runs.applyInArrow(lambda rows: step.join(rows), _PARTIAL_SCHEMA)
            max_pieces = math.ceil(max_pieces / fan_in)
        lesson_totals = sorted(partials.groupBy("lesson_id").agg(sums).collect())
        return np.array([totals for _, totals in lesson_totals]).T

    with cached(
        partition_into_blocks(with_counts, [*LEARNER_LESSON, "piece"], rows_per_block)
    ) as blocks:
        return pieces.sparkSession.createDataFrame(
            _fit(lesson_ids, compute_totals, max_cycles)
        )


class _DistributedStep:
    """Executor-side operations of one E-step for lessons partitioned across tasks."""

    def __init__(self, lesson_ids: np.ndarray, rates: np.ndarray):
        self._lesson_ids, self._rates = lesson_ids, rates

    def summarise(self, block: pa.Table) -> pa.Table:
        """Compute span statistics for each piece in the block."""
        merge_plan = PairwiseMergePlan(
            *_encode_answers(block, self._lessons(block)), 2 * len(self._lesson_ids)
        )
        return self._pass_on(
            block, merge_plan.join(answer_span_stats(self._rates)), block["block"][0]
        )

    def join(self, run: pa.Table) -> pa.Table:
        """Merge consecutive spans of a sequence, passing lesson totals through unchanged."""
        run = (
            run.sort_by("piece").drop_columns("piece").rename_columns({"run": "piece"})
        )
        if run["user_id"].null_count:
            return run
        spans = np.stack(run["numbers"].to_numpy(), axis=1)
        merged = PairwiseMergePlan(
            np.arange(len(run)), np.array([len(run)]), len(run)
        ).join(spans)
        return self._pass_on(run[:1], merged, run["user_id"][0])

    def _pass_on(
        self, pieces: pa.Table, spans: np.ndarray, salt: pa.Scalar
    ) -> pa.Table:
        """Aggregate complete sequences into lesson totals and emit the other spans for merging."""
        is_complete = pieces["pieces"].to_numpy() == 1
        lesson_idx = self._lessons(pieces)
        present_idx = np.unique(lesson_idx[is_complete])
        totals = _lesson_totals(
            spans[:, is_complete], lesson_idx[is_complete], self._rates
        )[:, present_idx]
        totals_keys = {
            "lesson_id": self._lesson_ids[present_idx],
            "piece": pa.repeat(salt, len(present_idx)),
        }
        pending_pieces = pieces.select([*LEARNER_LESSON, "piece", "pieces"]).filter(
            ~is_complete
        )
        combined = pa.concat_tables(
            [pending_pieces, pa.table(totals_keys)], promote_options="permissive"
        )
        stats = pa.array([*spans[:, ~is_complete].T, *totals.T], pa.list_(pa.float64()))
        return combined.append_column("numbers", stats)

    def _lessons(self, pieces: pa.Table) -> np.ndarray:
        return self._lesson_ids.searchsorted(pieces["lesson_id"].to_numpy())


def _encode_answers(
    pieces: pa.Table, lesson_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each answer's column index into ``answer_span_stats``, and each piece's length."""
    outcomes = pieces["outcomes"].combine_chunks()
    lengths = outcomes.value_lengths().to_numpy()
    return (
        2 * np.repeat(lesson_idx, lengths)
        + outcomes.flatten().cast(pa.int64()).to_numpy(),
        lengths,
    )


def _lesson_totals(
    sequence_spans: np.ndarray, lesson_idx: np.ndarray, rates: np.ndarray
) -> np.ndarray:
    totals = sequence_totals(sequence_spans, rates[0, lesson_idx])
    return np.array(
        [np.bincount(lesson_idx, values, rates.shape[1]) for values in totals]
    )
