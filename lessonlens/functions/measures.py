"""Measures reported by every lane.

Answers are first aggregated into *totals*, which can be rolled up across batches, days or groups.
The *measures* are derived from totals, so every job computes them in the same way.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An ungraded answer counts as an attempt, but as neither correct nor incorrect.
ADDITIVE_AGGREGATES = {
    "attempts_total": "count(*)",
    "attempts_correct": "count_if(is_correct)",
    "attempts_incorrect": "count_if(NOT is_correct)",
    "attempts_timed": "count(response_ms)",
    "response_ms_sum": "sum(double(response_ms))",
}
LATEST_TIMESTAMP_AGGREGATES = {
    "last_attempt_at": "max(ts)",
    "last_incorrect_at": "max(if(NOT is_correct, ts, NULL))",
}

# The weakness score rises with accuracy, from 0.3 to 0.7: the weakest item has the lowest score.
_DERIVED_MEASURES = {
    "accuracy_rate": "attempts_correct / attempts_total",
    "avg_response_ms": "try_divide(response_ms_sum, attempts_timed)",
    "weakness_score": "0.3 + 0.4 * (attempts_correct / attempts_total)",
}

LESSON_MEASURES = (
    "attempts_total",
    "attempts_incorrect",
    "accuracy_rate",
    "avg_response_ms",
    "last_attempt_at",
    "last_incorrect_at",
)
MEASURES = (*LESSON_MEASURES, "weakness_score")


def aggregate_answers(
    answers_df: DataFrame, keys: Sequence[str | Column], *extra_aggs: Column
) -> DataFrame:
    """Group answers by ``keys`` and compute their totals and any ``extra_aggs``."""
    return answers_df.groupBy(*keys).agg(*answer_agg_exprs(), *extra_aggs)


def answer_agg_exprs() -> list[Column]:
    """Return the expressions that aggregate answers into totals."""
    return [
        F.expr(f"{sql} AS {name}")
        for name, sql in (ADDITIVE_AGGREGATES | LATEST_TIMESTAMP_AGGREGATES).items()
    ]


def roll_up_totals(
    totals_df: DataFrame, keys: Sequence[str | Column], *extra_aggs: Column
) -> DataFrame:
    """Roll up partial totals by ``keys``, equivalent to aggregating the underlying answers."""
    return totals_df.groupBy(*keys).agg(*rollup_agg_exprs(), *extra_aggs)


def rollup_agg_exprs() -> list[Column]:
    """Return the expressions that roll up partial totals."""
    return [
        *(F.expr(f"sum({name}) AS {name}") for name in ADDITIVE_AGGREGATES),
        *(F.expr(f"max({name}) AS {name}") for name in LATEST_TIMESTAMP_AGGREGATES),
    ]


def with_measures(totals_df: DataFrame) -> DataFrame:
    """Add accuracy, mean response time and weakness score columns derived from the totals."""
    return totals_df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in _DERIVED_MEASURES.items())
    )


def accuracy_where(condition: Column | None = None) -> Column:
    """Return an aggregate for the accuracy of answers matching ``condition``; null if none do."""
    condition = F.lit(True) if condition is None else condition
    return F.try_divide(
        F.count_if(condition & F.col("is_correct")), F.count_if(condition)
    )


def weak_item_order(item_col: str) -> list[Column]:
    """Return the weak-item sort order: lowest accuracy, most incorrect attempts, then item."""
    return [F.asc("accuracy_rate"), F.desc("attempts_incorrect"), F.asc(item_col)]
