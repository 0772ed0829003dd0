"""Aggregations for the insight tables. Item-level aggregations also support streaming input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.functions.measures import (
    LESSON_MEASURES,
    MEASURES,
    answer_agg_exprs,
    aggregate_answers,
    with_measures,
)
from lessonlens.lanes import SYNONYM, Lane
from lessonlens.operators.dictionary import entries, resolve_word_ids
from lessonlens.operators.frames import filter_not_null
from lessonlens.operators.ranking import list_weak_items
from lessonlens.operators.skew import join_lookup


def item_totals(log_df: DataFrame, lane: Lane) -> DataFrame:
    """Aggregate totals per learner, lesson and item, keeping log column names and null keys."""
    return aggregate_answers(
        log_df, [*lane.lesson_keys, lane.item_key().alias(lane.item)]
    )


def item_measures(log_df: DataFrame, lane: Lane) -> DataFrame:
    """Compute measures per learner, lesson and item, with the item as a string in ``headword``."""
    headword = F.col(lane.item).cast("string").alias("headword")
    return with_measures(item_totals(log_df, lane)).select(
        *lane.lesson_keys, headword, *MEASURES
    )


def word_measures(totals: DataFrame, words: DataFrame) -> DataFrame:
    """Compute measures per learner, course, lesson and word id from synonym item totals."""
    resolved = resolve_word_ids(with_measures(totals), words)
    return resolved.select(*SYNONYM.lesson_keys, "word_id", *MEASURES)


def lesson_measures(log_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute measures per learner and non-null lesson over all answers, regardless of item."""
    return with_measures(
        aggregate_answers(filter_not_null(log_df, "lesson_id"), keys)
    ).select(*keys, *LESSON_MEASURES)


def lessons_with_weak_items(
    log_df: DataFrame, keys: Sequence[str], item_col: str
) -> DataFrame:
    """Compute measures and ``weak_items`` per non-null lesson in a single scan of the log."""
    return list_weak_items(
        _lesson_and_item_measures(log_df, keys, item_col), keys, item_col
    )


def lessons_with_weak_words(log_df: DataFrame, words: DataFrame) -> DataFrame:
    """Compute measures per learner, course and synonym lesson, with word ids as ``weak_items``."""
    keys = SYNONYM.lesson_keys
    normalized = log_df.withColumn("headword", SYNONYM.item_key())
    measures = _lesson_and_item_measures(normalized, keys, "headword")
    # Lesson-level rows all have a null headword, which is salted like any other skewed key.
    joined = join_lookup(measures, entries(words), ["headword"], "left")
    resolved = joined.filter(F.isnull("headword") | F.isnotnull("word_id"))
    return list_weak_items(resolved.drop("headword", "spelling"), keys, "word_id")


def with_weak_items(
    lessons: DataFrame, items: DataFrame, keys: Sequence[str], item_col: str
) -> DataFrame:
    """Add ``weak_items`` to each lesson from its item measures; empty if it has no items.

    A lesson may have multiple rows. The result is partitioned by ``keys``.
    """
    ranking_cols = ["accuracy_rate", "attempts_incorrect"]
    candidates = filter_not_null(items, "lesson_id", item_col).select(
        *keys, item_col, *ranking_cols
    )
    lesson_rows = lessons.select(
        *keys, F.struct(*lessons.drop(*keys).columns).alias("_lesson")
    )
    result = list_weak_items(
        lesson_rows.unionByName(candidates, allowMissingColumns=True), keys, item_col
    )
    return result.select(*keys, "_lesson.*", "weak_items")


def _lesson_and_item_measures(
    log_df: DataFrame, keys: Sequence[str], item_col: str
) -> DataFrame:
    """Compute measures per lesson and non-null item, plus a lesson-level row with a null item."""
    grouped = filter_not_null(log_df, "lesson_id").groupingSets(
        [[*keys, item_col], [*keys]], *keys, item_col
    )
    totals = grouped.agg(
        *answer_agg_exprs(), (F.grouping(item_col) == 1).alias("_is_lesson")
    )
    return with_measures(
        totals.filter(F.col("_is_lesson") | F.isnotnull(item_col)).drop("_is_lesson")
    )
