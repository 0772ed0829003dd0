"""Insights rebuilt from the full history, independently of what the scheduled jobs have stored."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.functions.measures import (
    ADDITIVE_AGGREGATES,
    aggregate_answers,
    weak_item_order,
    with_measures,
)
from lessonlens.functions.times import utc_date
from lessonlens.lanes import MATH, SPELLING, SYNONYM
from lessonlens.operators.aggregates import (
    item_measures,
    item_totals,
    lesson_measures,
    lessons_with_weak_items,
    word_measures,
)
from lessonlens.operators.dictionary import resolve_word_ids
from lessonlens.operators.frames import filter_not_null, union_all
from lessonlens.operators.ranking import (
    WEAK_LIST_LENGTH,
    get_most_recent_groups,
    top_k_per_group,
)
from lessonlens.plans.control import filter_after_watermark
from lessonlens.sources.inputs import read_inputs
from lessonlens.sources.scratch import materialize


def synonym_word_aggregates(
    spark: SparkSession, data_dir: str, since: datetime | None = None
) -> DataFrame:
    """Compute measures per learner, course, lesson and dictionary word.

    Covers all answers, or only those with an event time after ``since``. An answer counts toward
    every entry that matches its headword case-insensitively, and unmatched answers are dropped. A
    null learner or lesson forms its own group.
    """
    inputs = read_inputs(spark, data_dir)
    totals = item_totals(filter_after_watermark(inputs.log(SYNONYM), since), SYNONYM)
    return word_measures(totals, inputs.words())


def spelling_word_aggregates(
    spark: SparkSession, data_dir: str, since: datetime | None = None
) -> DataFrame:
    """Compute measures per learner, lesson and spelling word, without normalizing the word.

    Covers all answers, or only those with an event time after ``since``. The word is returned as
    ``headword``. Null keys form their own groups, so every answer is counted once.
    """
    return item_measures(
        filter_after_watermark(read_inputs(spark, data_dir).log(SPELLING), since),
        SPELLING,
    )


def math_question_aggregates(
    spark: SparkSession, data_dir: str, since: datetime | None = None
) -> DataFrame:
    """Compute measures per learner, lesson and math question.

    Covers all answers, or only those with an event time after ``since``. ``headword`` holds the
    question id as a string. Null keys form their own groups, so every answer is counted once.
    """
    return item_measures(
        filter_after_watermark(read_inputs(spark, data_dir).log(MATH), since), MATH
    )


def synonym_lesson_rollups(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Compute lifetime measures per learner, course and synonym lesson, without a dictionary join.

    Answers with a null lesson are excluded. Unlike the stored lesson table, a lesson taken in two
    courses gets one row per course. If ``limit`` is set, only that many of the most recently active
    groups are returned, with their ``position``.
    """
    lessons = lesson_measures(
        read_inputs(spark, data_dir).log(SYNONYM), SYNONYM.lesson_keys
    )
    return (
        lessons
        if limit is None
        else get_most_recent_groups(lessons, SYNONYM.lesson_keys, limit)
    )


def most_recent_groups(spark: SparkSession, data_dir: str, k: int = 500) -> DataFrame:
    """Return the ``k`` most recently active (learner, lesson, item) groups in each lane.

    ``position`` ranks groups by ``last_attempt_at`` descending, nulls first, with ties broken by
    key. In the synonym lane, ``item`` is a word id.
    """
    common_columns = {"course_id": F.lit(None).cast("long"), "item": F.col("headword")}
    word_id = F.col("word_id").cast("string")
    aggregates_by_lane = {
        SYNONYM: synonym_word_aggregates(spark, data_dir).withColumn("item", word_id),
        SPELLING: spelling_word_aggregates(spark, data_dir).withColumns(common_columns),
        MATH: math_question_aggregates(spark, data_dir).withColumns(common_columns),
    }
    keys = [*SYNONYM.lesson_keys, "item"]
    return union_all(
        get_most_recent_groups(df, keys, k).select(
            F.lit(lane.name).alias("lane"),
            "position",
            *keys,
            "attempts_total",
            "last_attempt_at",
        )
        for lane, df in aggregates_by_lane.items()
    )


def rank_weak_words(
    log: DataFrame, words: DataFrame, k: int = WEAK_LIST_LENGTH
) -> DataFrame:
    """Return the ``k`` weakest dictionary words per learner and lesson, across courses."""
    lesson_keys = ["user_id", "lesson_id"]
    totals = aggregate_answers(
        filter_not_null(log, "lesson_id"),
        [*lesson_keys, SYNONYM.item_key().alias("headword")],
    )
    measures = resolve_word_ids(with_measures(totals), words)
    return top_k_per_group(measures, lesson_keys, weak_item_order("word_id"), k).select(
        *lesson_keys,
        "position",
        "word_id",
        F.col("spelling").alias("headword"),
        "attempts_total",
        "attempts_incorrect",
        "weakness_score",
    )


def top_weak_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's five weakest words in each synonym lesson.

    One row per ``position``, over all history and courses. Words are ranked by lowest accuracy,
    then most incorrect answers, then lowest id. A word can be listed even if it was never answered
    incorrectly.
    """
    inputs = read_inputs(spark, data_dir)
    return rank_weak_words(inputs.log(SYNONYM), inputs.words())


def build_lesson_insights(answers: DataFrame) -> DataFrame:
    """Compute measures and weakest items per lane, learner and lesson."""
    lesson_keys = ["lane", "user_id", "lesson_id"]
    return lessons_with_weak_items(answers, lesson_keys, "item").select(
        *lesson_keys,
        "attempts_total",
        "accuracy_rate",
        "avg_response_ms",
        "last_attempt_at",
        F.col("weak_items").alias("top_weak_items"),
    )


def spelling_math_lesson_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lesson insights with the five weakest items for the spelling and math lanes.

    One row per lane, learner and non-null lesson, over all history. Answers with a null item count
    toward the measures but are excluded from ``top_weak_items``.
    """
    return build_lesson_insights(read_inputs(spark, data_dir).answers([SPELLING, MATH]))


def build_daily_lesson_versions(log: DataFrame) -> DataFrame:
    """Compute cumulative lesson measures as of each arrival date, valid until the next one."""
    lesson_keys = SYNONYM.lesson_keys
    daily_totals = aggregate_answers(
        filter_not_null(log, "lesson_id"),
        [*lesson_keys, utc_date("received_at").alias("valid_from")],
    )
    cumulative_window = Window.partitionBy(*lesson_keys).orderBy("valid_from")
    versions = daily_totals.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in ADDITIVE_AGGREGATES}
        | {"valid_to": F.lead("valid_from").over(cumulative_window)}
    )
    return with_measures(versions).select(
        *lesson_keys,
        "valid_from",
        "valid_to",
        "attempts_total",
        "attempts_incorrect",
        "accuracy_rate",
        "avg_response_ms",
    )


def lesson_insight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily SCD Type 2 history of each synonym lesson insight.

    The lesson table keeps only its latest state; this history gives its state as of any date. Each
    version covers the answers received through ``valid_from`` and is valid until ``valid_to``
    (exclusive), which is null for the current version.
    """
    versions = build_daily_lesson_versions(read_inputs(spark, data_dir).log(SYNONYM))
    return materialize(versions, "lesson-history")
