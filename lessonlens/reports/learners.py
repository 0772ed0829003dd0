"""Learner reports: profiles, progress, rankings, sessions and review queues."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.clocks import APRIL_1
from lessonlens.functions.measures import (
    accuracy_where,
    aggregate_answers,
    weak_item_order,
    with_measures,
)
from lessonlens.functions.times import MINUTE, utc_date, utc_week
from lessonlens.lanes import LANES, SYNONYM
from lessonlens.operators.dictionary import resolve_word_ids
from lessonlens.operators.distribution import (
    magnitude_bucket,
    medians,
    medians_from_ranks,
    fraction_bucket,
    value_ranks,
)
from lessonlens.operators.frames import filter_not_null
from lessonlens.operators.ranking import WEAK_LIST_LENGTH, top_k_per_group
from lessonlens.operators.sequences import LEARNER_ITEM_KEYS, with_sequence_history
from lessonlens.operators.sessions import aggregate_activity_spans, merge_spans
from lessonlens.operators.skew import join_lookup
from lessonlens.sources.inputs import read_inputs
from lessonlens.sources.scratch import materialize


def profile_learners(answers: DataFrame) -> DataFrame:
    """Compute each learner's per-lane attempts and accuracy, weakest lane and activity."""
    lane_names = [lane.name for lane in LANES]
    conditions = {}
    for name in lane_names:
        conditions[f"{name}_attempts"] = F.col("lane") == name
        conditions[f"{name}_correct"] = (F.col("lane") == name) & F.col("is_correct")
    learner_totals = (
        filter_not_null(answers, "user_id")
        .groupBy("user_id", utc_date("ts").alias("day"))
        .agg(
            F.max("ts").alias("ts"),
            *(F.count_if(cond).alias(c) for c, cond in conditions.items()),
        )
        .groupBy("user_id")
        .agg(
            F.count("day").alias("active_days"),
            F.max("ts").alias("last_attempt_at"),
            *(F.sum(c).alias(c) for c in conditions),
        )
    )
    accuracy_by_lane = {
        name: F.try_divide(f"{name}_correct", f"{name}_attempts") for name in lane_names
    }
    accuracy_structs = [
        F.when(
            accuracy.isNotNull(),
            F.struct(accuracy.alias("share"), F.lit(name).alias("lane")),
        )
        for name, accuracy in accuracy_by_lane.items()
    ]
    return learner_totals.select(
        "user_id",
        *(f"{name}_attempts" for name in lane_names),
        *(
            accuracy.alias(f"{name}_accuracy")
            for name, accuracy in accuracy_by_lane.items()
        ),
        F.least(*accuracy_structs)["lane"].alias("weakest_lane"),
        "active_days",
        "last_attempt_at",
    )


def learner_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile row per learner across the three lanes.

    Unused lanes have 0 attempts and null accuracy. ``weakest_lane`` has the lowest accuracy, with
    ties broken alphabetically. ``active_days`` counts distinct UTC dates.
    """
    return profile_learners(read_inputs(spark, data_dir).answers())


def compute_weekly_progress(answers: DataFrame) -> DataFrame:
    """Compute measures per lane, learner and UTC week, with prior-week and four-week accuracy."""
    keys = ["lane", "user_id"]
    weekly_totals = aggregate_answers(
        filter_not_null(answers, "user_id", "ts"),
        [*keys, utc_week("ts").alias("week_start")],
    )
    window = Window.partitionBy(keys).orderBy(F.unix_date("week_start"))
    previous_week = window.rangeBetween(-7, -7)
    last_four_weeks = window.rangeBetween(-21, 0)
    rolling_accuracy = F.sum("attempts_correct").over(last_four_weeks) / F.sum(
        "attempts_total"
    ).over(last_four_weeks)
    return with_measures(weekly_totals).select(
        *keys,
        "week_start",
        F.col("attempts_total").alias("attempts"),
        "accuracy_rate",
        "avg_response_ms",
        F.max("accuracy_rate").over(previous_week).alias("previous_accuracy"),
        rolling_accuracy.alias("four_week_accuracy"),
    )


def weekly_learner_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly trends in each learner's accuracy and response time per lane.

    One row per lane, learner and week with answers; weeks start on Monday. ``previous_accuracy`` is
    null after a week without answers. ``four_week_accuracy`` covers all answers in the current week
    and the three preceding weeks.
    """
    return compute_weekly_progress(read_inputs(spark, data_dir).answers())


def rank_learners_by_lesson(answers: DataFrame) -> DataFrame:
    """Rank learners by accuracy within each lesson; ties share the same rank."""
    lesson_keys = ["lane", "lesson_id"]
    by_learner = filter_not_null(answers, "user_id", "lesson_id").groupBy(
        *lesson_keys, "user_id"
    )
    scores = materialize(
        by_learner.agg(accuracy_where().alias("accuracy_rate")), "scores"
    )
    ranks = value_ranks(
        scores, lesson_keys, "accuracy_rate", fraction_bucket("accuracy_rate")
    )
    ranks = materialize(ranks, "ranks")
    rank_lookup = ranks.join(
        medians_from_ranks(ranks, lesson_keys, "accuracy_rate"), lesson_keys
    )
    group_size = F.col("group_size")
    count_below = F.col("below")
    return join_lookup(scores, rank_lookup, [*lesson_keys, "accuracy_rate"]).select(
        *scores.columns,
        group_size.alias("learners"),
        (group_size - count_below - F.col("equal") + 1).alias("standing"),
        (count_below / group_size).alias("share_below"),
        F.col("median").alias("lesson_median"),
    )


def learner_lesson_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each learner's rank among those who attempted the same lesson.

    One row per lane, lesson and learner. ``standing`` is 1 for the best accuracy, ``share_below``
    is the fraction of the lesson's learners with lower accuracy, and ``lesson_median`` is exact.
    """
    return rank_learners_by_lesson(read_inputs(spark, data_dir).answers())


def find_weak_list_changes(
    log: DataFrame, words: DataFrame, since: datetime
) -> DataFrame:
    """Find words whose position in a lesson's weak-word list differs from that at ``since``."""
    lesson_keys = ["user_id", "lesson_id"]
    in_baseline = F.col("received_at") <= F.lit(since)
    totals = aggregate_answers(
        filter_not_null(log, "lesson_id"),
        [*lesson_keys, SYNONYM.item_key().alias("headword")],
        accuracy_where(in_baseline).alias("old_accuracy"),
        F.count_if(in_baseline & ~F.col("is_correct")).alias("old_incorrect"),
    )
    # Each window partition has at most one row per dictionary entry, regardless of answer volume.
    lesson_window = Window.partitionBy(lesson_keys)
    old_order = [F.asc_nulls_last("old_accuracy"), F.desc("old_incorrect"), "word_id"]
    old_rank = F.row_number().over(lesson_window.orderBy(old_order))
    new_rank = F.row_number().over(lesson_window.orderBy(weak_item_order("word_id")))
    was_listed = F.col("old_accuracy").isNotNull() & (old_rank <= WEAK_LIST_LENGTH)
    ranked = resolve_word_ids(with_measures(totals), words).withColumns(
        {
            "old_position": F.when(was_listed, old_rank),
            "new_position": F.when(new_rank <= WEAK_LIST_LENGTH, new_rank),
        }
    )
    old_pos = F.col("old_position")
    new_pos = F.col("new_position")
    change = (
        F.when(old_pos.isNull(), "entered")
        .when(new_pos.isNull(), "left")
        .otherwise("moved")
    )
    changed_words = ranked.filter(~old_pos.eqNullSafe(new_pos))
    return changed_words.select(
        *lesson_keys, "word_id", change.alias("change"), old_pos, new_pos
    )


def weak_word_changes(
    spark: SparkSession, data_dir: str, since: datetime = APRIL_1
) -> DataFrame:
    """Report words that entered, left or moved in each weak-word list since an earlier evaluation.

    A change feed for apps that show only updates. The old lists cover answers received by ``since``
    and the new lists cover all answers. A position is null if the word is not in the top five.
    """
    inputs = read_inputs(spark, data_dir)
    return find_weak_list_changes(inputs.log(SYNONYM), inputs.words(), since)


def select_review_items(answers: DataFrame, k: int = 10) -> DataFrame:
    """Select the top ``k`` items per lane and learner by misses since the last correct answer."""
    last_correct_pos = F.zeroifnull(
        F.max(F.when(F.col("is_correct"), F.col("position")))
    )
    review_items = (
        with_sequence_history(answers, LEARNER_ITEM_KEYS)
        .groupBy(*LEARNER_ITEM_KEYS)
        .agg(
            (F.count("*") - last_correct_pos).alias("open_misses"),
            F.max("ts").alias("last_incorrect_at"),
        )
        .filter(F.col("open_misses") > 0)
    )
    priority_order = [F.desc("open_misses"), F.desc("last_incorrect_at"), F.asc("item")]
    return top_k_per_group(review_items, ["lane", "user_id"], priority_order, k).select(
        "lane", "user_id", "position", "item", "open_misses", "last_incorrect_at"
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each learner's ten highest-priority review items in each lane.

    One row per ``position``. ``open_misses`` counts incorrect answers strictly after the learner's
    last correct answer to the item, in any lesson. Items are ordered by most ``open_misses``, then
    by most recent miss.
    """
    return select_review_items(read_inputs(spark, data_dir).answers())


def compute_mastery(answers: DataFrame, required_streak: int = 3) -> DataFrame:
    """Compute correct streaks per learner and item, and when one first hit ``required_streak``."""
    correct_streak = F.when(F.col("is_correct"), F.col("streak")).otherwise(0)
    reaches_mastery = correct_streak == required_streak
    by_item = with_sequence_history(answers, LEARNER_ITEM_KEYS).groupBy(
        "lane", "user_id", "item"
    )
    return by_item.agg(
        F.count("*").alias("graded_attempts"),
        F.max(correct_streak).alias("longest_streak"),
        F.max_by(correct_streak, "position").alias("current_streak"),
        F.min(F.when(reaches_mastery, F.col("position"))).alias("attempts_to_mastery"),
        F.min(F.when(reaches_mastery, F.col("ts"))).alias("mastered_at"),
    )


def item_mastery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report item mastery per learner, defined as three consecutive correct answers.

    One row per lane, learner and item, based on graded, timestamped answers from any lesson.
    ``attempts_to_mastery`` and ``mastered_at`` refer to the answer that completed the first such
    streak, and are null until the item is mastered.
    """
    return compute_mastery(read_inputs(spark, data_dir).answers())


def sessionize_answers(answers: DataFrame, gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Sessionize each learner's answers across lanes, splitting on inactivity exceeding ``gap``."""
    lane_bit = F.coalesce(
        *(
            F.when(F.col("lane") == lane.name, 1 << index)
            for index, lane in enumerate(LANES)
        )
    )
    spans = aggregate_activity_spans(
        answers, ["user_id"], gap, F.bit_or(lane_bit).alias("lane_bits")
    )
    lane_count = F.bit_count(F.bit_or("lane_bits")).cast("long").alias("lanes")
    return merge_spans(spans, ["user_id"], gap, lane_count).drop("correct")


def practice_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each learner's practice sessions, with their size and accuracy.

    One row per learner and ``session_no``, numbered chronologically. A session ends after more than
    30 minutes of inactivity and can span lanes and days. ``lanes`` counts the distinct lanes used.
    """
    return sessionize_answers(read_inputs(spark, data_dir).answers())


def compute_guessing_rates(answers: DataFrame, speed_factor: int = 5) -> DataFrame:
    """Per lane and learner, count answers over ``speed_factor`` times faster than item median."""
    item_keys = ["lane", "item"]
    timed_answers = answers.select(
        *item_keys, "user_id", "is_correct", "response_ms"
    ).filter("response_ms > 0")
    median_times = medians(
        timed_answers, item_keys, "response_ms", magnitude_bucket("response_ms")
    )
    is_rapid = F.coalesce(
        F.try_multiply("response_ms", F.lit(speed_factor)) < F.col("lower_median"),
        F.lit(False),
    )
    by_learner = join_lookup(
        filter_not_null(timed_answers, "user_id"), median_times, item_keys
    ).groupBy("lane", "user_id")
    return by_learner.agg(
        F.count("*").alias("timed_attempts"),
        F.count_if(is_rapid).alias("rapid_attempts"),
        accuracy_where(is_rapid).alias("rapid_accuracy"),
        accuracy_where(~is_rapid).alias("other_accuracy"),
    )


def rapid_guessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each learner guesses rapidly, with accuracy on rapid and other answers.

    One row per lane and learner, based on answers with a positive response time. An answer is rapid
    (too fast to have read the item) if it took under a fifth of the item's median response time.
    The lower median is used for even counts.
    """
    return compute_guessing_rates(read_inputs(spark, data_dir).answers())


def retention(answers: DataFrame) -> DataFrame:
    """Compute active learners and retention by cohort week and weeks since first activity."""
    learner_weeks = filter_not_null(answers, "user_id", "ts").select(
        "user_id", utc_week("ts").alias("week")
    )
    cohort_week = F.min("week").over(Window.partitionBy("user_id"))
    weeks_since = (
        (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    # Every learner is active in their first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_learners").over(Window.partitionBy("cohort_week"))
    return (
        learner_weeks.distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_since)
        .agg(F.count("*").alias("active_learners"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_size"),
            "active_learners",
        )
        .withColumn("retention", F.col("active_learners") / F.col("cohort_size"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of each weekly cohort that is active in later weeks.

    One row per ``cohort_week`` and ``weeks_since`` with at least one active learner.
    ``cohort_week`` is the Monday of the week of a learner's first answer in any lane.
    """
    return retention(read_inputs(spark, data_dir).answers())
