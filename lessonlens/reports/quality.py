"""Data quality reports for the answer logs and the insights derived from them."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.clocks import APRIL_1, MAY_1
from lessonlens.functions.measures import accuracy_where
from lessonlens.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    time_bucket_start,
    utc_date,
)
from lessonlens.lanes import MATH, SYNONYM, Lane
from lessonlens.operators.aggregates import lesson_measures
from lessonlens.operators.frames import filter_not_null
from lessonlens.operators.merge import course_order
from lessonlens.sources.inputs import read_inputs

CLOCK_TOLERANCE = HOUR

# Inclusive upper bounds of the delay buckets in minutes, from one minute to four weeks.
DELAY_BANDS = (1, 10, 60, 360, 1440, 10080, 40320)

# Minimum number of distinct active hours for a day to count as a long day.
LONG_DAY_HOURS = 6

# Expected rates of parallel minutes and long days for a single-user account.
BASELINE_PARALLEL_RATE = 0.02
BASELINE_LONG_DAY_RATE = 0.005

# Flag an account once the likelihood ratio in favor of sharing reaches 1,000.
SHARING_EVIDENCE_THRESHOLD = math.log(1000)


def count_daily_defects(logs: DataFrame) -> DataFrame:
    """Count rows with each defect type per lane and arrival date. A row can have several."""
    delay = micros_between("ts", "received_at")
    defect_conditions = {
        "null_user": F.isnull("user_id"),
        "null_lesson": F.isnull("lesson_id"),
        "null_item": F.isnull("item"),
        "null_outcome": F.isnull("is_correct"),
        "null_response": F.isnull("response_ms"),
        "null_ts": F.isnull("ts"),
        "bad_response": F.col("response_ms") <= 0,
        "late": delay > to_micros(CLOCK_TOLERANCE),
        "ahead": delay < -to_micros(CLOCK_TOLERANCE),
    }
    return logs.groupBy("lane", utc_date("received_at").alias("arrival_date")).agg(
        F.count("*").alias("attempts"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in defect_conditions.items()
        ),
    )


def attempt_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of null values, invalid values and late-arriving rows in each log.

    Returns one row per lane and UTC arrival date, across all courses. A response time is invalid if
    it is not positive. A row is ``late`` if it arrived more than an hour after its event time, and
    ``ahead`` if its event time is more than an hour after its arrival.
    """
    return count_daily_defects(read_inputs(spark, data_dir).whole_logs())


def bucket_arrival_delays(answers: DataFrame) -> DataFrame:
    """Count answers per lane and delay bucket, with the cumulative share that has arrived.

    ``within_minutes`` is null for delays beyond the last bucket.
    """
    delay = micros_between("ts", "received_at")
    bucket = F.coalesce(
        *(F.when(delay <= to_micros(bound * MINUTE), bound) for bound in DELAY_BANDS)
    )
    lane_window = Window.partitionBy("lane")
    running_total = F.sum("attempts").over(
        lane_window.orderBy(F.asc_nulls_last("within_minutes"))
    )
    return (
        filter_not_null(answers, "ts")
        .groupBy("lane", bucket.alias("within_minutes"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_distinct("user_id").alias("learners"),
        )
        .withColumn(
            "share_arrived", running_total / F.sum("attempts").over(lane_window)
        )
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival delay distribution, to help choose a watermark lag that misses few rows.

    Returns one row per lane and delay bucket, from one minute to over four weeks. Answers with an
    event time after their arrival fall into the first bucket.
    """
    return bucket_arrival_delays(read_inputs(spark, data_dir).answers())


def find_shared_accounts(answers: DataFrame) -> DataFrame:
    """Return learners with any account-sharing signal, along with an ``evidence`` score.

    A minute is parallel if answers to two lessons interleave within it; consecutive lessons do not
    count. Long days detect users who share an account at different times.
    """
    lesson_activity = (
        filter_not_null(answers, "user_id", "lesson_id", "ts")
        .groupBy(
            "user_id",
            time_bucket_start("ts", MINUTE).alias("minute"),
            "lane",
            "lesson_id",
        )
        .agg(
            F.count("*").alias("attempts"),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
    )
    minute_window = Window.partitionBy("user_id", "minute").orderBy("first", "last")
    max_previous_end = F.max("last").over(
        minute_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    active_hours = F.size(F.collect_set(time_bucket_start("minute", HOUR)))
    daily_activity = (
        lesson_activity.withColumn("interleaves", F.col("first") < max_previous_end)
        .groupBy("user_id", "minute")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.bool_or("interleaves").alias("interleaves"),
        )
        .groupBy("user_id", utc_date("minute"))
        .agg(
            F.sum("attempts").alias("attempts"),
            F.count("*").alias("active_minutes"),
            F.count_if("interleaves").alias("parallel_minutes"),
            (active_hours >= LONG_DAY_HOURS).alias("is_long"),
        )
    )
    accounts = daily_activity.groupBy("user_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("attempts", "active_minutes", "parallel_minutes")
        ),
        F.count("*").alias("active_days"),
        F.count_if("is_long").alias("long_days"),
    )
    parallel_score = _log_likelihood_ratio(
        "parallel_minutes", "active_minutes", BASELINE_PARALLEL_RATE
    )
    long_day_score = _log_likelihood_ratio(
        "long_days", "active_days", BASELINE_LONG_DAY_RATE
    )
    return (
        accounts.filter("parallel_minutes > 0 OR long_days > 0")
        .withColumn("evidence", parallel_score + long_day_score)
        .withColumn("is_shared", F.col("evidence") >= SHARING_EVIDENCE_THRESHOLD)
    )


def shared_account_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report possibly shared accounts, whose insights would not reflect any single learner.

    Returns one row per learner who ever worked on two lessons concurrently, or in at least six
    distinct hours of a UTC day. ``evidence`` grows with how far and how long activity exceeds the
    single-user baseline, so an isolated overlap has little weight. ``is_shared`` flags demo and
    classroom accounts.
    """
    return find_shared_accounts(read_inputs(spark, data_dir).answers())


def _log_likelihood_ratio(events_col: str, trials_col: str, baseline: float) -> Column:
    """Return the log-likelihood ratio of the observed rate vs. ``baseline``, or 0 if below it."""
    hits = F.col(events_col)
    misses = F.col(trials_col) - F.col(events_col)
    rate = hits / F.col(trials_col)
    llr = hits * F.log(rate / baseline) + F.zeroifnull(
        misses * F.log((1 - rate) / (1 - baseline))
    )
    return F.when(rate > baseline, llr).otherwise(0.0)


def find_course_conflicts(log: DataFrame) -> DataFrame:
    """Find lessons a learner took under multiple courses, with the stored and measured course."""
    lesson_keys = ["user_id", "lesson_id"]
    course_rank = F.row_number().over(
        Window.partitionBy(lesson_keys).orderBy(course_order())
    )
    total_attempts = F.sum("attempts_total")
    return (
        lesson_measures(log, SYNONYM.lesson_keys)
        .withColumn("turn", course_rank)
        .groupBy(lesson_keys)
        .agg(
            F.count("*").alias("courses"),
            F.min_by("course_id", "turn").alias("stored_course_id"),
            F.max_by("course_id", "turn").alias("measured_course_id"),
            total_attempts.alias("attempts_total"),
            (total_attempts - F.max_by("attempts_total", "turn")).alias(
                "attempts_hidden"
            ),
        )
        .filter(F.col("courses") > 1)
    )


def lesson_course_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lessons whose stored insight excludes answers from another course.

    Returns one row per learner and lesson with two or more courses. The lesson table stores the id
    of the most recently active course but the measures of the least recent one. ``attempts_hidden``
    counts the answers excluded from those measures.
    """
    return find_course_conflicts(read_inputs(spark, data_dir).log(SYNONYM))


def find_drift(log: DataFrame, lane: Lane, watermark: datetime) -> DataFrame:
    """Find keys where runs at ``watermark`` and now store fewer attempts than a full rebuild.

    The second run overwrites a key's measures using only its newer answers, and never reads
    late-arriving answers with an event time at or before the watermark.
    """
    in_first_run = F.col("received_at") <= F.lit(watermark)
    in_second_run = F.col("ts") > F.lit(watermark)
    is_overwritten = F.count_if(in_second_run) > 0
    stored_attempts = F.when(is_overwritten, F.count_if(in_second_run)).otherwise(
        F.count_if(in_first_run)
    )
    stored_accuracy = F.when(is_overwritten, accuracy_where(in_second_run)).otherwise(
        accuracy_where(in_first_run)
    )
    return (
        log.groupBy(*lane.lesson_keys, lane.item_key().alias(lane.item))
        .agg(
            F.when(stored_attempts == 0, "missing").otherwise("partial").alias("kind"),
            stored_attempts.alias("stored_attempts"),
            F.count("*").alias("rebuilt_attempts"),
            stored_accuracy.alias("stored_accuracy"),
            accuracy_where().alias("rebuilt_accuracy"),
        )
        .filter(F.col("stored_attempts") != F.col("rebuilt_attempts"))
        .withColumn(lane.item, F.col(lane.item).cast("string"))
    )


def insight_drift_report(
    spark: SparkSession,
    data_dir: str,
    watermark: datetime = APRIL_1,
    as_of: datetime = MAY_1,
) -> DataFrame:
    """Report math insights that differ between incremental runs and a full rebuild.

    Returns one row per key whose answer count differs after runs at ``watermark`` and ``as_of``.
    ``kind`` is ``missing`` if neither run read any of the key's answers, and ``partial`` otherwise.
    """
    return find_drift(
        read_inputs(spark, data_dir).as_of(as_of).log(MATH), MATH, watermark
    )
