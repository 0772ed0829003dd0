"""Dashboard metrics built from partial aggregates that are small and cheap to merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.functions.times import utc_date
from lessonlens.operators.frames import filter_not_null
from lessonlens.sources.inputs import read_inputs

ALL_LANES = "all"

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
SKETCH_BITS = 14

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def active_learners(answers: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate distinct learners per lane, daily and over a trailing ``window_days``-day window.

    A single scan of the answers builds one HyperLogLog sketch per lane and day. All estimates are
    derived from unions of those sketches.
    """
    daily_sketches = (
        filter_not_null(answers, "user_id", "ts")
        .groupBy("lane", utc_date("ts").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"),
        )
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn("lane", F.explode(F.array("lane", F.lit(ALL_LANES))))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
        .groupBy("lane", F.date_add("day", "age").alias("activity_date"))
        .agg(
            F.sum(F.when(is_same_day, F.col("rows"))).alias("attempts"),
            F.hll_union_agg(F.when(is_same_day, F.col("sketch"))).alias(
                "daily_learners"
            ),
            F.hll_union_agg("sketch").alias("monthly_learners"),
        )
        .filter(F.col("attempts").isNotNull())
        .withColumns(
            {
                c: F.hll_sketch_estimate(c)
                for c in ("daily_learners", "monthly_learners")
            }
        )
    )


def approx_active_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate daily and 28-day active learners, per lane and overall.

    One row per lane and UTC day with answers; the ``all`` lane combines the three lanes.
    ``attempts`` is exact, and the learner counts have a standard error of 0.8%.
    """
    return active_learners(read_inputs(spark, data_dir).answers())


def estimate_response_quantiles(answers: DataFrame) -> DataFrame:
    """Estimate response time quantiles per lane and lesson; each is an observed value."""
    estimates = F.percentile_approx(
        "response_ms", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    by_lesson = filter_not_null(answers, "lesson_id", "response_ms").groupBy(
        "lane", "lesson_id"
    )
    return by_lesson.agg(
        F.count("*").alias("timed_attempts"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def approx_response_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report response time percentiles per lesson, since outliers distort the mean.

    One row per lane and lesson, with the median, 90th and 99th percentiles. The rank error is at
    most 0.05% of the lesson's timed answers.
    """
    return estimate_response_quantiles(read_inputs(spark, data_dir).answers())


def find_most_missed_items(
    answers: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Find items with at least ``1 / share_denominator`` of their lane's incorrect answers.

    Counts are exact because each task shuffles only one partial count per item, which is no more
    data than a sketch would require.
    """
    incorrect_answers = filter_not_null(answers, "item").filter(~F.col("is_correct"))
    item_counts = incorrect_answers.groupBy("lane", "item").agg(
        F.count("*").alias("misses")
    )
    lane_totals = item_counts.groupBy("lane").agg(F.sum("misses").alias("lane_misses"))
    return item_counts.join(lane_totals, "lane").filter(
        F.col("misses") * share_denominator >= F.col("lane_misses")
    )


def approx_most_missed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the items with the most incorrect answers in each lane.

    One row per item with at least 0.2% of its lane's misses, for prioritizing content review.
    """
    return find_most_missed_items(read_inputs(spark, data_dir).answers())
