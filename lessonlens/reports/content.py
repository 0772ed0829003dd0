"""Course, word and question reports aggregated across all learners."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.functions.measures import (
    rollup_agg_exprs,
    accuracy_where,
    aggregate_answers,
    with_measures,
)
from lessonlens.functions.times import DAY, floor_div, to_micros, micros_between
from lessonlens.lanes import MATH, SPELLING, SYNONYM
from lessonlens.operators.baskets import find_frequent_pairs
from lessonlens.operators.dictionary import resolve_first_word_id
from lessonlens.operators.distribution import (
    magnitude_bucket,
    medians,
    fraction_bucket,
    value_ranks,
)
from lessonlens.operators.frames import filter_not_null
from lessonlens.operators.sequences import (
    ANSWER_ORDER,
    LEARNER_ITEM_KEYS,
    with_sequence_history,
)
from lessonlens.sources.inputs import read_inputs
from lessonlens.sources.scratch import materialize


def roll_up_courses(log: DataFrame) -> DataFrame:
    """Aggregate measures and exact learner counts per lesson, per course and overall."""
    level = F.array(F.lit("lesson"), F.lit("course"), F.lit("all"))[
        F.bit_count(F.grouping_id())
    ]
    per_learner = aggregate_answers(log, SYNONYM.lesson_keys)
    rolled_up = per_learner.rollup("course_id", "lesson_id").agg(
        level.alias("level"),
        *rollup_agg_exprs(),
        F.count_distinct("user_id").alias("learners"),
    )
    return with_measures(rolled_up).select(
        "level",
        "course_id",
        "lesson_id",
        "attempts_total",
        "attempts_incorrect",
        "accuracy_rate",
        "avg_response_ms",
        "learners",
    )


def course_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report synonym measures across all learners at three aggregation levels.

    ``level`` is ``lesson``, ``course`` or ``all``, which distinguishes totals from null lesson IDs.
    Measures at every level reflect the underlying answers, and each learner counts once per row.
    """
    return roll_up_courses(read_inputs(spark, data_dir).log(SYNONYM))


def rank_items(answers: DataFrame) -> DataFrame:
    """Rank items by accuracy, adding mean per-learner accuracy and exact median response time."""
    item_keys = ["lane", "item"]
    answers = filter_not_null(answers, "user_id", "item")
    bucket = magnitude_bucket("response_ms")
    # Grouping sets count each item by learner and by response time bucket in a single pass.
    grouped = answers.withColumn("band", bucket).groupingSets(
        [[*item_keys, "user_id"], [*item_keys, "band"]], *item_keys, "user_id", "band"
    )
    counts = grouped.agg(
        F.count("*").alias("attempts"), F.count_if("is_correct").alias("correct")
    )
    totals = counts.groupBy(
        *item_keys, F.isnotnull("user_id").alias("by_learner"), "band"
    ).agg(
        F.sum("attempts").alias("attempts"),
        F.count("*").alias("learners"),
        (F.sum("correct") / F.sum("attempts")).alias("accuracy_rate"),
        F.avg(F.col("correct") / F.col("attempts")).alias("mean_learner_accuracy"),
    )
    totals = materialize(totals, "items")
    item_stats = totals.filter("by_learner").drop("by_learner", "band")
    bucket_counts = filter_not_null(totals, "band").select(
        *item_keys, "band", "attempts"
    )
    median_times = medians(answers, item_keys, "response_ms", bucket, bucket_counts)
    ranks = value_ranks(
        item_stats, ["lane"], "accuracy_rate", fraction_bucket("accuracy_rate")
    )
    return (
        item_stats.join(median_times, item_keys, "left")
        .join(ranks, ["lane", "accuracy_rate"])
        .select(
            *item_stats.columns,
            F.col("median").alias("median_response_ms"),
            (F.col("below") + 1).alias("difficulty_rank"),
        )
    )


def item_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every word and question by difficulty within its lane.

    One row per lane and item, excluding answers with a null ``user_id``. ``difficulty_rank`` is 1
    for the lowest ``accuracy_rate``. A large gap between that rate and ``mean_learner_accuracy``
    means that a few high-volume accounts dominate the item.
    """
    return rank_items(read_inputs(spark, data_dir).answers())


def discrimination(log: DataFrame) -> DataFrame:
    """Compute each question's item-rest correlation from learners' first attempts."""
    first_incorrect_at = F.min(F.when(~F.col("is_correct"), F.col("ts")))
    first_attempts = (
        filter_not_null(log, "user_id", "question_id", "ts", "is_correct")
        .groupBy("user_id", "question_id")
        .agg(F.when(first_incorrect_at == F.min("ts"), 0).otherwise(1).alias("score"))
    )
    # Each window partition has at most one row per question, regardless of answer volume.
    learner_window = Window.partitionBy("user_id")
    rest_score = F.try_divide(
        F.sum("score").over(learner_window) - F.col("score"),
        F.count("*").over(learner_window) - 1,
    )
    both_vary = (F.min("score") < F.max("score")) & (F.min("rest") < F.max("rest"))
    stddev_product = F.stddev_pop("score") * F.stddev_pop("rest")
    correlation = F.when(
        both_vary, F.try_divide(F.covar_pop("score", "rest"), stddev_product)
    )
    by_question = filter_not_null(
        first_attempts.withColumn("rest", rest_score), "rest"
    ).groupBy("question_id")
    return by_question.agg(
        F.count("*").alias("learners"),
        F.avg("score").alias("first_try_accuracy"),
        correlation.alias("discrimination"),
    )


def item_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well each math question separates strong from weak learners.

    One row per question, based on the first attempts of learners who also attempted another
    question. A ``discrimination`` near or below zero suggests a flawed question. It is null if the
    item score or the rest score (the learner's mean on other questions) has zero variance.
    """
    return discrimination(read_inputs(spark, data_dir).log(MATH))


def results_by_attempt_number(answers: DataFrame) -> DataFrame:
    """Aggregate accuracy and response time by lane and per-item attempt number."""
    attempts = with_sequence_history(
        answers, LEARNER_ITEM_KEYS, [*ANSWER_ORDER, "response_ms"]
    )
    return attempts.groupBy("lane", F.col("position").alias("try_no")).agg(
        F.count("*").alias("attempts"),
        accuracy_where().alias("accuracy_rate"),
        F.avg("response_ms").alias("avg_response_ms"),
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how accuracy and response time change over repeated attempts at an item.

    One row per lane and ``try_no``, the 1-based index of a learner's graded, timestamped answers to
    an item. High attempt numbers come from few learners, so check ``attempts`` for the sample size.
    """
    return results_by_attempt_number(read_inputs(spark, data_dir).answers())


def recall_by_gap(answers: DataFrame) -> DataFrame:
    """Compute the accuracy of answers that follow a correct one, by lane and whole days elapsed."""
    follows_correct = (F.col("position") > 1) & (
        F.col("is_correct") == (F.col("streak") > 1)
    )
    gap_days = floor_div(micros_between("previous_time", "ts"), to_micros(DAY))
    reviews = with_sequence_history(answers, LEARNER_ITEM_KEYS).filter(follows_correct)
    return reviews.groupBy("lane", gap_days.alias("gap_days")).agg(
        F.count("*").alias("reviews"),
        F.count_distinct("user_id").alias("learners"),
        accuracy_where().alias("recall_rate"),
    )


def forgetting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how recall declines with the days since an item was last answered correctly.

    Shows when a review is due. A review is a learner's next answer to an item after a correct one.
    One row per lane and number of whole days between the two answers.
    """
    return recall_by_gap(read_inputs(spark, data_dir).answers())


def find_missed_word_pairs(log: DataFrame, words: DataFrame) -> DataFrame:
    """Find word pairs that co-occur in at least two baskets (a learner's misses in one lesson)."""
    basket_keys = ["user_id", "lesson_id"]
    incorrect_answers = filter_not_null(log, *basket_keys).filter(~F.col("is_correct"))
    missed_words = incorrect_answers.select(
        *basket_keys, SYNONYM.item_key().alias("headword")
    ).distinct()
    # Basket size is bounded by the dictionary size, regardless of answer volume.
    baskets = resolve_first_word_id(missed_words, words).groupBy(basket_keys)
    pairs = find_frequent_pairs(baskets.agg(F.array_agg("word_id").alias("items")))
    return pairs.withColumnsRenamed({"item_a": "word_a", "item_b": "word_b"})


def co_missed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report word pairs that learners tend to miss together within a synonym lesson.

    One row per pair of word IDs missed ``together`` in at least two (learner, lesson) baskets. A
    ``lift`` above 1 means the pair co-occurs more often than chance. Colliding dictionary entries
    resolve to the lowest ID.
    """
    inputs = read_inputs(spark, data_dir)
    return find_missed_word_pairs(inputs.log(SYNONYM), inputs.words())


def compare_skills(answers: DataFrame) -> DataFrame:
    """Count learners who attempted each word in both lanes, by where accuracy is below 50%."""
    weak_meaning = F.col("meaning")
    weak_spelling = F.col("spelling")
    weakness_flags = (
        filter_not_null(answers, "user_id", "item")
        .groupBy(F.lower("item").alias("word"), "user_id")
        .agg(
            (accuracy_where(F.col("lane") == SYNONYM.name) < 0.5).alias("meaning"),
            (accuracy_where(F.col("lane") == SPELLING.name) < 0.5).alias("spelling"),
        )
    )
    by_word = filter_not_null(weakness_flags, "meaning", "spelling").groupBy("word")
    return by_word.agg(
        F.count("*").alias("learners"),
        F.count_if(weak_meaning & weak_spelling).alias("weak_both"),
        F.count_if(weak_meaning & ~weak_spelling).alias("weak_meaning_only"),
        F.count_if(~weak_meaning & weak_spelling).alias("weak_spelling_only"),
        F.count_if(~weak_meaning & ~weak_spelling).alias("weak_neither"),
    )


def word_meaning_vs_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many learners struggle with each word's meaning, spelling or both.

    One row per lowercased word that at least one learner attempted in both lanes. A learner is weak
    in a lane if their accuracy on the word is below 50%. The four counts sum to ``learners``.
    """
    return compare_skills(read_inputs(spark, data_dir).answers([SYNONYM, SPELLING]))
