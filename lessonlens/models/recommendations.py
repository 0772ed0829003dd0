"""Recommend the unseen words that each learner is most likely to miss next.

The model combines two statistics from answer history: transition rates between lessons, and
word miss rates within each lesson.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.clocks import APRIL_1
from lessonlens.lanes import SYNONYM
from lessonlens.operators.dictionary import resolve_first_word_id
from lessonlens.operators.frames import filter_not_null, hash_repartition
from lessonlens.operators.ranking import top_k_per_group
from lessonlens.operators.skew import join_lookup
from lessonlens.sources.inputs import read_inputs
from lessonlens.sources.scratch import materialize

# Weights of the current lesson and each of the next three.
STEP_WEIGHTS = (0.5, 1.0, 0.6, 0.4)

# Fall back to commonly missed words when lesson transitions yield too few candidates.
_FALLBACK_WEIGHT = 0.01


def recommend_words(log: DataFrame, words: DataFrame, k: int = 5) -> DataFrame:
    """Recommend ``k`` unseen words that others missed to each learner with a miss in ``log``."""
    grouped_attempts = filter_not_null(log, "user_id", "ts").groupBy(
        "user_id", "lesson_id", SYNONYM.item_key().alias("headword")
    )
    word_stats = grouped_attempts.agg(
        (F.count_if(~F.col("is_correct")) > 0).alias("missed"),
        F.min("ts").alias("first_ts"),
    )
    history = materialize(resolve_first_word_id(word_stats, words), "history")

    first_attempt = F.when(
        F.col("lesson_id").isNotNull(), F.struct("first_ts", "lesson_id")
    )
    learners = history.groupBy("user_id").agg(
        F.max(first_attempt)["lesson_id"].alias("lesson_id"),
        F.count("*").alias("tried"),
        F.bool_or("missed").alias("has_missed"),
    )
    # At most ``tried`` words are excluded from a ranking, so its top ``tried + k`` hold the best k.
    lesson_keys = F.array_distinct(F.array("lesson_id", F.lit(None)))
    candidate_ranks = (
        hash_repartition(learners.filter("has_missed"), "user_id")
        .withColumn("lesson_id", F.explode(lesson_keys))
        .withColumn("rank", F.explode(F.sequence(F.lit(1), F.col("tried") + k)))
    )
    # A struct key makes the join null-safe; every learner looks up the null (fallback) lesson.
    join_key = F.struct("lesson_id", F.col("rank").cast("long").alias("rank")).alias(
        "place"
    )
    ranked_words = _rank_words_by_lesson(history).select(join_key, "word_id", "score")
    candidates = (
        join_lookup(
            candidate_ranks.select("user_id", join_key), ranked_words, ["place"]
        )
        .groupBy("user_id", "word_id")
        .agg(F.max("score").alias("score"))
        .join(history, ["user_id", "word_id"], "left_anti")
    )
    top_words = top_k_per_group(
        candidates, ["user_id"], [F.desc("score"), F.asc("word_id")], k
    )
    return top_words.select("user_id", "position", "word_id", "score")


def weak_word_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = APRIL_1
) -> DataFrame:
    """Recommend five words for each learner to practise, based on answers before ``cutoff``.

    Returns one row per ``position`` for every learner with a miss. Candidates are words the learner
    has never attempted and others have missed, ranked by descending ``score``.
    """
    inputs = read_inputs(spark, data_dir)
    return recommend_words(
        inputs.log(SYNONYM).filter(F.col("ts") < F.lit(cutoff)), inputs.words()
    )


def _rank_words_by_lesson(history: DataFrame) -> DataFrame:
    """Rank words by ``score`` for each current lesson; the null lesson holds the fallback ranking.

    Window partitions are bounded: one row per lesson of a learner, or per word of a ranking.
    """
    lesson_starts = (
        filter_not_null(history, "lesson_id")
        .groupBy("user_id", "lesson_id")
        .agg(F.min("first_ts").alias("first_ts"))
    )
    window = Window.partitionBy("user_id").orderBy("first_ts", "lesson_id")
    lookahead = F.array(
        *(F.lead("lesson_id", step).over(window) for step in range(len(STEP_WEIGHTS)))
    )
    transitions = materialize(
        lesson_starts.withColumn("ahead", lookahead)
        .select("lesson_id", F.posexplode("ahead").alias("step", "next_lesson"))
        .groupBy("lesson_id", "next_lesson", "step")
        .agg(F.count("*").alias("moved")),
        "moves",
    )
    # Add a pseudo-count of one learner per lesson to shrink the rates of rarely taken lessons.
    lesson_sizes = transitions.filter(F.col("step") == 0).select(
        "lesson_id", (F.col("moved") + 1).alias("size")
    )
    transition_weight = (
        F.lit(list(STEP_WEIGHTS))[F.col("step")] * F.col("moved") / F.col("size")
    )

    misses = history.filter("missed")
    miss_rates = (
        misses.groupBy("lesson_id", "word_id")
        .count()
        .join(lesson_sizes, "lesson_id")
        .select(
            F.col("lesson_id").alias("next_lesson"),
            "word_id",
            F.expr("count / size AS rate"),
        )
    )
    transition_scores = (
        transitions.join(lesson_sizes, "lesson_id")
        .join(miss_rates, "next_lesson")
        .groupBy("lesson_id", "word_id")
        .agg(F.round(F.sum(transition_weight * F.col("rate")), 12).alias("score"))
    )
    fallback_score = _FALLBACK_WEIGHT * (1 - 1 / F.sqrt(F.count("*") + 1))
    fallback = misses.groupBy("word_id").agg(fallback_score.alias("score"))

    rank = F.row_number().over(
        Window.partitionBy("lesson_id").orderBy(F.desc("score"), "word_id")
    )
    word_scores = transition_scores.unionByName(fallback, allowMissingColumns=True)
    return materialize(word_scores.withColumn("rank", rank), "lists")
