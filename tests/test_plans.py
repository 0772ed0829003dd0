"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from lessonlens.lanes import MATH, SYNONYM
from lessonlens.models import calibration
from lessonlens.models.tracing import knowledge_tracing
from lessonlens.operators.aggregates import (
    item_measures,
    lessons_with_weak_words,
    with_weak_items,
)
from lessonlens.operators.dictionary import (
    resolve_first_word_id,
    resolve_word_ids,
    with_entry_counts,
)
from lessonlens.operators.edit_distance import one_edit_links
from lessonlens.operators.intervals import join_intervals
from lessonlens.operators.merge import merge_course_groups
from lessonlens.operators.sequences import ANSWER_ORDER, with_sequence_history
from lessonlens.operators.skew import join_lookup
from lessonlens.plans import increments, rebuilds
from lessonlens.plans.control import lineage_columns
from lessonlens.reports import learners
from lessonlens.sources.inputs import read_inputs
from lessonlens.sources.schemas import MATH_QUESTION_INSIGHTS
from lessonlens.sources.scratch import materialize
from tests.support import assert_same_rows, at, create_df, rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_scan_pushes_down_course_filter_and_prunes_columns(spark, small_dir, plan_of):
    plan = plan_of(rebuilds.synonym_lesson_rollups(spark, small_dir))
    assert "In(course_id, [2,3,4,5,6,7,8,9])" in plan and "IsNotNull(lesson_id)" in plan
    assert "headword" not in plan and "received_at" not in plan


def test_watermark_filter_is_pushed_down(spark, odd_dir, plan_of):
    assert "GreaterThan(ts," in plan_of(increments.incremental_slice(spark, odd_dir))


@pytest.mark.parametrize(
    "query",
    [
        rebuilds.synonym_word_aggregates,
        rebuilds.math_question_aggregates,
        learners.item_mastery,
        knowledge_tracing,
    ],
)
def test_query_uses_single_shuffle(spark, small_dir, plan_of, query):
    assert count_shuffles(plan_of(query(spark, small_dir))) == 1


def test_weak_item_ranking_and_course_merge_share_single_shuffle(spark, plan_of):
    key = ["user_id", "lesson_id"]
    common_schema = "user_id long, lesson_id long, accuracy_rate double"
    course_rows = [
        (None, 1, course / 10, course, at(course)) for course in range(2, 10)
    ]
    lessons = create_df(
        spark,
        f"{common_schema}, course_id long, last_attempt_at timestamp",
        course_rows,
    )
    word_rows = [(None, 1, 1 / word_id, word_id, 1) for word_id in range(1, 9)]
    words = create_df(
        spark, f"{common_schema}, word_id long, attempts_incorrect long", word_rows
    )
    merged_df = merge_course_groups(
        with_weak_items(lessons, words, key, "word_id"), key
    )
    plan = plan_of(merged_df)
    assert count_shuffles(plan) == 1 and "6, Partial" in plan
    assert rows(merged_df, "course_id", "accuracy_rate", "weak_items") == [
        (9, 0.2, [8, 7, 6, 5, 4])
    ]


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 5, Partial" in plan_of(
        rebuilds.top_weak_words(spark, small_dir)
    )
    assert "TakeOrderedAndProject" in plan_of(
        rebuilds.most_recent_groups(spark, small_dir)
    )


@pytest.mark.parametrize("query", [rebuilds.spelling_math_lesson_insights])
def test_lessons_and_weak_items_share_single_scan(spark, small_dir, plan_of, query):
    plan = plan_of(query(spark, small_dir))
    scanned_tables = re.findall(r"(\w+)\.parquet\]", plan)
    assert len(scanned_tables) == len(set(scanned_tables)) == 2
    assert count_shuffles(plan) == 2 and re.search(
        r"dense_rank\(.*\), 6, Partial", plan
    )


def test_dictionary_above_broadcast_threshold_uses_shuffle_join(
    spark, odd_dir, plan_of, setting
):
    broadcast_df = rebuilds.synonym_word_aggregates(spark, odd_dir)
    assert "BroadcastHashJoin" in plan_of(broadcast_df)
    setting("spark.sql.autoBroadcastJoinThreshold", "1")
    shuffled_df = rebuilds.synonym_word_aggregates(spark, odd_dir)
    assert "Broadcast" not in plan_of(shuffled_df)
    assert_same_rows(rows(shuffled_df), rows(broadcast_df))


def test_table_read_does_not_shuffle_base_data(spark, small_dir, store, plan_of):
    measures = rebuilds.math_question_aggregates(spark, small_dir)
    insights = measures.withColumnRenamed("headword", "question_id").withColumns(
        lineage_columns(at(0))
    )
    table = store.table(MATH_QUESTION_INSIGHTS)
    table.upsert(insights)
    table.upsert(insights.filter("attempts_total > 5"))
    assert count_shuffles(plan_of(table.read())) == 0


def test_small_batch_reads_only_matching_keys_from_large_table(
    spark, small_dir, store, setting
):
    log = read_inputs(spark, small_dir).log(MATH)
    small_batch = log.filter("user_id IS NULL OR lesson_id IS NULL")
    table = store.table(increments.MATH_LIFETIME_INSIGHTS)
    setting("spark.sql.autoBroadcastJoinThreshold", "8k")
    for batch_id, answers in enumerate([log, small_batch, small_batch]):
        increments.merge_batch(table, answers, MATH, batch_id)

    keys = item_measures(small_batch, MATH).withColumnRenamed("headword", "question_id")
    assert 0 < table.read_for(keys).count() == keys.count()
    rebuilt_df = item_measures(log.union(small_batch).union(small_batch), MATH)
    assert_same_rows(rows(table.read(), *keys.columns), rows(rebuilt_df))


@pytest.mark.parametrize(
    "seconds, order",
    [("id", ANSWER_ORDER), ("0", ANSWER_ORDER), ("id", ("received_at", *ANSWER_ORDER))],
    ids=["distinct answers", "one answer repeated", "one bulk load"],
)
def test_long_sequence_is_distributed_across_tasks(spark, seconds, order):
    time_exprs = (
        f"timestamp_seconds({seconds}) AS ts",
        "timestamp_seconds(0) AS received_at",
    )
    answers = spark.range(500_000).selectExpr(
        "1 AS key", *time_exprs, "true AS is_correct"
    )
    sequenced_df = with_sequence_history(answers, ["key"], order).withColumn(
        "task", F.spark_partition_id()
    )
    task_stats = rows(sequenced_df.groupBy("task").agg(F.count("*"), F.sum("position")))
    assert max(count for _, count, _ in task_stats) < 150_000
    assert sum(total for _, _, total in task_stats) == sum(range(500_001))


@pytest.mark.parametrize(
    "splits, value", [(16, "0"), (1, "id")], ids=["copies", "one split"]
)
def test_skewed_join_key_is_distributed_across_tasks(
    spark, no_broadcast, setting, splits, value
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    answers = spark.range(0, 600_000, 1, splits).selectExpr(
        "if(id % 3 = 0, id, 7) AS key", f"{value} AS value"
    )
    lookup = spark.range(1000).toDF("key")
    joined_df = join_lookup(answers, lookup, ["key"], "left")
    partition_sizes = [
        size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) < 250_000


def max_partition_rows(df):
    return max(size for _, size in rows(df.groupBy(F.spark_partition_id()).count()))


@pytest.mark.parametrize(
    "join", [resolve_word_ids, resolve_first_word_id, with_entry_counts]
)
def test_skewed_headword_is_distributed_across_tasks(
    spark, no_broadcast, setting, join
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    totals = spark.range(400_000).selectExpr(
        "id", "if(id < 0, 'rare', 'big') AS headword"
    )
    words = create_df(spark, "word_id long, headword string", [(1, "Big")])
    assert max_partition_rows(join(totals, words)) < 150_000


def test_answers_after_last_interval_start_are_distributed_across_tasks(
    spark, no_broadcast, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    answers = spark.range(400_000).selectExpr(
        "'a' AS job", "timestamp_seconds(2e9 + id) AS time"
    )
    runs = create_df(
        spark, "job string, start timestamp, end timestamp", [("a", at(0), None)]
    )
    joined_df = join_intervals(
        answers, runs, "job", F.col("time"), "start", "end", "left"
    )
    assert max_partition_rows(joined_df) < 150_000


def test_lesson_totals_and_skewed_questions_are_salted(
    spark, odd_dir, plan_of, crowded, no_broadcast
):
    inputs = read_inputs(spark, odd_dir)
    assert "_salt" in plan_of(
        lessons_with_weak_words(inputs.log(SYNONYM), inputs.words())
    )
    responses = inputs.log(MATH).withColumn("block", F.lit(0))
    questions = create_df(spark, "question_id long, difficulty double", [(7, 0.0)])
    assert "_salt" in plan_of(
        calibration._with_difficulties(responses, questions).count()
    )


def test_one_edit_links_avoids_python_udfs(spark, plan_of):
    plan = plan_of(
        one_edit_links(spark.range(9).selectExpr("id AS node", "string(id) AS text"))
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_materialize_writes_to_checkpoint_directory(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )
