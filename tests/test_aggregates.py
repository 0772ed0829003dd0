"""Tests for aggregate metrics and weak-word rankings, using the worked example."""

from lessonlens.lanes import SYNONYM
from lessonlens.operators.ranking import get_most_recent_groups
from lessonlens.plans import rebuilds
from tests.support import assert_same_rows, at, rows

WORD_MEASURES = [
    (4, 9, 30, 1, 1, 0, 1.0, None, None, None, 0.7),
    (3, 3, 20, 4, 1, 0, 1.0, 800.0, at(12), None, 0.7),
    (3, 2, 20, 4, 1, 1, 0.0, 600.0, at(11), at(11), 0.3),
    (2, 2, None, 4, 1, 0, 1.0, 400.0, at(10), None, 0.7),
    (1, 2, 10, 4, 1, 1, 0.0, 1301.0, at(8), at(8), 0.3),
    (1, 2, 10, 2, 1, 1, 0.0, 500.0, at(4), at(4), 0.3),
    (1, 2, 10, 3, 1, 1, 0.0, 500.0, at(4), at(4), 0.3),
    (1, 2, 10, 1, 3, 1, 1 / 3, 1500.5, at(3), at(2), 1.3 / 3),
]


def test_word_aggregates_ignore_case_but_not_whitespace(spark, example_dir):
    assert_same_rows(
        rows(rebuilds.synonym_word_aggregates(spark, example_dir)), WORD_MEASURES
    )


def test_lesson_rollups_count_each_answer_once(spark, example_dir):
    assert_same_rows(
        rows(rebuilds.synonym_lesson_rollups(spark, example_dir)),
        [
            (4, 9, 30, 1, 0, 1.0, None, None, None),
            (3, 3, 20, 1, 0, 1.0, 800.0, at(12), None),
            (3, 2, 20, 1, 1, 0.0, 600.0, at(11), at(11)),
            (1, 2, 10, 8, 6, 0.125, 7502 / 7, at(8), at(8)),
        ],
    )


def test_spelling_aggregates_are_case_sensitive_and_keep_null_words(spark, example_dir):
    groups = rows(
        rebuilds.spelling_word_aggregates(spark, example_dir), "user_id", "headword"
    )
    assert len(groups) == 11
    assert {(1, "happy"), (1, "HAPPY"), (1, "Happy"), (1, None)} <= set(groups)


def test_math_question_ids_are_cast_to_string(spark, example_dir):
    assert rows(rebuilds.math_question_aggregates(spark, example_dir), "headword") == [
        ("7",)
    ]


def test_most_recent_groups_sorts_null_timestamps_first_and_breaks_ties_by_key(
    spark, example_dir
):
    keys = [*SYNONYM.lesson_keys, "word_id"]
    recent_df = get_most_recent_groups(
        rebuilds.synonym_word_aggregates(spark, example_dir), keys, 6
    )
    assert rows(recent_df.orderBy("position"), *keys) == [
        row[:4] for row in WORD_MEASURES[:6]
    ]


def test_top_weak_words_ranks_weakest_first(spark, example_dir):
    ranked_df = (
        rebuilds.top_weak_words(spark, example_dir)
        .filter("user_id = 1")
        .orderBy("position")
    )
    words = rows(ranked_df, "word_id", "headword")
    assert words == [(2, "big"), (3, "BIG"), (4, "calm"), (1, "Happy")]
