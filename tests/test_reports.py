"""Boundary tests for each report, using small inputs and hand-computed expected results."""

from datetime import date

import pytest

from lessonlens.catalog import get_named_queries
from lessonlens.lanes import MATH
from lessonlens.reports.quality import shared_account_signals
from tests.odd_tables import ONE_MICROSECOND
from tests.support import assert_same_rows, at, rows, write_inputs

QUERIES = get_named_queries()
DAY, WEEK = 1440, 7 * 1440

# Minute offset of the end of the first week, given that ``at(0)`` is Monday at 10:00.
WEEK_END = WEEK - 600
WORDS = [(1, "big"), (2, "BIG"), (3, "calm"), (4, "tall ")]


def math(user=1, lesson=10, question=7, right=True, ms=100, ts=at(0), received=at(0)):
    return user, lesson, question, right, ms, ts, received


def spelling(word, **overrides):
    return math(question=word, **overrides)


def synonym(word="calm", course=2, **overrides):
    user, *rest = math(question=word, **overrides)
    return user, course, *rest


def run(
    record_id, status, start_minute, end_minute=None, run_id=None, lane=MATH.job_name
):
    finished_at = None if end_minute is None else at(end_minute)
    error = "disk full" if status == "FAILED" else None
    return (
        record_id,
        run_id,
        lane,
        status,
        at(start_minute),
        finished_at,
        error,
        0,
        0,
        0,
        "v",
    )


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name, columns, expected, *query_args, **tables):
        result_df = QUERIES[query_name](
            spark, write_inputs(tmp_path, words=WORDS, **tables), *query_args
        )
        assert_same_rows(rows(result_df, *columns.split()), expected)

    return assert_query_result


def test_gap_of_exactly_thirty_minutes_does_not_end_session(check):
    answers = [
        math(),
        math(ts=at(60) + ONE_MICROSECOND),
        math(ts=None),
        math(user=None),
    ]
    logs = {"math_attempts": answers, "attempts": [synonym(ts=at(30), right=None)]}
    expected = [(1, 2, 2, 0.5), (2, 1, 1, 1.0)]
    check(
        "practice_sessions", "session_no attempts lanes accuracy_rate", expected, **logs
    )


def test_lane_ties_break_by_name_and_days_end_at_utc_midnight(check):
    answers = [math(ts=at(840) - ONE_MICROSECOND), math(ts=at(840)), math(ts=None)]
    logs = {
        "math_attempts": answers,
        "attempts": [synonym(), synonym(course=1, right=False)],
    }
    columns = (
        "weakest_lane active_days synonym_attempts spelling_attempts spelling_accuracy"
    )
    check("learner_overview", columns, [("math", 2, 1, 0, None)], **logs)


def test_previous_accuracy_is_null_after_inactive_week(check):
    outcomes = {
        at(WEEK_END) - ONE_MICROSECOND: True,
        at(WEEK_END): False,
        at(4 * WEEK): True,
    }
    answers = [math(ts=ts, right=is_correct) for ts, is_correct in outcomes.items()]
    week_starts = [date(2024, 1, day) for day in (1, 8, 29)]
    expected = list(zip(week_starts, [None, 1.0, None], [1.0, 0.5, 0.5]))
    columns = "week_start previous_accuracy four_week_accuracy"
    check("weekly_learner_progress", columns, expected, math_attempts=answers)


def test_cohort_retention_counts_distinct_learners_per_week(check):
    answers = [
        math(1),
        math(2, ts=at(WEEK_END) - ONE_MICROSECOND),
        *[math(2, ts=at(WEEK_END))] * 2,
    ]
    expected = [(0, 2, 1.0), (1, 2, 0.5)]
    check(
        "cohort_retention",
        "weeks_since cohort_size retention",
        expected,
        math_attempts=answers,
    )


def test_equal_accuracies_have_same_rank(check):
    answers = [
        math(1),
        math(2),
        math(3),
        math(3, right=None),
        math(4, right=False),
        math(None),
    ]
    expected = [
        (1, 1, 0.5, 0.75),
        (2, 1, 0.5, 0.75),
        (3, 3, 0.25, 0.75),
        (4, 4, 0.0, 0.75),
    ]
    columns = "user_id standing share_below lesson_median"
    check("learner_lesson_standing", columns, expected, math_attempts=answers)


def test_answer_received_at_evaluation_time_counts_in_previous_ranking(check):
    answers = [
        synonym("calm"),
        synonym("tall ", right=False, received=at(0) + ONE_MICROSECOND),
    ]
    expected = [(3, "moved", 1, 2), (4, "entered", None, 1)]
    columns = "word_id change old_position new_position"
    check("weak_word_changes", columns, expected, at(0), attempts=answers)


def test_review_queue_excludes_miss_with_same_timestamp_as_correct_answer(check):
    answers = [math(), math(right=False), math(question=8)]
    answers += [
        math(question=8, right=is_correct, ts=at(0) + ONE_MICROSECOND)
        for is_correct in (False, False, None)
    ]
    check("review_queue", "item open_misses", [("8", 2)], math_attempts=answers)


def test_incorrect_answer_sorts_first_on_timestamp_tie(check):
    outcomes = [
        (0, True),
        (1, True),
        (2, True),
        (2, False),
        (3, None),
        (4, True),
        (5, True),
    ]
    answers = [math(right=is_correct, ts=at(minute)) for minute, is_correct in outcomes]
    columns = "graded_attempts longest_streak attempts_to_mastery mastered_at"
    check("item_mastery", columns, [(6, 3, 6, at(5))], math_attempts=answers)


def test_response_time_of_exactly_one_fifth_of_median_is_not_rapid(check):
    answers = [
        math(ms=ms, right=ms != 199)
        for ms in (0, None, 199, 200, 1000, 3000, 3000, 3000)
    ]
    columns = "timed_attempts rapid_attempts rapid_accuracy other_accuracy"
    check("rapid_guessing", columns, [(6, 1, 0.0, 1.0)], math_attempts=answers)


def test_lessons_with_null_timestamps_sort_first_by_recency(check):
    answers = [
        synonym(lesson=n, ts=ts) for n, ts in enumerate([at(0), at(5), None, at(5)])
    ]
    check(
        "synonym_lesson_rollups",
        "position lesson_id",
        [(1, 2), (2, 1)],
        2,
        attempts=answers,
    )


def test_rollup_distinguishes_null_lesson_from_course_subtotal(check):
    answers = [synonym(), synonym(lesson=None, right=False), synonym(course=10)]
    expected = [("lesson", 10, 1, 1), ("lesson", None, 1, 1)]
    expected += [("course", None, 2, 1), ("all", None, 2, 1)]
    check(
        "course_rollup",
        "level lesson_id attempts_total learners",
        expected,
        attempts=answers,
    )


def test_high_volume_account_skews_overall_accuracy_but_not_learner_mean(check):
    answers = [*(math(1, ms=ms) for ms in (1, 2, 4)), math(2, right=False, ms=9)]
    answers += [
        math(question=8, ms=None),
        math(question=9, ms=-5),
        math(None, question=9),
    ]
    expected = [
        ("7", 0.75, 0.5, 3.0, 1),
        ("8", 1.0, 1.0, None, 2),
        ("9", 1.0, 1.0, -5.0, 2),
    ]
    columns = (
        "item accuracy_rate mean_learner_accuracy median_response_ms difficulty_rank"
    )
    check("item_difficulty", columns, expected, math_attempts=answers)


def test_discrimination_is_null_when_all_learners_answer_correctly(check):
    answers = [
        math(n, question=q, right=n == 1 or q == 9) for n in (1, 2) for q in (7, 8, 9)
    ]
    answers += [math(2, right=True, ts=at(1)), math(3)]
    expected = [(7, 2, 1.0), (8, 2, 1.0), (9, 2, None)]
    columns = "question_id learners discrimination"
    check("item_discrimination", columns, expected, math_attempts=answers)


def test_learning_curve_numbers_only_graded_attempts_across_lessons(check):
    answers = [
        math(),
        math(right=False),
        math(right=None, ts=at(1)),
        math(lesson=20, ts=at(2)),
    ]
    expected = [(1, 0.0), (2, 1.0), (3, 1.0)]
    check("learning_curve", "try_no accuracy_rate", expected, math_attempts=answers)


def test_forgetting_curve_truncates_gaps_to_whole_days(check):
    outcomes = [
        (at(0), True),
        (at(DAY), True),
        (at(2 * DAY) - ONE_MICROSECOND, False),
        (at(9 * DAY), True),
    ]
    answers = [math(right=is_correct, ts=ts) for ts, is_correct in outcomes]
    expected = [(0, 1, 0.0), (1, 1, 1.0)]
    check(
        "forgetting_curve",
        "gap_days reviews recall_rate",
        expected,
        math_attempts=answers,
    )


def test_co_missed_pair_requires_two_co_occurrences(check):
    missed = {1: ["Big", "big", "calm", "tall "], 2: ["big", "calm"], 3: ["tall "]}
    answers = [
        synonym(word, user=user, right=False)
        for user in missed
        for word in missed[user]
    ]
    check(
        "co_missed_words",
        "word_a word_b together lift",
        [(1, 3, 2, 1.5)],
        attempts=answers,
    )


def test_accuracy_of_exactly_fifty_percent_is_not_weak(check):
    synonym_answers = [synonym(), synonym(right=False), synonym(user=2, right=False)]
    logs = {
        "attempts": synonym_answers,
        "spelling_attempts": [spelling("CALM", right=None)],
    }
    check(
        "word_meaning_vs_spelling",
        "word learners weak_spelling_only",
        [("calm", 1, 1)],
        **logs,
    )


def test_offset_of_exactly_one_hour_is_neither_late_nor_future_dated(check):
    times = [at(-60), at(-60) - ONE_MICROSECOND, at(60), at(60) + ONE_MICROSECOND, None]
    answers = [math(ts=ts, ms=ms) for ts, ms in zip(times, [1, 0, -1, None, 5])]
    columns = "attempts late ahead null_ts bad_response null_response"
    check(
        "attempt_quality_report", columns, [(5, 1, 1, 1, 2, 1)], math_attempts=answers
    )


def test_delay_bucket_upper_bound_is_inclusive(check):
    answers = [
        math(ts=ts)
        for ts in (
            at(5),
            at(-1),
            at(-1) - ONE_MICROSECOND,
            at(-4 * WEEK) - ONE_MICROSECOND,
            None,
        )
    ]
    expected = [(1, 2, 0.5), (10, 1, 0.75), (None, 1, 1.0)]
    columns = "within_minutes attempts share_arrived"
    check("arrival_delay_profile", columns, expected, math_attempts=answers)


def test_course_with_null_timestamp_counts_as_most_recent(check):
    answers = [
        synonym(course=2),
        synonym(course=3),
        synonym(course=3),
        synonym(course=4, ts=None),
    ]
    columns = "courses stored_course_id measured_course_id attempts_hidden"
    check("lesson_course_conflicts", columns, [(3, 4, 3, 2)], attempts=answers)


def test_late_answer_timestamped_at_watermark_is_reported_missing(check):
    answers = [
        math(received=at(1)),
        math(question=8),
        math(question=8, ts=at(1), received=at(1)),
    ]
    answers.append(math(question=9))
    expected = [("7", "missing", 0, 1), ("8", "partial", 1, 2)]
    columns = "question_id kind stored_attempts rebuilt_attempts"
    check(
        "insight_drift_report", columns, expected, at(0), at(9), math_attempts=answers
    )


def test_whitespace_in_answer_or_dictionary_makes_headword_unknown(check):
    answers = [
        synonym(word) for word in ("CALM", "Tall", "tall", "\xa0calm", "ghost", None)
    ]
    expected = [("tall", 2, True), ("\xa0calm", 1, True), ("ghost", 1, False)]
    columns = "headword attempts matches_when_stripped"
    check("unknown_headwords", columns, expected, attempts=answers)


def test_dictionary_collisions_double_count_answers(check):
    answers = [synonym("Big"), synonym("big"), synonym("big", course=1)]
    columns = "headword entries attempts extra_counts"
    check("dictionary_collisions", columns, [("big", 2, 2, 2)], attempts=answers)


def test_word_totals_equal_lesson_totals_minus_unmatched_plus_duplicate_matches(check):
    answers = [synonym(word) for word in ("big", "calm", "ghost", None)]
    columns = (
        "lesson_attempts null_headwords unknown_headwords extra_matches word_attempts"
    )
    check("word_lesson_reconciliation", columns, [(4, 1, 1, 1, 3)], attempts=answers)


def test_back_to_back_runs_do_not_overlap(check):
    runs = [
        run(1, "FAILED", 0, 2, "a"),
        run(2, "SUCCESS", 2, 6, "a"),
        run(3, "STARTED", 5),
    ]
    columns = "runs failed unfinished retries overlapping avg_seconds"
    check("job_run_health", columns, [(3, 1, 1, 1, 1, 180.0)], job_runs=runs)


def test_outage_start_is_inclusive_and_end_is_exclusive(check):
    runs = [run(1, "FAILED", 0, 1), run(2, "STARTED", 5), run(3, "SUCCESS", 9, 10)]
    answers = [
        math(received=time)
        for time in (at(0) - ONE_MICROSECOND, at(0), at(9), at(99 * DAY))
    ]
    tables = {"job_runs": [*runs, run(4, "FAILED", 20, 21)], "math_attempts": answers}
    expected = [(1, 2, at(9), 1), (4, 1, None, 1)]
    check(
        "job_outages",
        "first_run_id runs recovered_at attempts_waiting",
        expected,
        **tables,
    )


def test_answer_timestamped_at_watermark_is_skipped(check):
    answers = [
        math(ts=None),
        *(math(ts=ts, received=at(8)) for ts in (at(1), at(1) + ONE_MICROSECOND, None)),
    ]
    answers.append(math(received=at(10) + ONE_MICROSECOND))
    runs = [run(1, "SUCCESS", 0, 1), run(2, "SUCCESS", 10, 11)]
    columns = "taken skipped pending avg_wait_seconds"
    tables = {"job_runs": runs}
    check(
        "skipped_attempts_audit",
        columns,
        [(2, 2, 1, 60.0)],
        math_attempts=answers,
        **tables,
    )


def test_future_dated_answer_is_reprocessed_until_watermark_reaches_it(check):
    runs = [run(n, "SUCCESS", n * DAY, n * DAY + 1) for n in range(4)]
    runs += [
        run(4, "FAILED", 9, 10),
        run(5, "STARTED", 11),
        run(6, "SUCCESS", 0, 1, lane=None),
    ]
    tables = {
        "job_runs": runs,
        "math_attempts": [math(ts=at(2 * DAY + 1)), math(ts=None)],
    }
    expected = [
        (n, "SUCCESS", None, processed) for n, processed in enumerate([2, 1, 1, 0])
    ]
    expected += [
        (4, "FAILED", "disk full", 0),
        (5, "STARTED", None, 0),
        (6, "SUCCESS", None, None),
    ]
    check("run_audit", "id status error_message attempts_taken", expected, **tables)


def test_replies_are_classified_as_failed_blank_or_usable(check):
    # These replies are synthetic test data.
    texts = [None, "", "\xa0", " Fine. "]
    replies = [
        (reply_id, 1, 10, at(0), text, None) for reply_id, text in enumerate(texts)
    ]
    columns = "calls failed blank usable lessons avg_summary_length"
    check(
        "summary_reply_health", columns, [(4, 1, 2, 1, 1, 5.0)], summary_replies=replies
    )


def test_single_overlap_does_not_flag_account_as_shared(check):
    def overlap(user, minute):
        return [
            math(user, lesson, ts=at(minute + n / 10))
            for n, lesson in enumerate((10, 20, 10))
        ]

    answers = [
        *overlap(1, 0),
        *overlap(2, 0),
        *overlap(2, 1),
        *overlap(2, 2),
        *overlap(3, 0)[:2],
    ]
    answers += [
        math(4, ts=at(day * DAY + hour * 60)) for day in range(2) for hour in range(6)
    ]
    answers += [
        math(5, ts=at(day * DAY + hour * 60)) for day in range(9) for hour in range(5)
    ]
    expected = [(1, 1, 0, False), (2, 3, 0, True), (4, 0, 2, True)]
    columns = "user_id parallel_minutes long_days is_shared"
    check("shared_account_signals", columns, expected, math_attempts=answers)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_only_demo_account_is_flagged_as_shared(spark, samples, scale):
    flagged_df = shared_account_signals(spark, f"{samples}/{scale}").filter("is_shared")
    assert rows(flagged_df, "user_id") == [(1001,)]
