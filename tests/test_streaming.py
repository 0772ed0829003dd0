"""Tests for streaming jobs with varying batch boundaries, batch order and crash recovery."""

import random
from pathlib import Path

import pytest
from lessonlens.lanes import MATH, SPELLING
from lessonlens.sources.inputs import read_inputs, stream_logs
from lessonlens.streaming import activity, alerts, insights, lessons
from lessonlens.streaming.runner import STATE_SETTINGS
from tests.odd_tables import ONE_MICROSECOND
from tests.support import assert_same_rows, at, append_input_file, rows

ORDER_INDEPENDENT_JOBS = {
    insights.streaming_synonym_refresh: (
        insights.refresh_synonym_words,
        insights.LIVE_SYNONYM_WORDS,
    ),
    insights.streaming_spelling_math_refresh: (
        insights.refresh_spelling_math,
        insights.LIVE_SPELLING_MATH_ITEMS,
    ),
    lessons.streaming_lesson_insights: (
        lessons.refresh_synonym_lessons,
        lessons.LIVE_SYNONYM_LESSONS,
    ),
    activity.streaming_attempt_dedup: (
        activity.deduplicate_math_answers,
        activity.DISTINCT_MATH_ANSWERS,
    ),
    activity.streaming_hourly_activity: (
        activity.refresh_hourly_activity,
        activity.HOURLY_ACTIVITY,
    ),
    activity.streaming_lesson_visits: (
        activity.refresh_spelling_visits,
        activity.SPELLING_VISITS,
    ),
}


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


@pytest.fixture
def streams(spark, landing, odd_dir):
    return stream_logs(spark, landing, read_inputs(spark, odd_dir))


def simulate_crash_before_commit(store):
    """Delete the latest checkpoint commit to simulate a crash between a batch's write and commit."""
    commit_file = max(Path(store.folder).glob("*_progress/commits/[0-9]*"))
    commit_file.unlink()
    commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)


def test_late_answer_merges_two_visits(landing, streams, store):
    def ingest_and_read_visits(*times):
        append_input_file(
            landing,
            SPELLING.log,
            [(1, 10, "big", True, 1, time, at(99)) for time in times],
        )
        activity.refresh_spelling_visits(streams, store).awaitTermination()
        visits = store.table(activity.SPELLING_VISITS).read().orderBy("started_at")
        return rows(visits, "started_at", "ended_at", "attempts")

    after_gap = at(30) + ONE_MICROSECOND
    assert len(ingest_and_read_visits(at(0), at(20), after_gap)) == 3
    assert ingest_and_read_visits(at(10)) == [
        (at(0), at(20), 3),
        (after_gap, after_gap, 1),
    ]


def test_incorrect_answer_streak_raises_one_alert_across_batches(
    landing, streams, store
):
    minutes = iter(range(99))
    for batch_id, outcomes in enumerate(["x", "xx", "x.xx", "x.xxx"]):
        answers = [
            (1, 10, 7, outcome == ".", 1, None, at(next(minutes)))
            for outcome in outcomes
        ]
        append_input_file(landing, MATH.log, answers)
        alerts.raise_struggle_alerts(streams, store).awaitTermination()
        if batch_id == 1:
            # Simulate a crash after the alert is written but before the state is committed.
            simulate_crash_before_commit(store)
            next(Path(store.folder).glob("struggle_state/*batch-1/_SUCCESS")).unlink()
            alerts.raise_struggle_alerts(streams, store).awaitTermination()

    assert_same_rows(
        rows(store.append_only(alerts.STRUGGLE_ALERTS).read()),
        [(1, 10, 1, at(0), at(2)), (1, 10, 2, at(5), at(7)), (1, 10, 3, at(9), at(11))],
    )


def test_stream_with_trigger_interval_stays_active(spark, landing, streams, store):
    answer = (1, 10, "big", True, 1, at(0), at(0))
    append_input_file(landing, MATH.log, [])
    append_input_file(landing, SPELLING.log, [answer])
    query = insights.refresh_spelling_math(streams, store, "1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert rows(
        store.table(insights.LIVE_SPELLING_MATH_ITEMS).read(), "attempts_total"
    ) == [(1,)]
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)
