"""Tests that approximate aggregates stay within their documented error bounds."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from lessonlens.operators.frames import filter_not_null
from lessonlens.reports import estimates
from lessonlens.sources.inputs import read_inputs
from tests.odd_tables import generate_edge_case_tables
from tests.support import at, rows, write_inputs


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write the edge-case tables plus enough synthetic math answers to make sketches inexact."""
    rng = random.Random(2)
    tables = generate_edge_case_tables()
    for _ in range(60_000):
        ts = at(1440 * rng.choice([0, 1, 27, 28, 29]))
        user_id = rng.randrange(40_000)
        response_ms = int(rng.lognormvariate(8, 1))
        tables["math_attempts"].append((user_id, 1, 7, True, response_ms, ts, ts))
    return write_inputs(tmp_path_factory.mktemp("busy"), **tables)


def test_active_learner_counts_are_within_five_percent(spark, busy_dir):
    answers_df = filter_not_null(
        read_inputs(spark, busy_dir).answers(), "user_id", "ts"
    )
    learners = defaultdict(list)
    for lane, user_id, ts in rows(answers_df, "lane", "user_id", "ts"):
        learners[lane, ts.date()].append(user_id)
        learners["all", ts.date()].append(user_id)

    result = rows(estimates.approx_active_learners(spark, busy_dir))

    assert sorted(row[:2] for row in result) == sorted(learners)
    for lane, day, attempts, daily, monthly in result:
        window = [
            learners.get((lane, day - timedelta(days_ago)), [])
            for days_ago in range(28)
        ]
        assert attempts == len(window[0])
        assert daily == pytest.approx(len(set(window[0])), rel=0.05)
        assert monthly == pytest.approx(len(set().union(*window)), rel=0.05)


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, busy_dir):
    answers_df = filter_not_null(
        read_inputs(spark, busy_dir).answers(), "lesson_id", "response_ms"
    )
    times_by_lesson = defaultdict(list)
    for lane, lesson_id, response_ms in rows(
        answers_df, "lane", "lesson_id", "response_ms"
    ):
        times_by_lesson[lane, lesson_id].append(response_ms)

    result = rows(estimates.approx_response_quantiles(spark, busy_dir))

    assert sorted(row[:2] for row in result) == sorted(times_by_lesson)
    for lane, lesson_id, count, *values in result:
        times = times_by_lesson[lane, lesson_id]
        assert (
            count == len(times)
            and values == sorted(values)
            and set(values) <= set(times)
        )
        for value, quantile in zip(values, estimates.QUANTILES.values()):
            assert sum(time < value for time in times) / count <= quantile + 0.005
            assert sum(time <= value for time in times) / count >= quantile - 0.005
