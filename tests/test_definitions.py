"""Tests that each query with a SQL definition returns the same rows as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from lessonlens.catalog import get_named_queries
from lessonlens.definitions import get_sql_definition
from lessonlens.sources import store
from tests.support import assert_same_rows, connect_duckdb, rows

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]
SEQUENCE_QUERIES = [
    "review_queue",
    "item_mastery",
    "learning_curve",
    "forgetting_curve",
    "knowledge_tracing",
    "streaming_struggle_alerts",
]
LOOKUP_QUERIES = [
    "attempts_with_word_ids",
    "invented_summary_words",
    "learner_lesson_standing",
    "rapid_guessing",
    "item_difficulty",
    "word_lesson_reconciliation",
    "co_missed_words",
    "skipped_attempts_audit",
    "job_outages",
    "run_audit",
    "streaming_synonym_refresh",
    "streaming_lesson_insights",
]
STATEFUL_QUERIES = [
    "late_attempt_repair",
    "streaming_lesson_insights",
    "streaming_lesson_visits",
    "streaming_struggle_alerts",
]


def compare(spark, name, folder):
    actual_df = QUERIES[name](spark, folder)
    reference = connect_duckdb(folder).sql(get_sql_definition(QUERIES[name]))
    assert set(actual_df.columns) - set(reference.columns) <= {"job_run_id"}
    expected = reference.fetchall()
    assert_same_rows(rows(actual_df, *reference.columns), expected)
    return expected


@cache
def compare_side_by_side(spark, names, folder):
    """Run batch query comparisons concurrently, since small queries leave most cores idle.

    Streaming queries are excluded because starting one changes the session configuration.
    """
    batch_names = [
        name
        for name in names
        if name in QUERIES_WITH_SQL and not name.startswith("streaming")
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, spark, name, folder) for name in batch_names}


@pytest.fixture
def compared(request, spark):
    """Wrap ``compare`` so a test's first case runs all its selected batch cases concurrently."""
    cases = [
        item for item in request.session.items if item.function is request.function
    ]
    names = tuple(case.callspec.params["name"] for case in cases)

    def get_result(name, folder):
        futures = compare_side_by_side(spark, names, folder)
        return (
            futures[name].result() if name in futures else compare(spark, name, folder)
        )

    return get_result


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(compared, odd_dir, name):
    assert compared(name, odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(compared, small_dir, name):
    assert compared(name, small_dir)


@pytest.mark.parametrize("name", SEQUENCE_QUERIES)
def test_matches_sql_when_skewed_keys_are_split(spark, odd_dir, crowded, name):
    assert compare(spark, name, odd_dir)


@pytest.mark.parametrize("name", STATEFUL_QUERIES)
def test_matches_sql_when_state_is_filtered_to_batch_keys(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(
        store, "fits_broadcast", lambda spark, folder, *args: "/keys-" in folder
    )
    assert compare(spark, name, odd_dir)
