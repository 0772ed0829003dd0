"""Test headword suggestions and spelling variants against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import pytest

from lessonlens.reports.vocabulary import headword_suggestions, spelling_variant_groups
from tests.support import assert_same_rows, connect_duckdb, edit_distance, rows


@pytest.fixture(params=["odd_dir", "small_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def bounded_edit_distance(left, right, max_distance):
    if (
        abs(len(left) - len(right)) > max_distance
        or len(set(left) - set(right)) > max_distance
    ):
        return None
    distance = edit_distance(left, right)
    return distance if distance <= max_distance else None


def test_suggests_nearest_entry_by_edit_distance(spark, folder):
    conn = connect_duckdb(folder)
    entries = conn.sql("SELECT * FROM words WHERE headword IS NOT NULL").fetchall()
    logged_headwords = conn.sql(
        "SELECT headword FROM attempts WHERE course_id BETWEEN 2 AND 9 AND headword IS NOT NULL"
    )
    expected = []
    for headword, attempt_count in Counter(
        word.lower() for (word,) in logged_headwords.fetchall()
    ).items():
        candidates = (
            (bounded_edit_distance(headword, entry.lower(), 2), entry_id, entry)
            for entry_id, entry in entries
        )
        matches = [candidate for candidate in candidates if candidate[0] is not None]
        distance, word_id, entry = min(matches, default=(None, None, None))
        if distance != 0:
            expected.append((headword, attempt_count, word_id, entry, distance))
    assert_same_rows(rows(headword_suggestions(spark, folder)), expected)


def test_variant_groups_are_single_edit_connected_components(spark, folder):
    count_query = "SELECT word, count(*) FROM spelling_attempts WHERE word IS NOT NULL GROUP BY word"
    attempt_counts = dict(connect_duckdb(folder).sql(count_query).fetchall())
    groups = {word: {word} for word in attempt_counts}
    for left, right in combinations(attempt_counts, 2):
        if bounded_edit_distance(left.lower(), right.lower(), 1) is not None:
            merged_group = groups[left] | groups[right]
            groups |= dict.fromkeys(merged_group, merged_group)

    expected = []
    for word, group in groups.items():
        canonical_word = min(
            group, key=lambda member: (-attempt_counts[member], member)
        )
        expected.append(
            (
                word,
                attempt_counts[word],
                canonical_word,
                len(group),
                sum(map(attempt_counts.get, group)),
            )
        )
    assert_same_rows(rows(spelling_variant_groups(spark, folder)), expected)
