"""Tests for exact deduplication."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lessonlens.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import documents
from tests.support import create_df, rows

LONG_TEXT = "many words " * 200_000
INPUT_SCHEMA = "doc_id long, text string, digest long, key string"
ROWS = [
    (1, "a b", 1, "x"),
    (2, "a \t\r\n\v\fb", 2, "x"),
    (3, "a b ", 3, "x"),
    (4, "a\xa0b", 4, None),
    (4, "a\xa0b", 4, None),
    (5, None, None, "x"),
    (6, "", 6, "x"),
    (7, LONG_TEXT + "a", 7, "x"),
    (8, LONG_TEXT + "b", 8, "x"),
    (None, "a b", 9, "x"),
    (None, "nameless", 10, "x"),
]
EXPECTED_ROWS = [
    (None, None, 1, True),
    (None, 1, 3, False),
    (1, 1, 3, True),
    (2, 1, 3, False),
    (3, 3, 1, True),
    (4, 4, 2, True),
    (4, 4, 2, True),
    (5, 5, 2, True),
    (6, 5, 2, False),
    (7, 7, 1, True),
    (8, 8, 1, True),
]


@pytest.mark.parametrize(
    "options", [{}, {"digest": F.length, "salts": 2}], ids=["sha", "weak"]
)
def test_groups_by_full_text_regardless_of_hash_collisions(spark, options):
    result_df = find_exact_duplicates(create_df(spark, INPUT_SCHEMA, ROWS), **options)
    assert rows(result_df.orderBy("doc_id", "keep_id").drop("digest")) == EXPECTED_ROWS


def test_handles_skewed_duplicate_group(spark, crowded, no_broadcast):
    texts = ["same\ntext" if n % 3 else f"text {n}" for n in range(900)]
    actual = rows(
        find_exact_duplicates(documents(spark, texts).repartition(9), salts=4)
    )
    digest = sha256(b"same text").hexdigest()
    assert len(actual) == 900
    assert {row for row in actual if row[0] % 3} == {
        (n, 1, 600, n == 1, digest) for n in range(900) if n % 3
    }


def test_dedup_keeps_one_unchanged_row_per_text(spark):
    deduped_df = drop_exact_duplicates(create_df(spark, INPUT_SCHEMA, ROWS)).orderBy(
        "doc_id"
    )
    assert rows(deduped_df) == [ROWS[index] for index in (10, 0, 2, 3, 5, 7, 8)]


def test_handles_empty_input(spark):
    assert rows(find_exact_duplicates(documents(spark, []))) == []
