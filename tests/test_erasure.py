"""Tests for erasing learner data and applying dictionary changes to stored insights."""

import pyarrow.parquet as pq

from lessonlens.cli import main
from lessonlens.lanes import SYNONYM
from lessonlens.plans.dictionary_repair import (
    find_changed_entries,
    repair_word_insights,
)
from lessonlens.plans.rebuilds import synonym_word_aggregates
from lessonlens.sources.inputs import read_inputs
from lessonlens.sources.schemas import MATH_QUESTION_INSIGHTS
from lessonlens.streaming.insights import LIVE_SYNONYM_WORDS
from tests import worked_example
from tests.support import assert_same_rows, at, rows, write_inputs


def test_repair_matches_full_rebuild_with_new_dictionary(
    spark, example_dir, store, tmp_path
):
    words = [(1, "Happy"), (2, " big"), (4, "calm"), (5, "ghost"), (6, None)]
    revised_dir = write_inputs(
        tmp_path / "revised", attempts=worked_example.ATTEMPTS, words=words
    )
    old = read_inputs(spark, example_dir)
    new = read_inputs(spark, revised_dir)
    changes = dict(
        rows(find_changed_entries(old.words(), new.words()), "word_id", "change")
    )
    assert changes == {2: "altered", 3: "dropped", 5: "added", 6: "added"}
    table = store.table(LIVE_SYNONYM_WORDS)
    table.upsert(synonym_word_aggregates(spark, example_dir))

    assert sorted(
        rows(repair_word_insights(table, new.log(SYNONYM), old.words(), new.words()))
    ) == [
        (1, 2, 10, 2, "update", 1, 1, 0.0, 0.0),
        (1, 2, 10, 3, "delete", 1, 0, 0.0, None),
        (1, 2, 10, 5, "insert", 0, 1, None, 0.0),
    ]
    input_args = ["--former-inputs", example_dir, "--inputs", revised_dir]
    main(["revise-words", *input_args, "--store", store.folder])
    assert_same_rows(
        rows(table.read()), rows(synonym_word_aggregates(spark, revised_dir))
    )
