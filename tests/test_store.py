"""Tests for table storage in Parquet directories and in a database."""

from dataclasses import replace

import pytest

from lessonlens.sources import store as store_module
from lessonlens.sources.schemas import LONG, STRING, TableSpec, schema
from tests.support import assert_same_rows, create_df, rows

SPEC = TableSpec(
    "scores",
    schema(learner=LONG, word=STRING, origin=STRING, score=LONG),
    key=("learner", "word"),
    insert_only=("origin",),
)


def scores(spark, *records):
    return create_df(spark, SPEC.schema, records)


def failing_scores(spark):
    score_expr = "if(id = 3, raise_error('disk full'), id) AS score"
    return spark.range(0, 4, 1, 4).selectExpr(
        "id learner", "NULL word", "'new' origin", score_expr
    )


def test_read_ignores_uncommitted_files(spark, store, tmp_path):
    table = store.table(SPEC)
    table.upsert(scores(spark, (1, "a", "old", 1)))
    table.upsert(scores(spark, (1, "a", "new", 2)), batch=7)
    next(tmp_path.glob("store/scores/*batch-7/_SUCCESS")).unlink()
    assert rows(table.read()) == [(1, "a", "old", 1)]
    assert not table.has_batch(7)


def test_out_of_order_batch_ids_are_tracked(spark, store):
    store.table(SPEC).upsert(scores(spark), batch=12)
    store.table(SPEC).upsert(scores(spark), batch=0)
    assert [n for n in range(14) if store.table(SPEC).has_batch(n)] == [0, 12]


def test_compaction_preserves_rows_and_limits_files_read(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_LIVE_COMMITS", 3)
    table = store.table(SPEC)
    for n in range(5):
        table.upsert(
            scores(spark, (n, "a", f"write {n}", n), (None, None, f"write {n}", n)), n
        )
    expected = [
        (None, None, "write 0", 4),
        *((n, "a", f"write {n}", n) for n in range(5)),
    ]
    assert_same_rows(rows(table.read()), expected)
    assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) == 2
    assert table.has_batch(0)


def test_copy_on_write_matches_merge_on_read_and_uses_one_directory(spark, store):
    merge_on_read = store.table(SPEC)
    copy_on_write = store.table(replace(SPEC, name="whole_scores", upserted_whole=True))
    for table in (merge_on_read, copy_on_write):
        table.upsert(
            scores(spark, (1, "a", "old", 1), (None, None, None, 2), (3, "a", "old", 3))
        )
        table.update(
            create_df(spark, "learner long, word string, score long", [(3, "a", 30)])
        )
        changes = [(1, "a", "new", None), (None, None, "new", 20), (4, None, "new", 40)]
        table.upsert(scores(spark, *changes), batch=2)
    assert_same_rows(rows(copy_on_write.read()), rows(merge_on_read.read()))
    assert (
        len({file.rsplit("/", 1)[0] for file in copy_on_write.read().inputFiles()}) == 1
    )
    assert copy_on_write.has_batch(2)


def test_read_snapshot_is_isolated_from_later_writes(spark, store):
    table = store.table(SPEC)
    table.upsert(scores(spark, (1, "a", "old", 1)))
    snapshot_df = table.read()
    table.upsert(scores(spark, (1, "a", "new", 2)))
    assert rows(snapshot_df) == [(1, "a", "old", 1)]


def test_large_table_is_read_and_compacted_per_partition(
    spark, store, setting, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_LIVE_COMMITS", 3)
    setting(store_module.PARTITION_BYTES_SETTING, "10000")
    table = store.table(SPEC)
    column_exprs = ["id learner", "'a' word", "md5(string(id)) origin", "0 score"]
    table.upsert(spark.range(6000).selectExpr(*column_exprs))
    initial_files = set(table.read().inputFiles())

    for score in (1, 2, 3, 4):
        batch = scores(spark, (7, "a", "new", score), (None, None, "new", score))
        assert len(table.read_for(batch).inputFiles()) <= len(initial_files) / 3
        table.upsert(batch, score)

    assert len(initial_files - set(table.read().inputFiles())) in (1, 2)
    assert rows(
        table.read().selectExpr("count(*)", "sum(score)", "count_if(origin = 'new')")
    ) == [(6001, 8, 1)]
    assert all(map(table.has_batch, (1, 2, 3, 4)))
