"""Tests for watermarks, lifetime totals, late-data repairs and schema migrations."""

from pyspark.sql import functions as F

from lessonlens.clocks import APRIL_1
from lessonlens.functions.measures import MEASURES
from lessonlens.lanes import MATH, SPELLING, SYNONYM
from lessonlens.operators.aggregates import item_measures
from lessonlens.plans import increments
from lessonlens.plans.control import save_watermark
from lessonlens.plans.migration import migrate_run_logs
from lessonlens.sources.inputs import read_inputs
from lessonlens.sources.schemas import INPUT_SCHEMAS, JOB_CHECKPOINTS
from tests.support import assert_same_rows, at, create_df, rows


def test_watermarks_advance_monotonically_to_latest_answer(spark, example_dir, store):
    save_watermark(store, MATH.job_name, at(50))
    checkpoints = store.table(JOB_CHECKPOINTS)
    for _ in range(2):
        increments.advance_watermarks(
            read_inputs(spark, example_dir), checkpoints, at(9.5)
        )
        assert_same_rows(
            rows(checkpoints.read()),
            [
                (SYNONYM.job_name, at(8)),
                (SPELLING.job_name, at(9)),
                (MATH.job_name, at(50)),
            ],
        )


def test_merge_batch_is_idempotent_and_order_independent(spark, store):
    table = store.table(increments.MATH_LIFETIME_INSIGHTS)
    batches = {
        1: (None, 10, 7, False, 100, at(9), at(9)),
        2: (None, 10, 7, True, None, None, at(10)),
        3: (None, 10, 7, None, 300, at(1), at(11)),
    }
    for batch_id in (3, 1, 3, 2, 1):
        log = create_df(spark, INPUT_SCHEMAS[MATH.log], [batches[batch_id]])
        increments.merge_batch(table, log, MATH, batch_id)
    assert_same_rows(
        rows(table.read(), *MEASURES, "last_batch"),
        [(3, 1, 1 / 3, 200.0, at(9), at(9), 1.3 / 3, 3)],
    )


def test_late_arrival_repair_matches_full_rebuild(spark, odd_dir, store):
    log = read_inputs(spark, odd_dir).log(SPELLING)
    on_time_df = log.filter(F.col("received_at") <= F.lit(APRIL_1))
    late_df = increments.filter_late_arrivals(log, APRIL_1)
    table = store.table(increments.SPELLING_LIFETIME_INSIGHTS)
    increments.merge_batch(table, on_time_df, SPELLING, 1)

    increments.repair_insights(table, late_df, SPELLING)

    rebuilt_df = item_measures(on_time_df.union(late_df), SPELLING)
    assert_same_rows(rows(table.read(), *rebuilt_df.columns), rows(rebuilt_df))


def test_migration_adds_columns_without_data_loss(spark, tmp_path):
    legacy_df = create_df(
        spark, "id long, job_name string, host string", [(1, "job", "host-a")]
    )
    current_df = create_df(
        spark, "id long, lane string, started_at timestamp", [(1, "lane", None)]
    )
    output_dir = str(tmp_path / "runs")

    migrated_df = migrate_run_logs([legacy_df, current_df], output_dir, at(0))
    remigrated_df = migrate_run_logs([migrated_df], output_dir, at(99))

    assert_same_rows(
        rows(migrated_df, "job_name", "lane", "started_at", "host", "status"),
        [("job", None, at(0), "host-a", None), (None, "lane", None, None, None)],
    )
    assert_same_rows(rows(remigrated_df), rows(migrated_df))
