"""Tests for scheduled job resumption, failure handling and run logging on the worked example."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from lessonlens.plans.control import recorded_run, save_watermark, get_stored_watermark
from lessonlens.sources import store as store_module
from lessonlens.sources.inputs import read_inputs
from lessonlens.sources.schemas import (
    JOB_RUNS,
    MATH_QUESTION_INSIGHTS,
    SYNONYM_LESSON_INSIGHTS,
    SYNONYM_WORD_INSIGHTS,
)
from tests.support import assert_same_rows, at, rows


@pytest.fixture
def inputs(spark, example_dir):
    return read_inputs(spark, example_dir)


def test_concurrent_jobs_lose_no_records_during_compaction(store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_LIVE_COMMITS", 2)

    def record_runs(job_name):
        for minute in range(4):
            with recorded_run(store, job_name, at(minute)):
                save_watermark(store, job_name, at(minute))

    with ThreadPoolExecutor() as pool:
        list(pool.map(record_runs, "abc"))
    runs_df = store.table(JOB_RUNS).read()
    assert_same_rows(
        rows(runs_df, "lane", "status"), [(job, "SUCCESS") for job in "abc" * 4]
    )
    assert [get_stored_watermark(store, job) for job in "abc"] == [at(3)] * 3
    assert len({file.rsplit("/", 1)[0] for file in runs_df.inputFiles()}) <= 6
