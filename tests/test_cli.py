"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from lessonlens.catalog import get_named_queries
from lessonlens.cli import main
from lessonlens.lanes import SPELLING
from lessonlens.plans.control import save_watermark, get_stored_watermark
from lessonlens.plans.loading import read_loaded_lines
from lessonlens.sources.archive import Archive
from lessonlens.sources.schemas import (
    JOB_CHECKPOINTS,
    MATH_QUESTION_INSIGHTS,
    SYNONYM_LESSON_INSIGHTS,
)
from lessonlens.streaming.activity import SPELLING_VISITS
from lessonlens.summaries.hosted import API_KEY_ENV_VAR
from tests.support import at, append_input_file, rows, write_inputs


def parse_printed_runs(capsys):
    records = map(json.loads, capsys.readouterr().out.splitlines())
    return [(record["job_name"], record["status"]) for record in records]


def test_run_processes_all_lanes_without_api_key(
    example_dir, store, capsys, monkeypatch
):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    main(["run", "--inputs", example_dir, "--store", store.folder, "--summaries"])
    lanes = ("synonym", "spelling", "math")
    assert parse_printed_runs(capsys) == [
        (f"{lane}_ai_phase1", "SUCCESS") for lane in lanes
    ]
    assert set(rows(store.table(SYNONYM_LESSON_INSIGHTS).read(), "summary_text")) == {
        (None,)
    }


def test_stream_processes_available_files_and_stops(example_dir, store):
    main(
        ["stream", "spelling-visits", "--landing", example_dir, "--store", store.folder]
    )
    assert store.table(SPELLING_VISITS).read().count() == 2


def test_stream_processes_backlog_in_micro_batches(store, tmp_path):
    for minute in (0, 20, 10):
        append_input_file(
            tmp_path, SPELLING.log, [(1, 10, "big", True, 1, at(minute), at(30))]
        )
    path_args = ["--landing", str(tmp_path), "--store", store.folder]
    main(["stream", "spelling-visits", "--batch-bytes", "1", *path_args])
    visits = store.table(SPELLING_VISITS)
    assert visits.has_batch(2) and rows(visits.read(), "attempts") == [(3,)]


def test_ingest_loads_attempt_lines(store, tmp_path):
    folder = write_inputs(tmp_path / "inputs", attempt_lines=[(1, "math", "{}", at(0))])
    main(["ingest", "--inputs", folder, "--store", store.folder])
    assert rows(read_loaded_lines(store), "line_id", "outcome") == [(1, "accepted")]


def test_archive_since_date_starts_at_utc_midnight(spark, tmp_path):
    attempts = [(1, 10, minute, True, 1, None, at(minute)) for minute in (839, 840)]
    folder = write_inputs(tmp_path / "inputs", math_attempts=attempts)
    archive_dir = str(tmp_path / "days")
    main(
        [
            "archive",
            "--inputs",
            folder,
            "--archive",
            archive_dir,
            "--since",
            "2024-01-02",
        ]
    )
    assert rows(Archive(spark, archive_dir).read(), "item") == [("840",)]


def test_apply_replies_updates_stored_lessons(store, tmp_path):
    attempts = [(user_id, 2, 10, "big", True, 1, at(0), at(0)) for user_id in (1, 2)]
    # These replies are synthetic test data.
    replies = [
        (1, 1, 10, at(5), "Too early.", None),
        (2, 2, 10, at(6), " Steady. ", None),
    ]
    folder = write_inputs(
        tmp_path / "inputs", attempts=attempts, summary_replies=replies
    )
    common_args = ["--inputs", folder, "--store", store.folder, "--model-version", "v2"]
    main(["run", "--lane", "synonym", *common_args])
    main(["apply-replies", "--after", "2024-01-01T10:05", *common_args])
    lessons_df = store.table(SYNONYM_LESSON_INSIGHTS).read().orderBy("user_id")
    assert rows(lessons_df, "summary_text", "model_version") == [
        (None, "v2"),
        ("Steady.", "v2+llm"),
    ]


def test_watermarks_are_advanced_and_compacted(example_dir, store):
    save_watermark(store, "another_job", at(1))
    main(["advance", "--inputs", example_dir, "--store", store.folder])
    main(["compact", JOB_CHECKPOINTS.name, "--store", store.folder])
    assert get_stored_watermark(store, SPELLING.job_name) == at(12)
    assert get_stored_watermark(store, "another_job") == at(1)
    assert all(
        "whole" in file for file in store.table(JOB_CHECKPOINTS).read().inputFiles()
    )


def test_migrate_writes_current_and_legacy_runs(spark, odd_dir, tmp_path):
    main(["migrate", "--inputs", odd_dir, "--output", str(tmp_path)])
    source_counts_df = spark.read.parquet(f"{tmp_path}/*").groupBy("source").count()
    assert dict(rows(source_counts_df)) == {"current": 90, "legacy": 2}


def test_query_applies_settings_and_rejects_unknown_keys(spark, example_dir, tmp_path):
    output = str(tmp_path / "result")
    command = ["query", "math_lane", "--inputs", example_dir, "--output", output]
    main([*command, "--set", "clocks=2024-01-01T10:30,2024-01-02"])
    assert rows(spark.read.parquet(output), "evaluated_at") == [(at(30),)]
    with pytest.raises(SystemExit, match="no setting 'k'"):
        main([*command, "--set", "k=3"])


def test_query_description_includes_settings(capsys):
    main(["queries", "most_recent_groups"])
    assert "--set k=500" in capsys.readouterr().out


def test_query_prints_result_rows(spark, example_dir, capsys):
    main(["query", "unknown_headwords", "--inputs", example_dir])
    assert "ghost" in capsys.readouterr().out


def test_all_queries_are_listed_and_documented_in_readme(capsys):
    main(["queries"])
    query_names = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert query_names == list(get_named_queries())
    assert [name for name in query_names if f"`{name}`" not in readme] == []
