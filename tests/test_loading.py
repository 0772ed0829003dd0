"""Tests for ingesting exported JSON lines and archiving attempt logs."""

import json
import re
from datetime import datetime

import pytest

from lessonlens.lanes import LANES, MATH
from lessonlens.plans.loading import (
    LOADED_LOGS,
    QUARANTINE,
    ingest_attempt_lines,
    load_lines,
)
from lessonlens.sources.archive import Archive
from lessonlens.sources.inputs import to_common_schema
from lessonlens.sources.json_lines import parse_lines
from lessonlens.sources.schemas import INPUT_SCHEMAS
from tests.support import (
    assert_same_rows,
    at,
    connect_duckdb,
    create_df,
    rows,
    write_inputs,
)

# All payloads, including the corrupt ones, are synthetic test data.
LINES = [
    ("math", "{}", "accepted"),
    ("math", ' \n{"user_id": null, "ts": null}\t', "accepted"),
    (
        "math",
        '{"user_id": -9223372036854775808, "question_id": 9223372036854775807}',
        "accepted",
    ),
    (
        "math",
        '{"ts": "2025-01-31T09:05:00.123456+05:30", "is_correct": false}',
        "accepted",
    ),
    (
        "math",
        '{"USER_ID": "x", "word": 5, "course_id": 1, "more": {"ts": [1e999]}}',
        "accepted",
    ),
    ("spelling", json.dumps({"word": 'é "\\\n\N{SLIGHTLY SMILING FACE}'}), "accepted"),
    ("synonym", '{"headword": "null", "course_id": 2, "question_id": "x"}', "accepted"),
    ("synonym", '{"headword": "", "checksum": "its own"}', "accepted"),
    ("Math", "{}", "unknown_lane"),
    (None, None, "unknown_lane"),
    ("math", None, "malformed"),
    ("math", "", "malformed"),
    ("math", "  ", "malformed"),
    ("math", "null", "malformed"),
    ("math", "17", "malformed"),
    ("math", '"{}"', "malformed"),
    ("math", "[{}]", "malformed"),
    ("math", '{"user_id": 1', "malformed"),
    ("math", '{"user_id": 1,}', "malformed"),
    ("math", "{'user_id': 1}", "malformed"),
    ("math", '{"user_id": 01}', "malformed"),
    ("math", "{} x", "malformed"),
    ("math", "{}{}", "malformed"),
    ("math", "{},{}", "malformed"),
    ("math", "{},1]", "malformed"),
    ("math", '{},{"checksum": 1}]', "malformed"),
    ("math", "true", "malformed"),
    ("math", '{"user_id": "1"}', "bad_field"),
    ("math", '{"user_id": 1.0}', "bad_field"),
    ("math", '{"user_id": 1e3}', "bad_field"),
    ("math", '{"user_id": 9223372036854775808}', "bad_field"),
    ("math", '{"response_ms": true}', "bad_field"),
    ("math", '{"lesson_id": [1]}', "bad_field"),
    ("math", '{"is_correct": 1}', "bad_field"),
    ("math", '{"is_correct": "true"}', "bad_field"),
    ("math", '{"ts": 1738314300}', "bad_field"),
    ("math", '{"ts": ""}', "bad_field"),
    ("math", '{"ts": "2025-01-31T09:05:00"}', "bad_field"),
    ("math", '{"ts": "2025-01-31 09:05:00Z"}', "bad_field"),
    ("math", '{"ts": "2025-02-30T09:05:00Z"}', "bad_field"),
    ("math", '{"ts": "2025-01-31T24:00:00Z"}', "bad_field"),
    ("math", '{"ts": "2025-01-31T09:05:00.1234567Z"}', "bad_field"),
    ("math", '{"ts": "2025-01-31T09:05:00Z\\n"}', "bad_field"),
    ("spelling", '{"word": 5}', "bad_field"),
    ("synonym", '{"headword": {"text": "big"}}', "bad_field"),
]
LINE_ROWS = [
    (line_id, lane, payload, at(line_id))
    for line_id, (lane, payload, _) in enumerate(LINES)
]


def parse_in_python(lane_name, payload):
    null_fields = (None,) * 7
    lane = next((lane for lane in LANES if lane.name == lane_name), None)
    if lane is None:
        return "unknown_lane", *null_fields
    try:
        record = json.loads(payload or "")
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "malformed", *null_fields

    values = {name: record.get(name) for name in INPUT_SCHEMAS[lane.log].names[:-1]}
    types = {"is_correct": bool, "ts": str, "word": str, "headword": str}
    if any(
        v is not None and type(v) is not types.get(name, int)
        for name, v in values.items()
    ):
        return "bad_field", *null_fields
    if any(
        type(value) is int and not -(2**63) <= value < 2**63
        for value in values.values()
    ):
        return "bad_field", *null_fields
    if values["ts"] is not None:
        try:
            match = re.fullmatch(
                r"[\d-]{10}T[\d:]{8}(\.\d{1,6})?(Z|[+-]\d\d:\d\d)", values["ts"]
            )
            values["ts"] = datetime.fromisoformat(match[0] if match else "")
        except ValueError:
            return "bad_field", *null_fields
    values["item"] = None if values[lane.item] is None else str(values[lane.item])
    columns = (
        "user_id",
        "course_id",
        "lesson_id",
        "item",
        "is_correct",
        "response_ms",
        "ts",
    )
    return "accepted", *map(values.get, columns)


def test_parse_lines_assigns_first_matching_outcome(spark):
    parsed_df = parse_lines(create_df(spark, INPUT_SCHEMAS["attempt_lines"], LINE_ROWS))
    assert rows(parsed_df.orderBy("line_id"), "lane", "payload", "outcome") == LINES


@pytest.mark.parametrize("source", ["made up", "sample"])
def test_ingested_values_match_reference_parser(spark, medium_dir, tmp_path, source):
    folder = (
        medium_dir
        if source == "sample"
        else write_inputs(tmp_path, attempt_lines=LINE_ROWS)
    )
    lines = (
        connect_duckdb(folder)
        .sql("SELECT line_id, lane, payload FROM attempt_lines")
        .fetchall()
    )
    expected = [
        (line_id, lane, *parse_in_python(lane, payload))
        for line_id, lane, payload in lines
    ]
    assert_same_rows(rows(ingest_attempt_lines(spark, folder)), expected)


def test_load_lines_deduplicates_overlapping_batches(spark, store):
    for batch in (LINE_ROWS[2:12], LINE_ROWS, LINE_ROWS[:20]):
        load_lines(create_df(spark, INPUT_SCHEMAS["attempt_lines"], batch), store)

    accepted_df = store.append_only(LOADED_LOGS[MATH]).read()
    assert_same_rows(
        rows(accepted_df, "line_id", "received_at"), [(n, at(n)) for n in range(5)]
    )
    assert_same_rows(
        rows(store.append_only(QUARANTINE).read(), "lane", "payload", "outcome"),
        [line for line in LINES if line[2] != "accepted"],
    )


def test_archive_load_overwrites_only_affected_date_partitions(spark, tmp_path):
    def create_answers(*questions_by_day):
        attempts = [
            (1, 10, q, None, None, None, at(1440 * day)) for day, q in questions_by_day
        ]
        return to_common_schema(
            create_df(spark, INPUT_SCHEMAS[MATH.log], attempts), MATH
        )

    archive = Archive(spark, str(tmp_path / "archive"))
    archive.load(create_answers((0, 1), (0, 1), (1, 2), (1, 3)))
    archive.load(create_answers((1, 4), (2, None)))

    expected_df = create_answers((0, 1), (0, 1), (1, 4), (2, None))
    assert_same_rows(rows(archive.read(), *expected_df.columns), rows(expected_df))
    assert list(tmp_path.glob("archive/*/lane=math/arrival_date=2024-01-03/*.parquet"))
