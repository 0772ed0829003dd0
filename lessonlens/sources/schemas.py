"""Declared schemas of the input tables and the tables maintained by the lane jobs."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """Definition of a stored table. Upserts write ``insert_only`` columns only for new keys.

    ``upserted_whole`` indicates that every upsert touches nearly all rows. If a database has the
    table only under its legacy ``former_name``, that name continues to be used.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    insert_only: tuple[str, ...] = ()
    upserted_whole: bool = False
    former_name: str | None = None


LEARNER_LESSON = dict(user_id=LONG, lesson_id=LONG)
LEARNER_COURSE_LESSON = dict(user_id=LONG, course_id=LONG, lesson_id=LONG)
MEASURE_COLUMNS = dict(
    attempts_total=LONG,
    attempts_incorrect=LONG,
    accuracy_rate=DOUBLE,
    avg_response_ms=DOUBLE,
    last_attempt_at=TIMESTAMP,
    last_incorrect_at=TIMESTAMP,
    weakness_score=DOUBLE,
)
TOTAL_COLUMNS = dict(
    attempts_total=LONG,
    attempts_correct=LONG,
    attempts_incorrect=LONG,
    attempts_timed=LONG,
    response_ms_sum=DOUBLE,
    last_attempt_at=TIMESTAMP,
    last_incorrect_at=TIMESTAMP,
)

_OUTCOME_COLUMNS = dict(
    is_correct=BOOLEAN, response_ms=LONG, ts=TIMESTAMP, received_at=TIMESTAMP
)
_LINEAGE_COLUMNS = dict(evaluated_at=TIMESTAMP, model_version=STRING)
_RUN_COLUMNS = dict(
    job_run_id=STRING,
    lane=STRING,
    status=STRING,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    error_message=STRING,
    processed_users=LONG,
    processed_lessons=LONG,
    processed_attempts=LONG,
    model_version=STRING,
)
_RUN_PROGRESS_COLUMNS = dict(
    rows_submitted=LONG, lesson_rows_submitted=LONG, mark_before=TIMESTAMP
)

INPUT_SCHEMAS = {
    "attempts": schema(**LEARNER_COURSE_LESSON, headword=STRING, **_OUTCOME_COLUMNS),
    "spelling_attempts": schema(**LEARNER_LESSON, word=STRING, **_OUTCOME_COLUMNS),
    "math_attempts": schema(**LEARNER_LESSON, question_id=LONG, **_OUTCOME_COLUMNS),
    "attempt_lines": schema(
        line_id=LONG, lane=STRING, payload=STRING, received_at=TIMESTAMP
    ),
    "words": schema(word_id=LONG, headword=STRING),
    "summary_replies": schema(
        reply_id=LONG,
        **LEARNER_LESSON,
        replied_at=TIMESTAMP,
        reply_text=STRING,
        error_message=STRING,
    ),
    "job_checkpoints": schema(job_name=STRING, last_processed_at=TIMESTAMP),
    "job_runs": schema(id=LONG, **_RUN_COLUMNS),
}

# The union of columns across all historical versions of the run log schema.
FULL_RUN_LOG_SCHEMA = schema(id=LONG, job_name=STRING, **_RUN_COLUMNS)

# When added to a drifted table, these columns are backfilled with the migration timestamp.
BACKFILL_TIMESTAMP_COLUMNS = ("started_at",)

# Output tables of the lane jobs. The learning apps read them by these names.
SYNONYM_WORD_INSIGHTS = TableSpec(
    "synonym_ai_word_insights",
    schema(
        **LEARNER_COURSE_LESSON,
        word_id=LONG,
        **MEASURE_COLUMNS,
        **_LINEAGE_COLUMNS,
        job_run_id=STRING,
    ),
    key=("user_id", "lesson_id", "word_id"),
    insert_only=("course_id",),
)
SYNONYM_LESSON_INSIGHTS = TableSpec(
    "synonym_ai_lesson_insights",
    schema(
        **LEARNER_COURSE_LESSON,
        accuracy_rate=DOUBLE,
        avg_response_ms=DOUBLE,
        last_attempt_at=TIMESTAMP,
        top_weak_word_ids=STRING,
        summary_text=STRING,
        **_LINEAGE_COLUMNS,
        job_run_id=STRING,
    ),
    key=("user_id", "lesson_id"),
    insert_only=("course_id", "summary_text"),
    upserted_whole=True,
)
SPELLING_WORD_INSIGHTS = TableSpec(
    "spelling_ai_word_insights",
    schema(**LEARNER_LESSON, headword=STRING, **MEASURE_COLUMNS, **_LINEAGE_COLUMNS),
    key=("user_id", "lesson_id", "headword"),
)
MATH_QUESTION_INSIGHTS = TableSpec(
    "math_ai_question_insights",
    schema(**LEARNER_LESSON, question_id=STRING, **MEASURE_COLUMNS, **_LINEAGE_COLUMNS),
    key=("user_id", "lesson_id", "question_id"),
)
JOB_CHECKPOINTS = TableSpec(
    "platform_ai_job_checkpoints",
    INPUT_SCHEMAS["job_checkpoints"],
    key=("job_name",),
    former_name="platform_ai_job_checkpoint",
)
JOB_RUNS = TableSpec(
    "platform_ai_job_runs",
    schema(id=LONG, job_name=STRING, **_RUN_COLUMNS, **_RUN_PROGRESS_COLUMNS),
    key=("id",),
)
# The latest usable reply per learner, course and lesson, with a digest of its prompt.
LESSON_REPLIES = TableSpec(
    "lesson_replies",
    schema(**LEARNER_COURSE_LESSON, prompt_digest=STRING, summary_text=STRING),
    key=tuple(LEARNER_COURSE_LESSON),
)
ERASED_LEARNERS = TableSpec(
    "erased_learners", schema(user_id=LONG, erased_at=TIMESTAMP), ("user_id",)
)

LANE_TABLES = (
    SYNONYM_WORD_INSIGHTS,
    SYNONYM_LESSON_INSIGHTS,
    SPELLING_WORD_INSIGHTS,
    MATH_QUESTION_INSIGHTS,
    JOB_CHECKPOINTS,
    JOB_RUNS,
    LESSON_REPLIES,
    ERASED_LEARNERS,
)
