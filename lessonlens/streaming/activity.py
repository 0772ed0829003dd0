"""Streaming jobs for answer deduplication, hourly activity and lesson visit sessionization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lessonlens.functions.measures import aggregate_answers, with_measures
from lessonlens.functions.times import HOUR, MINUTE, time_bucket_start
from lessonlens.lanes import LANES, MATH, SPELLING
from lessonlens.operators.frames import filter_not_null
from lessonlens.operators.sessions import aggregate_activity_spans, merge_spans
from lessonlens.sources.inputs import Inputs
from lessonlens.sources.schemas import (
    BOOLEAN,
    LEARNER_LESSON,
    LONG,
    DOUBLE,
    STRING,
    TIMESTAMP,
    TableSpec,
    schema,
)
from lessonlens.sources.store import ParquetStore
from lessonlens.streaming.runner import backfill, start_stream

VISIT_GAP = 10 * MINUTE

_ANSWER_COLUMNS = dict(
    **LEARNER_LESSON,
    question_id=LONG,
    is_correct=BOOLEAN,
    response_ms=LONG,
    ts=TIMESTAMP,
)
DISTINCT_MATH_ANSWERS = TableSpec(
    "distinct_math_answers", schema(**_ANSWER_COLUMNS), key=tuple(_ANSWER_COLUMNS)
)
HOURLY_ACTIVITY = TableSpec(
    "hourly_activity",
    schema(
        lane=STRING,
        hour_start=TIMESTAMP,
        attempts_total=LONG,
        attempts_incorrect=LONG,
        accuracy_rate=DOUBLE,
        avg_response_ms=DOUBLE,
    ),
    key=("lane", "hour_start"),
)
# All visits for a learner and lesson are replaced together, removing those superseded by a merge.
SPELLING_VISITS = TableSpec(
    "spelling_visits",
    schema(
        **LEARNER_LESSON,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        attempts=LONG,
        correct=LONG,
        accuracy_rate=DOUBLE,
    ),
    key=tuple(LEARNER_LESSON),
)


def deduplicate_math_answers(
    inputs: Inputs, store: ParquetStore, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate math answers, appending each in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of an answer to one task, whereas partial
    aggregation combines them before the shuffle. An answer is new if its earliest and latest batch
    timestamps are equal.
    """
    events_df = inputs.log(MATH).withColumn("batch_time", F.current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    deduplicated_df = (
        events_df.groupBy(*_ANSWER_COLUMNS).agg(is_new.alias("is_new")).filter("is_new")
    )
    table = store.append_only(DISTINCT_MATH_ANSWERS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # The rows are already written, but Spark commits state only if the batch is evaluated.
            batch_df.write.save(format="noop", mode="append")
        else:
            table.append(batch_df, batch_id)

    return start_stream(deduplicated_df, write_batch, store, table.spec.name, interval)


def streaming_attempt_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated math answers after streaming the full log with restarts.

    Rows that differ only in ``received_at`` are duplicates, however far apart they arrive.
    """
    store = backfill(spark, data_dir, [MATH], deduplicate_math_answers)
    return store.append_only(DISTINCT_MATH_ANSWERS).read()


def refresh_hourly_activity(
    inputs: Inputs, store: ParquetStore, interval: str | None = None
) -> StreamingQuery:
    """Upsert volume, accuracy and response time per lane and UTC hour, including late data."""
    group_cols = ["lane", time_bucket_start("ts", HOUR).alias("hour_start")]
    updates_df = with_measures(
        aggregate_answers(filter_not_null(inputs.answers(), "ts"), group_cols)
    )
    table = store.table(HOURLY_ACTIVITY)
    return start_stream(updates_df, table.upsert, store, table.spec.name, interval)


def streaming_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly activity per lane after streaming all three logs with restarts.

    One row per lane and UTC hour with answers. Late answers update their event-time hour, and
    answers with a null timestamp are excluded.
    """
    return (
        backfill(spark, data_dir, LANES, refresh_hourly_activity)
        .table(HOURLY_ACTIVITY)
        .read()
    )


def refresh_spelling_visits(
    inputs: Inputs, store: ParquetStore, interval: str | None = None
) -> StreamingQuery:
    """Sessionize spelling answers into visits, merging visits when a late answer closes the gap.

    Spark's session windows would require a watermark, so the stored visits serve as the state:
    each micro-batch merges its answers into the visits of the affected lessons.
    """
    table = store.table(SPELLING_VISITS)
    key_cols = list(table.spec.key)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            spans_df = aggregate_activity_spans(batch_df, key_cols, VISIT_GAP)
            visits_df = (
                table.read_for(batch_df)
                .join(spans_df, key_cols, "left_semi")
                .select(spans_df.columns)
            )
            table.upsert(
                merge_spans(visits_df.union(spans_df), key_cols, VISIT_GAP), batch_id
            )

    return start_stream(
        inputs.log(SPELLING), write_batch, store, table.spec.name, interval
    )


def streaming_lesson_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spelling lesson visits after streaming the full log with restarts.

    One row per visit: a learner's answers in one lesson with no gap longer than ten minutes.
    Visits that may still be open are included.
    """
    store = backfill(spark, data_dir, [SPELLING], refresh_spelling_visits)
    return store.table(SPELLING_VISITS).read().drop("correct")
