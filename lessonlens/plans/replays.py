"""Replay the lane jobs at past run times in a scratch store and return the results.

Replays show what a schedule would have stored, without modifying production tables.
"""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.clocks import APRIL_1, APRIL_15, APRIL_25, MAY_1, MONTHLY_RUNS
from lessonlens.lanes import MATH, SPELLING, SYNONYM, Lane
from lessonlens.operators.aggregates import lesson_measures
from lessonlens.operators.frames import add_missing_columns, filter_not_null, union_all
from lessonlens.plans.control import (
    lineage_columns,
    build_run_report,
    get_stored_watermark,
)
from lessonlens.plans.lane_jobs import (
    run_lane,
    run_lanes,
    run_lanes_together,
    upsert_lessons,
)
from lessonlens.sources.inputs import Inputs, read_inputs
from lessonlens.sources.schemas import (
    JOB_CHECKPOINTS,
    JOB_RUNS,
    MATH_QUESTION_INSIGHTS,
    SPELLING_WORD_INSIGHTS,
    SYNONYM_LESSON_INSIGHTS,
    SYNONYM_WORD_INSIGHTS,
    TableSpec,
)
from lessonlens.sources.store import ParquetStore, ParquetTable, create_scratch_store
from lessonlens.summaries.replies import latest_summaries, store_summaries

Clocks = Sequence[datetime]


def replay_lane(
    spark: SparkSession, data_dir: str, lane: Lane, clocks: Clocks
) -> ParquetStore:
    """Starting from an empty store, run a lane at each run time on the rows received by then."""
    inputs = read_inputs(spark, data_dir)
    store = create_scratch_store(spark, lane.name)
    for clock in clocks:
        run_lane(lane, inputs.as_of(clock), store, clock)
    return store


def synonym_lane(
    spark: SparkSession, data_dir: str, clocks: Clocks = MONTHLY_RUNS
) -> DataFrame:
    """Replay the synonym job's scheduled runs and return the stored word insights.

    One row per learner, lesson and dictionary word. The first run processes every answer received
    by its run time. Each later run processes answers with an event time after the previous run time
    and overwrites the measures of the affected words. ``evaluated_at`` and ``job_run_id`` identify
    the run that wrote each row.
    """
    return (
        replay_lane(spark, data_dir, SYNONYM, clocks)
        .table(SYNONYM_WORD_INSIGHTS)
        .read()
    )


def synonym_lane_lessons(
    spark: SparkSession, data_dir: str, clocks: Clocks = MONTHLY_RUNS
) -> DataFrame:
    """Replay the synonym job's runs and return the stored lesson insights with their weakest words.

    One row per learner and non-null lesson. Measures cover all received answers, whether or not
    they match the dictionary. ``top_weak_word_ids`` is a JSON string with the five weakest words in
    the stored word table. Lessons taken in several courses are merged by ``merge_course_groups``.
    """
    store = replay_lane(spark, data_dir, SYNONYM, clocks)
    return store.table(SYNONYM_LESSON_INSIGHTS).read().drop("job_run_id")


def spelling_lane(
    spark: SparkSession, data_dir: str, clocks: Clocks = MONTHLY_RUNS
) -> DataFrame:
    """Replay the spelling job's scheduled runs and return the stored word insights.

    One row per learner, lesson and raw word, so case and whitespace are significant. Each run after
    the first processes answers with an event time after the previous run time and overwrites the
    measures of the affected words.
    """
    return (
        replay_lane(spark, data_dir, SPELLING, clocks)
        .table(SPELLING_WORD_INSIGHTS)
        .read()
    )


def math_lane(
    spark: SparkSession, data_dir: str, clocks: Clocks = MONTHLY_RUNS
) -> DataFrame:
    """Replay the math job's scheduled runs and return the stored question insights.

    One row per learner, lesson and question, with the question id as a string. Each run after the
    first processes answers with an event time after the previous run time and overwrites the
    measures of the affected questions.
    """
    return (
        replay_lane(spark, data_dir, MATH, clocks).table(MATH_QUESTION_INSIGHTS).read()
    )


def run_all_lanes(
    spark: SparkSession, data_dir: str, clock: datetime = MAY_1
) -> DataFrame:
    """Resume all lanes from copies of the input watermarks and run log, and report each run.

    This is a dry run of the next scheduled execution. One row per job, read back from the store:
    the counts of answers, learners and lessons after its watermark, the number of groups submitted
    to its item table, and the watermark before and after.
    """
    inputs = read_inputs(spark, data_dir)
    store = _create_seeded_store(spark, inputs)
    return build_run_report(store, run_lanes(inputs, store, clock))


def concurrent_lane_runs(
    spark: SparkSession,
    data_dir: str,
    clocks: Clocks = (APRIL_25, MAY_1),
    failing_round: int = 1,
) -> DataFrame:
    """Run all lanes concurrently against a shared store at each run time, injecting one failure.

    The store is seeded with copies of the input watermarks and run log. In round ``failing_round``,
    the spelling job fails to read its log. One row per ``round_no`` and job, read back from the
    store: the answers processed, the item and lesson rows submitted, the watermark before and
    after, and the job's cumulative ``logged_runs``.
    """
    inputs = read_inputs(spark, data_dir)
    store = _create_seeded_store(spark, inputs)
    failing_inputs = inputs.narrowed(SPELLING.item, _fail_on_read)
    watermarks = []
    for round_no, clock in enumerate(clocks, start=1):
        round_inputs = failing_inputs if round_no == failing_round else inputs
        for future in run_lanes_together(round_inputs.as_of(clock), store, clock):
            with suppress(_InjectedFailure):
                future.result()
        watermarks.append(
            store.table(JOB_CHECKPOINTS).read().withColumn("round_no", F.lit(round_no))
        )

    # Seeded records have a null job name, so they sort before the records from this replay.
    cumulative_window = Window.partitionBy("lane").orderBy("job_name", "id")
    replay_run_count = F.count("job_name").over(cumulative_window).cast("int")
    total_run_count = F.count("*").over(cumulative_window)
    records = (
        store.table(JOB_RUNS)
        .read()
        .withColumns({"round_no": replay_run_count, "logged_runs": total_run_count})
    )
    replay_runs = filter_not_null(records, "job_name").join(
        union_all(watermarks), ["job_name", "round_no"], "left"
    )
    return replay_runs.select(
        "round_no",
        "job_name",
        "status",
        F.col("processed_attempts").alias("attempts_taken"),
        "rows_submitted",
        "lesson_rows_submitted",
        "mark_before",
        F.col("last_processed_at").alias("mark_after"),
        "logged_runs",
    )


def update_lesson_summaries(
    spark: SparkSession, data_dir: str, clocks: Clocks = MONTHLY_RUNS
) -> DataFrame:
    """Upsert lessons and apply the replies recorded by each run time, then return the summaries.

    One row per learner and lesson. The latest valid reply becomes ``summary_text``; replies for
    lessons that are not stored yet are dropped. Later upserts preserve the text, but
    ``model_version`` ends in ``+llm`` only if a reply was applied after the last upsert.
    """
    inputs = read_inputs(spark, data_dir)
    store = create_scratch_store(spark, "summaries")
    pending_replies = inputs.table("summary_replies")
    for clock in clocks:
        lineage = {**lineage_columns(clock), "job_run_id": F.lit(None)}
        measures = lesson_measures(
            inputs.as_of(clock).log(SYNONYM), SYNONYM.lesson_keys
        )
        upsert_lessons(measures, store, lineage)
        is_due = F.col("replied_at") <= F.lit(clock)
        store_summaries(store, latest_summaries(pending_replies.filter(is_due)), clock)
        pending_replies = pending_replies.filter(~is_due)
    lessons = store.table(SYNONYM_LESSON_INSIGHTS).read()
    return lessons.select("user_id", "lesson_id", "summary_text", "model_version")


def lane_restart_after_failure(
    spark: SparkSession,
    data_dir: str,
    clocks: Clocks = (APRIL_1, APRIL_15, MAY_1),
    failing_run: int = 2,
) -> DataFrame:
    """Fail one math run between its upsert and watermark commit, and report every run.

    One row per run, with its run log record, its watermarks and the resulting table size. The
    interrupted run is logged as failed and does not advance the watermark, so the next run
    reprocesses its answers. Upserts overwrite measures, so nothing is double-counted.
    """
    inputs = read_inputs(spark, data_dir)
    store = create_scratch_store(spark, "drill")
    run_stats = []
    for run_no, clock in enumerate(clocks, start=1):
        target_store = (
            _FailingCheckpointStore(spark, store.folder)
            if run_no == failing_run
            else store
        )
        with suppress(_InjectedFailure):
            run_lane(MATH, inputs.as_of(clock), target_store, clock)
        stored_insights = store.table(MATH_QUESTION_INSIGHTS).read()
        run_stats.append(
            stored_insights.agg(
                F.lit(run_no).alias("run_no"),
                F.lit(clock).alias("started_at"),
                F.lit(get_stored_watermark(store, MATH.job_name))
                .cast("timestamp")
                .alias("mark_after"),
                F.count("*").alias("stored_rows"),
                F.zeroifnull(F.sum("attempts_total")).alias("stored_attempts"),
            )
        )
    records = store.table(JOB_RUNS).read()
    return records.join(union_all(run_stats), "started_at").select(
        "run_no",
        "status",
        "mark_before",
        "mark_after",
        "rows_submitted",
        "stored_rows",
        "stored_attempts",
        "error_message",
    )


def _create_seeded_store(spark: SparkSession, inputs: Inputs) -> ParquetStore:
    """Create a scratch store seeded with copies of the input watermarks and run log."""
    store = create_scratch_store(spark, "lanes")
    store.table(JOB_CHECKPOINTS).upsert(inputs.table("job_checkpoints"))
    store.table(JOB_RUNS).upsert(
        add_missing_columns(inputs.table("job_runs"), JOB_RUNS.schema)
    )
    return store


class _InjectedFailure(RuntimeError):
    """Raised deliberately to simulate a job failure."""


def _fail_on_read(log: DataFrame) -> DataFrame:
    raise _InjectedFailure("Drill: stopped before any insight was stored")


class _FailingCheckpointTable(ParquetTable):
    def put(self, row: Mapping[str, object]) -> None:
        raise _InjectedFailure("Recovery drill: stopped before the mark was stored")


class _FailingCheckpointStore(ParquetStore):
    def table(self, spec: TableSpec) -> ParquetTable:
        return (
            _FailingCheckpointTable(self, spec)
            if spec is JOB_CHECKPOINTS
            else super().table(spec)
        )
