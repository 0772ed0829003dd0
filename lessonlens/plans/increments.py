"""Incremental processing that complements the lane jobs.

Covers pending rows, event-time watermarks, lifetime totals and late-data repair.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from lessonlens.clocks import APRIL_1, MARCH_1, MAY_1
from lessonlens.functions.measures import MEASURES, with_measures
from lessonlens.functions.times import period_conditions
from lessonlens.lanes import LANES, MATH, SPELLING, Lane
from lessonlens.operators.aggregates import item_totals
from lessonlens.operators.frames import union_all
from lessonlens.operators.merge import add_stored_totals
from lessonlens.plans.control import filter_after_watermark, read_watermarks
from lessonlens.sources.inputs import Inputs, to_common_schema, read_inputs
from lessonlens.sources.schemas import (
    JOB_CHECKPOINTS,
    LEARNER_LESSON,
    MEASURE_COLUMNS,
    STRING,
    TOTAL_COLUMNS,
    TableSpec,
    schema,
)
from lessonlens.sources.scratch import materialize
from lessonlens.sources.store import ParquetTable, Table, create_scratch_store

# These tables store totals alongside the measures so that new answers can be added incrementally.
_INCREMENTAL_COLUMNS = TOTAL_COLUMNS | MEASURE_COLUMNS | dict(last_batch=IntegerType())
MATH_LIFETIME_INSIGHTS = TableSpec(
    "math_lifetime_insights",
    schema(**LEARNER_LESSON, question_id=STRING, **_INCREMENTAL_COLUMNS),
    key=("user_id", "lesson_id", "question_id"),
)
SPELLING_LIFETIME_INSIGHTS = TableSpec(
    "spelling_lifetime_insights",
    schema(**LEARNER_LESSON, headword=STRING, **_INCREMENTAL_COLUMNS),
    key=("user_id", "lesson_id", "headword"),
)


def get_pending_answers(inputs: Inputs, checkpoints: DataFrame) -> DataFrame:
    """Return the rows after each lane's watermark in the common schema, with raw item values."""
    watermarks = read_watermarks(checkpoints, *(lane.job_name for lane in LANES))
    return union_all(
        to_common_schema(
            filter_after_watermark(inputs.log(lane), watermarks[lane.job_name]), lane
        )
        for lane in LANES
    )


def incremental_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answers that each lane has yet to process, based on its stored watermark.

    These are the rows with an event time strictly after the watermark, including duplicates. For a
    lane without a watermark all rows are pending, including those with a null event time.
    """
    inputs = read_inputs(spark, data_dir)
    return get_pending_answers(inputs, inputs.table("job_checkpoints")).drop(
        "received_at"
    )


def advance_watermarks(inputs: Inputs, checkpoints: Table, clock: datetime) -> None:
    """Advance each lane's watermark to its latest event time up to ``clock``, never backwards.

    Unlike setting the watermark to the run time, this does not skip newer answers still in flight.
    """
    max_event_times = (
        inputs.log(lane)
        .filter(F.col("ts") <= F.lit(clock))
        .agg(
            F.lit(lane.job_name).alias("job_name"),
            F.max("ts").alias("last_processed_at"),
        )
        for lane in LANES
    )
    candidates = union_all([checkpoints.read(), *max_event_times]).groupBy("job_name")
    checkpoints.upsert(
        candidates.agg(F.max("last_processed_at").alias("last_processed_at"))
    )


def advance_checkpoints(
    spark: SparkSession, data_dir: str, clock: datetime = MAY_1
) -> DataFrame:
    """Advance a scratch copy of the watermarks and return their values before and after.

    One row per job. Event times after ``clock`` come from incorrect device clocks and are ignored.
    The watermarks of non-lane jobs are unchanged.
    """
    inputs = read_inputs(spark, data_dir)
    checkpoints = create_scratch_store(spark, "marks").table(JOB_CHECKPOINTS)
    checkpoints.upsert(inputs.table("job_checkpoints"))
    before = checkpoints.read().withColumnRenamed("last_processed_at", "mark_before")
    advance_watermarks(inputs, checkpoints, clock)
    return before.join(checkpoints.read(), "job_name", "right")


def accumulate_answers(table: ParquetTable, log: DataFrame, lane: Lane) -> DataFrame:
    """Return updated rows for the keys in ``log``, adding its answers to the stored totals."""
    key = table.spec.key
    new_totals = item_totals(log, lane).withColumn(
        key[-1], F.col(lane.item).cast("string")
    )
    return with_measures(add_stored_totals(new_totals, table.read_for(new_totals), key))


def merge_batch(table: ParquetTable, log: DataFrame, lane: Lane, batch: int) -> None:
    """Merge a numbered batch of answers into lifetime insights. Replaying a batch is a no-op."""
    if not table.has_batch(batch):
        last_batch = F.greatest(F.lit(batch), "stored.last_batch")
        table.upsert(
            accumulate_answers(table, log, lane).withColumn("last_batch", last_batch),
            batch,
        )


def cumulative_insight_merge(
    spark: SparkSession,
    data_dir: str,
    batch_boundaries: Sequence[datetime] = (MARCH_1, APRIL_1),
    delivery_order: Sequence[int] = (1, 2, 2, 3),
) -> DataFrame:
    """Build lifetime math insights incrementally, skipping redelivered batches.

    ``batch_boundaries`` splits the log by arrival time into batches numbered from 1, which are
    merged in ``delivery_order``. Each merge reads only its batch and the stored totals. The result
    matches a full rebuild, plus the ``last_batch`` that updated each key.
    """
    log = read_inputs(spark, data_dir).log(MATH)
    table = create_scratch_store(spark, "lifetime").table(MATH_LIFETIME_INSIGHTS)
    batch_filters = dict(
        enumerate(period_conditions("received_at", batch_boundaries), start=1)
    )
    for batch in delivery_order:
        merge_batch(table, log.filter(batch_filters[batch]), MATH, batch)
    return table.read().select(*table.spec.key, *MEASURES, "last_batch")


def filter_late_arrivals(log: DataFrame, watermark: datetime) -> DataFrame:
    """Return the late-arriving rows that incremental runs will never read.

    These arrived after ``watermark``, but their event time is null or not after it.
    """
    is_after_watermark = F.coalesce(F.col("ts") > F.lit(watermark), F.lit(False))
    return log.filter((F.col("received_at") > F.lit(watermark)) & ~is_after_watermark)


def repair_insights(
    table: ParquetTable, late_answers: DataFrame, lane: Lane
) -> DataFrame:
    """Merge late answers into only the affected keys of ``table`` and return the repaired rows."""
    stored = F.col("stored")
    repairs = accumulate_answers(table, late_answers, lane).withColumns(
        {
            "action": F.when(stored.isNull(), "insert").otherwise("update"),
            "late_attempts": F.col("attempts_total")
            - F.zeroifnull(stored["attempts_total"]),
            "last_batch": stored["last_batch"],
        }
    )
    repairs = materialize(repairs.drop("stored"), "repairs")
    table.upsert(repairs)
    return repairs.select(*table.spec.key, "action", "late_attempts", *MEASURES)


def late_attempt_repair(
    spark: SparkSession, data_dir: str, watermark: datetime = APRIL_1
) -> DataFrame:
    """Store spelling insights as of ``watermark``, then repair the keys with late-arriving answers.

    One row per repaired key, with its ``action`` (insert or update), its ``late_attempts``, and its
    measures over both stored and late answers. Answers with an event time after the watermark are
    left for the next run.
    """
    inputs = read_inputs(spark, data_dir)
    table = create_scratch_store(spark, "repair").table(SPELLING_LIFETIME_INSIGHTS)
    merge_batch(table, inputs.as_of(watermark).log(SPELLING), SPELLING, batch=1)
    return repair_insights(
        table, filter_late_arrivals(inputs.log(SPELLING), watermark), SPELLING
    )
