"""Alerts for learners who miss several consecutive math questions within a lesson."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from lessonlens.lanes import MATH
from lessonlens.operators.frames import cached
from lessonlens.operators.running import with_running_aggregates
from lessonlens.operators.sequences import with_sequence_history, position_block
from lessonlens.sources.inputs import Inputs
from lessonlens.sources.schemas import (
    LEARNER_LESSON,
    LONG,
    TIMESTAMP,
    TableSpec,
    schema,
)
from lessonlens.sources.store import ParquetStore
from lessonlens.streaming.runner import backfill, start_stream

MISSES_PER_ALERT = 3

_KEY = list(LEARNER_LESSON)

STRUGGLE_ALERTS = TableSpec(
    "struggle_alerts",
    schema(
        **LEARNER_LESSON, alert_no=LONG, first_miss_at=TIMESTAMP, alerted_at=TIMESTAMP
    ),
    key=(*_KEY, "alert_no"),
)
# Per learner and lesson: the alert count and the arrival times of the open streak's first misses.
STRUGGLE_STATE = TableSpec(
    "struggle_state",
    schema(**LEARNER_LESSON, alerts=LONG, open_misses=ArrayType(TIMESTAMP)),
    key=tuple(_KEY),
)


def compute_streaks(answers_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return one row per streak of equal outcomes in a micro-batch, continuing from ``state_df``.

    ``misses`` holds the arrival times of the streak's first misses, ``raises`` indicates whether it
    triggers an alert in this batch, and ``alert_no`` is the running alert count, including this row.
    """
    streaks_df = (
        with_sequence_history(answers_df, _KEY, ["received_at", "ts", "is_correct"])
        .filter(F.col("streak") <= MISSES_PER_ALERT)
        .groupBy(
            *_KEY, (F.col("position") - F.col("streak")).alias("offset"), "is_correct"
        )
        .agg(F.sort_array(F.array_agg("received_at")).alias("arrivals"))
    )
    # Only the batch's first streak for each learner and lesson inherits the stored state.
    joined_df = streaks_df.join(
        state_df.withColumn("offset", F.lit(0)), [*_KEY, "offset"], "left"
    )
    previous_misses = F.coalesce("open_misses", F.array())
    first_misses = F.slice(F.concat(previous_misses, "arrivals"), 1, MISSES_PER_ALERT)
    misses = F.when(F.col("is_correct"), F.array()).otherwise(first_misses)
    triggers_alert = (F.size(misses) == MISSES_PER_ALERT) & (
        F.size(previous_misses) < MISSES_PER_ALERT
    )
    derived_cols = {
        "misses": misses,
        "raises": triggers_alert,
        "block": position_block("offset"),
    }
    flagged_df = joined_df.withColumns(derived_cols)

    increment = F.zeroifnull("alerts") + F.col("raises").cast("long")
    counts_df = with_running_aggregates(
        flagged_df, _KEY, ["offset"], parts=["block"], sums={"before": increment}
    )
    alert_no = (F.col("before") + increment).alias("alert_no")
    return counts_df.select(*_KEY, "offset", "misses", "raises", alert_no)


def raise_struggle_alerts(
    inputs: Inputs, store: ParquetStore, interval: str | None = None
) -> StreamingQuery:
    """Append one alert per streak of misses, triggered by the third miss.

    Files must arrive in ``received_at`` order. State is stored in a table because a stateful
    operator would send all of a lesson's answers in a micro-batch to a single task.
    """
    alerts_table = store.append_only(STRUGGLE_ALERTS)
    state_table = store.table(STRUGGLE_STATE)
    timestamp_cols = {
        "first_miss_at": F.array_min("misses"),
        "alerted_at": F.array_max("misses"),
    }
    state_aggs = [
        F.max("alert_no").alias("alerts"),
        F.max_by("misses", "offset").alias("open_misses"),
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State is committed last, so a partially written batch is retried from the same state.
        if state_table.has_batch(batch_id):
            return
        with cached(
            compute_streaks(batch_df, state_table.read_for(batch_df))
        ) as streaks_df:
            if not alerts_table.has_batch(batch_id):
                alerts_table.append(
                    streaks_df.filter("raises").withColumns(timestamp_cols), batch_id
                )
            state_table.upsert(streaks_df.groupBy(_KEY).agg(*state_aggs), batch_id)

    return start_stream(
        inputs.log(MATH), write_batch, store, alerts_table.spec.name, interval
    )


def streaming_struggle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the struggle alerts raised while streaming the full math log with restarts.

    One row per streak of three or more misses, in arrival order, by one learner in one lesson.
    ``first_miss_at`` and ``alerted_at`` are the arrival times of its first and third misses.
    """
    store = backfill(spark, data_dir, [MATH], raise_struggle_alerts)
    return store.append_only(STRUGGLE_ALERTS).read()
