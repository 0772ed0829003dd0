"""Sessionization: start a new session when inactivity exceeds a given gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonlens.functions.times import to_micros, micros_between, time_bucket
from lessonlens.operators.frames import filter_not_null


def aggregate_activity_spans(
    answers: DataFrame, keys: Sequence[str], gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Pre-aggregate answers into one span per key and time bucket of width ``gap``.

    Inactivity within a bucket cannot exceed ``gap``, so no session boundary is lost. The number of
    spans per key is bounded by the time range, regardless of answer volume.
    """
    grouped = filter_not_null(answers, *keys, "ts").groupBy(
        *keys, time_bucket("ts", gap).alias("_slot")
    )
    return grouped.agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count("*").alias("attempts"),
        F.count_if("is_correct").alias("correct"),
        *extra_aggs,
    ).drop("_slot")


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Merge spans that overlap or are at most ``gap`` apart into sessions, adding ``session_no``.

    A session is itself a span, so stored sessions can be merged with new activity.
    """
    window = Window.partitionBy(*keys).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        micros_between(max_previous_end, "started_at") > to_micros(gap), F.lit(True)
    )
    return (
        spans.withColumn("_opens", is_new_session)
        .withColumn("session_no", F.count_if("_opens").over(window))
        .groupBy(*keys, "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("attempts").alias("attempts"),
            F.sum("correct").alias("correct"),
            *extra_aggs,
        )
        .withColumn("accuracy_rate", F.col("correct") / F.col("attempts"))
    )
