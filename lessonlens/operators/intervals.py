"""Point-in-interval range join, implemented as an equi-join on day buckets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonlens.functions.times import DAY, time_bucket
from lessonlens.operators.skew import join_lookup
from lessonlens.sources.scratch import materialize


def join_intervals(
    df: DataFrame,
    intervals: DataFrame,
    key: str,
    event_time: Column,
    start_col: str,
    end_col: str,
    how: str,
) -> DataFrame:
    """Join rows to intervals on ``key`` where ``start_col <= event_time < end_col``.

    One of the two bounds may be null, meaning that side is unbounded. Intervals are exploded into
    one row per day they overlap, so each row is only compared with intervals for the same day.
    Rows outside the overall range are clamped to the first or last day, and skewed days are
    distributed across tasks. ``how`` must be ``inner`` or ``left``.
    """
    intervals = materialize(intervals, "intervals")
    start_day = time_bucket(start_col, DAY)
    end_day = time_bucket(end_col, DAY)
    day_bounds = intervals.agg(
        F.min(F.least(start_day, end_day)), F.max(F.greatest(start_day, end_day))
    )
    first_day, last_day = (F.lit(day or 0) for day in day_bounds.first())
    days = F.sequence(F.coalesce(start_day, first_day), F.coalesce(end_day, last_day))
    intervals_by_day = intervals.withColumn("_day", F.explode(days))

    bucketed = df.withColumn(
        "_day", F.least(F.greatest(time_bucket(event_time, DAY), first_day), last_day)
    )
    at_or_after_start = F.col(start_col).isNull() | (F.col(start_col) <= event_time)
    before_end = F.col(end_col).isNull() | (event_time < F.col(end_col))
    return join_lookup(
        bucketed, intervals_by_day, [key, "_day"], how, at_or_after_start & before_end
    ).drop("_day")
