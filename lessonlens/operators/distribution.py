"""Exact ranks and medians without shuffling all of a group's values to a single task.

Values are first counted per bucket, so group-level windows process one row per bucket and values
are only sorted within a bucket. The bucket expression must be non-decreasing in the value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonlens.operators.frames import filter_not_null
from lessonlens.operators.skew import join_lookup


def fraction_bucket(value_col: str) -> Column:
    """Return an equal-width bucket index for values between 0 and 1."""
    return F.floor(F.col(value_col) * 1024)


def magnitude_bucket(value_col: str) -> Column:
    """Bucket signed integers on a log scale: about 13% wide, under 700 buckets for 64 bits."""
    value = F.col(value_col).cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * 8)


def value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket: Column
) -> DataFrame:
    """Count rows ``below`` and ``equal`` to each distinct value per group, with ``group_size``.

    Rows with a null key or value are ignored.
    """
    value_counts = (
        _assign_buckets(df, keys, value_col, bucket)
        .groupBy(*keys, "_band", value_col)
        .agg(_rows("equal"))
    )
    bucket_counts = value_counts.groupBy(*keys, "_band").agg(
        F.sum("equal").alias("_in_band")
    )
    return _rank_values(
        value_counts.join(_rank_buckets(bucket_counts, keys), [*keys, "_band"]),
        keys,
        value_col,
    )


def medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bucket: Column,
    bucket_counts: DataFrame | None = None,
) -> DataFrame:
    """Compute medians per group (see :func:`medians_from_ranks`), ignoring null keys and values.

    The first pass finds the bucket containing the median. The second shuffles only its values.
    To skip the first pass, provide ``bucket_counts``: the keys, the bucket and its row count.
    """
    bucketed = _assign_buckets(df, keys, value_col, bucket)
    if bucket_counts is None:
        bucket_counts = bucketed.groupBy(*keys, "_band").count()
    bucket_ranks = _rank_buckets(bucket_counts.toDF(*keys, "_band", "_in_band"), keys)
    median_buckets = bucket_ranks.filter(_contains_median("_below_band", "_in_band"))
    value_counts = (
        join_lookup(bucketed, median_buckets, [*keys, "_band"])
        .groupBy(*keys, "_band", "_below_band", "group_size", value_col)
        .agg(_rows("equal"))
    )
    return medians_from_ranks(
        _rank_values(value_counts, keys, value_col), keys, value_col
    )


def medians_from_ranks(
    ranks: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``median`` and ``lower_median`` per group from the output of :func:`value_ranks`.

    For an even count these are the mean and the lower of the two middle values.
    """
    median_values = ranks.filter(_contains_median("below", "equal")).groupBy(*keys)
    return median_values.agg(
        F.avg(value_col).alias("median"), F.min(value_col).alias("lower_median")
    )


def _rows(alias: str) -> Column:
    return F.count("*").alias(alias)


def _assign_buckets(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket: Column
) -> DataFrame:
    # Joining on a nullable bucket would add a null filter that evaluates the expression again.
    return filter_not_null(df, *keys, value_col).select(
        *keys, value_col, F.zeroifnull(bucket).alias("_band")
    )


def _rank_buckets(bucket_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    bucket_size = F.col("_in_band")
    rows_below = F.sum(bucket_size).over(group_window.orderBy("_band")) - bucket_size
    return bucket_counts.withColumns(
        {"_below_band": rows_below, "group_size": F.sum(bucket_size).over(group_window)}
    )


def _rank_values(
    value_counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    rows_below = (
        F.col("_below_band") + F.sum("equal").over(bucket_window) - F.col("equal")
    )
    return value_counts.select(
        *keys, value_col, rows_below.alias("below"), "equal", "group_size"
    )


def _contains_median(below_col: str, count_col: str) -> Column:
    return F.expr(
        f"group_size BETWEEN 2 * {below_col} AND 2 * ({below_col} + {count_col})"
    )
