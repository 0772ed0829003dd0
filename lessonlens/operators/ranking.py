"""Top-k ranking. Limits are applied map-side first, so no task receives an entire large group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonlens.functions.measures import weak_item_order

WEAK_LIST_LENGTH = 5


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their 1-based ``position``."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def list_weak_items(
    measures: DataFrame, keys: Sequence[str], item_col: str, k: int = WEAK_LIST_LENGTH
) -> DataFrame:
    """Return lesson rows with ``weak_items``, an array of the ``k`` weakest items, weakest first.

    ``measures`` contains one row per lesson and item, plus lesson-level rows that have a null
    ``item_col`` and tie in the weakness ordering. Ranking both levels together takes one shuffle,
    whereas joining item lists to lessons takes three.
    """
    lesson_window = Window.partitionBy(*keys).orderBy(
        "_is_item", *weak_item_order(item_col)
    )
    top_ranked = (
        measures.withColumn("_is_item", F.isnotnull(item_col))
        .withColumn("position", F.dense_rank().over(lesson_window))
        .filter(F.col("position") <= k + 1)
    )
    full_window = lesson_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weak_items = F.slice(F.collect_list(item_col).over(full_window), 1, k)
    result = top_ranked.withColumn("weak_items", weak_items)
    return result.filter(~F.col("_is_item")).drop(item_col, "_is_item", "position")


def get_most_recent_groups(groups: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return the latest ``k`` groups by ``last_attempt_at``, nulls first, with ``position``."""
    order = [F.desc_nulls_first("last_attempt_at"), *map(F.asc_nulls_first, keys)]
    position = F.row_number().over(Window.orderBy(*order))
    return groups.orderBy(*order).limit(k).withColumn("position", position)
