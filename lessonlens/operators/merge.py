"""Upsert and update semantics as pure DataFrame functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonlens.functions.measures import (
    LATEST_TIMESTAMP_AGGREGATES,
    ADDITIVE_AGGREGATES,
)
from lessonlens.operators.frames import join_null_safe, union_all


def merge_layers(layers: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return each key's rows from the latest layer containing it. Key matching is null-safe.

    The first layer is the large base table. It is only anti-joined, so it is not shuffled as long
    as the keys of the later layers are small enough for Spark to broadcast.
    """
    base, *deltas = layers
    if not deltas:
        return base
    changed = union_all(
        delta.withColumn("_layer", F.lit(i)) for i, delta in enumerate(deltas)
    )
    unchanged = join_null_safe(base, changed.select(*keys), keys, "left_anti")
    if len(deltas) > 1:
        layer_rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("_layer")))
        changed = changed.withColumn("_age", layer_rank).filter(F.col("_age") == 1)
    return unchanged.unionByName(changed.drop("_layer", "_age"))


def upserted(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    insert_only_cols: Sequence[str],
) -> DataFrame:
    """Return the full ``target`` table after upserting ``source``. Key matching is null-safe."""
    existing = target.select(*keys, F.struct(*target.columns).alias("_old"))
    incoming = source.select(*keys, F.struct(*target.columns).alias("_new"))
    prefer_old = F.coalesce("_old", "_new")
    prefer_new = F.coalesce("_new", "_old")
    merged_cols = [
        (prefer_old if name in insert_only_cols else prefer_new)[name].alias(name)
        for name in target.columns
    ]
    return join_null_safe(existing, incoming, keys, "full").select(merged_cols)


def keep_stored_columns(
    source: DataFrame, target: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``source`` with ``columns`` taken from ``target`` for matching keys, even if null."""
    existing = target.select(*keys, F.struct(*columns).alias("_stored"))
    is_new = F.col("_stored").isNull()
    merged_cols = {
        c: F.when(is_new, F.col(c)).otherwise(F.col("_stored")[c]) for c in columns
    }
    return (
        join_null_safe(source, existing, keys, "left")
        .withColumns(merged_cols)
        .drop("_stored")
    )


def get_updated_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the matching ``target`` rows with ``updates`` applied. Null keys never match."""
    updated_cols = [name for name in updates.columns if name not in keys]
    return target.drop(*updated_cols).join(updates, list(keys)).select(*target.columns)


def course_order() -> list[Column]:
    """Return the upsert order for courses sharing a key: most recently active first."""
    return [F.desc_nulls_first("last_attempt_at"), F.asc("course_id")]


def merge_course_groups(groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate groups that differ only by course, leaving one row per key.

    The synonym tables are not keyed by course. The result is equivalent to upserting the groups
    sequentially: ``course_id`` comes from the first and all other values from the last.
    """
    upsert_window = Window.partitionBy(*keys).orderBy(*course_order())
    flagged = groups.withColumns(
        {
            "_first_course": F.first("course_id").over(upsert_window),
            "_is_last": F.lead(F.lit(False), default=True).over(upsert_window),
        }
    )
    deduplicated = flagged.filter("_is_last").withColumn(
        "course_id", F.col("_first_course")
    )
    return deduplicated.drop("_first_course", "_is_last")


def add_stored_totals(
    new_totals: DataFrame, stored_totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the stored totals for each key to ``new_totals``. Key matching is null-safe.

    The stored row is kept in the struct ``stored``, which is null for a new key.
    """
    value_cols = [name for name in stored_totals.columns if name not in keys]
    existing = stored_totals.select(*keys, F.struct(*value_cols).alias("stored"))
    stored_row = F.col("stored")
    return join_null_safe(new_totals, existing, keys, "left").withColumns(
        {
            name: F.zeroifnull(name) + F.zeroifnull(stored_row[name])
            for name in ADDITIVE_AGGREGATES
        }
        | {
            name: F.greatest(name, stored_row[name])
            for name in LATEST_TIMESTAMP_AGGREGATES
        }
    )
