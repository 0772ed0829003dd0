"""Skewed key detection and skew-aware lookup joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonlens.operators.frames import shuffle_partitions
from lessonlens.sources.files import get_broadcast_threshold, fits_broadcast
from lessonlens.sources.scratch import scratch_folder, write_table

SKEW_THRESHOLD_SETTING = "spark.lessonlens.crowdedKeyRows"
DEFAULT_SKEW_THRESHOLD_ROWS = 100_000

_SAMPLES_PER_SKEWED_KEY = 100

# Salts are hash-partitioned, so with only one per task some tasks would get several, others none.
_SALTS_PER_TASK = 4
_STREAM_SALTS = 32


def detect_skewed_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with too many rows for one task, or None if there are none.

    Row counts are estimated by sampling, as Spark does for range partitioning. The estimate only
    chooses between two exact plans for a key and never affects the result. Collecting the two
    largest keys per shuffle partition is enough: any other key has fewer than half the rows of an
    average task.
    """
    spark = df.sparkSession
    threshold = int(
        spark.conf.get(SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD_ROWS))
    )
    fraction = min(1.0, _SAMPLES_PER_SKEWED_KEY / threshold)
    key_hash = F.xxhash64(*keys)
    sampled_keys = df.select(*keys).sample(fraction, seed=0)
    key_counts = sampled_keys.groupBy(key_hash.alias("key_hash")).count()
    skewed_keys = key_counts.filter(F.col("count") > threshold * fraction).orderBy(
        F.desc("count"), "key_hash"
    )
    top_keys = skewed_keys.take(2 * shuffle_partitions(spark))
    return key_hash.isin([row.key_hash for row in top_keys]) if top_keys else None


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table on ``keys`` and ``condition``.

    The lookup table should have few rows per key. ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``.

    Unless Spark already estimates the lookup table to be small, it is materialized first to measure
    its size. Spark broadcasts it if it is under the session's broadcast threshold. Otherwise the
    join is salted: the rows of a skewed key are spread across all tasks, and the matching lookup
    rows are replicated for each salt. The salt hashes every column of ``df``, so select only the
    required columns first.
    """
    spark = df.sparkSession
    if _estimated_size_bytes(lookup) <= get_broadcast_threshold(spark):
        return _join(df, lookup, keys, how, condition)
    if df.isStreaming:
        # A stream cannot be sampled, so salt every key, hashing only the row contents.
        is_skewed = F.lit(True)
        row_hash = F.xxhash64(*df.columns)
    else:
        folder = scratch_folder(spark, "lookup")
        lookup = write_table(lookup, folder)
        is_skewed = (
            None if fits_broadcast(spark, folder) else detect_skewed_keys(df, keys)
        )
        # The partition id spreads duplicate rows. Unlike a random salt, it is stable on retry.
        row_hash = F.xxhash64(F.spark_partition_id(), *df.columns)
    if is_skewed is None:
        return _join(df, lookup, keys, how, condition)

    max_salts = (
        _STREAM_SALTS if df.isStreaming else _SALTS_PER_TASK * shuffle_partitions(spark)
    )
    num_salts = F.when(is_skewed, max_salts).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(row_hash, num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _join(salted_df, replicated_lookup, [*keys, "_salt"], how, condition).drop(
        "_salt"
    )


def _join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return df.join(lookup, list(keys), how)
    aliases = {name: f"_lookup_{name}" for name in keys}
    key_conditions = [F.col(name) == F.col(alias) for name, alias in aliases.items()]
    joined = df.join(
        lookup.withColumnsRenamed(aliases), [*key_conditions, condition], how
    )
    return joined.drop(*aliases.values())


def _estimated_size_bytes(df: DataFrame) -> int:
    """Return the size estimate that the planner uses to decide whether to broadcast ``df``."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
