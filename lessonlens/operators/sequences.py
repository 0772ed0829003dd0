"""Per-key answer positions and streaks, with skew handling for arbitrarily long sequences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonlens.functions.times import MINUTE, floor_div, time_bucket
from lessonlens.operators.frames import filter_not_null, hash_repartition
from lessonlens.operators.running import with_running_aggregates
from lessonlens.operators.skew import detect_skewed_keys
from lessonlens.sources.schemas import TIMESTAMP

# Sorting is fastest with the highest-cardinality column first.
LEARNER_ITEM_KEYS = ("user_id", "item", "lane")

# Incorrect answers sort first when timestamps tie.
ANSWER_ORDER = ("ts", "is_correct")

# Number of consecutive answers per key that a task processes at a time.
BLOCK_LENGTH = 10_000


def with_sequence_history(
    answers: DataFrame, keys: Sequence[str], order: Sequence[str] = ANSWER_ORDER
) -> DataFrame:
    """Return the ``keys`` and ``order`` columns of each graded answer, plus history columns.

    ``position`` is the 1-based index within the key, ``streak`` is the length of the run of equal
    outcomes ending at the answer, and ``previous_time`` is the previous answer's timestamp.
    ``order`` must start with a timestamp and include ``is_correct``. Answers with a null in that
    timestamp, the outcome or a key cannot be sequenced and are dropped.

    Non-skewed keys take one shuffle. For skewed keys, duplicate answers are counted rather than
    sorted, and the sequence is partitioned by minute to distribute it across tasks.
    """
    answers = filter_not_null(answers, *keys, order[0], "is_correct").select(
        *keys, *order
    )
    is_skewed = detect_skewed_keys(answers, keys)
    non_skewed = answers if is_skewed is None else answers.filter(~is_skewed)
    non_skewed_history = _with_first_copy_history(
        non_skewed.withColumn("copies", F.lit(1)), keys, order, {}
    ).drop("copies")
    if is_skewed is None:
        return non_skewed_history
    skewed_counts = (
        answers.filter(is_skewed)
        .groupBy(*keys, *order)
        .agg(F.count("*").alias("copies"))
    )
    skewed_history = _with_first_copy_history(
        skewed_counts, keys, order, _skew_partition_columns(answers, keys, order)
    )
    return non_skewed_history.unionByName(_explode_copies(skewed_history, order[0]))


def position_block(position: str) -> Column:
    """Return the block index of a position, for processing long sequences in blocks."""
    return floor_div(F.col(position), BLOCK_LENGTH)


def _skew_partition_columns(
    answers: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> dict[str, Column]:
    """Return columns that split skewed keys by minute, and bulk loads also by a second timestamp."""
    primary_col, secondary_col = order[:2]
    # A non-nullable partition column needs no filter, so all uses of the counts reuse one shuffle.
    parts = {"_minute": F.zeroifnull(time_bucket(primary_col, MINUTE))}
    has_secondary_timestamp = answers.schema[secondary_col].dataType == TIMESTAMP
    if (
        has_secondary_timestamp
        and detect_skewed_keys(answers, [*keys, primary_col]) is not None
    ):
        parts["_within_instant"] = F.struct(
            primary_col, time_bucket(secondary_col, MINUTE)
        )
    return parts


def _with_first_copy_history(
    answer_counts: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    parts: dict[str, Column],
) -> DataFrame:
    """Add history columns for the first of the ``copies`` identical answers each row represents."""
    is_correct = F.col("is_correct")
    preceding_count = F.col("_before")
    end_position = preceding_count + F.col("copies")
    max_exprs = {
        "_last_hit": F.when(is_correct, end_position),
        "_last_miss": F.when(~is_correct, end_position),
        "previous_time": F.col(order[0]),
    }
    with_parts = answer_counts.withColumns(parts)
    with_counts = with_running_aggregates(
        with_parts, keys, order, parts=list(parts), sums={"_before": F.col("copies")}
    )
    with_maxima = with_running_aggregates(
        with_counts, keys, order, parts=list(parts), maxima=max_exprs
    )
    last_opposite_position = F.when(is_correct, F.col("_last_miss")).otherwise(
        F.col("_last_hit")
    )
    return with_maxima.withColumns(
        {
            "position": preceding_count + 1,
            "streak": preceding_count
            + 1
            - F.coalesce(last_opposite_position, F.lit(0)),
        }
    ).drop("_before", "_last_hit", "_last_miss", *parts)


def _explode_copies(first_copies: DataFrame, time_col: str) -> DataFrame:
    """Explode to one row per copy, in blocks to spread heavily duplicated answers across tasks."""
    last_index = F.col("copies") - 1
    block_start = F.col("_start")
    copy_index = F.col("_copy")
    block_starts = F.sequence(F.lit(0), last_index, F.lit(BLOCK_LENGTH))
    blocks = hash_repartition(
        first_copies.withColumn("_start", F.explode(block_starts)), "position", "_start"
    )
    copy_indices = F.sequence(
        block_start, F.least(block_start + (BLOCK_LENGTH - 1), last_index)
    )
    history_exprs = {
        "position": F.col("position") + copy_index,
        "streak": F.col("streak") + copy_index,
        "previous_time": F.when(copy_index == 0, F.col("previous_time")).otherwise(
            F.col(time_col)
        ),
    }
    exploded = blocks.withColumn("_copy", F.explode(copy_indices))
    return exploded.withColumns(history_exprs).drop("copies", "_start", "_copy")
