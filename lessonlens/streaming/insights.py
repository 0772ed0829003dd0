"""Streaming jobs that maintain lifetime word and question insights.

Unlike the scheduled lanes, these jobs aggregate incrementally and include late answers. Spark's
state store holds the totals; each micro-batch upserts the full values of the changed keys, so
writes are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lessonlens.functions.measures import aggregate_answers, with_measures
from lessonlens.lanes import MATH, SPELLING, SYNONYM
from lessonlens.operators.aggregates import item_totals, word_measures
from lessonlens.sources.inputs import Inputs
from lessonlens.sources.schemas import (
    LEARNER_COURSE_LESSON,
    LEARNER_LESSON,
    LONG,
    MEASURE_COLUMNS,
    STRING,
    TableSpec,
    schema,
)
from lessonlens.sources.store import ParquetStore
from lessonlens.streaming.runner import backfill, start_stream

LIVE_SYNONYM_WORDS = TableSpec(
    "live_synonym_words",
    schema(**LEARNER_COURSE_LESSON, word_id=LONG, **MEASURE_COLUMNS),
    key=(*LEARNER_COURSE_LESSON, "word_id"),
)
LIVE_SPELLING_MATH_ITEMS = TableSpec(
    "live_spelling_math_items",
    schema(lane=STRING, **LEARNER_LESSON, headword=STRING, **MEASURE_COLUMNS),
    key=("lane", *LEARNER_LESSON, "headword"),
)


def refresh_synonym_words(
    inputs: Inputs, store: ParquetStore, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the measures per learner, course, lesson and dictionary word."""
    updates_df = word_measures(
        item_totals(inputs.log(SYNONYM), SYNONYM), inputs.words()
    )
    table = store.table(LIVE_SYNONYM_WORDS)
    return start_stream(updates_df, table.upsert, store, table.spec.name, interval)


def streaming_synonym_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lifetime synonym word insights after streaming the full log with restarts.

    The result matches ``synonym_word_aggregates`` regardless of micro-batch boundaries.
    """
    store = backfill(spark, data_dir, [SYNONYM], refresh_synonym_words)
    return store.table(LIVE_SYNONYM_WORDS).read()


def refresh_spelling_math(
    inputs: Inputs, store: ParquetStore, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the spelling and math measures per learner, lesson and item."""
    group_cols = ["lane", *LEARNER_LESSON, F.col("item").alias("headword")]
    updates_df = with_measures(
        aggregate_answers(inputs.answers([SPELLING, MATH]), group_cols)
    )
    table = store.table(LIVE_SPELLING_MATH_ITEMS)
    return start_stream(updates_df, table.upsert, store, table.spec.name, interval)


def streaming_spelling_math_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lifetime spelling and math insights after streaming both logs with restarts.

    One row per lane, learner, lesson and item, with the item as a string in ``headword``. The
    measures match a full rebuild regardless of micro-batch boundaries.
    """
    store = backfill(spark, data_dir, [SPELLING, MATH], refresh_spelling_math)
    return store.table(LIVE_SPELLING_MATH_ITEMS).read()
