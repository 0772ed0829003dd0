"""Streaming job that maintains synonym lesson insights and their weak-word lists.

A word can enter a list without appearing in the current micro-batch. Each lesson row therefore
stores counts for all its words (at most one entry per dictionary word), which each batch
increments and re-ranks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import MapType

from lessonlens.functions.measures import roll_up_totals, with_measures
from lessonlens.functions.text import to_json_array
from lessonlens.lanes import SYNONYM
from lessonlens.operators.aggregates import item_totals
from lessonlens.operators.dictionary import word_id_lists
from lessonlens.operators.frames import filter_not_null
from lessonlens.operators.merge import add_stored_totals
from lessonlens.operators.ranking import WEAK_LIST_LENGTH
from lessonlens.operators.skew import join_lookup
from lessonlens.sources.inputs import Inputs
from lessonlens.sources.schemas import (
    LEARNER_COURSE_LESSON,
    LONG,
    DOUBLE,
    STRING,
    TOTAL_COLUMNS,
    TableSpec,
    schema,
)
from lessonlens.sources.store import ParquetStore
from lessonlens.streaming.runner import backfill, start_stream

_KEY = tuple(LEARNER_COURSE_LESSON)
_COUNT_COLUMNS = dict(
    attempts_total=LONG, attempts_correct=LONG, attempts_incorrect=LONG
)

LIVE_SYNONYM_LESSONS = TableSpec(
    "live_synonym_lessons",
    schema(
        **LEARNER_COURSE_LESSON,
        **TOTAL_COLUMNS,
        accuracy_rate=DOUBLE,
        avg_response_ms=DOUBLE,
        top_weak_word_ids=STRING,
        word_counts=MapType(LONG, schema(**_COUNT_COLUMNS)),
    ),
    key=_KEY,
)


def accumulate_lesson_insights(
    answers_df: DataFrame, words_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return insights for the lessons in ``answers_df``, adding its totals to ``stored_df``."""

    def build_count_entry(word_id: Column) -> Column:
        return F.struct(word_id, F.struct(*_COUNT_COLUMNS))

    totals_df = item_totals(filter_not_null(answers_df, "lesson_id"), SYNONYM)
    joined_df = join_lookup(totals_df, word_id_lists(words_df), ["headword"], "left")
    headwords_df = joined_df.withColumn(
        "counts", F.transform("word_ids", build_count_entry)
    )
    batch_counts = F.map_from_entries(F.flatten(F.array_agg("counts")))
    batch_totals_df = roll_up_totals(headwords_df, _KEY, batch_counts.alias("added"))
    stored_counts = F.coalesce("stored.word_counts", F.create_map())
    return (
        with_measures(add_stored_totals(batch_totals_df, stored_df, _KEY))
        .withColumn("word_counts", F.map_zip_with(stored_counts, "added", _add_counts))
        .withColumn("weak_items", _weakest_words("word_counts"))
        .withColumn("top_weak_word_ids", to_json_array("weak_items"))
    )


def refresh_synonym_lessons(
    inputs: Inputs, store: ParquetStore, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the measures and weak-word list of each learner's synonym lessons."""
    table = store.table(LIVE_SYNONYM_LESSONS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            table.upsert(
                accumulate_lesson_insights(
                    batch_df, inputs.words(), table.read_for(batch_df)
                ),
                batch_id,
            )

    return start_stream(
        inputs.log(SYNONYM), write_batch, store, table.spec.name, interval
    )


def streaming_lesson_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the synonym lesson insights after streaming the full log with restarts.

    One row per learner, course and non-null lesson, with its lifetime measures and five weakest
    words as a JSON string. Unlike the scheduled job, the stream reads each answer only once.
    """
    store = backfill(spark, data_dir, [SYNONYM], refresh_synonym_lessons)
    measure_cols = [
        "attempts_total",
        "accuracy_rate",
        "avg_response_ms",
        "last_attempt_at",
    ]
    return (
        store.table(LIVE_SYNONYM_LESSONS)
        .read()
        .select(*_KEY, *measure_cols, "top_weak_word_ids")
    )


def _add_counts(word_id: Column, earlier: Column, added: Column) -> Column:
    sums = {
        name: F.zeroifnull(earlier[name]) + F.zeroifnull(added[name])
        for name in _COUNT_COLUMNS
    }
    return F.struct(*(total.alias(name) for name, total in sums.items()))


def _weakest_words(counts_col: str) -> Column:
    def sort_key(entry: Column) -> Column:
        counts = entry.value
        accuracy = counts.attempts_correct / counts.attempts_total
        return F.struct(
            accuracy, -counts.attempts_incorrect, entry.key.alias("word_id")
        )

    ranked = F.sort_array(F.transform(F.map_entries(counts_col), sort_key))
    return F.slice(ranked["word_id"], 1, WEAK_LIST_LENGTH)
