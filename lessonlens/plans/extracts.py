"""Row-level log extracts for downstream tools that should not depend on lane-specific logic."""

from pyspark.sql import DataFrame, SparkSession

from lessonlens.lanes import SYNONYM
from lessonlens.operators.dictionary import entries
from lessonlens.operators.skew import join_lookup
from lessonlens.sources.inputs import read_inputs


def scan_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the three logs in a common schema, with the word or question as a string.

    Rows are not cleaned or filtered, even by course. ``course_id`` is null outside the word log.
    """
    return read_inputs(spark, data_dir).whole_logs()


def attempts_with_word_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per synonym answer and matching dictionary entry.

    ``spelling`` is the entry's original dictionary spelling. Answers to unknown words are dropped.
    """
    inputs = read_inputs(spark, data_dir)
    answers = inputs.log(SYNONYM).withColumn("headword", SYNONYM.item_key())
    return join_lookup(answers, entries(inputs.words()), ["headword"]).drop("headword")
