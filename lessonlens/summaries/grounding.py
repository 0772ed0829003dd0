"""Grounding checks that compare the words quoted in a reply with the learner's answer log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.functions.text import strip
from lessonlens.lanes import SYNONYM
from lessonlens.operators.frames import filter_not_null
from lessonlens.operators.skew import join_lookup
from lessonlens.sources.inputs import read_inputs

# Matches one word in straight or curly double quotes, with an optional period or comma inside them.
_QUOTED_WORD_PATTERN = r"[\"“]([\p{L}\p{M}\p{N}'’-]+)[.,]?[\"”]"


def find_ungrounded_words(replies_df: DataFrame, answers_df: DataFrame) -> DataFrame:
    """Return quoted words with no answer received for that learner and lesson as of the reply.

    Matching ignores case and surrounding whitespace. ``first_received_at`` is null if no matching
    answer arrived later either.
    """
    lesson_keys = ["user_id", "lesson_id"]
    quoted_words = F.array_distinct(
        F.regexp_extract_all(F.lower("reply_text"), F.lit(_QUOTED_WORD_PATTERN))
    )
    quotes_df = filter_not_null(replies_df, *lesson_keys).select(
        "reply_id", *lesson_keys, "replied_at", F.explode(quoted_words).alias("word")
    )
    first_seen_df = (
        filter_not_null(answers_df, *lesson_keys, "headword")
        .groupBy(*lesson_keys, strip(SYNONYM.item_key()).alias("word"))
        .agg(F.min("received_at").alias("first_received_at"))
    )
    first_seen = F.col("first_received_at")
    joined_df = join_lookup(
        quotes_df, first_seen_df, [*lesson_keys, "word"], "left"
    ).select(*quotes_df.columns, first_seen)
    return joined_df.filter(first_seen.isNull() | (first_seen > F.col("replied_at")))


def invented_summary_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words quoted in replies that the learner had not encountered in that lesson.

    A summary with hallucinated words misleads parents even if it violates none of the prompt's
    rules. One row per reply and ungrounded word, in lowercase.
    """
    inputs = read_inputs(spark, data_dir)
    return find_ungrounded_words(inputs.table("summary_replies"), inputs.log(SYNONYM))
