"""Dictionary lookups for logged headwords: case-insensitive but whitespace-sensitive.

No join hints are used. Spark broadcasts the dictionary if it is below the session's broadcast
threshold. Otherwise it is shuffled, with skewed headwords salted, so callers should pre-aggregate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.operators.frames import filter_not_null
from lessonlens.operators.skew import join_lookup


def entries(words: DataFrame) -> DataFrame:
    """Return each ``word_id`` with its lowercase ``headword`` and original ``spelling``."""
    return filter_not_null(words, "headword").select(
        F.lower("headword").alias("headword"),
        "word_id",
        F.col("headword").alias("spelling"),
    )


def word_id_lists(words: DataFrame) -> DataFrame:
    """Return one row per lowercase ``headword`` with its ``word_ids`` in ascending order."""
    word_ids = F.sort_array(F.array_agg("word_id")).alias("word_ids")
    return entries(words).groupBy("headword").agg(word_ids)


def resolve_word_ids(rows: DataFrame, words: DataFrame) -> DataFrame:
    """Inner join to the dictionary on lowercase ``headword``, returning one row per match."""
    return join_lookup(rows, entries(words), ["headword"])


def resolve_first_word_id(rows: DataFrame, words: DataFrame) -> DataFrame:
    """Replace the lowercase ``headword`` with its lowest ``word_id``, dropping unmatched rows."""
    min_word_ids = (
        entries(words).groupBy("headword").agg(F.min("word_id").alias("word_id"))
    )
    return join_lookup(rows, min_word_ids, ["headword"]).drop("headword")


def with_entry_counts(rows: DataFrame, words: DataFrame) -> DataFrame:
    """Add the number of ``entries`` for each lowercase ``headword``; 0 if null or unmatched."""
    entry_counts = entries(words).groupBy("headword").agg(F.count("*").alias("entries"))
    return join_lookup(rows, entry_counts, ["headword"], "left").fillna(0, ["entries"])


def filter_unknown_headwords(rows: DataFrame, words: DataFrame) -> DataFrame:
    """Return rows whose lowercase ``headword`` is not in the dictionary."""
    return rows.join(entries(words), "headword", "left_anti")
