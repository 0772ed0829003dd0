"""Reports on mismatches between logged words and the dictionary, and their effect on insights."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from lessonlens.functions.text import strip
from lessonlens.lanes import SPELLING, SYNONYM
from lessonlens.operators.aggregates import item_totals
from lessonlens.operators.components import connected_components
from lessonlens.operators.dictionary import (
    entries,
    with_entry_counts,
    filter_unknown_headwords,
    word_id_lists,
)
from lessonlens.operators.edit_distance import fuzzy_join, one_edit_links
from lessonlens.operators.frames import filter_not_null
from lessonlens.operators.ranking import top_k_per_group
from lessonlens.sources.inputs import read_inputs
from lessonlens.sources.scratch import materialize


def find_unknown_headwords(log: DataFrame, words: DataFrame) -> DataFrame:
    """Find lowercased headwords not in the dictionary, flagging those that match once stripped."""
    usage = _group_by_headword(log).agg(
        F.count("*").alias("attempts"),
        F.count_distinct("user_id").alias("users"),
        F.max("ts").alias("last_seen_at"),
    )
    stripped_entries = (
        entries(words).select(strip("headword").alias("stripped")).distinct()
    )
    return (
        filter_unknown_headwords(usage, words)
        .join(stripped_entries, strip("headword") == F.col("stripped"), "left")
        .withColumn("matches_when_stripped", F.col("stripped").isNotNull())
        .drop("stripped")
    )


def unknown_headwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown headwords, whose answers are excluded from the word insights.

    Returns one row per lowercased headword without a dictionary entry, with its usage statistics.
    ``matches_when_stripped`` flags those that would match after stripping whitespace.
    """
    inputs = read_inputs(spark, data_dir)
    return find_unknown_headwords(inputs.log(SYNONYM), inputs.words())


def suggest_entries(log: DataFrame, words: DataFrame, max_edits: int = 2) -> DataFrame:
    """Fuzzy-match each unknown headword to its nearest entry, breaking ties by lowest id.

    The suggestion is null if no entry is within ``max_edits``.
    """
    usage = _group_by_headword(log).agg(F.count("*").alias("attempts"))
    unknown = materialize(filter_unknown_headwords(usage, words), "unknown-headwords")
    dictionary = entries(words).withColumnRenamed("headword", "entry")
    matches = fuzzy_join(
        unknown.select("headword"), "headword", dictionary, "entry", max_edits
    )
    best_matches = top_k_per_group(
        matches, ["headword"], [F.asc("distance"), F.asc("word_id")], 1
    )
    return unknown.join(best_matches, "headword", "left").select(
        "headword",
        "attempts",
        "word_id",
        F.col("spelling").alias("suggestion"),
        "distance",
    )


def headword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a dictionary word for each mistyped headword.

    Returns one row per unknown lowercased headword. ``distance`` is the Levenshtein distance to the
    suggestion. The suggestion is null if no entry is within two edits.
    """
    inputs = read_inputs(spark, data_dir)
    return suggest_entries(inputs.log(SYNONYM), inputs.words())


def find_case_collisions(log: DataFrame, words: DataFrame) -> DataFrame:
    """Find case-insensitive duplicate entries and count the answers that fan out across them."""
    entry_count = F.size("word_ids").cast("long").alias("entries")
    collisions = (
        word_id_lists(words)
        .select("headword", entry_count, "word_ids")
        .filter("entries > 1")
    )
    usage = _group_by_headword(log).agg(F.count("*").alias("attempts"))
    return (
        collisions.join(usage, "headword", "left")
        .fillna(0, ["attempts"])
        .withColumn("extra_counts", F.col("attempts") * (F.col("entries") - 1))
    )


def dictionary_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate dictionary entries that cause answers to be counted more than once.

    Returns one row per lowercased headword with multiple entries. Each answer is counted once per
    id in ``word_ids``, which inflates the word insights by ``extra_counts``.
    """
    inputs = read_inputs(spark, data_dir)
    return find_case_collisions(inputs.log(SYNONYM), inputs.words())


def reconcile_lessons(log: DataFrame, words: DataFrame) -> DataFrame:
    """Count answers the dictionary join drops or duplicates, per learner, course and lesson."""
    match_count = F.col("entries")
    has_headword = F.col("headword").isNotNull()
    weights = {
        "lesson_attempts": F.lit(1),
        "null_headwords": ~has_headword,
        "unknown_headwords": has_headword & (match_count == 0),
        "extra_matches": F.greatest(match_count - 1, F.lit(0)),
        "word_attempts": match_count,
    }
    attempts = F.col("attempts_total")
    return (
        with_entry_counts(
            item_totals(filter_not_null(log, "lesson_id"), SYNONYM), words
        )
        .groupBy(SYNONYM.lesson_keys)
        .agg(
            *(
                F.sum(attempts * weight.cast("long")).alias(name)
                for name, weight in weights.items()
            )
        )
    )


def word_lesson_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile word-level attempt totals with lesson-level totals.

    Returns one row per learner, course and non-null lesson. ``word_attempts`` equals
    ``lesson_attempts`` minus the answers with null or unknown headwords, plus the ``extra_matches``
    from duplicate entries.
    """
    inputs = read_inputs(spark, data_dir)
    return reconcile_lessons(inputs.log(SYNONYM), inputs.words())


def group_variants(log: DataFrame) -> DataFrame:
    """Cluster words into connected components linked by single edits, ignoring case.

    The most frequent word in each component is its canonical word.
    """
    usage = (
        filter_not_null(log, "word").groupBy("word").agg(F.count("*").alias("attempts"))
    )
    words = materialize(
        usage.withColumn("node", F.monotonically_increasing_id()), "logged-words"
    )
    edges = one_edit_links(words.select("node", F.lower("word").alias("text")))
    word_components = words.join(connected_components(edges), "node", "left").select(
        "word", "attempts", F.coalesce("component", "node").alias("component")
    )
    variants = materialize(word_components, "variants")
    group_stats = variants.groupBy("component").agg(
        F.min(F.struct(-F.col("attempts"), "word"))["word"].alias("canonical_word"),
        F.count("*").alias("group_size"),
        F.sum("attempts").alias("group_attempts"),
    )
    return variants.join(group_stats, "component").drop("component")


def spelling_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the logged variants that each spelling word's insights are split across.

    The spelling lane has no dictionary to normalize them. Returns one row per logged word, with
    its group's ``canonical_word``, size and total attempts.
    """
    return group_variants(read_inputs(spark, data_dir).log(SPELLING))


def _group_by_headword(log: DataFrame) -> GroupedData:
    return filter_not_null(log, "headword").groupBy(
        SYNONYM.item_key().alias("headword")
    )
