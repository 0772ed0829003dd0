"""Backfill dictionary changes into stored word insights, which incremental runs never revisit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.lanes import SYNONYM
from lessonlens.operators.aggregates import item_totals, word_measures
from lessonlens.operators.dictionary import entries
from lessonlens.operators.frames import conform_to_schema, union_all
from lessonlens.operators.skew import join_lookup
from lessonlens.sources.scratch import materialize
from lessonlens.sources.store import ParquetTable


def find_changed_entries(old_words: DataFrame, new_words: DataFrame) -> DataFrame:
    """Return each added, dropped or altered ``word_id``, its ``change`` and new ``headword``."""
    old = old_words.select("word_id", F.struct("headword").alias("old"))
    new = new_words.select("word_id", F.struct("headword").alias("new"))
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "dropped")
        .otherwise("altered")
    )
    changed = old.join(new, "word_id", "full").filter("NOT old <=> new")
    return changed.select("word_id", change_type.alias("change"), "new.headword")


def repair_word_insights(
    table: ParquetTable, log: DataFrame, old_words: DataFrame, new_words: DataFrame
) -> DataFrame:
    """Update the lifetime word insights of ``log`` to match ``new_words`` and report affected rows.

    Only answers to changed entries are re-aggregated, and all inserts, updates and deletes are
    applied in a single write, so the repair is idempotent. The report has one row per key of a
    changed word, with its ``action`` and the stored attempts and accuracy before and after.
    """
    changed = materialize(find_changed_entries(old_words, new_words), "changed-words")
    changed_ids = changed.select("word_id")
    changed_headwords = entries(changed).select("headword")
    normalized_log = log.withColumn("headword", SYNONYM.item_key())
    answers = join_lookup(normalized_log, changed_headwords, ["headword"], "left_semi")
    recomputed = conform_to_schema(
        word_measures(item_totals(answers, SYNONYM), changed), table.spec.schema
    )

    before = table.read()
    table.overwrite(
        recomputed.unionByName(
            join_lookup(before, changed_ids, ["word_id"], "left_anti")
        )
    )

    versions = union_all(
        join_lookup(snapshot, changed_ids, ["word_id"], "left_semi").withColumn(
            "version", F.lit(version)
        )
        for version, snapshot in (("before", before), ("after", table.read()))
    )
    measures = F.struct("attempts_total", "accuracy_rate")
    pivoted = versions.groupBy(*table.spec.key).agg(
        *(
            F.max(F.when(F.col("version") == v, measures)).alias(v)
            for v in ("before", "after")
        )
    )
    action = F.when(F.isnull("after"), "delete").when(F.isnull("before"), "insert")
    return pivoted.select(
        *table.spec.key,
        action.otherwise("update").alias("action"),
        *(
            F.zeroifnull(f"{v}.attempts_total").alias(f"attempts_{v}")
            for v in ("before", "after")
        ),
        *(
            F.col(f"{v}.accuracy_rate").alias(f"accuracy_{v}")
            for v in ("before", "after")
        ),
    )
