"""Exact deduplication that avoids skew when one text makes up a large share of the corpus.

Duplicates are aggregated in three stages. Each groups by digest *and* full text, so a hash
collision never merges different texts.

1. Map-side partial aggregation reduces each input partition to one row per text.
2. Partitions with the same salt are aggregated together, spreading a hot key across many tasks.
3. A final aggregation merges the partial results, at most one per salt and text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonlens.llm.tables import deduplicate_by_key, pack_rows, stage, unpack_rows
from lessonlens.llm.texts import collapse_whitespace, text_or_empty
from lessonlens.operators.skew import join_lookup

Digest = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as lowercase hex."""
    return F.sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame, *, salts: int = 256, digest: Digest = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated
    as empty. ``keep_id`` is the smallest ``doc_id`` in the duplicate group, and ``group_size`` is
    the group's row count. Identical rows are each counted and get the same result. A null ID is
    kept only if its group has no non-null ID. Other columns are ignored, and empty input produces
    empty output.
    """
    texts = _with_digest(docs, digest)
    groups = _combine(texts, salts)
    doc_digests = stage(texts.drop("content"), "digests")
    collision_free = groups.filter(F.col("content").isNull()).drop("content")
    result = join_lookup(doc_digests, collision_free, ["digest"])
    collisions = groups.filter(F.col("content").isNotNull())
    if not collisions.isEmpty():
        by_content = join_lookup(texts, collisions, ["digest", "content"])
        result = result.unionByName(by_content.drop("content"))
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return result.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame, *, salts: int = 256) -> DataFrame:
    """Keep one row per ``find_exact_duplicates`` group, with all columns unchanged.

    If several rows in a group share its smallest ID, ties are broken by row content.
    """
    groups = _combine(_with_digest(docs, sha256), salts)
    keep_keys = groups.select(
        F.struct(F.col("keep_id").alias("doc_id"), "digest").alias("key")
    )
    rows = pack_rows(
        docs, key=F.struct("doc_id", sha256(_normalized_text()).alias("digest"))
    )
    return unpack_rows(deduplicate_by_key(rows).join(keep_keys, "key", "left_semi"))


def _normalized_text() -> Column:
    return collapse_whitespace(text_or_empty())


def _with_digest(docs: DataFrame, digest: Digest) -> DataFrame:
    texts = docs.select("doc_id", _normalized_text().alias("content"))
    return texts.withColumn("digest", digest(F.col("content")))


def _combine(texts: DataFrame, salts: int) -> DataFrame:
    """Aggregate to one row per distinct text, retaining ``content`` only for hash collisions."""
    partial_groups = (
        texts.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    groups = (
        partial_groups.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    return stage(
        groups.withColumn("content", F.when(has_collision, F.col("content"))), "texts"
    )
