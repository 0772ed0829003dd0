"""Exact edit-distance joins that only compare strings sharing a segment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonlens.operators.frames import hash_repartition


def fuzzy_join(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str, max_edits: int
) -> DataFrame:
    """Join rows where ``left_col`` is within ``max_edits`` of ``right_col``, adding ``distance``.

    When ``right_col`` is split into ``max_edits + 1`` segments, at least one is unchanged in any
    match. Segment ``i`` only needs to be probed with at most ``i`` edits before it and the rest
    after it (Li et al., "Pass-Join", 2011). Each string therefore has a fixed number of join keys,
    regardless of its length.
    """
    num_segments = max_edits + 1
    segment_index = F.col("_piece")
    shift = F.col("_shift")
    segment_indices = F.explode(F.lit(list(range(num_segments))))

    def build_segment_key(column: str, length: Column, offset: Column | int) -> Column:
        start, end = (
            F.floor(length * bound / num_segments).cast("int")
            for bound in (segment_index, segment_index + 1)
        )
        segment = F.substring(column, start + offset + 1, end - start)
        return F.xxhash64(length, segment_index, segment).alias("_key")

    indexed = right.withColumn("_piece", segment_indices).select(
        *right.columns, build_segment_key(right_col, F.length(right_col), 0)
    )
    probes = (
        hash_repartition(left, left_col)
        .withColumn("_piece", segment_indices)
        .withColumn("_shift", F.explode(F.sequence(-segment_index, segment_index)))
        .withColumn(
            "_later",
            F.explode(F.sequence(segment_index - max_edits, max_edits - segment_index)),
        )
        .select(
            *left.columns,
            build_segment_key(
                left_col, F.length(left_col) - shift - F.col("_later"), shift
            )
        )
    )
    return (
        probes.join(indexed, "_key")
        .drop("_key")
        .withColumn("distance", F.levenshtein(left_col, right_col, max_edits))
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def one_edit_links(texts: DataFrame) -> DataFrame:
    """Return edges (``node``, ``other``) connecting all nodes whose ``text`` is within one edit.

    Two such strings have the same prefix and suffix around one edit position. All strings sharing
    that context are within one edit of each other, so each is linked to a single representative
    instead of generating all pairs.

    The context is keyed by 128 bits: the XOR of the hashes of each prefix character with its offset
    from the start and each suffix character with its offset from the end. A running XOR computes
    the keys for all positions in time linear in the string length.
    """
    # Append a sentinel so the end of the string, and the empty string, also have a position.
    characters = F.split(F.concat("text", F.lit("$")), "")
    exploded = hash_repartition(texts, "node").select(
        "node",
        F.length("text").alias("length"),
        F.posexplode(characters).alias("at", "character"),
    )
    node_window = Window.partitionBy("node").orderBy("at")
    prefix_window = node_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = node_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def build_half_keys(half: str) -> tuple[Column, Column]:
        """Return one 64-bit half of the keys for inserting before a character and replacing it."""
        prefix_hash = F.xxhash64(F.lit(half), "at", "character")
        suffix_hash = F.xxhash64(
            F.lit(half), F.col("at") - F.col("length") - 1, "character"
        )
        prefix_delta = F.coalesce(
            F.bit_xor(prefix_hash.bitwiseXOR(suffix_hash)).over(prefix_window), F.lit(0)
        )
        insertion_key = (
            F.bit_xor(suffix_hash).over(full_window).bitwiseXOR(prefix_delta)
        )
        return insertion_key.alias(half), insertion_key.bitwiseXOR(suffix_hash).alias(
            half
        )

    edit_keys = F.array(
        *(
            F.struct(*halves)
            for halves in zip(build_half_keys("high"), build_half_keys("low"))
        )
    )
    keyed = exploded.withColumn("places", edit_keys).select(
        "node", F.explode("places").alias("place")
    )
    representative = F.min("node").over(Window.partitionBy("place"))
    return keyed.select("node", representative.alias("other")).filter(
        F.col("node") != F.col("other")
    )
