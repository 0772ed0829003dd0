"""Exact metric-space Jaccard similarity join of documents on word shingles.

Pivots partition documents into Voronoi regions, triangle-inequality windows replicate those near a
boundary, and regions are joined recursively; see ``region_join``. Every link (a pair that meets
the similarity threshold) comes from that join.

Unrelated documents are all at distance 1 from each other and from any pivot, so the triangle
inequality cannot prune them. Two prefix filters therefore run first: documents with too many unique
shingles are excluded, and the rest are partitioned into initial regions that share no rare shingle.
Neither filter requires pairwise comparisons or introduces false negatives.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonlens.llm.region_join import join_regions
from lessonlens.llm.tables import deduplicate_by_key, pack_rows, stage, unpack_rows
from lessonlens.llm.texts import (
    Words,
    map_slices,
    run_starts,
    text_or_empty,
    window_hashes,
)
from lessonlens.operators.components import connected_components
from lessonlens.operators.skew import join_lookup

# Beyond the allowed mismatches, probe one extra shingle per this many shingles of minimum overlap.
_PROBE_STEP = 10

_SLICE_BYTES = 2 << 20

Numbers = np.ndarray | Column


def find_similar_documents(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each ``doc_id``.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, ASCII-lowercased; a
    shorter text is one shingle. Two documents are linked if the Jaccard similarity of their shingle
    sets is at least ``threshold``. ``component_id`` is the smallest ID in the connected component,
    and ``n_links`` counts directly linked documents, including exact duplicates. Shingles are
    compared by 64-bit hashes.

    If ``count_links`` is false, ``n_links`` is omitted. The components are the same, but near
    duplicates already known to be connected are not compared, which saves most of the work on
    large clusters.

    A text that is null or has no words has no links. Rows that share an ID are treated as one
    document with the lexicographically greatest text, and rows with a null ID are dropped. Other
    columns are ignored, and empty input produces empty output. ``block_shingles`` limits memory
    per task and does not affect the result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    shingle_sets = stage(
        _build_shingle_sets(docs, shingle_words, exact_threshold), "shingle-sets"
    )
    distinct_sets = stage(
        shingle_sets.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("set_id"),
            F.count("*").alias("copies"),
            F.first("shingles").alias("shingles"),
        ),
        "distinct-sets",
    )
    regions = distinct_sets.join(
        _assign_initial_regions(distinct_sets, exact_threshold), "set_id"
    )
    summaries = _summarise_links(
        join_regions(regions, exact_threshold, block_shingles, count_links)
    )
    by_digest = distinct_sets.join(summaries, "set_id", "left").select(
        "digest",
        F.coalesce("component_id", "set_id").alias("component_id"),
        (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
    )

    doc_digests = shingle_sets.drop("shingles")
    is_isolated = F.col("digest").isNull()
    isolated_defaults = {
        "component_id": F.col("doc_id"),
        "n_links": F.lit(0).cast("long"),
    }
    return (
        join_lookup(doc_digests.filter(~is_isolated), by_digest, ["digest"])
        .unionByName(doc_digests.filter(is_isolated).withColumns(isolated_defaults))
        .select(
            "doc_id",
            "n_shingles",
            "component_id",
            *(["n_links"] if count_links else []),
        )
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest ID in each ``find_similar_documents`` component.

    Columns are unchanged. Rows that share an ID are deduplicated; all rows with a null ID are kept.
    """
    representatives = find_similar_documents(docs, count_links=False, **options).filter(
        "doc_id = component_id"
    )
    has_id = F.col("doc_id").isNotNull()
    rows = pack_rows(docs.filter(has_id), key=F.col("doc_id").cast("long"))
    deduplicated = deduplicate_by_key(rows, F.desc("row.text")).join(
        representatives.select(F.col("doc_id").alias("key")), "key", "left_semi"
    )
    return unpack_rows(deduplicated).union(docs.filter(~has_id))


def _build_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute ``n_shingles`` per document, plus ``shingles`` and ``digest`` for join candidates."""

    def shingle_batch(batch: pa.Array) -> pa.Array:
        shingle_sets = list(_sorted_shingles(batch, shingle_words))
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ]
        columns = [
            pa.array(shingle_sets, pa.list_(pa.int64())),
            pa.array(digests, pa.binary()),
        ]
        return pa.StructArray.from_arrays(columns, ["shingles", "digest"])

    texts = (
        docs.filter(F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(text_or_empty()).alias("text"))
    )
    candidate_text = F.when(F.col("n_shingles").isNull(), F.col("text")).otherwise("")
    schema = "shingles array<long>, digest binary"
    return (
        texts.join(
            _find_isolated_documents(texts, shingle_words, threshold), "doc_id", "left"
        )
        .withColumn(
            "set", map_slices(shingle_batch, candidate_text, schema, limit=_SLICE_BYTES)
        )
        .withColumn(
            "n_shingles", F.coalesce("n_shingles", F.size("set.shingles")).cast("long")
        )
        .select("doc_id", "n_shingles", "set.*")
    )


def _sorted_shingles(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = window_hashes(hashes, shingle_words).view(np.int64)
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start < shingle_words:
            yield window_hashes(hashes[start:stop], stop - start).view(np.int64)
        else:
            doc_shingles = np.sort(shingles[start : stop - shingle_words + 1])
            yield doc_shingles[run_starts(doc_shingles)]


def _find_isolated_documents(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return the ``doc_id`` and ``n_shingles`` of documents guaranteed to have no links.

    Each document probes a prefix of its sorted hashes: the maximum number that a linked document
    could lack, plus a margin. The prefixes of two linked documents must therefore share at least as
    many hashes as the smaller of their margins.
    """

    def extract_probes(batch: pa.Array) -> pa.Array:
        shingle_sets = list(_sorted_shingles(batch, shingle_words))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        probes = [
            shingles[:count]
            for shingles, count in zip(shingle_sets, _probe_count(sizes, threshold))
        ]
        columns = [pa.array(sizes, pa.int32()), pa.array(probes, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "probes"])

    schema = "n_shingles int, probes array<long>"
    unique_probe_counts = (
        texts.withColumn(
            "set", map_slices(extract_probes, F.col("text"), schema, limit=_SLICE_BYTES)
        )
        .select("doc_id", "set.n_shingles", F.explode("set.probes").alias("probe"))
        .groupBy("probe")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(c).alias(c) for c in ("doc_id", "n_shingles")),
        )
        .filter("holders = 1")
        .groupBy("doc_id", "n_shingles")
        .count()
    )
    size = F.col("n_shingles").cast("long")
    n_shared = _probe_count(size, threshold) - F.col("count")
    min_margin = _probe_margin(_min_overlap(size, threshold), threshold)
    return unique_probe_counts.filter(n_shared < min_margin).drop("count")


def _assign_initial_regions(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign a ``region`` to each candidate ``set_id`` so that linked sets share a region.

    Shingles are ranked by descending frequency. The rarest shingle shared by two linked sets has,
    in both, a rank of at least the minimum overlap. Sets that share such a shingle are connected
    to the one with the smallest ID, which needs one edge per set instead of one per pair.
    """
    min_overlap = _min_overlap(F.size("shingles").cast("long"), threshold)
    exploded = shingle_sets.select(
        "set_id", min_overlap.alias("least"), "shingles"
    ).select("set_id", "least", F.explode("shingles").alias("shingle"))
    shared = (
        exploded.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("holders"), "shingle"
    )
    rare_shingles = stage(
        join_lookup(exploded, shared, ["shingle"])
        .withColumn("place", F.row_number().over(frequency_window))
        .filter("place >= least")
        .select("shingle", F.col("set_id").alias("node")),
        "rare-shingles",
    )
    min_nodes = rare_shingles.groupBy("shingle").agg(F.min("node").alias("other"))
    edges = (
        join_lookup(rare_shingles, min_nodes, ["shingle"])
        .select("node", "other")
        .distinct()
    )
    return connected_components(edges).toDF("set_id", "region")


def _summarise_links(links: DataFrame) -> DataFrame:
    """Compute ``component_id`` and ``n_links`` for each ``set_id`` linked to another set."""
    edges = links.select(F.col("set_id").alias("node"), "other")
    members = connected_components(edges).withColumnRenamed("node", "set_id")
    component_ids = members.groupBy("component").agg(
        F.min("set_id").alias("component_id")
    )
    counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    return (
        join_lookup(members, component_ids, ["component"])
        .join(counts, "set_id")
        .drop("component")
    )


def _probe_count(size: Numbers, threshold: Fraction) -> Numbers:
    return size - _min_overlap(size, threshold) + _probe_margin(size, threshold)


def _probe_margin(size: Numbers, threshold: Fraction) -> Numbers:
    return _ceil_div(_min_overlap(size, threshold), _PROBE_STEP)


def _min_overlap(size: Numbers, threshold: Fraction) -> Numbers:
    """Return the minimum overlap for a link, which is also the minimum size of a linked set."""
    return _ceil_div(size * threshold.numerator, threshold.denominator)


def _ceil_div(dividend: Numbers, divisor: int) -> Numbers:
    adjusted = dividend + (divisor - 1)
    if isinstance(adjusted, Column):
        return F.call_function("div", adjusted, F.lit(divisor))
    return adjusted // divisor
