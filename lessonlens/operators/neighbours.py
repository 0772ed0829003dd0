"""Approximate nearest neighbour search over sets, using Jaccard similarity.

Sorting sets by MinHash signature places similar sets close together. Each ordering is split into
fixed-size blocks, and a task finds each set's top candidates within its block using one matrix
product (based on Giakkoupis et al., "Cluster-and-Conquer", 2021). The cost is linear in the
number of sets, even with many duplicates.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonlens.functions.times import floor_div
from lessonlens.operators.distribution import value_ranks
from lessonlens.operators.frames import empty_frame, hash_repartition
from lessonlens.operators.ranking import top_k_per_group
from lessonlens.operators.skew import join_lookup
from lessonlens.sources.schemas import BOOLEAN, LONG, DOUBLE, schema
from lessonlens.sources.scratch import materialize

# Orderings added per iteration, until the probe sets' neighbours reach the target quality.
_ORDERINGS_PER_STEP = 12

# Safety margin: the fraction of the gap between the requested quality and 1 that probes must close.
_MARGIN = 0.6

_HASHES, _HASH_BITS = 5, 12
_COLUMNS_PER_PRODUCT = 4096
_RANDOM_RANK_RANGE = 1 << 40

_PAIR_SCHEMA = schema(id=LONG, neighbour=LONG, similarity=DOUBLE)
_CANDIDATE_SCHEMA = schema(
    id=LONG, neighbour=LONG, similarity=DOUBLE, estimated=BOOLEAN
)


def find_nearest_sets(
    members: DataFrame,
    k: int,
    min_size: int = 1,
    quality: float = 0.9,
    risk: float = 0.01,
    block_size: int = 512,
    largest_in_block: int = 20_000,
    max_orderings: int = 1_200,
) -> DataFrame:
    """Return up to ``k`` rows per set with ``id``, ``neighbour`` and exact ``similarity`` above 0.

    ``members`` contains distinct rows of two long columns, ``id`` and ``item``. Total similarity is
    at least ``quality`` times the optimum. This is checked against exact results for a sample of
    probe sets, and ``risk`` bounds the probability of a false pass. Raises ``RuntimeError`` if the
    target is not reached within ``max_orderings``.

    Within a block, large sets are downsampled by item hash to about ``largest_in_block`` items.
    Candidates selected from a sample are then rescored on all their items.
    """
    if not 0 < quality < 1 or not 0 < risk < 1:
        raise ValueError("quality and risk must be between 0 and 1")
    members = materialize(members, "members")
    sizes = (
        members.groupBy("id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_size)
    )
    members = join_lookup(members, sizes, ["id"])
    sets = materialize(_sample_set_items(members, largest_in_block), "sets")
    has_sampled_sets = not sets.filter(F.col("share") < 1).isEmpty()

    target_quality = quality + _MARGIN * (1 - quality)
    probes = (
        sets.select("id")
        .orderBy(F.xxhash64("id"))
        .take(required_sample_size(quality, target_quality, risk))
    )
    is_probe = F.col("id").isin([probe.id for probe in probes])
    optimal_total = _sum_similarity(
        _top_k_neighbours(_compute_exact_similarities(members, is_probe), k)
    )
    neighbours = empty_frame(members.sparkSession, _PAIR_SCHEMA)
    for start in range(0, max_orderings, _ORDERINGS_PER_STEP):
        candidates = _find_neighbours_by_block(
            sets, range(start, start + _ORDERINGS_PER_STEP), k, block_size
        )
        candidates = (
            _refine_estimated_similarities(candidates, members)
            if has_sampled_sets
            else candidates.drop("estimated")
        )
        neighbours = materialize(
            _top_k_neighbours(neighbours.union(candidates).distinct(), k), "neighbours"
        )
        if (
            _sum_similarity(neighbours.filter(is_probe))
            >= target_quality * optimal_total
        ):
            return neighbours
    raise RuntimeError(f"{max_orderings} orderings fall short of quality {quality}")


def required_sample_size(quality: float, target_quality: float, risk: float) -> int:
    """Return the number of random probes needed to limit the false pass probability to ``risk``.

    A false pass occurs when the probes reach ``target_quality`` but all sets average ``quality``.
    Uses the Chernoff-Hoeffding bound for a mean of fractions, which holds for any number of sets.
    """
    kl_divergence = target_quality * math.log(target_quality / quality) + (
        1 - target_quality
    ) * math.log((1 - target_quality) / (1 - quality))
    return math.ceil(-math.log(risk) / kl_divergence)


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        pairs, ["id"], [F.desc("similarity"), F.asc("neighbour")], k
    ).drop("position")


def _sum_similarity(pairs: DataFrame) -> float:
    return pairs.agg(F.sum("similarity")).first()[0] or 0.0


def _sample_set_items(members: DataFrame, max_items: int) -> DataFrame:
    """Return each set's full ``size``, hash-sampled ``items`` and sampling fraction ``share``."""
    fraction = F.least(F.lit(1.0), max_items / F.col("size"))
    sampled = members.filter(
        F.pmod(F.xxhash64("item"), F.lit(_RANDOM_RANK_RANGE))
        < fraction * _RANDOM_RANK_RANGE
    )
    return sampled.groupBy("id", "size", fraction.alias("share")).agg(
        F.array_agg("item").alias("items")
    )


def _compute_exact_similarities(members: DataFrame, is_probe: Column) -> DataFrame:
    """Compare probe sets with all overlapping sets. Each costs at most one pass over members."""
    neighbour_members = members.toDF("neighbour", "item", "neighbour_size")
    overlaps = join_lookup(neighbour_members, members.filter(is_probe), ["item"])
    return _aggregate_similarities(overlaps.filter(F.col("id") != F.col("neighbour")))


def _refine_estimated_similarities(
    candidates: DataFrame, members: DataFrame
) -> DataFrame:
    """Rescore estimated pairs exactly. Cost per pair is linear in the size of the ``id`` set."""
    candidates = materialize(candidates, "offers")
    estimated_pairs = (
        candidates.filter("estimated").select("id", "neighbour").distinct()
    )
    neighbour_members = members.toDF("neighbour", "item", "neighbour_size")
    overlaps = join_lookup(members, estimated_pairs, ["id"]).join(
        neighbour_members, ["neighbour", "item"]
    )
    return (
        candidates.filter("NOT estimated")
        .drop("estimated")
        .union(_aggregate_similarities(overlaps))
    )


def _aggregate_similarities(overlaps: DataFrame) -> DataFrame:
    intersection_size = F.count("*")
    similarity = intersection_size / (
        F.max("size") + F.max("neighbour_size") - intersection_size
    )
    return overlaps.groupBy("id", "neighbour").agg(similarity.alias("similarity"))


def _find_neighbours_by_block(
    sets: DataFrame, orderings: range, k: int, block_size: int
) -> DataFrame:
    """Find candidates per block, assigning blocks from ids and signatures before joining items."""
    exploded = sets.withColumn("ordering", F.explode(F.lit(list(orderings))))
    signatures = exploded.select(
        "id", "ordering", _minhash_signature().alias("signature")
    )
    materialized_signatures = materialize(signatures, "signatures")
    leading_bits = F.shiftright("signature", _HASHES * _HASH_BITS - 20)
    ranks = value_ranks(
        materialized_signatures, ["ordering"], "signature", leading_bits
    )
    # Break ties by hash to spread sets with the same signature across their shared rank range.
    position = F.col("below") + F.pmod(F.xxhash64("id", "ordering"), "equal")
    block = F.struct("ordering", floor_div(position, block_size).alias("number"))
    ranks_by_id = join_lookup(
        materialized_signatures, ranks, ["ordering", "signature"]
    ).groupBy("id")
    sets_with_blocks = sets.join(
        ranks_by_id.agg(F.array_agg(block).alias("blocks")), "id"
    )
    replicated = sets_with_blocks.select(*sets.columns, F.inline("blocks"))
    grouped = hash_repartition(replicated, "ordering", "number").groupBy(
        "ordering", "number"
    )
    return grouped.applyInArrow(
        lambda table: _top_k_in_block(table, k), _CANDIDATE_SCHEMA
    )


def _minhash_signature() -> Column:
    def build_segment(index: int) -> Column:
        hashes = F.transform(
            "items", lambda item: F.xxhash64("ordering", F.lit(index), item)
        )
        return F.shiftleft(
            F.array_min(hashes).bitwiseAND(2**_HASH_BITS - 1), index * _HASH_BITS
        )

    return sum(map(build_segment, range(_HASHES)))


def _top_k_in_block(block: pa.Table, k: int) -> pa.Table:
    block = block.sort_by("id")
    ids, sizes, fractions = (block[name].to_numpy() for name in ("id", "size", "share"))
    items = block["items"].combine_chunks()
    row_indices = np.arange(len(ids))
    item_row_indices = np.repeat(row_indices, items.value_lengths().to_numpy())
    sampled_intersections = _count_intersections(
        item_row_indices, items.flatten().to_numpy(), len(ids)
    )
    intersections = np.minimum(
        sampled_intersections / np.minimum.outer(fractions, fractions),
        np.minimum.outer(sizes, sizes),
    )
    np.fill_diagonal(intersections, 0)
    similarity = intersections / (sizes[:, None] + sizes - intersections)

    tables = []
    for _ in range(k):
        nearest = similarity.argmax(axis=1)
        score = similarity[row_indices, nearest]
        is_estimated = np.minimum(fractions, fractions[nearest]) < 1
        tables.append(
            pa.table(
                [ids, ids[nearest], score, is_estimated], _CANDIDATE_SCHEMA.names
            ).filter(score > 0)
        )
        similarity[row_indices, nearest] = 0
    return pa.concat_tables(tables)


def _count_intersections(
    row_indices: np.ndarray, items: np.ndarray, num_sets: int
) -> np.ndarray:
    """Compute pairwise intersection sizes from parallel arrays of set indices and items."""
    _, col_indices, item_counts = np.unique(
        items, return_inverse=True, return_counts=True
    )
    is_shared = item_counts > 1
    row_indices = row_indices[is_shared[col_indices]]
    col_indices = col_indices[is_shared[col_indices]]
    chunk_ids, col_indices = np.divmod(
        (np.cumsum(is_shared) - 1)[col_indices], _COLUMNS_PER_PRODUCT
    )
    intersections = np.zeros((num_sets, num_sets))
    for chunk_mask in (chunk_ids == chunk_id for chunk_id in np.unique(chunk_ids)):
        matrix = np.zeros((num_sets, col_indices[chunk_mask].max() + 1), np.float32)
        matrix[row_indices[chunk_mask], col_indices[chunk_mask]] = 1
        intersections += matrix @ matrix.T
    return intersections
