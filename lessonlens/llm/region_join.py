"""Exact Jaccard self-join of sets within regions, splitting regions too large for one task.

A region that fits in one task is joined there and partitioned further in memory. Spark partitions
larger regions the same way: each block is compared against shared pivots, and each Voronoi cell,
plus its guests (sets replicated from nearby cells), becomes a region at the next level.

Pivots cannot split a dense cluster of near duplicates. Such a cluster has a *core*, whose pairs
need no comparison, and the remaining pairs are handled by a block nested-loop join. When links are
counted, the core contains the sets within half the radius of the cluster centroid, which are all
linked by the triangle inequality. When only connected components are needed, it contains all sets
connected to one central member by links within their own block.
"""

from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonlens.llm.set_space import PIVOTS, MAX_SPLIT_SHARE, SetSpace, label_components
from lessonlens.llm.tables import stage
from lessonlens.llm.texts import lengths_to_offsets
from lessonlens.operators.frames import hash_repartition, union_all
from lessonlens.operators.skew import join_lookup

_MEMBER_COLUMNS = ("region", "set_id", "copies", "guest", "shingles")

# Each set counts as at least 1 / _SETS_PER_BLOCK of a block, bounding a task's adjacency matrix.
_SETS_PER_BLOCK = 512

# Each level uses one of the 63 guest mask bits. From this level on, regions are tiled instead.
_MAX_LEVEL = 55


def join_regions(
    sets: DataFrame, threshold: Fraction, block_shingles: int, count_links: bool = True
) -> DataFrame:
    """Link similar sets of ``shingles`` within each ``region``.

    Each ``set_id`` identifies a distinct set that represents ``copies`` rows.

    Returns ``set_id``, ``other`` and ``n_links``. The pairs preserve the connected components of
    the similarity graph without listing every edge. A set's ``n_links`` values sum to the total
    ``copies`` of all other sets it links to, or are null if ``count_links`` is false. A task holds
    at most about two blocks of ``block_shingles`` shingles.
    """
    initial_columns = {
        "region": F.col("region").cast("string"),
        "guest": F.lit(0).cast("long"),
    }
    members = sets.withColumns(initial_columns).select(*_MEMBER_COLUMNS)
    weight = F.greatest(F.size("shingles") / block_shingles, F.lit(1 / _SETS_PER_BLOCK))
    link_dfs = []
    for level in count():
        members = stage(
            members.withColumn("weight", F.least(weight, F.lit(0.5))), "regions"
        )
        sizes = members.groupBy("region").agg(
            F.ceil(F.sum("weight")).alias("blocks"), F.count("*").alias("sets")
        )
        large = stage(sizes.filter(F.col("blocks") > 1), "large-regions")
        small = _join_on_region(members, large, "left_anti")
        link_dfs.append(stage(_join_in_tasks(small, threshold), "links"))
        if large.isEmpty():
            break

        assigned = stage(
            _assign_cells(_join_on_region(members, large), threshold, count_links),
            "placed",
        )
        splittable = stage(
            _select_regions_to_split(assigned).filter(F.lit(level < _MAX_LEVEL)),
            "parted",
        )
        dense_clusters = _join_on_region(assigned, splittable, "left_anti")
        tile_links = _join_in_tasks(_tiles(dense_clusters), threshold)
        link_dfs.append(stage(tile_links.union(_link_cores(dense_clusters)), "links"))
        if splittable.isEmpty():
            break
        members = _split_regions(_join_on_region(assigned, splittable))
    links = union_all(link_dfs)
    return (
        links if count_links else links.withColumn("n_links", F.lit(None).cast("long"))
    )


def _join_on_region(
    members: DataFrame, regions: DataFrame, how: str = "inner"
) -> DataFrame:
    return join_lookup(members, regions, ["region"], how)


def _assign_cells(
    members: DataFrame, threshold: Fraction, count_links: bool
) -> DataFrame:
    """Add each set's home and guest ``cells`` and a flag for being in its region's ``core``."""
    set_hash = F.xxhash64("region", "set_id")
    num_candidates = F.least(F.lit(PIVOTS), F.expr("sets div blocks") + 1)
    candidates = (
        members.groupBy("region", F.pmod(set_hash, num_candidates))
        .agg(F.min_by(F.struct(*members.columns), set_hash).alias("drawn"))
        .select("drawn.*")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("candidate", F.lit(True))
    )
    bucketed = members.withColumns(
        {"block": F.pmod(set_hash, "blocks"), "candidate": F.lit(False)}
    )
    member_schema = members.select(*_MEMBER_COLUMNS, "weight").schema
    return (
        bucketed.unionByName(candidates)
        .groupBy("region", "block")
        .applyInArrow(
            lambda block: _assign_block_cells(block, threshold, count_links),
            f"{member_schema.toNullable().toDDL()}, cells array<long>, core boolean",
        )
    )


def _assign_block_cells(
    block: pa.Table, threshold: Fraction, count_links: bool
) -> pa.Table:
    block = block.sort_by([("candidate", "ascending"), ("set_id", "ascending")])
    sets = block["shingles"].combine_chunks()
    num_members = int((~block["candidate"].to_numpy()).sum())
    elements, counts = np.unique(
        sets[num_members:].flatten().to_numpy(), return_counts=True
    )
    centroid = elements[2 * counts > len(sets) - num_members]

    space = SetSpace(
        pa.concat_arrays([sets, pa.array([centroid], sets.type)]), threshold
    )
    _, in_cell = space.regions(
        np.arange(num_members), np.arange(num_members, len(sets))
    )
    cells = pa.ListArray.from_arrays(
        lengths_to_offsets(in_cell.sum(axis=1)), in_cell.nonzero()[1]
    )
    members = block.select([*_MEMBER_COLUMNS, "weight"])[:num_members]
    if count_links:
        near_centroid = space.similar(
            len(sets), np.arange(num_members), (1 + threshold) / 2
        )
        is_core = near_centroid & (members["guest"].to_numpy() == 0)
    else:
        # All blocks in a region share the same candidates, so they select the same hub.
        hub = (
            num_members
            + space.distances(len(sets), np.arange(num_members, len(sets))).argmin()
        )
        is_core = space.reachable(hub, np.arange(len(sets)))[:num_members]
    return members.append_column("cells", cells).append_column(
        "core", pa.array(is_core)
    )


def _select_regions_to_split(assigned: DataFrame) -> DataFrame:
    cells = _explode_cells(assigned).groupBy("region", "cell")
    sizes = cells.agg(
        F.count("*").alias("sets"), F.count_if(F.col("place") == 0).alias("homes")
    )
    pair_fraction = F.sum(F.pow("sets", 2)) / F.pow(F.sum("homes"), 2)
    split_costs = sizes.groupBy("region").agg(pair_fraction.alias("share"))
    return split_costs.filter(F.col("share") <= MAX_SPLIT_SHARE).select("region")


def _explode_cells(assigned: DataFrame) -> DataFrame:
    """Return one row per set and cell. The home cell is first, as guest cells have higher IDs."""
    return assigned.select("*", F.posexplode("cells").alias("place", "cell"))


def _split_regions(assigned: DataFrame) -> DataFrame:
    guest = F.shiftleft("guest", 1) + (F.col("place") > 0).cast("long")
    return _move_to_subregion(_explode_cells(assigned), [F.col("cell")], guest)


def _tiles(crowds: DataFrame) -> DataFrame:
    """Pair each non-core block with itself and every other block, creating a region per pair."""

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("weight")).otherwise(0)))

    is_core = F.col("core")
    n_outer = F.col("outer_blocks")
    n_core = F.col("core_blocks")
    counts = crowds.groupBy("region").agg(
        count_blocks(~is_core).alias("outer_blocks"),
        count_blocks(is_core).alias("core_blocks"),
    )
    set_hash = F.xxhash64("set_id")
    block = F.when(is_core, n_outer + F.pmod(set_hash, n_core)).otherwise(
        F.pmod(set_hash, n_outer)
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(is_core, n_outer).otherwise(n_outer + n_core) - 1
    )
    paired = _join_on_region(crowds, counts.filter(n_outer > 0)).withColumn(
        "other", F.explode(other_blocks)
    )
    other_block = F.col("other")
    # Give each of a tile's two blocks its own guest bit so only cross-block pairs are compared.
    side_mask = F.when(block < other_block, 1).when(block > other_block, 2).otherwise(0)
    tile_key = [F.least(block, other_block), F.greatest(block, other_block)]
    return _move_to_subregion(paired, tile_key, F.shiftleft("guest", 2) + side_mask)


def _move_to_subregion(
    members: DataFrame, path: list[Column], guest: Column
) -> DataFrame:
    updates = {"region": F.concat_ws("/", "region", *path), "guest": guest}
    return members.withColumns(updates).select(*_MEMBER_COLUMNS)


def _link_cores(crowds: DataFrame) -> DataFrame:
    cores = crowds.filter("core").select("region", "set_id", "copies")
    totals = cores.groupBy("region").agg(
        F.min("set_id").alias("other"), F.sum("copies").alias("all_copies")
    )
    n_links = F.col("all_copies") - F.col("copies")
    return _join_on_region(cores, totals).select(
        "set_id", "other", n_links.alias("n_links")
    )


def _join_in_tasks(members: DataFrame, threshold: Fraction) -> DataFrame:
    regions = hash_repartition(members.select(*_MEMBER_COLUMNS), "region").groupBy(
        "region"
    )
    output_schema = "set_id long, other long, n_links long"
    return regions.applyInArrow(
        lambda region: _join_region(region, threshold), output_schema
    )


def _join_region(region: pa.Table, threshold: Fraction) -> pa.Table:
    region = region.sort_by("set_id")
    ids, copies, guest = (
        region[name].to_numpy() for name in ("set_id", "copies", "guest")
    )
    adjacency = SetSpace(region["shingles"].combine_chunks(), threshold).links(guest)
    columns = {
        "set_id": ids,
        "other": ids[label_components(adjacency)],
        "n_links": adjacency @ copies,
    }
    return pa.table(columns).filter(adjacency.any(axis=1))
