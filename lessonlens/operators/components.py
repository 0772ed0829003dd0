"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.operators.skew import join_lookup
from lessonlens.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component``, identified by one member's id.

    Each iteration merges nodes that choose the same leader. The graph shrinks by a constant
    fraction each time, so even a long chain converges in a logarithmic number of progressively
    cheaper iterations. The edges of high-degree nodes are distributed across tasks.
    """
    symmetric_edges = input_edges.union(input_edges.select("other", "node"))
    edges = materialize(
        symmetric_edges.filter(F.col("node") != F.col("other")).distinct(), "edges"
    )
    leader_maps = []
    while not edges.isEmpty():
        leaders = materialize(_choose_leaders(edges, seed=len(leader_maps)), "leaders")
        edges = materialize(_contract(edges, leaders), "edges")
        leader_maps.append(leaders)

    components = (leader_maps.pop() if leader_maps else edges).toDF("node", "component")
    for leaders in reversed(leader_maps):
        joined = join_lookup(
            leaders, components.toDF("leader", "component"), ["leader"], "left"
        )
        components = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """For each node, select the node within two hops that has the lowest seeded hash."""

    def select_min_hash_leader(candidates: DataFrame) -> DataFrame:
        leader_hash = F.xxhash64(F.lit(seed), "leader")
        return candidates.groupBy("node").agg(
            F.min_by("leader", leader_hash).alias("leader")
        )

    one_hop_leaders = select_min_hash_leader(
        edges.select("node", F.explode(F.array("node", "other")).alias("leader"))
    )
    return select_min_hash_leader(
        join_lookup(
            edges, one_hop_leaders.withColumnRenamed("node", "other"), ["other"]
        )
    )


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    edges_with_leader = join_lookup(edges, leaders, ["node"])
    return (
        join_lookup(edges_with_leader, leaders.toDF("other", "other_leader"), ["other"])
        .select(F.col("leader").alias("node"), F.col("other_leader").alias("other"))
        .filter(F.col("node") != F.col("other"))
        .distinct()
    )
