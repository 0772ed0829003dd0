"""Frequent pair mining: count item pairs that co-occur in more than one basket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.operators.frames import hash_repartition
from lessonlens.sources.scratch import materialize


def find_frequent_pairs(baskets: DataFrame) -> DataFrame:
    """Return pairs ``item_a < item_b`` found in two or more baskets, with counts and ``lift``.

    Each row of ``baskets`` has an array of distinct ``items``. Pairs are not enumerated per
    basket. As in FP-growth, each sorted basket is projected on each of its items and identical
    projections are merged, so the cost levels off as the number of baskets grows.

    The largest basket is excluded from projection. Any frequent pair must also occur in another
    basket, so it is enough to increment the count of pairs with both items in the largest one.
    """
    basket_counts = baskets.groupBy(F.sort_array("items").alias("items")).agg(
        F.count("*").alias("copies")
    )
    basket_counts = materialize(
        basket_counts.withColumn("id", F.monotonically_increasing_id()), "baskets"
    )
    num_baskets, largest_id = basket_counts.agg(
        F.sum("copies"), F.max_by("id", F.size("items"))
    ).first()

    exploded = basket_counts.select(
        "items",
        "copies",
        (F.col("id") == largest_id).cast("long").alias("in_widest"),
        F.posexplode("items").alias("index", "item_a"),
    )
    item_counts = exploded.groupBy("item_a").agg(F.sum("copies"), F.max("in_widest"))
    remaining_copies = F.col("copies") - F.col("in_widest")
    projections = (
        exploded.filter(remaining_copies > 0)
        .groupBy(
            "item_a",
            F.slice("items", F.col("index") + 2, F.size("items")).alias("later"),
        )
        .agg(F.sum(remaining_copies).alias("copies"))
    )
    pair_counts = (
        hash_repartition(projections, "later")
        .select("item_a", F.explode("later").alias("item_b"), "copies")
        .groupBy("item_a", "item_b")
        .agg(F.sum("copies").alias("elsewhere"))
    )

    lift = (
        F.col("together")
        / F.col("baskets_a")
        * (F.lit(num_baskets) / F.col("baskets_b"))
    )
    return (
        pair_counts.join(
            item_counts.toDF("item_a", "baskets_a", "a_in_widest"), "item_a"
        )
        .join(item_counts.toDF("item_b", "baskets_b", "b_in_widest"), "item_b")
        .withColumn("together", F.expr("elsewhere + a_in_widest * b_in_widest"))
        .filter(F.col("together") > 1)
        .select(
            "item_a", "item_b", "together", "baskets_a", "baskets_b", lift.alias("lift")
        )
    )
