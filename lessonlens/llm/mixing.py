"""Temperature mixing: a sample of a corpus in which small sources weigh more than their size.

A source with the share ``p`` of all tokens gets a weight in proportion to ``p ** exponent``. An
exponent of 1 leaves the corpus as it is, and 0 weighs all sources alike. Each source's documents
are dealt into small blocks, and each pass over the source takes those blocks in a new order, until
the source's part of the budget is spent. Every step on rows is a built-in function.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonlens.llm.tables import pack_rows, stage, unpack_rows
from lessonlens.llm.texts import word_count
from lessonlens.operators.running import with_running_aggregates
from lessonlens.operators.skew import join_lookup

_BISECTION_STEPS = 50

# The leading bits of a block's draw cut a long pass into stretches that are summed in parallel.
_BUCKET_BITS = 12


def mix_sources(
    docs: DataFrame,
    *,
    target_entropy: float = 1.0,
    max_epochs: float = 4.0,
    budget: int | None = None,
    tokens: Column | None = None,
    block_size: int = 128,
    seed: int = 0,
) -> DataFrame:
    """The rows of the mixture: each document once for every pass over its ``source`` that draws it.

    The sources are evened out until the entropy of their weights is the share ``target_entropy`` of
    the highest possible, or until one would be read more than ``max_epochs`` times. ``budget`` is
    the mixture's size in ``tokens``, by default the corpus's size in words. No source exceeds its
    part of it, and none falls short by as much as its next document.

    Adds ``n_tokens``, ``epoch`` (the pass, from 0), ``source_weight``, ``exponent`` and
    ``position``, from 0 to 1, by which to sort for an order that interleaves the sources evenly.
    They replace columns of the same name; the others are kept. The result depends on ``seed`` and
    not on how the rows are partitioned.

    A null source is a source of its own. Rows without tokens are never drawn. Rows that agree on
    source, ``doc_id`` and ``text``, null or not, each count and are drawn together. No rows give no
    rows.
    """
    tokens = word_count(F.col("text")) if tokens is None else tokens.cast("long")
    # Inside a struct, a null source joins like any other.
    keys = {
        "source": F.struct("source"),
        "lot": F.xxhash64(F.lit(seed), "doc_id", "text"),
    }
    counted = stage(pack_rows(docs, **keys, tokens=tokens).drop("row"), "token-counts")
    units = stage(
        counted.filter(F.col("tokens") > 0)
        .groupBy("source", "lot")
        .agg(F.sum("tokens").alias("tokens"), F.max("tokens").alias("n_tokens")),
        "units",
    )
    sources = units.groupBy("source").agg(
        F.sum("tokens").alias("source_tokens"), F.count("*").alias("units")
    )
    # Distinct sizes sum to at most the corpus's, so there are fewer than sqrt(2 * tokens) of them.
    by_size = (
        sources.groupBy("source_tokens").agg(F.count("*"), F.max("units")).collect()
    )
    sizes = {size: count for size, count, _ in by_size}
    blocks = math.ceil(max((most for _, _, most in by_size), default=1) / block_size)

    budget = _total_weight(sizes, 1) if budget is None else budget
    exponent = choose_exponent(sizes, budget, target_entropy, max_epochs)
    weight = F.pow("source_tokens", F.lit(exponent)) / (
        _total_weight(sizes, exponent) or 1
    )
    quota = F.least(F.round(weight * budget), F.col("source_tokens") * max_epochs).cast(
        "long"
    )
    quotas = sources.drop("units").withColumns({"weight": weight, "quota": quota})

    dealt = units.withColumn("block", F.pmod("lot", F.lit(blocks)))
    draws = stage(_sample_to_quotas(dealt, quotas, seed), "draws")
    return unpack_rows(
        pack_rows(docs, **keys).join(draws, list(keys)),
        n_tokens=F.col("n_tokens"),
        epoch=F.col("epoch"),
        source_weight=F.col("weight"),
        exponent=F.lit(exponent),
        position=F.col("position"),
    )


def choose_exponent(
    sizes: Mapping[int, int], budget: int, target_entropy: float, max_epochs: float
) -> float:
    """The largest exponent that reaches the entropy, unless the limit on passes needs a larger one.

    ``sizes`` gives the number of sources of each size in tokens. A budget that the corpus cannot
    fill within ``max_epochs`` is an error.
    """
    if not 0 <= target_entropy <= 1 or budget < 0:
        raise ValueError("target_entropy must be from 0 to 1, and budget not negative")
    if sizes and budget > max_epochs * _total_weight(sizes, 1):
        raise ValueError(
            f"{budget} tokens take more than {max_epochs} passes over the corpus"
        )
    if len(sizes) < 2:
        return 1.0

    def even_enough(exponent: float) -> bool:
        mass = _total_weight(sizes, exponent)
        weights = ((size**exponent / mass, count) for size, count in sizes.items())
        entropy = -math.fsum(
            count * weight * math.log(weight) for weight, count in weights
        )
        return entropy >= target_entropy * math.log(sum(sizes.values()))

    def within_limit(exponent: float) -> bool:
        return budget * min(sizes) ** (exponent - 1) <= max_epochs * _total_weight(
            sizes, exponent
        )

    for_entropy = _bisect(even_enough, 0.0, 1.0) if target_entropy < 1 else 0.0
    return max(for_entropy, _bisect(within_limit, 1.0, 0.0))


def _total_weight(sizes: Mapping[int, int], exponent: float) -> float:
    return math.fsum(count * size**exponent for size, count in sizes.items())


def _bisect(holds: Callable[[float], bool], start: float, goal: float) -> float:
    """How far one can go from ``start`` towards ``goal`` while a monotone condition holds."""
    if holds(goal):
        return goal
    for _ in range(_BISECTION_STEPS):
        middle = (start + goal) / 2
        start, goal = (middle, goal) if holds(middle) else (start, middle)
    return start


def _sample_to_quotas(units: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """A row for each unit and pass in which the unit ends within its source's quota."""
    blocks = units.groupBy("source", "block").agg(F.sum("tokens").alias("block_tokens"))
    last_epoch = F.expr("(quota - 1) div source_tokens").cast("int")
    passes = (
        join_lookup(
            stage(blocks, "blocks"), quotas.filter(F.col("quota") > 0), ["source"]
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("draw", F.xxhash64(F.lit(seed), "source", "epoch", "block"))
        .withColumn("stretch", F.shiftright("draw", 64 - _BUCKET_BITS))
    )
    permuted = with_running_aggregates(
        passes,
        ["source", "epoch"],
        ["draw", "block"],
        parts=["stretch"],
        sums={"before_block": F.col("block_tokens")},
    )
    block_start = F.col("epoch") * F.col("source_tokens") + F.col("before_block")
    start = block_start + F.col("before_unit")
    return (
        with_running_aggregates(
            units, ["source", "block"], ["lot"], sums={"before_unit": F.col("tokens")}
        )
        .join(permuted.filter(block_start < F.col("quota")), ["source", "block"])
        .filter(start + F.col("tokens") <= F.col("quota"))
        .withColumn("position", start / F.col("quota"))
        .select("source", "lot", "n_tokens", "epoch", "weight", "position")
    )
