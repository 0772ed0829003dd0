"""Approximate nearest neighbour search using an LSH Forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes vectors to long random-hyperplane bit strings, stored in a sorted array. A query
finds its longest matching prefix in every tree. The prefix is then shortened one bit at a time
across all trees until there are enough candidates, which are scored exactly. An extra dimension
reduces maximum inner product search to angular search (Neyshabur and Srebro, 2015).

Vectors are hash-partitioned by id into shards, each with its own forest, and queries into blocks.
Each task searches one shard for one block, so duplicate vectors do not cause skew.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonlens.llm.tables import stage
from lessonlens.llm.texts import concat_ranges, slice_by_weight

# Key layout: a one-byte tree index followed by the hash bits.
_HASH_BITS = 56
_MAX_TREES = 256

# Number of queries per block that are also searched by brute force to estimate recall.
_PROBES = 64

_VECTORS_PER_BATCH = 256
_ENTRIES_PER_BATCH = 1 << 20

_RESULT_SCHEMA = "query_id long, vec_id long, score double, probe_recall double"


def find_nearest_neighbours(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    *,
    k: int = 20,
    recall: float = 0.95,
    trees: int = 128,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours by ``embedding`` inner product.

    The output has ``query_id``, ``rank`` (one-based), ``vec_id``, the exact double-precision
    ``score`` and ``probe_recall``. Ties go to the smaller ``vec_id``, and a query never matches its
    own id. Every row is indexed. Each task widens its search until a sample of its queries reaches
    ``recall`` against brute force, and reports the measured value as ``probe_recall``.

    Rows with a null id are dropped, as are vectors that are null, all zero, or contain a null or
    non-finite component. Rows are deduplicated by id, keeping the greatest vector. Only vectors of
    the same dimension are compared. Other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    if k < 1 or not 1 <= trees <= _MAX_TREES or not 0 <= recall <= 1:
        raise ValueError(
            f"k must be positive, trees from 1 to {_MAX_TREES}, recall from 0 to 1"
        )
    vectors_df = stage(_clean_embeddings(vectors_df), "vectors")
    queries_df = stage(_clean_embeddings(queries_df), "queries")
    num_shards = max(1, math.ceil(vectors_df.count() / shard_rows))
    num_queries = queries_df.count()
    cores_per_shard = math.ceil(
        vectors_df.sparkSession.sparkContext.defaultParallelism / num_shards
    )
    num_blocks = max(
        1,
        math.ceil(num_queries / block_rows),
        min(cores_per_shard, num_queries // (2 * _PROBES)),
    )

    def assign_partition(num_partitions: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))

    def explode_partitions(num_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1).cast("long")))

    sharded_vectors_df = vectors_df.select(
        "*",
        assign_partition(num_shards).alias("shard"),
        explode_partitions(num_blocks).alias("block"),
    )
    replicated_queries_df = queries_df.select(
        "*",
        explode_partitions(num_shards).alias("shard"),
        assign_partition(num_blocks).alias("block"),
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        sharded_vectors_df.withColumn("asks", F.lit(False))
        .unionByName(replicated_queries_df.withColumn("asks", F.lit(True)))
        .withColumn("task", (F.col("shard") * num_blocks + F.col("block")).cast("int"))
        .select(
            "task", F.size("embedding").alias("length"), "asks", "vec_id", "embedding"
        )
        .repartitionById(num_shards * num_blocks, "task")
        .groupBy("task", "length")
        .applyInArrow(
            lambda group: _search_shard(group, k, recall, trees, seed), _RESULT_SCHEMA
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score", "probe_recall")
    )


class PrefixForest:
    """An LSH Forest index over one shard's vectors, stored as a single sorted array of keys."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self._vectors = vectors
        shape = (vectors.shape[1] + 1, trees * _HASH_BITS)
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        scaled = vectors / np.abs(vectors).max()
        scaled /= np.linalg.norm(scaled, axis=1).max()
        extra_dim = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        self._directions = np.column_stack([scaled, extra_dim]).astype(np.float32)
        keys = self._hash(self._directions)
        order = keys.argsort(axis=1)
        self._keys = np.take_along_axis(keys, order, axis=1).ravel()
        self._rows = order.astype(np.int32).ravel()

    def search(
        self, queries: np.ndarray, self_rows: np.ndarray, k: int, min_candidates: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each query's top ``k`` rows and scores among at least ``min_candidates`` rows.

        ``self_rows`` holds the row index to exclude as each query's self-match, or -1 for none.
        """
        results = []
        for start in range(0, len(queries), _VECTORS_PER_BATCH):
            batch = slice(start, start + _VECTORS_PER_BATCH)
            candidate_mask = self.candidates(
                queries[batch], self_rows[batch], min_candidates
            )
            results += [
                self.best(*args, k) for args in zip(queries[batch], candidate_mask)
            ]
        return results

    def best(
        self, query: np.ndarray, candidate_mask: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` rows in ``candidate_mask``.

        A single-precision pass first prunes rows that miss the top ``k`` by more than the rounding
        error bound.
        """
        rows = np.flatnonzero(candidate_mask)
        if len(rows) > k:
            approx_scores = (
                self._directions.take(rows, axis=0) @ _normalize_queries(query[None])[0]
            )
            tolerance = 4 * (len(query) + 2) * np.finfo(np.float32).eps
            rows = rows[
                approx_scores >= np.partition(approx_scores, -k)[-k] - tolerance
            ]
        scores = (self._vectors[rows] * query).sum(axis=1)
        order = np.argsort(-scores, kind="stable")[:k]
        return rows[order], scores[order]

    def candidates(
        self, queries: np.ndarray, self_rows: np.ndarray, wanted: int
    ) -> np.ndarray:
        """Return a (query, row) boolean mask of the candidates found by shortening the prefix."""
        keys = self._hash(_normalize_queries(queries)).ravel()
        query_indices = np.arange(len(keys)) % len(queries)
        low = self._keys.searchsorted(keys)
        high = low + (self._rows.take(low, mode="clip") == self_rows[query_indices])
        mismatch = self._mismatch(keys, low, high)

        candidate_mask = np.zeros((len(queries), len(self._vectors)), bool)
        target_counts = np.minimum(wanted, len(self._vectors) - (self_rows >= 0))
        is_active = target_counts > 0
        for suffix_bits in range(_HASH_BITS + 1):
            suffix_mask = np.uint64((1 << suffix_bits) - 1)
            to_expand = np.flatnonzero(
                (mismatch <= suffix_mask) & is_active[query_indices]
            )
            new_low = self._keys.searchsorted(keys[to_expand] & ~suffix_mask)
            new_high = self._keys.searchsorted(
                keys[to_expand] | suffix_mask, side="right"
            )
            self._offer(
                candidate_mask, query_indices[to_expand], new_low, low[to_expand]
            )
            self._offer(
                candidate_mask,
                query_indices[to_expand],
                np.minimum(high[to_expand], new_high),
                new_high,
            )
            low[to_expand], high[to_expand] = new_low, new_high
            mismatch[to_expand] = self._mismatch(keys[to_expand], new_low, new_high)
            candidate_mask[self_rows >= 0, self_rows[self_rows >= 0]] = False
            for i in np.unique(query_indices[to_expand]):
                is_active[i] = np.count_nonzero(candidate_mask[i]) < target_counts[i]
        return candidate_mask

    def _mismatch(
        self, keys: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the XOR of each key with its longest prefix match outside ``[low, high)``."""
        prev_keys, next_keys = (
            self._keys.take(idx, mode="clip") for idx in (low - 1, high)
        )
        return np.minimum(prev_keys ^ keys, next_keys ^ keys)

    def _offer(
        self,
        candidate_mask: np.ndarray,
        query_indices: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> None:
        lengths = stops - starts
        for batch in slice_by_weight(lengths, _ENTRIES_PER_BATCH):
            rows = self._rows[concat_ranges(starts[batch], lengths[batch])]
            candidate_mask[np.repeat(query_indices[batch], lengths[batch]), rows] = True

    def _hash(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute the hash keys, with one row per tree and one column per vector."""
        trees = self._planes.shape[1] // _HASH_BITS
        keys = np.empty((len(unit_vectors), trees, 8), np.uint8)
        keys[:, :, 0] = np.arange(trees)
        for start in range(0, len(unit_vectors), _VECTORS_PER_BATCH):
            batch = slice(start, start + _VECTORS_PER_BATCH)
            sign_bits = unit_vectors[batch] @ self._planes > 0
            keys[batch, :, 1:] = np.packbits(sign_bits).reshape(
                -1, trees, _HASH_BITS // 8
            )
        return keys.view(">u8")[:, :, 0].T.astype(np.uint64, order="C")


def _normalize_queries(queries: np.ndarray) -> np.ndarray:
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
    unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    return np.column_stack([unit_vectors, np.zeros(len(unit_vectors))]).astype(
        np.float32
    )


def _clean_embeddings(df: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return (
        df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
    )


def _search_shard(
    group: pa.Table, k: int, target_recall: float, trees: int, seed: int
) -> pa.Table:
    group = group.sort_by("vec_id")
    is_query = group["asks"].to_numpy()
    ids = group["vec_id"].to_numpy()
    if is_query.all() or not is_query.any():
        return _build_result_table(ids[:0], ids[:0], np.empty(0), 1.0)
    flat_values = (
        group["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    )
    vectors = flat_values.astype(np.float64).reshape(len(group), -1)
    queries = vectors[is_query]
    query_ids = ids[is_query]
    vec_ids = ids[~is_query]
    self_rows = np.where(
        np.isin(query_ids, vec_ids), vec_ids.searchsorted(query_ids), -1
    )

    forest = PrefixForest(vectors[~is_query], trees, seed)
    probes = np.random.default_rng(seed).permutation(len(queries))[:_PROBES]
    all_rows = np.arange(len(vec_ids))
    ground_truth = [
        forest.best(queries[i], all_rows != self_rows[i], k)[0] for i in probes
    ]
    min_candidates = 8 * k
    while True:
        probe_recall = _recall(
            forest.candidates(queries[probes], self_rows[probes], min_candidates),
            ground_truth,
        )
        if probe_recall >= target_recall or min_candidates >= len(vec_ids):
            break
        min_candidates = math.ceil(1.5 * min_candidates)

    rows, scores = zip(*forest.search(queries, self_rows, k, min_candidates))
    result_query_ids = np.repeat(query_ids, [len(neighbours) for neighbours in rows])
    return _build_result_table(
        result_query_ids,
        vec_ids[np.concatenate(rows)],
        np.concatenate(scores),
        probe_recall,
    )


def _recall(candidate_mask: np.ndarray, ground_truth: list[np.ndarray]) -> float:
    hits = sum(
        mask[neighbours].sum() for mask, neighbours in zip(candidate_mask, ground_truth)
    )
    total = sum(map(len, ground_truth))
    return hits / total if total else 1.0


def _build_result_table(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, probe_recall: float
) -> pa.Table:
    recalls = np.full(len(vec_ids), probe_recall)
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": vec_ids,
            "score": scores,
            "probe_recall": recalls,
        }
    )
