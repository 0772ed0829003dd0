"""Tests for LSH prefix forest nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest

from lessonlens.llm.prefix_forest import PrefixForest, find_nearest_neighbours
from tests.support import create_df, rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_recall_and_exact_scores_with_unequal_norms(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.5, (3000, 1))
    vectors_df = create_df(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    result_df = find_nearest_neighbours(
        vectors_df.filter("vec_id < 400"), vectors_df, k=10, shard_rows=1000
    )
    query_ids, ranks, neighbour_ids, scores, _ = map(
        np.array, zip(*sorted(rows(result_df)))
    )

    dot_products = vectors[:400] @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    assert ranks.tolist() == list(range(1, 11)) * 400
    assert scores == pytest.approx(dot_products[query_ids, neighbour_ids], rel=1e-12)
    assert (np.diff(scores.reshape(400, 10)) <= 0).all()
    assert (
        np.mean(
            dot_products[query_ids, neighbour_ids]
            >= np.sort(dot_products)[query_ids, -10]
        )
        >= 0.9
    )


def test_small_candidate_set_contains_close_neighbours():
    rng = np.random.default_rng(8)
    centres = np.repeat(rng.normal(size=(400, 32)), 10, axis=0)
    vectors = rng.normal(centres, 0.1)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    query_ids = np.arange(0, 4000, 40)
    candidate_mask = PrefixForest(vectors, trees=16, seed=0).candidates(
        vectors[query_ids], query_ids, wanted=20
    )
    assert 20 <= candidate_mask.sum(axis=1).min() and candidate_mask.mean() < 0.02
    assert (
        np.mean(
            [candidate_mask[n, row + 1 : row + 10] for n, row in enumerate(query_ids)]
        )
        > 0.99
    )


def test_breaks_ties_between_duplicates_by_smallest_id(spark):
    duplicates = [(n, [0.3, 0.1, 0.7] if n % 2 else [0, -1, 0]) for n in range(600)]
    vectors_df = create_df(spark, VECTOR_SCHEMA, duplicates)
    result_df = find_nearest_neighbours(
        vectors_df.filter("vec_id = 3"), vectors_df, k=3, shard_rows=100
    )
    assert sorted(rows(result_df, "rank", "vec_id")) == [(1, 1), (2, 5), (3, 7)]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    vectors = [(1, [1, 0]), (2, [-2, 5]), (2, [-2, 5]), (None, [9, 9]), (3, [1, 1, 1])]
    vectors += list(enumerate(invalid_vectors, start=10))
    schema = f"{VECTOR_SCHEMA}, score string, shard long"
    vectors_df = create_df(spark, schema, [(*row, "x", None) for row in vectors])
    result_df = find_nearest_neighbours(vectors_df, vectors_df).drop("probe_recall")
    assert sorted(rows(result_df)) == [(1, 1, 2, -2.0), (2, 1, 1, -2.0)]
    empty_df = create_df(spark, schema, [])
    assert (
        rows(find_nearest_neighbours(vectors_df, empty_df))
        == rows(find_nearest_neighbours(empty_df, empty_df))
        == []
    )
