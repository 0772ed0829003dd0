"""Tests for the metric-space Jaccard join against a brute-force all-pairs reference."""

from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lessonlens.llm import region_join
from lessonlens.llm.jaccard_join import drop_near_duplicates, find_similar_documents
from lessonlens.llm.set_space import SetSpace
from tests.llm.corpus import all_pairs_join, documents, replace_random_words, prose
from tests.support import create_df, rows

EDGE_CASE_SCHEMA = "doc_id long, text string, n_links string, `row` long, `a.b` long"
EDGE_CASE_ROWS = [
    (1, None, "x", 1, 1),
    (2, "", "x", 1, 1),
    (3, " \t\n", None, None, None),
    (4, "One two", "x", 1, 1),
    (5, " ONE\ntwo ", "x", 1, 1),
    (5, " ONE\ntwo ", "x", 1, 1),
    (6, "É", "x", 1, 1),
    (7, "é", "x", 1, 1),
    (None, "one two", "x", 1, 1),
    (-(2**63), "a a a a a a a a a", "x", 1, 1),
]


def generate_texts():
    """Generate a chain, sparse and dense clusters, duplicates, a shared passage and long texts."""
    rng = Random(1)
    chain, sparse_base, dense_base, passage = (
        prose(rng, n) for n in (700, 80, 120, 60)
    )
    long_text = prose(rng, 20_000)
    texts = [chain[start : start + 60] for start in range(0, 640, 4)]
    texts += [
        replace_random_words(rng, sparse_base, rng.randrange(4)) for _ in range(70)
    ]
    texts += [[*dense_base, f"stamp{n}"] for n in range(60)] + [
        replace_random_words(rng, dense_base, 2)
    ]
    texts += [passage + prose(rng, rng.randrange(1, 40)) for _ in range(40)]
    texts += [prose(rng, 30) for _ in range(20)] + texts[::9]
    texts += [long_text, replace_random_words(rng, long_text, 100)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "length, threshold, block", [(4, 0.85, 1 << 19), (5, 0.8, 1500)]
)
def test_join_finds_every_link_once_at_any_block_size(spark, length, threshold, block):
    texts = generate_texts()
    result_df = find_similar_documents(
        documents(spark, texts),
        shingle_words=length,
        threshold=threshold,
        block_shingles=block,
    )
    assert sorted(rows(result_df)) == all_pairs_join(texts, length, threshold)


def test_components_are_unchanged_without_link_counts(spark):
    texts = generate_texts()
    result_df = find_similar_documents(
        documents(spark, texts), count_links=False, block_shingles=1500
    )
    assert sorted(rows(result_df)) == [row[:3] for row in all_pairs_join(texts, 5, 0.8)]


def test_dedup_skips_block_pairs_in_connected_cluster(spark, monkeypatch):
    rng = Random(4)
    base = prose(rng, 120)
    # A copy with two edits matches the base text, but rarely matches another edited copy.
    texts = [
        " ".join(replace_random_words(rng, base, n % 2 * 2) + [f"stamp{n}"])
        for n in range(600)
    ]
    tile_counts = []
    original_tiles = region_join._tiles

    def tiles_spy(clusters_df):
        tiles_df = original_tiles(clusters_df)
        tile_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(region_join, "_tiles", tiles_spy)
    deduped_df = drop_near_duplicates(documents(spark, texts), block_shingles=6000)
    assert rows(deduped_df, "doc_id") == [(0,)]
    assert tile_counts and not any(tile_counts)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(20)]
    texts = [" ".join(subset) for subset in (words, words[:17], words[4:])]
    result_df = find_similar_documents(
        documents(spark, texts), shingle_words=1, threshold=0.85
    )
    assert sorted(rows(result_df)) == [(0, 20, 0, 1), (1, 17, 0, 1), (2, 16, 2, 0)]


def test_handles_edge_case_rows(spark):
    assert sorted(
        rows(find_similar_documents(create_df(spark, EDGE_CASE_SCHEMA, EDGE_CASE_ROWS)))
    ) == [
        (-(2**63), 1, -(2**63), 0),
        (1, 0, 1, 0),
        (2, 0, 2, 0),
        (3, 0, 3, 0),
        (4, 1, 4, 1),
        (5, 1, 4, 1),
        (6, 1, 6, 0),
        (7, 1, 7, 0),
    ]


def test_dedup_keeps_one_unchanged_row_per_group(spark):
    deduped_rows = rows(
        drop_near_duplicates(
            create_df(spark, EDGE_CASE_SCHEMA, EDGE_CASE_ROWS + EDGE_CASE_ROWS[:1])
        )
    )
    assert sorted(deduped_rows, key=repr) == sorted(
        (row for row in EDGE_CASE_ROWS if row[0] != 5), key=repr
    )


def test_handles_empty_input(spark):
    assert rows(find_similar_documents(documents(spark, []))) == []


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(st.integers(0, 150), st.integers(15, 22)), min_size=2, max_size=90
    ),
    st.sampled_from(["0.25", "0.6", "0.8", "0.85", "1"]).map(Fraction),
)
def test_local_recursive_join_finds_all_links(intervals, threshold):
    sets = [set(range(start, start + size)) for start, size in intervals]
    space = SetSpace(pa.array([sorted(elements) for elements in sets]), threshold)
    expected = [
        [a is not b and len(a & b) >= threshold * len(a | b) for b in sets]
        for a in sets
    ]
    assert space.links(np.zeros(len(sets), np.int64)).tolist() == expected


def test_replicates_only_sets_near_region_boundaries():
    starts = [0, 60, 2, 28, 58, 500]
    sets = pa.array([list(range(start, start + 100)) for start in starts])
    space = SetSpace(sets, Fraction(9, 10))
    primary_regions, membership = space.regions(np.arange(len(starts)), np.arange(2))
    assert primary_regions.tolist() == [0, 1, 0, 0, 1, 2]
    assert membership.sum(axis=1).tolist() == [1, 1, 1, 2, 1, 1]
