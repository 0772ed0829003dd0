"""Tests for temperature-based source mixing."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from lessonlens.llm.mixing import choose_exponent, mix_sources
from tests.support import create_df, rows

INPUT_SCHEMA = "doc_id long, source string, text string"
SIZES = {9000: 1, 900: 1, 100: 1}


def expected_weights(exponent):
    return [size**exponent / sum(other**exponent for other in SIZES) for size in SIZES]


def test_exponent_meets_target_entropy():
    exponent = choose_exponent(SIZES, 10_000, target_entropy=0.8, max_epochs=100)
    assert -sum(w * math.log(w) for w in expected_weights(exponent)) == pytest.approx(
        0.8 * math.log(3)
    )


def test_max_epochs_overrides_target_entropy():
    exponent = choose_exponent(SIZES, 10_000, target_entropy=0.8, max_epochs=3)
    assert expected_weights(exponent)[-1] * 10_000 / 100 == pytest.approx(3)


def test_exponent_bounds_and_infeasible_budget():
    assert choose_exponent(SIZES, 10_000, target_entropy=0.1, max_epochs=100) == 1
    assert choose_exponent(SIZES, 10_000, target_entropy=1, max_epochs=100) == 0
    with pytest.raises(ValueError, match="passes"):
        choose_exponent(SIZES, 50_000, target_entropy=1, max_epochs=4)


def test_each_source_fills_token_quota_across_epochs(spark):
    rng = Random(4)
    sources = ["web"] * 900 + ["books"] * 80 + [None] * 20
    corpus = [
        (n, source, "word " * rng.randint(1, 20)) for n, source in enumerate(sources)
    ]
    docs_df = create_df(spark, INPUT_SCHEMA, corpus)
    options = {
        "target_entropy": 0.9,
        "max_epochs": 3.5,
        "budget": 8000,
        "block_size": 16,
    }
    mixed_df = mix_sources(docs_df, **options)
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()
    sampled_rows = rows(
        mixed_df, "source", "position", "epoch", "doc_id", "n_tokens", "source_weight"
    )

    for source, n_docs in Counter(sources).items():
        _, positions, epochs, ids, token_counts, (weight, *_) = zip(
            *sorted(row for row in sampled_rows if row[0] == source)
        )
        assert 8000 * weight - 21 < sum(token_counts) <= 8000 * weight + 0.5
        assert (
            positions[0] == 0 and positions[-1] < 1 and list(epochs) == sorted(epochs)
        )
        assert len(set(zip(ids, epochs))) == len(ids)
        assert all(epochs.count(epoch) == n_docs for epoch in range(epochs[-1]))
        assert epochs[-1] == {"web": 0, "books": 1, None: 3}[source]
    null_source_rows = sorted(row[1:4] for row in sampled_rows if row[0] is None)
    ids_by_epoch = [
        [doc_id for _, epoch, doc_id in null_source_rows if epoch == n] for n in (0, 1)
    ]
    assert ids_by_epoch[0] != ids_by_epoch[1]

    rerun_df = mix_sources(docs_df.repartition(5), **options)
    assert sorted(rows(rerun_df, "position", "epoch", "doc_id")) == sorted(
        row[1:4] for row in sampled_rows
    )


def test_handles_edge_case_rows(spark):
    schema = f"{INPUT_SCHEMA}, epoch string, lot long"
    docs = [
        *[(1, "a", "two words", "x", 1)] * 2,
        (None, None, "word " * 200_000, None, 2),
        (3, "a", None, "x", 3),
        (4, "only blanks", " ", "x", 4),
    ]
    mixed_df = mix_sources(create_df(spark, schema, docs), target_entropy=0)
    assert sorted(rows(mixed_df, "lot", "n_tokens", "epoch")) == [
        *[(1, 2, 0)] * 2,
        (2, 200_000, 0),
    ]
    assert rows(mix_sources(create_df(spark, schema, []), tokens=F.col("lot"))) == []
