"""Tests for repeated passage removal against a naive sliding-window reference."""

from random import Random

import pytest

from lessonlens.llm import repeated_passages
from lessonlens.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import documents, replace_random_words, prose, split_words
from tests.support import create_df, rows


def remove_passages_reference(texts, window):
    seen = set()
    for doc_id, text in enumerate(texts):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed_indices |= (
                set(range(start, start + window)) if ngram in seen else set()
            )
            seen.add(ngram)
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), remaining_words


def generate_texts():
    rng = Random(2)
    base = prose(rng, 700)
    passage = prose(rng, 55)
    long_text = prose(rng, 40_000)
    texts = [replace_random_words(rng, base, rng.randrange(30)) for _ in range(25)]
    texts += [prose(rng, n) + passage + prose(rng, 60 - n) for n in range(60)]
    texts += [prose(rng, 400, vocabulary=2) for _ in range(20)]
    texts += [
        passage[:19],
        passage[:20],
        ["again"] * 3000,
        ["a", "b", "ü"] * 500,
        base * 3,
    ]
    texts += [long_text, replace_random_words(rng, long_text, 50), ["x" * 300_000] * 22]
    rng.shuffle(texts)
    return [rng.choice([" ", "\n", " \t"]).join(words) for words in texts]


@pytest.mark.parametrize(
    "window, partitions, bucket_bytes", [(20, 7, 6 << 20), (7, 2, 200_000)]
)
def test_removal_matches_reference(spark, window, partitions, bucket_bytes):
    texts = generate_texts()
    docs_df = documents(spark, texts).repartition(partitions, "doc_id")
    cleaned_df = remove_repeated_passages(
        docs_df, window=window, bucket_bytes=bucket_bytes
    )
    actual = sorted(rows(cleaned_df, "doc_id", "n_words", "n_removed", "text"))
    assert [(*counts, split_words(text)) for *counts, text in actual] == [
        *remove_passages_reference(texts, window)
    ]


def test_handles_edge_case_rows_and_whitespace(spark):
    docs_df = create_df(
        spark,
        "doc_id long, text string, n_words string, passages long",
        [
            (-5, "a b c", "x", 1),
            (-5, "a b c", "x", 1),
            (1, None, None, None),
            (2, "", "x", 2),
            (3, " so\n\na\tb c  ends\xa0here A b c", "x", 3),
            (None, "a b c a b c", "x", 4),
        ],
    )
    cleaned_df = remove_repeated_passages(docs_df, window=3)
    assert (
        cleaned_df.columns
        == "doc_id passages text n_words n_removed removed_spans".split()
    )
    assert rows(cleaned_df.orderBy("doc_id")) == [
        (None, 4, "a b c a b c", 6, 0, []),
        (-5, 1, "a b c", 3, 0, []),
        (-5, 1, "a b c", 3, 0, []),
        (1, None, None, 0, 0, []),
        (2, 2, "", 0, 0, []),
        (3, 3, " so\n\nends\xa0here A b c", 8, 3, [{"start": 1, "end": 4}]),
    ]


def test_fingerprint_collision_does_not_remove_text(spark, monkeypatch):
    schema = "doc_id long, start long, source_id long, source_start long"
    collision_df = create_df(spark, schema, [(1, 0, 0, 0)])
    monkeypatch.setattr(repeated_passages, "recurring_windows", lambda *_: collision_df)
    cleaned_df = remove_repeated_passages(
        documents(spark, ["a b c", "d e f"]), window=3
    )
    assert sorted(rows(cleaned_df, "text")) == [("a b c",), ("d e f",)]


def test_handles_empty_input(spark):
    assert rows(remove_repeated_passages(documents(spark, []))) == []
