"""Tests for byte-level BPE, using the tokenizers library as the reference."""

import os
import unicodedata
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lessonlens.llm import bpe
from lessonlens.llm.queries import load_default_vocabulary
from tests.support import create_df, rows

WHITESPACE = [*" \n\t\xa0\x85\x1c\N{EM SPACE}\N{IDEOGRAPHIC SPACE}", "  "]
EDGE_CASE_FRAGMENTS = [
    *WHITESPACE,
    *"'s 'll ' a aaa é 12 - -- < <|endoftext|> <|endoftext \U0001f600 \0 語".split(),
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


@settings(deadline=None, max_examples=400)
@given(st.lists(texts, min_size=1, max_size=6))
def test_encoding_matches_reference_and_round_trips(vocabulary, library, batch):
    ids = bpe.encode_texts(pa.array(["skipped ", *batch])[1:], vocabulary)
    assert ids.to_pylist() == reference_token_ids(library, batch)
    assert bpe.decode_ids(ids, vocabulary).to_pylist() == batch


@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260), max_size=12))
def test_decoding_arbitrary_ids_matches_reference(vocabulary, library, ids):
    [decoded] = bpe.decode_ids(
        pa.array([ids], pa.list_(pa.int32())), vocabulary
    ).to_pylist()
    assert decoded == library.decode(ids, skip_special_tokens=False)


def test_handles_characters_from_recent_unicode_versions(spark, vocabulary, library):
    unassigned_chars = [
        c for c in map(chr, range(0x34000)) if unicodedata.category(c) == "Cn"
    ]
    # An apostrophe starts a new pre-token after a letter or digit, but not after other symbols.
    text = "".join(f" a{c}'s 1{c}" for c in unassigned_chars)
    result_df = bpe.round_trip(create_df(spark, "text string", [(text,)]), vocabulary)
    assert rows(result_df, "token_ids", "decoded_text") == [
        (*reference_token_ids(library, [text]), text)
    ]


def test_handles_edge_case_rows_and_very_long_words(spark, vocabulary, library):
    long_word = "".join(Random(5).choices("etaoin", k=200_000))
    input_texts = [
        None,
        "",
        "Hello world",
        "Hello world",
        long_word,
        "=" * 100_001,
        " " * 50_000,
    ]
    schema = "doc_id long, text string, token_ids string, result long"
    docs_df = create_df(
        spark, schema, [(None, text, "x", n) for n, text in enumerate(input_texts)]
    )
    expected_texts = [text or "" for text in input_texts]
    two_step_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    for result_df in (two_step_df, bpe.round_trip(docs_df, vocabulary)):
        actual = sorted(rows(result_df, "result", "token_ids", "decoded_text"))
        assert actual == list(
            zip(range(7), reference_token_ids(library, expected_texts), expected_texts)
        )
    assert rows(bpe.round_trip(create_df(spark, schema, []), vocabulary)) == []


def test_null_and_unknown_ids_are_skipped(spark, vocabulary):
    encoded_df = create_df(
        spark, "token_ids array<long>", [(None,), ([None, 15496, -1, 2**40],)]
    )
    assert rows(bpe.decode(encoded_df, vocabulary), "decoded_text") == [
        ("",),
        ("Hello",),
    ]


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
