"""Tests for language identification against reference rank-order n-gram profiles."""

import re
from collections import Counter

import pytest

from lessonlens.llm.language import (
    identify_languages,
    keep_known_languages,
    learn_profiles,
)
from tests.support import create_df, rows

ENGLISH = "The weather was fine, and then the children walked through the woods with their mother."
GERMAN = "Das Wetter war schön, und dann gingen die Kinder mit ihrer Mutter durch den grünen Wald."
LABELLED = [
    ("en", ENGLISH * 2000),
    ("de", GERMAN),
    ("de", GERMAN),
    (None, "zzz"),
    ("fr", None),
]


def build_ngram_profile(text, size):
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        counts.update(word)
        counts.update(
            f" {word} "[i : i + n] for n in (2, 3) for i in range(len(word) + 3 - n)
        )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def score(text, lang_profile):
    doc_profile = build_ngram_profile(text, 300)
    distances = [
        abs(lang_profile.index(g) - rank) if g in lang_profile else 300
        for rank, g in enumerate(doc_profile)
    ]
    return 1 - sum(distances) / (300 * len(doc_profile))


@pytest.fixture(scope="module")
def profiles(spark):
    return learn_profiles(
        create_df(spark, "lang string, text string", LABELLED), size=120
    )


def test_profiles_rank_all_ngrams(profiles):
    assert profiles == {
        "de": build_ngram_profile(GERMAN, 120),
        "en": build_ngram_profile(ENGLISH, 120),
    }


def test_prediction_uses_full_text(spark, profiles):
    lang_by_text = {
        "the MOTHER!": "en",
        "die Kinder": "de",
        ENGLISH * 2000 + GERMAN * 30_000: "de",
    }
    result_df = identify_languages(
        create_df(spark, "text string", [(text,) for text in lang_by_text]), profiles
    )
    assert rows(result_df, "lang_pred", "score") == [
        (lang, pytest.approx(score(text, profiles[lang])))
        for text, lang in lang_by_text.items()
    ]


def test_handles_edge_case_rows(spark, profiles):
    schema = "doc_id long, text string, score string, verdict long"
    texts = [None, "", "12 -- ́", "погода", "the weather", "the weather"]
    docs_df = create_df(spark, schema, [(None, text, "x", 1) for text in texts])
    actual = rows(identify_languages(docs_df, profiles), "lang_pred", "score")
    assert (
        actual[:4] == [("und", 0)] * 3 + [("de", 0)]
        and actual[4][0] == actual[5][0] == "en"
    )
    assert (
        rows(keep_known_languages(docs_df, profiles))
        == [(None, "the weather", "x", 1)] * 2
    )

    empty_profiles = learn_profiles(create_df(spark, "lang string, text string", []))
    assert set(rows(identify_languages(docs_df, empty_profiles), "lang_pred")) == {
        ("und",)
    }
    assert keep_known_languages(docs_df, empty_profiles).count() == 3
    assert rows(identify_languages(create_df(spark, schema, []), profiles)) == []
