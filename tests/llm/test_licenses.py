"""Tests for license detection."""

import textwrap
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lessonlens.llm.license_templates import TEMPLATES, Template
from lessonlens.llm.licenses import align, scan_licenses, winnow
from tests.llm.corpus import documents, prose
from tests.support import create_df, rows


def plain(template):
    return " ".join(template.wording.replace("{", "").replace("}", "").split()).rstrip(
        "./"
    )


def matches(spark, texts, *templates):
    """Return a list of (license, coverage, matched text) tuples for each input text."""
    results = sorted(
        rows(scan_licenses(documents(spark, texts), *templates), "doc_id", "matches")
    )
    return [
        [
            (m["license"], m["coverage"], texts[doc_id][m["start"] : m["end"]])
            for m in doc_matches
        ]
        for doc_id, doc_matches in results
    ]


def test_each_template_matches_its_own_text(spark):
    texts = [
        f"Préface — 前文 \U0001f600. {plain(template)}. More text"
        for template in TEMPLATES
    ]
    assert matches(spark, texts) == [[(t.license, 1.0, plain(t))] for t in TEMPLATES]


def test_handles_reworded_commented_and_partial_licenses(spark):
    mit = plain(TEMPLATES[0])
    # These license variants are synthetic test data.
    reworded = mit.replace("THE AUTHORS OR COPYRIGHT HOLDERS", "EXAMPLE LTD").replace(
        '"', "“"
    )
    wrapped = textwrap.fill(reworded.replace("any person", "any one person"))
    commented = textwrap.indent(wrapped, " * ")
    texts = [
        commented,
        mit[: len(mit) // 2],
        "Released under the Example License.",
        "All rights.",
    ]
    [(name, coverage, matched_text)], *other_matches = matches(spark, texts)
    assert (
        name == "MIT"
        and 0.95 < coverage < 1
        and matched_text == commented.removeprefix(" * ")
    )
    assert other_matches == [[], [], []]


def test_finds_all_notices_in_long_text(spark):
    filler = " ".join(prose(Random(3), 400_000))
    text = f"{'All rights reserved. ' * 3}{filler} Licensed under CC BY-NC 4.0."
    reserved_match = ("LicenseRef-All-Rights-Reserved", 1.0, "All rights reserved")
    cc_match = ("CC-BY-NC-4.0", 1.0, "Licensed under CC BY-NC 4.0")
    assert matches(spark, [text]) == [[reserved_match] * 3 + [cc_match]]


def test_custom_templates_and_tie_breaking(spark):
    templates = [
        Template(name, "notice", "für den {internen} Gebrauch") for name in ("B", "A")
    ]
    texts = ["Nur für den internen Gebrauch!", "für den", "internen Gebrauch"]
    assert matches(spark, texts, templates) == [
        [("B", 1.0, "für den internen Gebrauch")],
        [],
        [],
    ]
    with pytest.raises(ValueError, match="fewer than 3"):
        matches(spark, texts, [Template("C", "notice", "too short")])


def test_handles_edge_case_rows(spark):
    schema = "doc_id long, text string, matches long, extra string"
    docs = [
        (None, None, 1, "a"),
        (1, "", 1, None),
        *[(2, "ALL RIGHTS RESERVED", 1, "c")] * 2,
    ]
    result_df = scan_licenses(create_df(spark, schema, docs).coalesce(1)).orderBy(
        "doc_id"
    )
    reserved = ["LicenseRef-All-Rights-Reserved"]
    assert rows(result_df, "extra", "licenses") == [
        ("a", []),
        (None, []),
        *[("c", reserved)] * 2,
    ]
    assert rows(scan_licenses(create_df(spark, schema, []))) == []


@given(st.lists(st.integers(0, 50), min_size=4, max_size=40))
def test_winnowing_selects_a_fingerprint_in_every_window(hashes):
    positions = winnow(np.array(hashes), 4)
    assert np.diff([-1, *positions, len(hashes)]).max() <= 4


@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=12)] * 2)
def test_wide_band_alignment_matches_smith_waterman(template, words):
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for i, a in enumerate(template):
        for j, b in enumerate(words):
            diagonal = scores[i, j] + (2 if a == b else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    result = align(np.array(template), np.array(words), -len(template), len(words))
    assert (
        result.score
        == scores.max()
        <= 2 * result.matched
        <= 2 * (result.end - result.start)
    )
