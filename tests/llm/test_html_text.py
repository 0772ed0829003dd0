"""Tests for main text extraction from HTML. All pages are synthetic."""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lessonlens.llm.html_text import extract_main_text, extract_article
from tests.support import create_df, rows

FIRST_PARAGRAPH = (
    "The river rose through the night and by morning covered the low fields. " * 3
    + "It fell."
)
SECOND_PARAGRAPH = (
    "Farmers moved their herds uphill while the council opened the old school. " * 3
    + "So."
)
ARTICLE = f"High water {FIRST_PARAGRAPH} Short. {SECOND_PARAGRAPH} The end."
BODY = f"<h1>High water</h1><p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p><p>The end.</p>"
LINKS = "".join(
    f'<li><a href="/{n}">Another story, number {n}</a></li>' for n in range(6)
)
READER_COMMENT = (
    "I have lived here for forty years and never saw anything like this. " * 8
)

PAGES = {
    "named elements": f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style>
        <script>document.write("<p>no</p>")</script></head><body><header><h1>Site</h1></header>
        <nav><ul>{LINKS}</ul></nav><main><article>{BODY}<footer>Filed today</footer></article>
        <section id="comments"><article><p>{READER_COMMENT}</p></article></section></main>
        <aside><p>{READER_COMMENT}</p></aside><form><p>Sign up today</p><input></form>
        <footer>&copy; Site</footer></body></html>""",
    "labelled boxes": f"""<body class="has-sidebar"><div id="siteHeader">Site</div>
        <div class="cookie-notice"><p>{READER_COMMENT}</p></div><div class="page with-sidebar">
        <div class="post">{BODY}</div><div class="sidebar"><p>{READER_COMMENT}</p></div></div>
        <div class="comment-list"><p>{READER_COMMENT}</p></div><div id=footer>Imprint</div>""",
    "unlabelled boxes": f"""<div><ul>{LINKS}</ul></div><div>We use cookies on this site.</div>
        <div>{BODY}</div><div><h3>More</h3><ul>{LINKS}</ul></div><div><p>Imprint</p></div>""",
    "generated class names": f"""<div class="x1"><h1><a href="/">Site</a></h1></div>
        <div class="c3ad9f">{BODY}</div><div class="k7"><p>{READER_COMMENT[:400]}</p></div>""",
    "split into boxes": f"""<div class="a"><h1>High water</h1></div><div class="b"><p>{FIRST_PARAGRAPH}</p>
        <div><a href="/shop">Buy boots</a></div><p>Short.</p></div>
        <div class="b"><p>{SECOND_PARAGRAPH}</p><p>The end.</p></div><div class="c"><p>Imprint</p></div>""",
    "linked headline": BODY.replace("High water", '<a href="/flood">High water</a>'),
    "boxes in the main area": f"""<div>Site</div><main><header><h1>High water</h1></header>
        <div class="a"><p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p></div>
        <div class="b"><p>The end.</p></div></main><div><p>{READER_COMMENT}</p></div>""",
    "nested quotation": f"""<div><h1>High water</h1><p>{FIRST_PARAGRAPH}</p><p>Short.</p><div><div>
        <p>{SECOND_PARAGRAPH}</p></div></div><p>The end.</p></div><div><p>Imprint</p></div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td>{BODY}<td><p>Buy now</p></table>""",
    "paragraphs as boxes": f"""<div><ul>{LINKS}</ul></div><div><div>High water</div>
        <div>{FIRST_PARAGRAPH}</div><div>Short.</div><div>{SECOND_PARAGRAPH}</div><div>The end.</div></div>
        <div>Imprint</div>""",
    "line breaks": f"High water<br><br>{FIRST_PARAGRAPH}<br><br><br><br>Short.<br>{SECOND_PARAGRAPH}<br/>The end.",
    "interruptions": f"""<article><header><h1>High water</h1></header><div><div><p>{FIRST_PARAGRAPH}</div>
        </div><div class="ad"><p>{READER_COMMENT}</p></div><p>Short.<span class="promo">Buy</span>
        <p hidden>Gone<p>{SECOND_PARAGRAPH}<ul>{LINKS}</ul><!-- <p>Draft</p> --><p>The end.</article>
        <div><p>{READER_COMMENT}</p></div>""",
    "inside a form": f'<form action="/"><div class="menu">Home</div><div>{BODY}</div></form>',
    "cut short": f"<nav><ul>{LINKS}</ul></nav><ARTICLE>{BODY.replace('</p>', '<b>')}<div cla",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(layout):
    assert extract_article(PAGES[layout]) == ARTICLE


def test_handles_entities_inline_markup_and_whitespace():
    page = '<p id="a > b">Fish&nbsp;&amp; ch<i>i</i>ps\n\t&lt;b&gt; &#x1F41F; 1 < 2 &amp;amp;</p>'
    assert extract_article(page) == "Fish & chips <b> \U0001f41f 1 < 2 &amp;"
    assert (
        extract_article('<p>See <a href="/x">the map</a> for more.</p>')
        == "See the map for more."
    )


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_article(
            f"<ul>{LINKS}</ul><form><p>Log in</p></form><footer>Imprint</footer>"
        )
        == ""
    )


def test_surge_threshold_controls_block_selection():
    page = f"<div><p>{FIRST_PARAGRAPH}</p></div><div><p>A short aside.</p></div>"
    assert extract_article(page) == FIRST_PARAGRAPH
    assert extract_article(page, surge=0.01) == f"{FIRST_PARAGRAPH} A short aside."


@pytest.mark.parametrize(
    "piece", ["<div>", "<b><p></b>", "<a ", '<a b="', "<!--", "<form>", "&#1"]
)
def test_pathological_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    extract_article("<p>text</p>" + piece * 50_000 + "1" * 5000)
    assert time.process_time() - start_time < 10


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <a href=x> </a> <td> <br> x".split()
        )
    )
)
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = extract_article(" ".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    schema = "page_id long, html string, TEXT long, `row` string"
    long_page = "<p>word é</p>" * 100_000
    pages = [(None, None, 1, "a"), (1, "", 1, "b"), (2, long_page, 1, "c")]
    pages += [(3, "é", 1, None)] * 2
    extracted_df = (
        extract_main_text(create_df(spark, schema, pages))
        .orderBy("page_id")
        .drop("html")
    )
    assert rows(extracted_df) == [
        (None, "a", "", 0),
        (1, "b", "", 0),
        (2, "c", " ".join(["word é"] * 100_000), 699_999),
        *[(3, None, "é", 1)] * 2,
    ]
    assert rows(extract_main_text(create_df(spark, schema, []))) == []
