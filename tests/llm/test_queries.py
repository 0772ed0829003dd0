"""Tests for the corpus queries on the sample tables."""

import html
import re
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from lessonlens.definitions import get_sql_definition
from lessonlens.llm import queries
from tests.llm.corpus import split_words
from tests.support import assert_same_rows, rows


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.near_copies, queries.unrepeated_words]
)
def test_query_matches_sql_definition(spark, medium_dir, query):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
    )
    expected = connection.sql(get_sql_definition(query)).fetchall()
    assert_same_rows(rows(query(spark, medium_dir)), expected)


def test_page_texts_match_article_content(spark, medium_dir):
    expected = {}
    for page_id, page in read_column_by_id(medium_dir, "pages", "html").items():
        article = page[page.index("<article>") : page.index("</article>")]
        expected[page_id] = " ".join(
            html.unescape(re.sub("<.*?>", " ", article)).split()
        )
    assert (
        dict(rows(queries.page_texts(spark, medium_dir), "page_id", "text")) == expected
    )


def test_detects_license_notices_without_false_positives(spark, medium_dir):
    notice_pattern = re.compile(
        r"(?i)(licensed|released)\W+under|all\W+rights\W+reserved"
    )
    texts = read_column_by_id(medium_dir, "documents", "text")
    match_counts = dict(
        rows(queries.document_licenses(spark, medium_dir), "doc_id", "n_matches")
    )
    assert match_counts == {
        doc_id: len(notice_pattern.findall(text)) for doc_id, text in texts.items()
    }
    assert any(match_counts.values())


def test_tokens_decode_to_original_text(spark, small_dir):
    texts = read_column_by_id(small_dir, "documents", "text")
    actual = dict(
        rows(queries.token_digests(spark, small_dir), "doc_id", "decoded_sha256")
    )
    assert actual == {
        doc_id: sha256(text.encode()).hexdigest() for doc_id, text in texts.items()
    }


def test_mixture_does_not_exceed_corpus_size(spark, medium_dir):
    n_words = sum(
        len(split_words(t))
        for t in read_column_by_id(medium_dir, "documents", "text").values()
    )
    token_counts, epochs = zip(
        *rows(queries.source_mixture(spark, medium_dir), "n_tokens", "epoch")
    )
    assert 0.95 * n_words < sum(token_counts) <= n_words and set(epochs) == {0, 1}


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    langs = read_column_by_id(medium_dir, "documents", "lang")
    actual = rows(queries.document_languages(spark, medium_dir))
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, *_ in actual
    )
    assert (
        np.mean(
            [lang == langs[doc_id] for doc_id, held_out, lang, _ in actual if held_out]
        )
        >= 0.98
    )


def test_nearest_neighbours_meet_recall_target(spark, medium_dir):
    ids, vectors = map(
        np.array, zip(*read_column_by_id(medium_dir, "embeddings", "embedding").items())
    )
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    nearest = ids[dot_products.argsort()[:, -20:]]
    expected = {
        (query_id, vec_id)
        for query_id, top_k in zip(ids, nearest)
        if query_id % 20 == 0
        for vec_id in top_k
    }
    actual = rows(queries.embedding_neighbours(spark, medium_dir), "query_id", "vec_id")
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)
