"""Tests for the corpus pipeline, from raw documents to tokens."""

from collections import Counter
from random import Random

import corpus_pipeline
from lessonlens.llm.tables import stage
from tests.llm.corpus import replace_random_words
from tests.support import create_df, rows

INPUT_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_tokens string, `row` long"
)


def test_each_stage_transforms_data_and_preserves_columns(spark, tmp_path):
    rng = Random(9)
    texts = [
        ["".join(rng.choices("etaoins", k=4)) for _ in range(200)] for _ in range(40)
    ]
    clean_rows = [
        (n, " ".join(t), "en", "web" if n < 32 else None, "x", n)
        for n, t in enumerate(texts)
    ]
    texts_to_drop = [None, "", "12345", "погода хорошая", "\n".join(texts[0])]
    texts_to_drop.append(" ".join(replace_random_words(rng, texts[1], 1)))
    input_rows = (
        clean_rows
        + [clean_rows[2]]
        + [(n, t, None, "web", "x", n) for n, t in enumerate(texts_to_drop, 100)]
    )

    docs_df = create_df(spark, INPUT_SCHEMA, input_rows)
    outputs = {}
    for name, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, str(tmp_path)), name)
        outputs[name] = rows(docs_df)
    assert Counter(outputs["language_id"]) == Counter(input_rows[:41] + input_rows[-2:])
    assert sorted(outputs["exact_dedup"]) == clean_rows + input_rows[-1:]
    assert sorted(outputs["near_dedup"]) == clean_rows
    assert set(outputs["source_mixing"]) < set(clean_rows)
    assert Counter(row[3] for row in outputs["source_mixing"]) == {"web": 30, None: 10}
    token_rows = outputs["bpe_tokens"]
    assert sorted(row[0] for row in token_rows) == sorted(
        row[0] for row in outputs["source_mixing"]
    )
    assert all(
        count == len(ids) > 0 and round_trips
        for *_, count, ids, round_trips in token_rows
    )


def test_handles_empty_input(spark, tmp_path):
    create_df(spark, INPUT_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
