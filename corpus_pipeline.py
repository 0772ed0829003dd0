"""Five-stage pipeline that converts raw documents into training tokens.

Each stage is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back by the next, so
losing an executor only recomputes part of one stage. Every stage processes texts of any length
without truncation and returns empty output for empty input. All stages except the last preserve
row contents, including extra columns regardless of their names. Command-line usage::

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py INPUTS OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.llm import bpe
from lessonlens.llm.exact_dedup import drop_exact_duplicates
from lessonlens.llm.jaccard_join import drop_near_duplicates
from lessonlens.llm.language import keep_known_languages, learn_profiles
from lessonlens.llm.mixing import mix_sources
from lessonlens.llm.queries import MAX_EPOCHS, load_default_vocabulary
from lessonlens.llm.tables import pack_rows, read_table, stage, unpack_rows
from lessonlens.llm.texts import text_or_empty
from lessonlens.operators.frames import ensure_min_partitions
from lessonlens.session import build_session


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose text matches none of the languages labelled in the corpus.

    Texts that are null or contain no letters are also dropped. Rows with a null ``lang`` are
    classified by their text like any other row, and duplicate rows are preserved.
    """
    docs = ensure_min_partitions(docs)
    return keep_known_languages(docs, learn_profiles(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the first in each group.

    Null text is treated as empty, null IDs sort last, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the first in each cluster.

    Documents are matched on five-word shingles with a Jaccard similarity threshold of 0.8. Rows
    with no words or a null ID never match and are retained. Rows sharing an ID are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the corpus by downsampling large sources and upsampling small ones.

    A null source forms its own group, texts with no words are never sampled, and duplicate rows
    are sampled together.
    """
    packed_df = pack_rows(
        docs, **{name: F.col(name) for name in ("doc_id", "source", "text")}
    )
    return unpack_rows(mix_sources(packed_df, max_epochs=MAX_EPOCHS))


def bpe_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as BPE token IDs and flag whether they decode to the original text.

    Null text produces no tokens, duplicate rows are preserved, and extra columns are dropped.
    """
    return bpe.round_trip(
        ensure_min_partitions(docs), load_default_vocabulary()
    ).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded_text") == text_or_empty()).alias("round_trips"),
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("bpe_tokens", bpe_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in the ``sf_dir`` directory."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), stage_name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument("inputs", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokens")
    arguments = parser.parse_args()
    run(build_session(), arguments.inputs).write.parquet(arguments.output)
