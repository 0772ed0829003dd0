"""Queries that run each operator on a full input table with its standard parameters."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.llm import bpe
from lessonlens.llm.chat import format_conversations
from lessonlens.llm.exact_dedup import find_exact_duplicates, sha256
from lessonlens.llm.html_text import extract_main_text
from lessonlens.llm.jaccard_join import find_similar_documents
from lessonlens.llm.language import identify_languages, learn_profiles
from lessonlens.llm.licenses import scan_licenses
from lessonlens.llm.mixing import mix_sources
from lessonlens.llm.prefix_forest import find_nearest_neighbours
from lessonlens.llm.repeated_passages import remove_repeated_passages
from lessonlens.llm.tables import read_table
from lessonlens.llm.texts import collapse_whitespace, text_or_empty
from lessonlens.operators.frames import ensure_min_partitions

# Sources are balanced as evenly as possible without any source exceeding this many epochs.
MAX_EPOCHS = 1.25


def load_default_vocabulary(directory: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level BPE vocabulary from ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_file(os.path.join(directory, "byte_bpe_50k.json"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = ensure_min_partitions(read_table(spark, data_dir, "pages"))
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.85 on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_similar_documents(docs, shingle_words=4, threshold=0.85)


def unrepeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word windows and return word counts and a hash of the remaining words."""
    cleaned = remove_repeated_passages(_read_documents(spark, data_dir), window=20)
    normalized = F.trim(collapse_whitespace(text_or_empty()))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha256(normalized).alias("kept_sha256")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license texts and notices in each document, with their coverage and spans."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("matches").cast("long").alias("n_matches"),
        F.array_join("licenses", ",").alias("licenses"),
        F.array_max("matches.coverage").alias("best_coverage"),
        "matches",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample documents to balance the sources, using the corpus word count as the budget."""
    return mix_sources(read_table(spark, data_dir, "documents"), max_epochs=MAX_EPOCHS)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token IDs and decoded text."""
    tokens = bpe.round_trip(
        _read_documents(spark, data_dir), load_default_vocabulary(tokenizer_dir)
    )
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha256(joined_ids).alias("ids_sha256"),
        sha256(F.col("decoded_text")).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same whitespace-normalized text."""
    duplicates = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return duplicates.withColumnRenamed("digest", "text_sha256")


def conversation_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with its loss spans and attachments."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest embeddings for each query vector whose ID is a multiple of 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 20 == 0), embeddings, k=20
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _read_documents(spark, data_dir).withColumn("held_out", held_out)
    profiles = learn_profiles(docs.filter(~F.col("held_out")))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))
