"""Passage-level deduplication using Aho-Corasick automata.

1. Find repeated word windows by fingerprint. Merge consecutive windows into passages and read each
   passage's words from an earlier occurrence.
2. Split the documents into shards. Each shard builds an automaton from only the candidate passages
   for its own documents, so automaton size does not grow with the corpus.
3. Scan each full document once with its shard's automaton to locate every exact word-level match.
   Only these matches are removed, so a fingerprint collision alone never removes text.
"""

from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessonlens.llm.tables import pack_rows, stage, unpack_rows
from lessonlens.llm.texts import (
    WORD_PATTERN,
    Words,
    map_slices,
    text_or_empty,
    word_spans,
)
from lessonlens.llm.window_census import recurring_windows
from lessonlens.operators.skew import join_lookup

# Source documents are read in segments of this many windows, which also caps passage length.
_SEGMENT = 256

_SHARD_BYTES = 1 << 20

# Each word is encoded as two characters from disjoint ranges, so a match cannot start mid-word.
_WORD_WIDTH = 2

_CLEANED_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 20, bucket_bytes: int = 6 << 20
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that has an earlier occurrence.

    An occurrence is earlier if it has a smaller ``doc_id`` or starts earlier in the same document.
    Windows are matched against the original input. Each removed word's trailing whitespace is also
    removed, and all other text is preserved. Adds ``n_words``, ``n_removed`` and ``removed_spans``
    (``start`` and ``end`` word offsets), replacing columns with those names and keeping the rest.

    All input rows are returned. Null text stays null and has zero words. Rows with a null ID are
    excluded from matching and left unchanged. Duplicate rows do not count as earlier occurrences
    of each other and get the same result. ``bucket_bytes`` limits task memory without affecting
    the output.
    """
    if window < 1:
        raise ValueError("window must be positive")
    doc_id = F.col("doc_id").cast("long")
    texts = docs.filter(doc_id.isNotNull()).select(
        doc_id, text_or_empty().alias("text")
    )
    ranges = stage(
        _merge_repeated_windows(recurring_windows(texts, window, bucket_bytes)),
        "places",
    )
    passages = stage(_read_passages(ranges, texts, window), "passages")

    text = text_or_empty("row.text")
    cleaned = map_slices(
        _clean_shard,
        F.struct("doc_id", text.alias("text"), "passages"),
        _CLEANED_TYPE,
        limit=_SHARD_BYTES,
        sizes=F.octet_length(text) + F.zeroifnull("passage_bytes"),
    )
    joined = pack_rows(docs, doc_id=doc_id).join(passages, "doc_id", "left")
    output_columns = {
        field.name: F.col("cleaned")[field.name] for field in _CLEANED_TYPE
    }
    output_columns["text"] = F.coalesce(output_columns["text"], "row.text")
    return unpack_rows(joined.withColumn("cleaned", cleaned), **output_columns)


def _merge_repeated_windows(repeats: DataFrame) -> DataFrame:
    """Merge windows that are consecutive in both document and source into runs, per segment."""
    keys = ["doc_id", "source_id", "segment", "shift"]
    window_spec = Window.partitionBy(*keys).orderBy("offset")
    return (
        repeats.select(
            "doc_id",
            "source_id",
            F.expr(f"source_start div {_SEGMENT}").cast("int").alias("segment"),
            (F.col("start") - F.col("source_start")).alias("shift"),
            (F.col("source_start") % _SEGMENT).cast("int").alias("offset"),
        )
        .withColumn("run", F.col("offset") - F.dense_rank().over(window_spec))
        .groupBy(*keys, "run")
        .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
        .drop("shift", "run")
        .distinct()
    )


def _read_passages(wanted: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Collect the candidate ``passages`` for each ``doc_id``, with their source positions."""
    sources = wanted.groupBy("source_id").agg(
        F.collect_set("segment").alias("segments")
    )
    segment_start = F.col("segment") * _SEGMENT
    segments = (
        texts.toDF("source_id", "text")
        .join(sources, "source_id")
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
        .select("source_id", "words", F.explode("segments").alias("segment"))
        .withColumn("words", F.slice("words", segment_start + 1, _SEGMENT + window - 1))
        .withColumn("words", F.array_join("words", " "))
    )
    first = F.col("first")
    words = F.slice(F.split("words", " "), first + 1, F.col("last") - first + window)
    passage = F.struct(
        "source_id", (segment_start + first).alias("source_start"), "words"
    )
    return (
        join_lookup(wanted, segments, ["source_id", "segment"])
        .withColumn("words", F.array_join(words, " "))
        .groupBy("doc_id")
        .agg(
            F.collect_list(passage).alias("passages"),
            F.sum(F.octet_length("words")).alias("passage_bytes"),
        )
    )


def _clean_shard(shard: pa.StructArray) -> pa.Array:
    ids, texts, passage_lists = shard.flatten()
    source_ids, source_starts, passages = passage_lists.flatten().flatten()
    encoded = list(_encode_words(Words.of(pa.concat_arrays([texts, passages]))))

    automaton = ahocorasick.Automaton()
    positions = zip(source_ids.to_pylist(), source_starts.to_pylist())
    # Insert in reverse order so the earliest occurrence of a passage overwrites the others.
    for source_pos, passage in sorted(
        set(zip(positions, encoded[len(texts) :])), reverse=True
    ):
        automaton.add_word(passage, (source_pos, len(passage) // _WORD_WIDTH))
    automaton.make_automaton()

    results = []
    for doc_id, text, words in zip(ids.to_pylist(), texts, encoded):
        should_search = doc_id is not None and len(automaton)
        spans = _find_repeated_spans(automaton, doc_id, words) if should_search else []
        cleaned_text = _remove_spans(text.as_py(), spans) if spans else None
        n_removed = sum(end - start for start, end in spans)
        results.append((cleaned_text, len(words) // _WORD_WIDTH, n_removed, spans))
    return pa.array(results, _CLEANED_TYPE)


def _encode_words(words: Words) -> Iterator[str]:
    """Encode each text as a string with two characters per word."""
    high, low = np.divmod(words.codes, 0x100)
    encoded = np.column_stack([high + 0x10000, low + 0x100]).tobytes().decode("utf-32")
    return (
        encoded[start:end]
        for start, end in pairwise((words.bounds * _WORD_WIDTH).tolist())
    )


def _find_repeated_spans(
    automaton: ahocorasick.Automaton, doc_id: int, words: str
) -> list[tuple[int, int]]:
    """Return merged spans of passages that occur earlier. Matches are ordered by end offset."""
    spans = []
    for end_index, (source_pos, length) in automaton.iter(words):
        end = (end_index + 1) // _WORD_WIDTH
        start = end - length
        if source_pos < (doc_id, start):
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))
    return spans


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    data = text.encode()
    starts = np.append(word_spans(np.frombuffer(data, np.uint8))[:, 0], len(data))
    offsets = [0, *starts[np.ravel(spans)], len(data)]
    return b"".join(
        data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    ).decode()
