"""Language identification using n-gram rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the top character n-grams of a text or language by descending frequency. The
out-of-place distance from a text to a language is the sum of the rank differences of the text's
n-grams. N-grams are one to three characters long, lowercased, and include word boundaries.
"""

import unicodedata
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonlens.llm.tables import pack_rows, unpack_rows, with_fields
from lessonlens.llm.texts import map_slices, run_starts, slice_by_weight, text_or_empty

UNDETERMINED = "und"

# Maps each language to its n-grams, most frequent first. A space marks a word boundary.
Profiles = Mapping[str, Sequence[str]]

_SPACE_CODE_POINT = ord(" ")
_CODE_POINT_BITS = 21
_LETTER_PLANES = 4
_COUNT_CHUNK_SIZE = 1 << 17
_SLICE_BYTES = 4 << 20


def learn_profiles(labelled_df: DataFrame, *, size: int = 1000) -> Profiles:
    """Return the ``size`` most frequent n-grams per ``lang``, counted over the full ``text``.

    Rows with a null in either column are ignored, and duplicate rows are each counted. Ties are
    broken by n-gram length (shortest first), then by code point. Counts are pre-aggregated before
    the shuffle, so a dominant language does not cause skew. Only the final profiles are collected
    to the driver.
    """
    fold_table = _folding()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in slice_by_weight(
                    pc.binary_length(texts).to_numpy(), _SLICE_BYTES
                ):
                    ngrams, counts = _count_ngrams(
                        " ".join(texts[chunk].to_pylist()), fold_table
                    )
                    langs = pa.repeat(lang, len(ngrams))
                    yield pa.record_batch(
                        {"lang": langs, "gram": ngrams, "count": counts}
                    )

    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    ranked_df = (
        labelled_df.filter(F.col("lang").isNotNull())
        .select(text_or_empty("lang").alias("lang"), text_or_empty().alias("text"))
        .mapInArrow(count_partition, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("lang", F.row_number().over(frequency_window).alias("rank"), "gram")
        .filter(F.col("rank") <= size)
    )
    profiles = {}
    for lang, _, ngram in sorted(ranked_df.collect()):
        profiles.setdefault(lang, []).append(_decode_ngram(ngram))
    return profiles


def identify_languages(
    docs_df: DataFrame, profiles: Profiles, *, size: int = 300
) -> DataFrame:
    """Add ``lang_pred``, the language closest to the ``size`` most frequent n-grams of ``text``.

    Also adds ``score``, which is 1 if all n-gram ranks match and 0 if the language profile contains
    none of the n-grams. Ties go to the language that sorts first. Texts that are null or contain no
    letters get ``und`` and a score of 0, as do all texts if ``profiles`` is empty.

    Each row is classified independently on its full text, so duplicate rows are preserved. Existing
    ``lang_pred`` and ``score`` columns are overwritten; all other columns are kept.
    """
    return with_fields(docs_df, _Classifier(profiles, size).column())


def keep_known_languages(
    docs_df: DataFrame, profiles: Profiles, *, min_score: float = 0.2, size: int = 300
) -> DataFrame:
    """Filter to rows whose ``text`` has letters and scores at least ``min_score`` in some language.

    Rows are returned unchanged. If ``profiles`` is empty, no language can be ruled out, so every
    text containing a letter is kept.
    """
    if not profiles:
        return docs_df.filter(text_or_empty().rlike(r"\p{L}"))
    classified_df = pack_rows(docs_df, verdict=_Classifier(profiles, size).column())
    score = F.col("verdict.score")
    return unpack_rows(classified_df.filter((score > 0) & (score >= min_score)))


class _Classifier:
    """Language classifier backed by a rank matrix: one row per n-gram, one column per language."""

    def __init__(self, profiles: Profiles, size: int):
        self._folding = _folding()
        self._size = size
        self._langs = sorted(profiles)
        self._penalty = max([size, *map(len, profiles.values())])
        encoded = [
            [_encode_ngram(ngram) for ngram in profiles[lang]] for lang in self._langs
        ]
        # Row 0 is the sentinel for unknown n-grams. The default rank always gets the full penalty.
        self._grams = np.array(sorted({0}.union(*encoded)))
        self._ranks = np.full(
            (len(self._grams), len(encoded)), 2 * self._penalty, np.int32
        )
        for lang_idx, ngrams in enumerate(encoded):
            self._ranks[np.searchsorted(self._grams, ngrams), lang_idx] = np.arange(
                len(ngrams)
            )

    def column(self) -> Column:
        return_type = "lang_pred string, score double"
        return map_slices(
            self._judge_all, text_or_empty(), return_type, limit=_SLICE_BYTES
        )

    def _judge_all(self, texts: pa.Array) -> pa.Array:
        prediction_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return pa.array(
            [self._judge(text) for text in texts.to_pylist()], prediction_type
        )

    def _judge(self, text: str) -> tuple[str, float]:
        if not self._langs or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = _count_ngrams(text, self._folding)
        profile = ngrams[np.argsort(-counts, kind="stable")[: self._size]]
        rows = np.searchsorted(self._grams, profile, side="right") - 1
        rows[self._grams[rows] != profile] = 0
        rank_diffs = np.abs(self._ranks[rows].T - np.arange(len(profile)))
        distances = np.minimum(rank_diffs, self._penalty).sum(axis=1)
        nearest_idx = distances.argmin()
        return self._langs[nearest_idx], 1 - distances[nearest_idx] / (
            len(profile) * self._penalty
        )


def _folding() -> np.ndarray:
    """Build a code point lookup: lowercase for letters and combining marks, otherwise a space."""
    characters = map(chr, range(_LETTER_PLANES << 16))
    folded = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    )
    return _code_points("".join(folded))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def _count_ngrams(text: str, fold_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of the full text, integer-encoded and sorted, with counts."""
    padded = f" {text}  "
    ngrams, counts = _count_chunk_ngrams(padded[: _COUNT_CHUNK_SIZE + 2], fold_table)
    for start in range(_COUNT_CHUNK_SIZE, len(text) + 1, _COUNT_CHUNK_SIZE):
        chunk_ngrams, chunk_counts = _count_chunk_ngrams(
            padded[start : start + _COUNT_CHUNK_SIZE + 2], fold_table
        )
        ngrams, inverse = np.unique(
            np.concatenate([ngrams, chunk_ngrams]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, chunk_counts])).astype(
            np.int64
        )
    return ngrams, counts


def _count_chunk_ngrams(
    chunk: str, fold_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start before the last two characters of the chunk."""
    code_points = fold_table.take(_code_points(chunk), mode="clip").astype(np.int64)
    is_letter = code_points != _SPACE_CODE_POINT
    unigrams = code_points[:-2]
    bigrams = unigrams << _CODE_POINT_BITS | code_points[1:-1]
    trigrams = bigrams << _CODE_POINT_BITS | code_points[2:]
    # Zero out n-grams that fall between words or span two words, then drop them after sorting.
    masked = [
        unigrams * is_letter[:-2],
        bigrams * (is_letter[:-2] | is_letter[1:-1]),
        trigrams * is_letter[1:-1],
    ]
    ngrams = np.sort(np.concatenate(masked))
    ngrams = ngrams[np.searchsorted(ngrams, 1) :]
    starts = np.flatnonzero(run_starts(ngrams))
    return ngrams[starts], np.diff(starts, append=len(ngrams))


def _encode_ngram(ngram: str) -> int:
    return sum(ord(c) << _CODE_POINT_BITS * i for i, c in enumerate(reversed(ngram)))


def _decode_ngram(encoded: int) -> str:
    prefix, code_point = divmod(encoded, 1 << _CODE_POINT_BITS)
    return (_decode_ngram(prefix) if prefix else "") + chr(code_point)
