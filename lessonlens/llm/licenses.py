"""Detect license texts and notices in documents, even if reworded, rewrapped or commented out.

Each template's word trigram fingerprints are winnowed (Schleimer, Wilkerson and Aiken, 2003) into
an inverted index. Index hits give a document's candidate templates and positions, which are then
verified by banded local alignment. Words are runs of letters and digits, with A-Z lowercased.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.llm.license_templates import TEMPLATES, Template
from lessonlens.llm.tables import pack_rows, unpack_rows
from lessonlens.llm.texts import (
    Words,
    lengths_to_offsets,
    from_utf8_bytes,
    map_slices,
    concat_ranges,
    text_or_empty,
    to_utf8_bytes,
    window_hashes,
    word_spans,
)

_NGRAM_SIZE = 3

# Keep one fingerprint per window of four, so any six consecutive matching words guarantee a hit.
_WINNOW_WINDOW = 4

# A candidate must match at least 1/_CANDIDATE_STEP of its template's fingerprints.
_CANDIDATE_STEP = 10

# Score for a matching word; a substitution, insertion or deletion costs 1.
_MATCH_SCORE = 2

# Maximum distance, in words, that an alignment may deviate from its seed hits.
_MAX_BAND_WIDTH = 100

_FILTER_SLOTS = 1 << 20
_SLICE_BYTES = 2 << 20

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "kind": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


class Alignment(NamedTuple):
    """A local alignment result: score, number of matched words and word span in the text."""

    score: int
    matched: int
    start: int
    end: int


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Scan the full ``text`` and add its template ``matches`` and their distinct ``licenses``.

    Each match holds the template's ``license`` and ``kind``, its ``coverage`` (the fraction of
    template words matched, at least ``min_coverage``), and ``start`` and ``end`` offsets in code
    points. Matches are sorted by position. Overlaps are resolved by highest alignment score, then
    highest coverage, then template order.

    Null or empty texts have no matches. No shuffle is needed, and duplicate rows are preserved.
    Existing ``matches`` and ``licenses`` columns are overwritten; all other columns are kept.
    """
    index = _TemplateIndex(templates, min_coverage)
    matches = map_slices(index.scan, text_or_empty(), _MATCHES_TYPE, limit=_SLICE_BYTES)
    licenses = F.array_sort(F.array_distinct("matches.license"))
    return unpack_rows(
        pack_rows(docs_df, matches=matches), licenses=licenses, matches=F.col("matches")
    )


def winnow(fingerprints: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the minimum fingerprint in each sliding window."""
    windows = sliding_window_view(fingerprints, window_size)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def align(template: np.ndarray, words: np.ndarray, low: int, high: int) -> Alignment:
    """Return the best banded local alignment (Smith-Waterman) of ``template`` against ``words``.

    Template word ``i`` may align with words ``i + low`` to ``i + high``. The score matrix has one
    row per template word and one column per diagonal, so the cost is template length times band
    width, regardless of text length.
    """
    columns = np.arange(high - low + 1)
    positions = np.arange(len(template))[:, None] + low + columns
    in_bounds = (positions >= 0) & (positions < len(words))
    is_match = in_bounds & (words.take(positions, mode="clip") == template[:, None])
    match_scores = np.where(is_match, _MATCH_SCORE, -1)
    scores = np.zeros((len(template) + 1, len(columns) + 1), np.int64)
    for match_row, (prev_row, row) in zip(match_scores, pairwise(scores)):
        best = np.maximum(np.maximum(prev_row[:-1] + match_row, prev_row[1:] - 1), 0)
        row[:-1] = np.maximum.accumulate(best + columns) - columns

    row, column = np.unravel_index(scores.argmax(), scores.shape)
    matched_positions = []
    while (score := scores[row, column]) > 0:
        if score == scores[row - 1, column] + match_scores[row - 1, column]:
            row -= 1
            matched_positions += (
                [int(positions[row, column])] if is_match[row, column] else []
            )
        elif score == scores[row - 1, column + 1] - 1:
            row, column = row - 1, column + 1
        else:
            column -= 1
    span = (
        (matched_positions[-1], matched_positions[0] + 1)
        if matched_positions
        else (0, 0)
    )
    return Alignment(int(scores.max()), len(matched_positions), *span)


class _CompiledTemplate:
    """A template compiled to word hashes, winnowed fingerprints and required phrases."""

    def __init__(self, template: Template):
        self.template = template
        self.words = _word_hashes(template.wording)
        ngrams = window_hashes(self.words, _NGRAM_SIZE)
        if not len(ngrams):
            raise ValueError(
                f"A template of {template.license} has fewer than {_NGRAM_SIZE} words"
            )
        # Keep all fingerprints of a short notice, since one changed word would invalidate most.
        self.places = winnow(ngrams, min(_WINNOW_WINDOW, len(ngrams) // 8 + 1))
        self.fingerprints = ngrams[self.places]
        self.band = min(max(2, len(self.words) // 5), _MAX_BAND_WIDTH)
        required_phrases = re.findall(r"\{(.*?)\}", template.wording, re.DOTALL)
        self._phrases = [_word_hashes(phrase).tobytes() for phrase in required_phrases]

    def alignments(
        self, words: np.ndarray, diagonals: list[int]
    ) -> Iterator[Alignment]:
        """Yield alignments around clusters of sorted ``diagonals`` (candidate start offsets)."""
        start = 0
        for stop in range(1, len(diagonals) + 1):
            if (
                stop < len(diagonals)
                and diagonals[stop] - diagonals[start] <= self.band
            ):
                continue
            low = diagonals[start] - self.band
            high = diagonals[stop - 1] + self.band
            has_enough_hits = (stop - start) * _CANDIDATE_STEP >= len(self.places)
            start = stop
            if has_enough_hits and self._has_phrases(
                words[max(low, 0) : high + len(self.words)]
            ):
                alignment = align(self.words, words, low, high)
                if self._has_phrases(words[alignment.start : alignment.end]):
                    yield alignment

    def _has_phrases(self, words: np.ndarray) -> bool:
        return all(map(words.tobytes().__contains__, self._phrases))


class _TemplateIndex:
    """Inverted index from winnowed fingerprints to the templates and positions they occur at."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        if not templates:
            raise ValueError("There must be at least one template")
        self._min_coverage = min_coverage
        self._wordings = [_CompiledTemplate(template) for template in templates]
        postings = sorted(
            (fingerprint, template_idx, position)
            for template_idx, compiled in enumerate(self._wordings)
            for fingerprint, position in zip(compiled.fingerprints, compiled.places)
        )
        self._fingerprints, self._numbers, self._places = map(np.array, zip(*postings))
        self._maybe = np.zeros(_FILTER_SLOTS, bool)
        self._maybe[self._fingerprints % _FILTER_SLOTS] = True

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the template matches for each text."""
        data, offsets = to_utf8_bytes(texts)
        normalized = _normalize_bytes(data)
        words = Words.of(from_utf8_bytes(normalized, offsets))
        hashes = words.hashes()
        matches = [[] for _ in range(len(texts))]
        for text_idx, hits in groupby(self._hits(hashes, words.bounds), itemgetter(0)):
            selected = self._choose(
                hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]], hits
            )
            text_slice = slice(offsets[text_idx], offsets[text_idx + 1])
            # Every byte except UTF-8 continuation bytes (10xxxxxx) starts a code point.
            spans = lengths_to_offsets(data[text_slice] >> 6 != 2)[
                word_spans(normalized[text_slice])
            ]
            matches[text_idx] = [
                (
                    template.license,
                    template.kind,
                    coverage,
                    spans[start, 0],
                    spans[end - 1, 1],
                )
                for start, end, coverage, template in sorted(selected)
            ]
        return pa.array(matches, _MATCHES_TYPE)

    def _hits(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (text index, template index, candidate start offsets) for each pair with hits."""
        ngrams = window_hashes(hashes, _NGRAM_SIZE)
        candidates = np.flatnonzero(self._maybe[ngrams & (_FILTER_SLOTS - 1)])
        for text_idx, (start, stop) in enumerate(
            pairwise(candidates.searchsorted(offsets).tolist())
        ):
            if start == stop:
                continue
            positions = candidates[start:stop]
            low = self._fingerprints.searchsorted(ngrams[positions])
            counts = (
                self._fingerprints.searchsorted(ngrams[positions], side="right") - low
            )
            if not counts.any():
                continue
            postings = concat_ranges(low, counts)
            diagonals = (
                np.repeat(positions, counts)
                - offsets[text_idx]
                - self._places[postings]
            )
            hits = sorted(zip(self._numbers[postings].tolist(), diagonals.tolist()))
            for template_idx, template_hits in groupby(hits, itemgetter(0)):
                yield text_idx, template_idx, [
                    diagonal for _, diagonal in template_hits
                ]

    def _choose(
        self, words: np.ndarray, hits: Iterator[tuple[int, int, list[int]]]
    ) -> Iterator[tuple[int, int, float, Template]]:
        """Greedily select the highest-scoring non-overlapping alignments."""
        ranked = sorted(
            (-alignment.score, -coverage, template_idx, alignment.start, alignment.end)
            for _, template_idx, diagonals in hits
            for alignment in self._wordings[template_idx].alignments(words, diagonals)
            if (coverage := alignment.matched / len(self._wordings[template_idx].words))
            >= self._min_coverage
        )
        is_covered = np.zeros(len(words), bool)
        for _, coverage, template_idx, start, end in ranked:
            if not is_covered[start:end].any():
                is_covered[start:end] = True
                yield start, end, -coverage, self._wordings[template_idx].template


def _word_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return Words.of(
        from_utf8_bytes(_normalize_bytes(data), np.array([0, len(data)]))
    ).hashes()


def _normalize_bytes(data: np.ndarray) -> np.ndarray:
    """Lowercase A-Z and replace punctuation with spaces in UTF-8 data, preserving byte offsets."""
    table = bytes(
        b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
    ).lower()
    normalized = np.frombuffer(bytearray(data).translate(table), np.uint8)
    # Lead bytes for U+0080 to U+00BF and U+2000 to U+2FFF: symbols, spaces, dashes and quotes.
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        normalized[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = 0x20
    return normalized
