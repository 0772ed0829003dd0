"""Vectorized text utilities: size-bounded batching, word tokenization and fingerprinting."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Matches only whitespace that is not already a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

# Odd 64-bit multipliers with well-distributed bits, as in the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def text_or_empty(column: str | Column = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace in ``text`` with a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def map_slices(
    kernel: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str | pa.DataType,
    *,
    limit: int,
    sizes: Column | None = None,
) -> Column:
    """Apply ``kernel`` to slices of a column to bound its memory usage.

    The ``sizes`` of the values in a slice (text byte lengths by default) sum to at most ``limit``.
    An oversized value gets its own slice and is never split.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            items, *explicit_sizes = batch.flatten()
            weights = explicit_sizes[0] if explicit_sizes else pc.binary_length(items)
            for chunk in slice_by_weight(weights.to_numpy(), limit):
                yield kernel(items[chunk])

    return_type = (
        return_type if isinstance(return_type, str) else from_arrow_type(return_type)
    )
    fields = [values.alias("value")] + ([] if sizes is None else [sizes.alias("size")])
    # Mark the UDF nondeterministic so the optimizer cannot inline it in filters and run it twice.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()(
        F.struct(*fields)
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight <= ``limit``; an oversized item gets its own."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, side="right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the offsets that delimit them."""
    texts = pa.concat_arrays([texts])
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]], offsets


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 ``data`` delimited by ``offsets``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def word_spans(data: np.ndarray) -> np.ndarray:
    """Return the start and end byte offsets of each word in a single text."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    return np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch; text ``i`` has ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split ``texts`` into words. The input must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        non_empty = pc.binary_length(tokens.values).to_numpy() > 0
        words = tokens.values.filter(non_empty).dictionary_encode()
        bounds = lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()]
        return cls(words.dictionary, words.indices.to_numpy(), bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        distinct = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashes[self.codes]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and ``codes`` offset of each ``length``-word window in a text."""
        counts = np.maximum(np.diff(self.bounds) - length + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint each sliding window of ``length`` hashes using recursive doubling."""
    if length <= 1:
        return hashes
    half = length // 2
    half_hashes = window_hashes(hashes, half)
    combined = _combine_hashes(half_hashes[:-half], half_hashes[half:])
    return (
        _combine_hashes(combined[:-1], hashes[length - 1 :]) if length % 2 else combined
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed += right
    mixed ^= mixed >> 32
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> 29
    return mixed
