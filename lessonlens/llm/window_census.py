"""Fingerprint-based detection of repeated word windows (n-grams) across a corpus.

There is one window per word, so windows are shuffled as packed binary payloads rather than rows.
Fingerprints are hash-partitioned into buckets of bounded size, and each bucket maps duplicates to
earlier occurrences.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.llm.texts import Words, run_starts, slice_by_weight, window_hashes
from lessonlens.operators.frames import shuffle_partitions

_SLICE_BYTES = 3 << 20

# Typical text has about one window per six bytes; the worst case is one per two.
_BYTES_PER_WINDOW = 6


class _Windows(NamedTuple):
    """Window occurrences stored as parallel arrays."""

    fingerprint: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray

    def take(self, indices: np.ndarray) -> "_Windows":
        return _Windows(*(column[indices] for column in self))

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of duplicate fingerprints and of each one's first occurrence."""
        order = self.fingerprint.argsort()
        is_first = run_starts(self.fingerprint[order])
        recurring = order[~(is_first & np.append(is_first[1:], True))]
        recurring = recurring[np.lexsort(self.take(recurring)[::-1])]
        is_first = run_starts(self.fingerprint[recurring])
        return (
            recurring[~is_first],
            recurring[is_first][np.cumsum(is_first) - 1][~is_first],
        )

    def pack(self) -> tuple[bytes, bytes]:
        deltas = np.diff(np.concatenate([self.doc_id, self.start]), prepend=0)
        return self.fingerprint.tobytes(), pa.compress(deltas, "zstd", asbytes=True)

    @classmethod
    def unpack(cls, fingerprints: bytes, positions: bytes) -> "_Windows":
        deltas = np.frombuffer(
            pa.decompress(positions, 2 * len(fingerprints), "zstd"), np.int64
        )
        return cls(
            np.frombuffer(fingerprints, np.uint64), *np.cumsum(deltas).reshape(2, -1)
        )


def recurring_windows(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Find windows whose fingerprint occurs earlier, given rows of ``doc_id`` and ``text``.

    Returns each window's ``doc_id`` and ``start`` word offset, plus the ``source_id`` and
    ``source_start`` of one earlier occurrence. Each task processes one bucket, which holds the
    windows of about ``bucket_bytes`` of text.
    """
    n_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    n_buckets = max(
        2, shuffle_partitions(texts.sparkSession), math.ceil(n_bytes / bucket_bytes)
    )

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_weight(
                pc.binary_length(batch["text"]).to_numpy(), _SLICE_BYTES
            ):
                yield from _bucket_windows(batch[chunk], window, n_buckets)

    def match_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _match_bucket(batches, bucket_bytes // _BYTES_PER_WINDOW)

    # Sort so that a retried task produces the same slices and emits the same payloads.
    return (
        texts.sortWithinPartitions("doc_id", "text")
        .mapInArrow(emit_windows, "bucket int, fingerprints binary, places binary")
        .repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            match_windows, "doc_id long, start long, source_id long, source_start long"
        )
    )


def _bucket_windows(
    docs: pa.RecordBatch, window: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Assign a slice's windows to buckets, salting duplicates to avoid skew.

    Only a fingerprint's first occurrence in the slice goes to its base bucket. Later occurrences,
    plus a copy of the first, go to a bucket offset by a per-slice salt. This spreads a hot passage,
    such as one found in a third of all documents, across all buckets.
    """
    words = Words.of(docs["text"])
    rows, starts = words.windows(window)
    if not len(rows):
        return
    fingerprints = window_hashes(words.hashes(), window)[starts]
    windows = _Windows(
        fingerprints, docs["doc_id"].to_numpy()[rows], starts - words.bounds[rows]
    )

    duplicates, originals = windows.repeats()
    unsalted = np.delete(np.arange(len(rows)), duplicates)
    salted = np.flatnonzero(
        np.bincount(np.concatenate([duplicates, originals]), minlength=1)
    )
    salt = 1 + int(fingerprints.sum()) % (n_buckets - 1)
    base_bucket = fingerprints % np.uint64(n_buckets)
    bucket = np.concatenate(
        [base_bucket[unsalted], (base_bucket[salted] + salt) % n_buckets]
    )
    order = bucket.astype(np.min_scalar_type(n_buckets)).argsort(kind="stable")
    bucket = bucket[order]
    window_indices = np.concatenate([unsalted, salted])[order]

    offsets = np.flatnonzero(run_starts(bucket))
    payloads = [
        windows.take(indices).pack()
        for indices in np.split(window_indices, offsets[1:])
    ]
    columns = [pa.array(bucket[offsets], pa.int32()), *map(pa.array, zip(*payloads))]
    yield pa.record_batch(columns, ["bucket", "fingerprints", "places"])


def _match_bucket(
    batches: Iterator[pa.RecordBatch], max_pending: int
) -> Iterator[pa.RecordBatch]:
    """Find a bucket's duplicates in chunks, keeping one occurrence per fingerprint between them."""
    buffer, n_pending = [], 0
    for batch in batches:
        for payload in zip(batch["fingerprints"], batch["places"]):
            buffer.append(_Windows.unpack(*(value.as_py() for value in payload)))
            n_pending += len(buffer[-1].start)
            if n_pending > max_pending:
                yield _extract_repeats(buffer)
                n_pending = 0
    if n_pending:
        yield _extract_repeats(buffer)


def _extract_repeats(buffer: list[_Windows]) -> pa.RecordBatch:
    """Deduplicate ``buffer`` in place and return the duplicates with their source positions."""
    windows = _Windows(*map(np.concatenate, zip(*buffer)))
    buffer.clear()
    duplicates, originals = windows.repeats()
    buffer.append(_Windows(*(np.delete(column, duplicates) for column in windows)))
    columns = [*windows.take(duplicates)[1:], *windows.take(originals)[1:]]
    return pa.record_batch(columns, ["doc_id", "start", "source_id", "source_start"])
