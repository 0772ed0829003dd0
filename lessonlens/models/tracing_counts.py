"""Exact likelihoods and expected counts of answer sequences, from mergeable span statistics.

A span of answers multiplies the (known, unknown) state vector by a 2x2 matrix. Eight more matrices
weight every state path through the span by its count of each event type, and follow the product
rule when two spans are merged (Eisner's expectation semiring, 2002). Merging is associative, so a
sequence can be split anywhere and still give the result of a single forward-backward pass.
"""

from collections.abc import Iterator

import numpy as np

# Span layout: nine 2x2 matrices, then the log of the scale factor used to avoid underflow.
SPAN_STATS_SIZE = 37

# Sequence totals layout: expected event counts per rate, expected non-event counts per rate, then
# the log-likelihood.
TOTALS_SIZE = 11

_KNOWN, _UNKNOWN = 0, 1


class PairwiseMergePlan:
    """A tree reduction plan that merges adjacent spans until each sequence is a single span.

    ``symbols`` holds the concatenated span ids of all sequences. Duplicate pairs are merged once.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, num_symbols: int):
        self._levels = []
        while (lengths > 1).any():
            positions = np.arange(len(symbols)) - np.repeat(
                np.cumsum(lengths) - lengths, lengths
            )
            left = np.flatnonzero(positions % 2 == 0)
            is_paired = np.append(positions[1:], 0)[left] > 0
            pair_keys = (
                symbols[left[is_paired]] * num_symbols + symbols[left[is_paired] + 1]
            )
            unique_keys, pair_idx = np.unique(pair_keys, return_inverse=True)
            self._levels.append(np.divmod(unique_keys, num_symbols))
            symbols = symbols[left]
            lengths = (lengths + 1) // 2
            symbols[is_paired] = num_symbols + pair_idx
            num_symbols += len(unique_keys)
        self._wholes, self._size = symbols, num_symbols

    def join(self, spans: np.ndarray) -> np.ndarray:
        """Merge each sequence into one span, given one column of span statistics per symbol."""
        table = np.empty((SPAN_STATS_SIZE, self._size))
        offset = spans.shape[1]
        table[:, :offset] = spans
        for left, right in self._levels:
            merged = _compose_spans(table.take(left, axis=1), table.take(right, axis=1))
            table[:, offset : offset + len(left)] = merged
            offset += len(left)
        return table.take(self._wholes, axis=1)


def answer_span_stats(rates: np.ndarray) -> np.ndarray:
    """Return span statistics for one incorrect and one correct answer per column of ``rates``."""
    _, learn, forget, guess, slip = np.repeat(rates, 2, axis=1)
    is_correct = np.arange(len(learn)) % 2
    emission = np.array([np.abs(is_correct - slip), np.abs(1 - is_correct - guess)])
    step_matrix = np.array([[1 - forget, learn], [forget, 1 - learn]]) * emission
    matrices = np.array(
        [step_matrix, *(step_matrix * mask for mask in _event_masks(is_correct))]
    )
    return np.vstack(
        [matrices.reshape(SPAN_STATS_SIZE - 1, -1), np.zeros(len(is_correct))]
    )


def sequence_totals(spans: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Compute each complete sequence's totals, given its initial mastery probability ``prior``."""
    path_weights = (_matrices(spans) * np.array([prior, 1 - prior])).sum(axis=1)
    likelihood = path_weights[0].sum(axis=0)
    known, unknown = path_weights[0] / likelihood
    events, non_events = np.split(path_weights[1:].sum(axis=1) / likelihood, 2)
    return np.vstack(
        [known, events, unknown, non_events, np.log(likelihood) + spans[-1]]
    )


def _event_masks(is_correct: np.ndarray) -> Iterator[np.ndarray]:
    """Yield masks for learn, forget, guess and slip, then for where each could occur but doesn't."""
    to_state, from_state = np.indices((2, 2))[..., None]
    for occurs in (True, False):
        yield (from_state == _UNKNOWN) & ((to_state == _KNOWN) == occurs)
        yield (from_state == _KNOWN) & ((to_state == _UNKNOWN) == occurs)
        yield (from_state == _UNKNOWN) & (is_correct == occurs)
        yield (from_state == _KNOWN) & (is_correct != occurs)


def _matrices(spans: np.ndarray) -> np.ndarray:
    return spans[:-1].reshape(9, 2, 2, spans.shape[1])


def _compose_spans(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left_matrices = _matrices(left)
    right_matrices = _matrices(right)
    merged = np.einsum("ijn,ejkn->eikn", right_matrices[0], left_matrices)
    merged[1:] += np.einsum("eijn,jkn->eikn", right_matrices[1:], left_matrices[0])
    scale = merged[0].sum(axis=(0, 1))
    scaled = merged.reshape(SPAN_STATS_SIZE - 1, -1) / scale
    return np.vstack([scaled, left[-1] + right[-1] + np.log(scale)])
