"""In-memory Jaccard distance, Voronoi partitioning and recursive similarity join for one task.

Each set is assigned to the *home* region of its nearest pivot and replicated as a *guest* to every
higher-numbered region that the triangle inequality cannot prune. Each split shifts one bit into the
set's guest bitmask. Two sets are compared only if they were never both guests at the same split,
so each link (a pair that meets the similarity threshold) is found exactly once.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIVOTS = 32

# Split only if doing so leaves at most this fraction of the pairwise comparisons.
MAX_SPLIT_SHARE = 0.75

_LEAF_SETS = 8
_LAST_GUEST_BIT = 1 << 62

# Tolerance added to distance bounds so rounding errors can add a guest but never drop one.
_EPSILON = 1e-9


class SetSpace:
    """Non-empty sets stored as bitsets over the elements that occur in at least two sets."""

    def __init__(self, sets: pa.ListArray, threshold: Fraction):
        self._threshold = threshold
        self._sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
        elements = sets.flatten().dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(elements) > 1
        shared_mask = is_shared[elements]
        rows = np.repeat(np.arange(len(sets)), self._sizes)[shared_mask]
        words, bits = np.divmod((np.cumsum(is_shared) - 1)[elements[shared_mask]], 64)
        width = is_shared.sum() // 64 + 1
        self._bits = np.zeros((len(sets), width), np.uint64)
        np.add.at(
            self._bits.reshape(-1), rows * width + words, 1 << bits.astype(np.uint64)
        )

    def distances(self, row: int, others: np.ndarray) -> np.ndarray:
        """Return the Jaccard distance from the set at ``row`` to each of ``others``."""
        intersection, union = self._overlap(row, others)
        return 1 - intersection / union

    def similar(self, row: int, others: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Flag ``others`` with similarity to ``row`` >= ``threshold``, using exact arithmetic."""
        intersection, union = self._overlap(row, others)
        return intersection * threshold.denominator >= union * threshold.numerator

    def reachable(self, start: int, rows: np.ndarray) -> np.ndarray:
        """Flag ``rows`` reachable from ``start`` via links among them, never revisiting a row."""
        visited = np.zeros(len(rows), bool)
        stack = [start]
        while stack and not visited.all():
            unvisited = np.flatnonzero(~visited)
            neighbours = unvisited[
                self.similar(stack.pop(), rows[unvisited], self._threshold)
            ]
            visited[neighbours] = True
            stack += rows[neighbours].tolist()
        return visited

    def regions(
        self, rows: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's home region and a row-by-region membership matrix.

        Well-separated ``candidates`` are selected as pivots. Sets beyond the cutoff distance from
        every pivot form a final outlier region, whose virtual pivot is at that distance from all
        sets.
        """
        radius = float(1 - self._threshold)
        cutoff = 1 - 2 * radius
        pivots = candidates[:1]
        for candidate in candidates[1:]:
            if self.distances(candidate, pivots).min() > min(4 * radius, cutoff):
                pivots = np.append(pivots, candidate)
        pivot_distances = [self.distances(pivot, rows) for pivot in pivots]
        distances = np.column_stack([*pivot_distances, np.full(len(rows), cutoff)])
        home = distances.argmin(axis=1)
        min_distance = distances.min(axis=1)

        # The distances from two linked sets to any pivot differ by at most the radius.
        max_distance = np.minimum(min_distance + 2 * radius, cutoff + radius) + _EPSILON
        in_region = distances <= max_distance[:, None]
        in_region[:, -1] = min_distance + radius + _EPSILON >= cutoff
        return home, in_region & (np.arange(distances.shape[1]) >= home[:, None])

    def links(self, guest_bits: np.ndarray) -> np.ndarray:
        """Return the symmetric adjacency matrix of all sets, given their guest bitmasks."""
        adjacency = np.zeros((len(guest_bits), len(guest_bits)), bool)
        self._join(np.arange(len(guest_bits)), guest_bits, adjacency)
        return adjacency | adjacency.T

    def _join(
        self, rows: np.ndarray, guest_bits: np.ndarray, adjacency: np.ndarray
    ) -> None:
        if len(rows) < 2 or np.bitwise_and.reduce(guest_bits):
            return
        if len(rows) > _LEAF_SETS and guest_bits.max() < _LAST_GUEST_BIT:
            home, in_region = self.regions(rows, rows[:: max(4, len(rows) // PIVOTS)])
            if (in_region.sum(axis=0) ** 2).sum() <= MAX_SPLIT_SHARE * len(rows) ** 2:
                for region, mask in enumerate(in_region.T):
                    self._join(
                        rows[mask],
                        (guest_bits << 1 | (home != region))[mask],
                        adjacency,
                    )
                return
        for i, row in enumerate(rows[:-1]):
            others = rows[i + 1 :][(guest_bits[i + 1 :] & guest_bits[i]) == 0]
            adjacency[row, others] = self.similar(row, others, self._threshold)

    def _overlap(self, row: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = np.flatnonzero(self._bits[row])
        common_bits = self._bits[others[:, None], words] & self._bits[row, words]
        intersection = np.bitwise_count(common_bits).sum(axis=1, dtype=np.int64)
        intersection[others == row] = self._sizes[row]
        return intersection, self._sizes[others] + self._sizes[row] - intersection


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.full(len(adjacency), -1)
    for seed in range(len(adjacency)):
        frontier = [seed] if labels[seed] < 0 else []
        while len(frontier):
            labels[frontier] = seed
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
