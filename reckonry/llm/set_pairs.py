"""PPJoin+ filtering and verification (Xiao et al., 2008) for the sets within a single task.

Each set is an ascending array of shingle ranks, where a lower rank means a rarer shingle.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np

from reckonry.llm.arrays import RaggedArray

# The suffix filter splits one suffix into this many equal parts and locates the same pivots in the other.
_SUFFIX_PARTS = 4
_WORDS_PER_BATCH = 1 << 20


def prefix_length[T: (int, np.ndarray)](size: T, threshold: Fraction) -> T:
    """Return the prefix length that guarantees a common shingle with every set meeting the similarity threshold."""
    return size + (-size * threshold.numerator) // threshold.denominator + 1


def _lowest_set_bit(words: np.ndarray) -> np.ndarray:
    """Return the index of each row's lowest set bit, or -1 if no bit is set."""
    word_idx = (words != 0).argmax(axis=1)
    word = words[np.arange(len(words)), word_idx]
    return np.where(word != 0, 64 * word_idx + np.bitwise_count((word - 1) & ~word), -1)


class _EncodedSets:
    """Sets with their shingles mapped to dense, order-preserving ranks."""

    def __init__(self, sets: RaggedArray):
        self.sizes = sets.lengths
        self._starts = sets.offsets[:-1]
        self._rows = sets.row_numbers
        vocabulary, self._ranks = np.unique(sets.values, return_inverse=True)
        self._span = len(vocabulary)
        self._keys = self._rows * self._span + self._ranks

    def position(self, rows: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Count the shingles in each set that rank below the given rank."""
        return (
            np.searchsorted(self._keys, rows * self._span + ranks) - self._starts[rows]
        )

    def _intersect(
        self,
        x: np.ndarray,
        y: np.ndarray,
        lengths: np.ndarray,
        reduce_fn: Callable[[np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply ``reduce_fn`` to the bitset intersection of each pair's first ``lengths`` shingles.

        Return the results and the shingle rank that each bit represents.
        """
        is_used = np.arange(len(self._ranks)) < (self._starts + lengths)[self._rows]
        is_shared = np.bincount(self._ranks[is_used], minlength=self._span) > 1
        is_used &= is_shared[self._ranks]
        bit_idx = (np.cumsum(is_shared) - 1)[self._ranks[is_used]]
        bitsets = np.zeros((len(self.sizes), is_shared.sum() // 64 + 1), np.uint64)
        np.add.at(
            bitsets.ravel(),
            self._rows[is_used] * bitsets.shape[1] + bit_idx // 64,
            1 << (bit_idx % 64).astype(np.uint64),
        )
        step = max(1, _WORDS_PER_BATCH // bitsets.shape[1])
        results = [
            reduce_fn(bitsets[x[i : i + step]] & bitsets[y[i : i + step]])
            for i in range(0, len(x) or 1, step)
        ]
        return np.concatenate(results), np.flatnonzero(is_shared)

    def first_common(
        self, x: np.ndarray, y: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return the rank of the rarest shingle common to both prefixes, or -1 if there is none."""
        bit_idx, ranks = self._intersect(
            x, y, prefix_length(self.sizes, threshold), _lowest_set_bit
        )
        return np.append(ranks, -1)[bit_idx]

    def overlap(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return self._intersect(
            x,
            y,
            self.sizes,
            lambda words: np.bitwise_count(words).sum(axis=1, dtype=np.int64),
        )[0]

    def most_overlap(
        self, x: np.ndarray, y: np.ndarray, pos_x: np.ndarray, pos_y: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the overlap of the suffixes starting at ``pos_x`` and ``pos_y``.

        Each part contributes the length of its shorter side.
        """
        bound = 0
        suffix_start = pos_y
        suffix_length = self.sizes[y] - pos_y
        for part in range(1, _SUFFIX_PARTS):
            pivot_y = suffix_start + suffix_length * part // _SUFFIX_PARTS
            pivot_x = self.position(x, self._ranks[self._starts[y] + pivot_y])
            bound = bound + np.minimum(pivot_x - pos_x, pivot_y - pos_y)
            pos_x = pivot_x
            pos_y = pivot_y
        return bound + np.minimum(self.sizes[x] - pos_x, self.sizes[y] - pos_y)


def _apply_mask(mask: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    return [column[mask] for column in columns]


def filter_similar_pairs(
    shingle_sets: RaggedArray, x: np.ndarray, y: np.ndarray, threshold: Fraction
) -> list[np.ndarray]:
    """Return the pairs ``(x, y)`` whose Jaccard similarity is at least ``threshold``."""
    sets, (numerator, denominator) = (
        _EncodedSets(shingle_sets),
        threshold.as_integer_ratio(),
    )
    min_overlap = -(
        -numerator * (sets.sizes[x] + sets.sizes[y]) // (numerator + denominator)
    )

    # Length filter: the smaller set must be at least as large as the required overlap.
    x, y, min_overlap = _apply_mask(
        np.minimum(sets.sizes[x], sets.sizes[y]) >= min_overlap, x, y, min_overlap
    )
    # Prefix filter.
    first_rank = sets.first_common(x, y, threshold)
    x, y, min_overlap, first_rank = _apply_mask(
        first_rank >= 0, x, y, min_overlap, first_rank
    )
    # Positional filter: shingles before the first common one cannot contribute to the overlap.
    pos_x = sets.position(x, first_rank)
    pos_y = sets.position(y, first_rank)
    is_candidate = (
        np.minimum(sets.sizes[x] - pos_x, sets.sizes[y] - pos_y) >= min_overlap
    )
    x, y, min_overlap, pos_x, pos_y = _apply_mask(
        is_candidate, x, y, min_overlap, pos_x, pos_y
    )
    # Suffix filter.
    x, y, min_overlap = _apply_mask(
        sets.most_overlap(x, y, pos_x, pos_y) >= min_overlap, x, y, min_overlap
    )
    return _apply_mask(sets.overlap(x, y) >= min_overlap, x, y)


def label_components(num_nodes: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component, given the edges ``(x, y)``."""
    roots = np.arange(num_nodes)
    while (roots[x] != roots[y]).any():
        np.minimum.at(
            roots, np.maximum(roots[x], roots[y]), np.minimum(roots[x], roots[y])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
