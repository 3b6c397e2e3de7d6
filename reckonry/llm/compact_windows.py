"""Compact MinHash windows, their interval join, and passage verification, all within a single task.

The *signature* of a sequence of shingles is its minimum hash. In the Cartesian tree of a text's hashes, each node is
the minimum of the range its subtree covers, so all sequences within that range that include the node share its hash
as their signature. One *compact window* per node thus represents quadratically many sequences (Peng, Wang and Deng,
"Near-duplicate sequence search at scale", 2023). Only nodes whose range can hold a whole passage are built.

In this module, a *run* is a sequence of exactly ``shortest`` shingles, identified by its start position.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import numpy as np

from reckonry.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)

# Positions are permuted by this odd multiplier to break ties, which keeps the tree shallow for repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_UNSHUFFLE = pow(_HASH_MULTIPLIER, -1, 2**32)
_LOW_BITS = 2**32 - 1
# Groups are offset by this stride along a single axis, so a whole batch can be joined in one step.
_GROUP_STRIDE = 2**32


def _interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.column_stack((first, second)).ravel()


def compact_windows(hashes: RaggedArray, shortest: int) -> np.ndarray:
    """Return the rows ``starts``, ``centres`` and ``ends`` for tree nodes covering at least ``shortest`` hashes.

    The trees for all texts are built together, one level per iteration. Hashes are compared by their upper 32 bits.
    """
    positions = np.arange(len(hashes.values), dtype=np.uint64)
    keys = np.append(
        hashes.values >> 32 << 32 | positions * _HASH_MULTIPLIER & _LOW_BITS,
        np.uint64(0),
    )
    starts = hashes.offsets[:-1]
    ends = hashes.offsets[1:]
    levels = [np.empty((3, 0), np.int64)]
    while (is_long_enough := ends - starts >= shortest).any():
        starts = starts[is_long_enough]
        ends = ends[is_long_enough]
        min_keys = np.minimum.reduceat(keys[: ends[-1] + 1], _interleave(starts, ends))[
            ::2
        ]
        centres = (min_keys * _UNSHUFFLE & _LOW_BITS).astype(np.int64)
        levels.append(np.stack((starts, centres, ends)))
        starts = _interleave(starts, centres + 1)
        ends = _interleave(centres, ends)
    return np.concatenate(levels, axis=1)


def find_covered_intervals(
    groups: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    min_coverage: int,
    gap: int = 0,
) -> np.ndarray:
    """Run the interval join: find the ranges covered by at least ``min_coverage`` intervals of the same group.

    Returns the rows ``groups``, ``starts`` and ``ends``. Ranges less than ``gap`` apart are merged.
    """
    endpoints, inverse = np.unique(
        (np.stack((starts, ends)) + groups * _GROUP_STRIDE).ravel(), return_inverse=True
    )
    starts, ends = endpoints[
        find_true_runs(
            np.cumsum(np.bincount(inverse, np.repeat([1, -1], len(starts))))
            >= min_coverage
        )
    ].T
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] - ends[:-1] >= gap
    return np.stack(
        (
            *np.divmod(starts[is_boundary[:-1]], _GROUP_STRIDE),
            ends[is_boundary[1:]] % _GROUP_STRIDE,
        )
    )


def _merge_intervals(intervals: np.ndarray, gap: int) -> list[list[int]]:
    """Merge sorted intervals that are less than ``gap`` apart."""
    merged = []
    for start, end in intervals.tolist():
        if merged and start - merged[-1][1] < gap:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged


def runs_to_spans(run_mask: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """Return the ``(start, end)`` shingle spans covered by the selected runs."""
    return [
        (start, end + shortest - 1)
        for start, end in _merge_intervals(find_true_runs(run_mask), shortest)
    ]


def find_aligned_spans(
    windows: np.ndarray, shortest: int, min_coverage: int
) -> np.ndarray:
    """Find spans where at least ``min_coverage`` windows align with the same source region.

    ``windows`` has five rows: each window's text, the start and end of its runs, its source, and the shift of its
    signature in that source. The result has six: text, start, end, source, source start and source end.
    """
    texts, starts, ends, sources, shifts = windows[:, np.lexsort(windows[[4, 3, 0]])]
    is_group_start = np.ones(len(texts), bool)
    is_group_start[1:] = (
        (texts[1:] != texts[:-1])
        | (sources[1:] != sources[:-1])
        | (np.diff(shifts) > 2 * shortest)
    )
    groups = np.cumsum(is_group_start) - 1
    span_groups, span_starts, span_ends = find_covered_intervals(
        groups, starts, ends, min_coverage, gap=shortest
    )
    # The gap between spans exceeds the window length, so each window overlaps at most one span.
    span_indices = np.searchsorted(
        span_groups * _GROUP_STRIDE + span_ends,
        groups * _GROUP_STRIDE + starts,
        "right",
    )
    has_overlap = span_indices < np.searchsorted(
        span_groups * _GROUP_STRIDE + span_starts, groups * _GROUP_STRIDE + ends
    )
    min_shifts = np.full(len(span_groups), _GROUP_STRIDE)
    max_shifts = np.full(len(span_groups), -_GROUP_STRIDE)
    np.minimum.at(min_shifts, span_indices[has_overlap], shifts[has_overlap])
    np.maximum.at(max_shifts, span_indices[has_overlap], shifts[has_overlap])
    span_ends += shortest - 1
    source_span = (
        np.maximum(span_starts + min_shifts - shortest, 0),
        span_ends + max_shifts + shortest,
    )
    return np.stack(
        (
            texts[is_group_start][span_groups],
            span_starts,
            span_ends,
            sources[is_group_start][span_groups],
            *source_span,
        )
    )


def rolling_digests(shingles: np.ndarray, shortest: int) -> np.ndarray:
    """Return a rolling hash for each run. Runs with the same shingles have the same hash."""
    return rolling_sums(shingles.view(np.int64), shortest)


def rolling_sums(values: np.ndarray, shortest: int) -> np.ndarray:
    """Return the sum of the values in each run."""
    prefix_sums = lengths_to_offsets(values)
    return prefix_sums[shortest:] - prefix_sums[:-shortest]


def _isin(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    """Test membership like ``np.isin``, which is several times slower on arrays of this size."""
    if not len(lookup):
        return np.zeros(len(values), bool)
    lookup = np.sort(lookup)
    return lookup.take(lookup.searchsorted(values), mode="clip") == values


def _count_distinct(values: np.ndarray) -> int:
    values = np.sort(values)
    return len(values) - int(np.count_nonzero(values[1:] == values[:-1]))


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    if left.tobytes() == right.tobytes():
        return 1.0
    left_size, right_size, union_size = map(
        _count_distinct, (left, right, np.concatenate((left, right)))
    )
    return (left_size + right_size - union_size) / union_size


def _cluster_positions(positions: np.ndarray, shortest: int) -> list[np.ndarray]:
    """Split sorted positions into clusters at gaps longer than half a run."""
    split_indices = (
        (positions[1:] - positions[:-1] > shortest // 2).nonzero()[0].tolist()
    )
    return [
        positions[prev_last + 1 : last + 1]
        for prev_last, last in pairwise([-1, *split_indices, len(positions)])
    ]


def fewest_shared(shortest: int, threshold: float) -> int:
    """Return the minimum number of shingles two runs must share to reach the similarity threshold."""
    return ceil(2 * threshold * shortest / (1 + threshold) - 1e-9)


def similar_run_mask(
    is_shared: np.ndarray, shortest: int, threshold: float
) -> np.ndarray:
    """Return a mask of the runs with enough shared shingles to reach the threshold."""
    return rolling_sums(is_shared, shortest) >= fewest_shared(shortest, threshold)


def verified_passages(
    own: np.ndarray, source: np.ndarray, shortest: int, threshold: float
) -> tuple[list[tuple[int, int, int, int, float]], np.ndarray]:
    """Return the matching passages and a mask of the runs in ``own`` that appear verbatim in ``source``.

    Each passage is ``(start, end, source start, source end, similarity)``. Both sides have at least ``shortest``
    shingles, and their exact Jaccard similarity meets the threshold. Every verbatim run lies within a passage.
    """
    if len(own) >= shortest and own.tobytes() == source.tobytes():
        return [(0, len(own), 0, len(own), 1.0)], np.ones(len(own) - shortest + 1, bool)
    is_shared = _isin(own, source)
    if not (is_similar := similar_run_mask(is_shared, shortest, threshold)).any():
        return [], is_similar
    digests = rolling_digests(own, shortest)
    source_digests = rolling_digests(source, shortest)
    is_verbatim = _isin(digests, source_digests)
    passages, is_pending = [], is_verbatim.copy()

    def try_add_passage(first_run: int, end_run: int) -> bool:
        shared_offsets = is_shared[first_run : end_run + shortest - 1].nonzero()[0]
        start = int(shared_offsets[0] + first_run)
        last = int(shared_offsets[-1] + first_run)
        if last - start + 1 < shortest:
            return False
        matches = max(
            _cluster_positions(
                _isin(source, own[start : last + 1]).nonzero()[0], shortest
            ),
            key=len,
        )
        source_start = int(matches[0])
        source_end = int(matches[-1]) + 1
        if (
            source_end - source_start < shortest
            or (
                similarity := _jaccard(
                    own[start : last + 1], source[source_start:source_end]
                )
            )
            < threshold
        ):
            return False
        passages.append((start, last + 1, source_start, source_end, similarity))
        is_pending[start : last + 2 - shortest] = False
        return True

    for first_run, end_run in _merge_intervals(find_true_runs(is_similar), shortest):
        if (
            not try_add_passage(first_run, end_run)
            and len(
                subranges := find_true_runs(is_similar[first_run:end_run]) + first_run
            )
            > 1
        ):
            for subrange in subranges:
                try_add_passage(*subrange)

    for start in is_pending.nonzero()[0].tolist():
        if is_pending[start]:
            source_start = int(np.argmax(source_digests == digests[start]))
            max_runs = min(len(digests) - start, len(source_digests) - source_start)
            run_count = int(
                np.argmin(
                    np.append(
                        digests[start:][:max_runs]
                        == source_digests[source_start:][:max_runs],
                        False,
                    )
                )
            )
            passages.append(
                (
                    start,
                    start + run_count + shortest - 1,
                    source_start,
                    source_start + run_count + shortest - 1,
                    1.0,
                )
            )
            is_pending[start : start + run_count] = False
    return passages, is_verbatim


def find_internal_repeats(
    own: np.ndarray, shortest: int, threshold: float, gap: int
) -> Iterator[tuple[int, int, int, int, float]]:
    """Yield passages, as in ``verified_passages``, whose source ends at least ``gap`` shingles earlier in ``own``."""
    if len(own) - _count_distinct(own) < (
        min_shared := fewest_shared(shortest, threshold)
    ):
        return
    order = np.argsort(own, kind="stable")
    is_group_start = np.append(True, np.diff(own[order]) != 0)
    group_offsets = np.append(np.flatnonzero(is_group_start), len(own))
    shingle_ids = np.empty_like(order)
    shingle_ids[order] = np.cumsum(is_group_start) - 1
    is_repeated = order[group_offsets[shingle_ids]] + shortest + gap <= np.arange(
        len(own)
    )
    is_pending = similar_run_mask(is_repeated, shortest, threshold)

    def find_candidate_spans(start: int) -> list[tuple[int, int]]:
        """Return the inclusive bounds of earlier spans that share enough shingles with the run at ``start``."""
        run_shingle_ids = np.unique(shingle_ids[start : start + shortest])
        matches = order[
            concat_ranges(
                group_offsets[run_shingle_ids],
                group_offsets[run_shingle_ids + 1] - group_offsets[run_shingle_ids],
            )
        ]
        clusters = _cluster_positions(np.sort(matches[matches < start - gap]), shortest)
        return [
            (int(cluster[0]), int(cluster[-1]))
            for cluster in clusters
            if len(cluster) >= min_shared
        ]

    for first_run, end in runs_to_spans(is_pending, shortest):
        end = int(np.flatnonzero(is_repeated[:end])[-1]) + 1
        for start in range(first_run, end - shortest + 1):
            for candidate_start, candidate_last in (
                find_candidate_spans(start)
                if is_pending[start] and is_repeated[start]
                else ()
            ):
                source = own[
                    candidate_start : min(candidate_last + end - start, start - gap)
                ]
                passages, _ = verified_passages(
                    own[start:end], source, shortest, threshold
                )
                for (
                    passage_start,
                    passage_end,
                    source_start,
                    source_end,
                    similarity,
                ) in passages:
                    if (
                        pending_view := is_pending[
                            start + passage_start : start + passage_end - shortest + 1
                        ]
                    ).any():
                        pending_view[:] = False
                        yield start + passage_start, start + passage_end, candidate_start + source_start, candidate_start + source_end, similarity
                if not is_pending[start]:
                    break
