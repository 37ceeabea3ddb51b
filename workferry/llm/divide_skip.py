"""T-occurrence search over one tile's inverted index using DivideSkip (Li, Lu and Lu, 2008)."""

import heapq
from bisect import bisect_left
from collections.abc import Sequence
from math import log2

import numpy as np

from workferry.llm.arrays import (
    find_in_sorted,
    lengths_to_row_indices,
    concat_ranges,
    run_starts,
)

# Coefficient from the paper that balances the cost of merging against the cost of probing.
_MU = 0.0085
# Short posting lists with more total entries than this are nearly identical, as with near-duplicates.
# A heap merge cannot skip anything in them, and direct counting gives the same candidates.
_HEAP_ENTRIES = 1024
# Approximate number of probes between pruning candidates that cannot reach their required overlap.
_PROBES_PER_STEP = 8192
# Posting lists up to this length stay out of the core, whatever fraction of a tile's sets they cover.
_MIN_CORE_SETS = 32


def meets_overlap_threshold(
    sets: Sequence[np.ndarray],
    query_ids: np.ndarray,
    indexed_ids: np.ndarray,
    min_overlap: np.ndarray,
    is_candidate: np.ndarray,
) -> np.ndarray:
    """Return a query-by-indexed-set mask of candidate pairs sharing at least ``min_overlap`` shingles.

    In a cluster of near-duplicates, almost every posting list contains almost every set. The search
    therefore runs on each set's symmetric difference from the cluster's *core*, the shingles common
    to most sets. The overlap of two sets is the core size, minus the core shingles missing from
    each, plus the overlap of their differences. Without such a cluster the core is empty.
    """
    core_size, missing_counts, differences = diff_against_core(sets)
    min_overlap = min_overlap - (
        core_size - missing_counts[query_ids, None] - missing_counts[indexed_ids]
    )
    sizes = np.array([len(members) for members in differences])
    is_match = is_candidate & (min_overlap <= 0)
    needs_search = (
        is_candidate
        & (min_overlap > 0)
        & (min_overlap <= np.minimum(sizes[query_ids, None], sizes[indexed_ids]))
    )
    if needs_search.any():
        index = InvertedIndex([differences[set_id] for set_id in indexed_ids])
        for row in np.flatnonzero(needs_search.any(axis=1)):
            query = differences[query_ids[row]]
            matches = index.search(
                query, np.where(needs_search[row], min_overlap[row], len(query) + 1)
            )
            is_match[row, matches] = True
    return is_match


def diff_against_core(
    sets: Sequence[np.ndarray],
) -> tuple[int, np.ndarray, Sequence[np.ndarray]]:
    """Return the core size and, per set, the missing core shingle count and symmetric difference."""
    shingles = np.concatenate(sets)
    set_ids = lengths_to_row_indices([len(members) for members in sets])
    core = shingles[:0]
    if len(sets) > _MIN_CORE_SETS:
        distinct, frequencies = np.unique(shingles, return_counts=True)
        core = distinct[frequencies > max(_MIN_CORE_SETS, len(sets) // 2)]
    if not len(core):
        return 0, np.zeros(len(sets), np.int64), sets

    core_idx = find_in_sorted(core, shingles)
    # Each core shingle occurs in over half of the sets, so this matrix is no larger than the input.
    is_missing = np.ones((len(sets), len(core)), bool)
    is_missing[set_ids[core_idx >= 0], core_idx[core_idx >= 0]] = False
    missing_set_ids, missing_core_idx = np.nonzero(is_missing)
    set_ids = np.concatenate([set_ids[core_idx < 0], missing_set_ids])
    shingles = np.concatenate([shingles[core_idx < 0], core[missing_core_idx]])
    ends = np.cumsum(np.bincount(set_ids, minlength=len(sets)))
    differences = np.split(shingles[np.argsort(set_ids, kind="stable")], ends[:-1])
    return len(core), is_missing.sum(axis=1), differences


class InvertedIndex:
    """Maps each shingle to a sorted posting list of the IDs of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.size = len(sets)
        self.starts = run_starts(shingles[order])
        self.shingles = shingles[order[self.starts]]
        self.lengths = np.diff(self.starts, append=len(order))
        self.postings = lengths_to_row_indices([len(members) for members in sets])[
            order
        ]
        # Encode all posting lists as one sorted array so that a single call can probe many of them.
        self.entries = lengths_to_row_indices(self.lengths) * self.size + self.postings

    def search(self, query: np.ndarray, min_overlap: np.ndarray) -> np.ndarray:
        """Return the sets sharing at least ``min_overlap[set]`` (>= 1) shingles with ``query``."""
        list_ids = find_in_sorted(self.shingles, query)
        list_ids = list_ids[list_ids >= 0]
        threshold = int(min_overlap.min())
        if len(list_ids) < threshold:
            return list_ids[:0]
        list_ids = list_ids[np.argsort(self.lengths[list_ids], kind="stable")]
        num_long_lists = min(
            threshold - 1, int(threshold / (_MU * log2(self.lengths[list_ids[-1]]) + 1))
        )
        short_lists, long_lists = np.split(list_ids, [len(list_ids) - num_long_lists])

        candidates, counts = self._merge(short_lists, threshold - num_long_lists)
        while True:
            is_viable = counts + len(long_lists) >= min_overlap[candidates]
            candidates = candidates[is_viable]
            counts = counts[is_viable]
            if (counts >= min_overlap[candidates]).all():
                return candidates
            probe_lists, long_lists = np.split(
                long_lists, [max(1, _PROBES_PER_STEP // len(candidates))]
            )
            counts += (
                find_in_sorted(
                    self.entries, probe_lists[:, None] * self.size + candidates
                )
                >= 0
            ).sum(axis=0)

    def _merge(
        self, list_ids: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = self.starts[list_ids]
        lengths = self.lengths[list_ids]
        postings = self.postings[concat_ranges(starts, lengths)]
        if len(postings) > _HEAP_ENTRIES:
            counts = np.bincount(postings)
            return np.flatnonzero(counts >= threshold), counts[counts >= threshold]
        flat_postings = postings.tolist()
        ends = np.cumsum(lengths).tolist()
        merged = merge_skip(
            [flat_postings[start:end] for start, end in zip([0, *ends], ends)],
            threshold,
        )
        return np.fromiter(merged, np.int64), np.fromiter(merged.values(), np.int64)


def merge_skip(posting_lists: Sequence[list[int]], threshold: int) -> dict[int, int]:
    """Return the values that occur in at least ``threshold`` sorted lists, with their counts.

    If the smallest value in the heap misses the threshold, so does every value below the
    ``threshold``-th smallest list head, and the preceding lists skip ahead by binary search.
    """
    heap = [
        (values[0], list_id) for list_id, values in enumerate(posting_lists) if values
    ]
    heapq.heapify(heap)
    counts = {}
    while len(heap) >= threshold:
        smallest, popped = heap[0][0], []
        while heap and heap[0][0] == smallest:
            popped.append(heapq.heappop(heap)[1])
        if len(popped) >= threshold:
            counts[smallest] = len(popped)
            skip_to = smallest + 1
        else:
            popped += [
                heapq.heappop(heap)[1] for _ in range(threshold - 1 - len(popped))
            ]
            skip_to = heap[0][0]
        for list_id in popped:
            position = bisect_left(posting_lists[list_id], skip_to)
            if position < len(posting_lists[list_id]):
                heapq.heappush(heap, (posting_lists[list_id][position], list_id))
    return counts
