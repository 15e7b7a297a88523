"""T-occurrence search with DivideSkip (Li, Lu and Lu, ICDE 2008), over the sets of one tile.

A set shares T elements with a query if it appears in T of the query's posting lists. The short
lists are heap-merged first to find candidates that could still reach T with the long lists.
Only those few candidates are then looked up in the long lists, by binary search.
"""

import heapq
import math
from collections.abc import Sequence

import numpy as np

from seatwise.llm.hashing import GOLDEN_RATIO_64, mix64
from seatwise.llm.ragged import Ragged, run_offsets

# The paper's coefficient for the short/long list split. It is low since probes are cheap in NumPy.
MU = 0.002
# Batch sizes: set ids counted per merge step, and long lists checked per probe step.
MERGE_STRIDE = 256
PROBE_STRIDE = 48


def merge_skip(
    lists: Sequence[np.ndarray], weights: Sequence[int], threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return values whose total weight in sorted ``lists`` is >= ``threshold``, and the totals."""
    heap = [
        (int(values[0]), list_id) for list_id, values in enumerate(lists) if len(values)
    ]
    heapq.heapify(heap)
    matches = [np.empty(0, np.int64)]
    totals = [np.empty(0, np.int64)]
    while True:
        popped, weight = [], 0
        while heap and weight < threshold:
            pivot, list_id = heapq.heappop(heap)
            popped.append(list_id)
            weight += weights[list_id]
        if weight < threshold:
            return np.concatenate(matches), np.concatenate(totals)
        # Values below the pivot cannot reach the threshold, so skip them without scanning.
        while heap and heap[0][0] < pivot + MERGE_STRIDE:
            popped.append(heapq.heappop(heap)[1])
        counts = np.zeros(MERGE_STRIDE, np.int64)
        for list_id in popped:
            values = lists[list_id]
            start, stop = values.searchsorted((pivot, pivot + MERGE_STRIDE))
            counts[values[start:stop] - pivot] += weights[list_id]
            if stop < len(values):
                heapq.heappush(heap, (int(values[stop]), list_id))
        match_offsets = np.flatnonzero(counts >= threshold)
        matches.append(pivot + match_offsets)
        totals.append(counts[match_offsets])


class InvertedIndex:
    """Maps each element that occurs in multiple sets to a sorted posting list of set ids.

    Elements with identical postings, such as the shingles of one passage, share a single list
    weighted by the number of elements. List ids are assigned in ascending order of length.
    """

    def __init__(self, sets: Ragged):
        order = np.argsort(sets.values, kind="stable")
        lists = Ragged(sets.owners[order], run_offsets(sets.values[order]))
        hashes = Ragged(
            mix64(lists.values.view(np.uint64) + GOLDEN_RATIO_64), lists.offsets
        ).sums(np.uint64)
        shared = np.flatnonzero(lists.lengths > 1)
        _, unique_idx, weights = np.unique(
            hashes[shared], return_index=True, return_counts=True
        )
        by_length = np.argsort(lists.lengths[shared[unique_idx]], kind="stable")
        self._lists = lists.take(shared[unique_idx[by_length]])
        self._weights = weights[by_length]

        set_ids = self._lists.values
        list_ids = self._lists.owners
        self._postings = list_ids << 32 | set_ids
        lists_per_set = np.bincount(set_ids, minlength=len(sets))
        self._lists_of = Ragged.from_lengths(
            list_ids[np.argsort(set_ids, kind="stable")], lists_per_set
        )
        self._shared = Ragged.from_lengths(
            self._weights[self._lists_of.values], lists_per_set
        ).sums()

    def search(
        self, query_id: int, first_id: int, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return set ids ``first_id + i`` whose overlap with the query is >= ``thresholds[i]``."""
        list_ids = self._lists_of[query_id]
        min_overlap = int(thresholds.min())
        if self._shared[query_id] < min_overlap:
            return np.empty(0, np.int64)
        weights = self._weights[list_ids]
        suffix_weights = np.cumsum(weights[::-1])[::-1]
        max_long_weight = min_overlap / (
            MU * math.log2(len(self._lists[list_ids[-1]])) + 1
        )
        n_short = np.count_nonzero(suffix_weights > max_long_weight)

        bounds = (list_ids[:n_short, None] << 32) + (
            first_id,
            first_id + len(thresholds),
        )
        lists = [
            self._lists.values[a:b]
            for a, b in self._postings.searchsorted(bounds).tolist()
        ]
        candidates, overlap = merge_skip(
            lists, weights[:n_short].tolist(), min_overlap - weights[n_short:].sum()
        )

        deficit = thresholds[candidates - first_id] - overlap
        for start in range(n_short, len(list_ids), PROBE_STRIDE):
            can_match = deficit <= suffix_weights[start]
            candidates = candidates[can_match]
            deficit = deficit[can_match]
            if not len(candidates):
                break
            probes = list_ids[start : start + PROBE_STRIDE, None] << 32 | candidates
            postings = self._postings.take(
                self._postings.searchsorted(probes), mode="clip"
            )
            deficit -= weights[start : start + PROBE_STRIDE] @ (postings == probes)
        return candidates[deficit <= 0]
