"""T-occurrence search: find the sets in an index shard that occur in at least T posting lists.

DivideSkip (Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
Searches", 2008) separates a query's L longest lists, heap-merges the short ones while skipping sets
that cannot occur T - L times, and looks up each candidate in the long lists by binary search.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimsieve.llm.batches import lengths_to_offsets

LINK_SCHEMA = "src bigint, dst bigint, n_common bigint"

# Cost of a binary search probe relative to merging, as measured in the paper.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Inverted index over shingle sets, with set ids assigned in ``rank`` order."""

    def __init__(self, sets: pa.Table, percent: int):
        sets = sets.sort_by([("rank", "ascending"), ("node", "ascending")])
        self._percent = percent
        self._nodes = sets["node"].to_numpy()
        self._ranks = sets["rank"].to_numpy()
        self._sizes = sets["n_shingles"].to_numpy()
        self._listed = pc.list_value_length(sets["shingles"]).to_numpy()
        shingles = pc.list_flatten(sets["shingles"]).to_numpy()
        self._shingles, list_ids, lengths = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        # Store all posting lists in one sorted array so a single call can probe many of them.
        set_ids = np.repeat(np.arange(len(sets)), self._listed)
        self._postings = np.sort(list_ids * len(sets) + set_ids)
        self._owners = (self._postings % len(sets)).tolist()
        self._bounds = lengths_to_offsets(lengths)

    def search(
        self, shingles: np.ndarray, size: int, rank: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the node and overlap of the first similar set at each rank below the query's."""
        positions = np.searchsorted(self._shingles, shingles) % len(self._shingles)
        list_ids = positions[self._shingles[positions] == shingles]
        cutoff = np.searchsorted(self._ranks, rank)
        min_overlap = -(
            -self._percent * (size + self._sizes[:cutoff]) // (100 + self._percent)
        )
        candidates = np.flatnonzero(
            min_overlap <= np.minimum(self._listed[:cutoff], len(list_ids))
        ).tolist()
        if not candidates:
            return
        threshold = int(min_overlap[candidates].min())

        lengths = self._bounds[list_ids + 1] - self._bounds[list_ids]
        n_long = min(
            threshold - 1, int(threshold / (_PROBE_COST * math.log2(lengths.max()) + 1))
        )
        short, long = np.split(
            list_ids[np.argsort(lengths, kind="stable")], [len(list_ids) - n_long]
        )
        spans = zip(self._bounds[short].tolist(), self._bounds[short + 1].tolist())
        heap = sorted((self._owners[start], start, end) for start, end in spans)
        probes = np.sort(long) * len(self._nodes)

        target = 0
        while match := self._merge_skip(heap, threshold - n_long, candidates, target):
            set_id, n_common = match
            hits = np.searchsorted(self._postings, probes + set_id) % len(
                self._postings
            )
            n_common += np.count_nonzero(self._postings[hits] == probes + set_id)
            target = set_id + 1
            if n_common >= min_overlap[set_id]:
                yield int(self._nodes[set_id]), int(n_common)
                target = int(np.searchsorted(self._ranks, self._ranks[set_id], "right"))

    def _merge_skip(
        self, heap: list, threshold: int, candidates: list[int], target: int
    ) -> tuple[int, int] | None:
        """Return the next candidate >= ``target`` in ``threshold`` or more lists, and its count."""
        while (candidate_idx := bisect_left(candidates, target)) < len(candidates):
            target = candidates[candidate_idx]
            while heap and heap[0][0] < target:
                _, position, end = heap[0]
                position = bisect_left(self._owners, target, position, end)
                if position < end:
                    heapq.heapreplace(heap, (self._owners[position], position, end))
                else:
                    heapq.heappop(heap)
            if len(heap) < threshold:
                return None
            popped = [heapq.heappop(heap) for _ in range(threshold)]
            while heap and heap[0][0] == target:
                popped.append(heapq.heappop(heap))
            for entry in popped:
                heapq.heappush(heap, entry)
            if popped[-1][0] == target:
                return target, len(popped)
            # Skip ahead: ids below the last popped one occur in too few lists to qualify.
            target = popped[-1][0]
        return None


def search_shard(rows: pa.Table, percent: int) -> pa.Table:
    """Index the non-query rows and return the query rows' matches as ``LINK_SCHEMA`` edges."""
    index = InvertedIndex(rows.filter(pc.invert(rows["is_query"])), percent)
    queries = rows.filter(rows["is_query"])
    columns = (
        queries[name].to_numpy() for name in ("node", "shingles", "n_shingles", "rank")
    )
    edges = [
        (node, *match)
        for node, shingles, size, rank in zip(*columns)
        for match in index.search(shingles, size, rank)
    ]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 3).T), ["src", "dst", "n_common"]
    )
