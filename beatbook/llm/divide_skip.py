"""T-occurrence search over one shard's inverted index using DivideSkip.

The algorithm is from Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate
string searches" (2008). Two optimisations keep it fast with thousands of near-duplicates. First,
identical posting lists are deduplicated, so a query processes each once, weighted by its number of
query terms. Second, posting lists store blocks of documents as bitmaps, so the heap and the binary
searches advance one block at a time.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

from beatbook.llm import columnar

BLOCK_SIZE = 256
# Cost of probing a posting list relative to merging it; higher values treat fewer lists as long.
PROBE_COST = 0.0085


def merge_skip(
    posting_lists: Sequence[Sequence[int]], weights: Sequence[int], threshold: int
) -> Iterator[int]:
    """Yield the values whose total weight across the posting lists is at least ``threshold``.

    Each posting list must be sorted. Values are yielded in ascending order.
    """
    heap = [
        (postings[0], list_id)
        for list_id, postings in enumerate(posting_lists)
        if postings
    ]
    heapq.heapify(heap)
    while heap:
        min_value = frontier = heap[0][0]
        popped_ids, total_weight = [], 0
        while heap and (total_weight < threshold or heap[0][0] == min_value):
            frontier, list_id = heapq.heappop(heap)
            popped_ids.append(list_id)
            total_weight += weights[list_id]
        if total_weight < threshold:
            return
        if frontier == min_value:
            yield min_value
            frontier += 1
        # No remaining value below the frontier can reach the threshold, so skip ahead to it.
        for list_id in popped_ids:
            position = bisect_left(posting_lists[list_id], frontier)
            if position < len(posting_lists[list_id]):
                heapq.heappush(heap, (posting_lists[list_id][position], list_id))


class InvertedIndex:
    """An index from each term to the sets that contain it. Sets are identified by position."""

    def __init__(self, terms: np.ndarray, offsets: np.ndarray):
        term_order = np.argsort(terms, kind="stable")
        set_ids = columnar.offsets_to_parent_indices(offsets)[term_order]
        term_runs = columnar.run_offsets(terms[term_order])
        self.terms = terms[term_order[term_runs[:-1]]]

        signatures = np.add.reduceat(
            columnar.splitmix64(set_ids.view(np.uint64) + 1), term_runs[:-1]
        )
        _, unique_indices, self.list_of_term = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        self.lengths = np.diff(term_runs)[unique_indices]
        blocks, bits = np.divmod(
            set_ids[columnar.concat_ranges(term_runs[unique_indices], self.lengths)],
            BLOCK_SIZE,
        )

        # Entries are encoded as list_id * stride + block. The last entry is an empty sentinel.
        self.stride = (len(offsets) - 2) // BLOCK_SIZE + 1
        entries = (
            np.repeat(np.arange(len(unique_indices)), self.lengths) * self.stride
            + blocks
        )
        entry_runs = columnar.run_offsets(entries)
        self.entries = np.append(
            entries[entry_runs[:-1]], len(unique_indices) * self.stride
        )
        self.blocks = (self.entries % self.stride).tolist()
        self.bitmaps = np.zeros((len(self.entries), BLOCK_SIZE // 8), dtype=np.uint8)
        masks = (128 >> bits % 8).astype(np.uint8)
        np.bitwise_or.at(
            self.bitmaps,
            (columnar.offsets_to_parent_indices(entry_runs), bits // 8),
            masks,
        )

    def search(
        self, query: np.ndarray, threshold: int, before: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the sets that share at least ``threshold`` terms with the query.

        Return their positions and overlap counts. Only positions below ``before`` are searched.
        """
        matches = [np.empty((2, 0), dtype=np.int64)]
        list_ids, weights = self._lists_longest_first(query)
        if weights.sum() < threshold:
            return tuple(matches[0])
        max_long_weight = min(
            threshold - 1,
            threshold / (PROBE_COST * math.log2(self.lengths[list_ids[0]]) + 1),
        )
        num_long = np.searchsorted(np.cumsum(weights), max_long_weight, side="right")
        short_threshold = threshold - int(weights[:num_long].sum())

        short_lists = self._blocks_before(list_ids[num_long:], before)
        for block in merge_skip(
            short_lists, weights[num_long:].tolist(), short_threshold
        ):
            start = block * BLOCK_SIZE
            overlaps = self._probe(list_ids[num_long:], weights[num_long:], block)[
                : before - start
            ]
            if overlaps.max() >= short_threshold:
                overlaps += self._probe(list_ids[:num_long], weights[:num_long], block)[
                    : before - start
                ]
                positions = np.flatnonzero(overlaps >= threshold)
                matches.append(
                    np.array([start + positions, overlaps[positions]], dtype=np.int64)
                )
        return tuple(np.hstack(matches))

    def _lists_longest_first(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query's distinct posting list IDs, longest first, and their term counts."""
        positions = np.minimum(np.searchsorted(self.terms, query), len(self.terms) - 1)
        matched_positions = positions[self.terms[positions] == query]
        list_ids, weights = np.unique(
            self.list_of_term[matched_positions], return_counts=True
        )
        order = np.argsort(-self.lengths[list_ids])
        return list_ids[order], weights[order]

    def _blocks_before(self, list_ids: np.ndarray, before: int) -> list[list[int]]:
        starts = np.searchsorted(self.entries, list_ids * self.stride)
        ends = np.searchsorted(
            self.entries, list_ids * self.stride + math.ceil(before / BLOCK_SIZE)
        )
        return [
            self.blocks[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def _probe(
        self, list_ids: np.ndarray, weights: np.ndarray, block: int
    ) -> np.ndarray:
        """Binary-search each posting list for a block and sum the weights per set in that block."""
        lookup_keys = list_ids * self.stride + block
        positions = np.searchsorted(self.entries, lookup_keys)
        positions[self.entries[positions] != lookup_keys] = -1
        return weights @ np.unpackbits(self.bitmaps[positions], axis=1).astype(
            np.float64
        )
