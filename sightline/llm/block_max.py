"""An inverted index for score-threshold retrieval using block-max WAND (Ding and Suel, SIGIR 2011).

Blocks are fixed ranges of entries, so their maximum weights can be summed for a whole batch of queries at once.
This prunes all but a few *live* blocks (Dimopoulos, Nepomnyachiy and Suel, 2013), and WAND traverses only those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from sightline.llm.arrays import (
    changes,
    lengths_to_offsets,
    concat_ranges,
    sorted_unique,
)

ENTRIES_PER_BLOCK = 4

# A query's lowest-impact terms, whose bounds sum to at most this fraction of the threshold, use their global
# upper bounds instead of per-block maxima.
_LOW_IMPACT_FRACTION = 1 / 3
_MAXIMA_PER_BATCH = 250_000
_TOLERANCE = 1e-9


@dataclass
class _PostingCursor:
    """A cursor over one term's postings within a block. ``bound`` is the maximum weight of those postings."""

    entry: int
    position: int
    end: int
    bound: float


class BlockMaxIndex:
    """A block-max index over ``(terms, entries, weights)`` postings. Term ids must be contiguous from 0."""

    def __init__(
        self, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray
    ) -> None:
        upper_bounds = np.zeros(terms.max(initial=0) + 1)
        np.maximum.at(upper_bounds, terms, weights)
        self._rank_of_term = np.argsort(np.argsort(upper_bounds, kind="stable"))
        self._term_bounds = np.sort(upper_bounds)

        ranks = self._rank_of_term[terms]
        order = np.lexsort((entries, ranks))
        self._entries = entries[order]
        self._weights = weights[order]
        self._blocks = int(entries.max(initial=0)) // ENTRIES_PER_BLOCK + 1
        cell_keys = ranks[order] * self._blocks + self._entries // ENTRIES_PER_BLOCK
        starts = np.flatnonzero(changes(cell_keys))
        self._cells = np.append(cell_keys[starts], np.iinfo(np.int64).max)
        self._cell_postings = np.append(starts, len(cell_keys))
        self._cell_blocks, self._cell_bounds = cell_keys[
            starts
        ] % self._blocks, np.maximum.reduceat(self._weights, starts)
        self._term_cells = np.searchsorted(
            self._cells, np.arange(len(upper_bounds) + 1) * self._blocks
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every ``(query, entry, score)`` whose score is at least ``threshold``, which must be positive.

        ``queries`` and ``terms`` are parallel arrays of query ids and term ids. The score is the sum of the
        entry's weights for the query's distinct terms.
        """
        threshold -= _TOLERANCE
        num_terms = len(self._term_bounds)
        queries, terms = np.divmod(
            sorted_unique(queries * num_terms + self._rank_of_term[terms]), num_terms
        )
        query_starts = np.flatnonzero(changes(queries))
        maxima_offsets = lengths_to_offsets(np.diff(self._term_cells)[terms])[
            query_starts
        ]
        batch_starts = query_starts[changes(maxima_offsets // _MAXIMA_PER_BATCH)]
        for batch_queries, batch_terms in zip(
            np.split(queries, batch_starts)[1:],
            np.split(terms, batch_starts)[1:],
            strict=True,
        ):
            for query, block in zip(
                *self._live_blocks(batch_queries, batch_terms, threshold), strict=True
            ):
                start, stop = np.searchsorted(batch_queries, [query, query + 1])
                for entry, score in self._wand(
                    batch_terms[start:stop], block, threshold
                ):
                    yield int(query), entry, score

    def _live_blocks(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query-block pairs whose score upper bound meets the threshold.

        Each query's terms must be sorted by ascending upper bound.
        """
        first_query = queries[0]
        queries = queries - queries[0]
        upper_bounds = self._term_bounds[terms]
        cumulative_bounds = np.cumsum(upper_bounds)
        cumulative_bounds -= np.maximum.accumulate(
            (cumulative_bounds - upper_bounds) * changes(queries)
        )
        is_high_impact = cumulative_bounds > threshold * _LOW_IMPACT_FRACTION
        low_impact_sums = np.bincount(queries, upper_bounds * ~is_high_impact)
        starts = self._term_cells[terms[is_high_impact]]
        counts = self._term_cells[terms[is_high_impact] + 1] - starts
        cell_indices = concat_ranges(starts, counts)
        bin_ids = (
            np.repeat(queries[is_high_impact] * self._blocks, counts)
            + self._cell_blocks[cell_indices]
        )
        if len(low_impact_sums) * self._blocks > 8 * len(bin_ids):
            pair_keys, bin_ids = np.unique(bin_ids, return_inverse=True)
        else:
            pair_keys = np.arange(len(low_impact_sums) * self._blocks)
        high_impact_sums = np.bincount(bin_ids, self._cell_bounds[cell_indices])
        candidates = np.flatnonzero(
            high_impact_sums >= threshold - low_impact_sums.max() - _TOLERANCE
        )
        query_ids, block_ids = np.divmod(pair_keys[candidates], self._blocks)
        is_live = high_impact_sums[candidates] + low_impact_sums[query_ids] >= threshold
        return query_ids[is_live] + first_query, block_ids[is_live]

    def _wand(
        self, terms: np.ndarray, block: int, threshold: float
    ) -> Iterator[tuple[int, float]]:
        cell_keys = terms * self._blocks + block
        cell_indices = np.searchsorted(self._cells, cell_keys)
        cell_indices = cell_indices[self._cells[cell_indices] == cell_keys]
        starts = self._cell_postings[cell_indices]
        fields = (
            self._entries[starts],
            starts,
            self._cell_postings[cell_indices + 1],
            self._cell_bounds[cell_indices],
        )
        cursors = list(map(_PostingCursor, *(field.tolist() for field in fields)))
        while sum(cursor.bound for cursor in cursors) >= threshold:
            cursors.sort(key=lambda cursor: cursor.entry)
            cumulative_bounds = accumulate(cursor.bound for cursor in cursors[:-1])
            pivot = cursors[sum(bound < threshold for bound in cumulative_bounds)].entry
            if cursors[0].entry == pivot:
                score = sum(
                    self._weights[cursor.position]
                    for cursor in cursors
                    if cursor.entry == pivot
                )
                if score >= threshold:
                    yield int(pivot), float(score)
                pivot += 1
            cursors = [cursor for cursor in cursors if self._advance(cursor, pivot)]

    def _advance(self, cursor: _PostingCursor, target_entry: int) -> bool:
        """Advance the cursor to ``target_entry`` or beyond. Return False if its postings in the block are exhausted."""
        while cursor.entry < target_entry:
            cursor.position += 1
            if cursor.position == cursor.end:
                return False
            cursor.entry = self._entries.item(cursor.position)
        return True
