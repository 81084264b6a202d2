"""A run-length Burrows-Wheeler index with suffix array samples at the run ends (Gagie, Navarro, Prezza, 2020).

The BWT of a repetitive text has few runs. When stepping backwards through the text (LF mapping), a suffix keeps
its lexicographic predecessor while it stays inside a run, so the match only grows. The predecessor changes only
at the start of a run, where it is recovered from the sample at the end of the symbol's previous run.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sightline.llm.arrays import changes

# Symbols range from 1 to this value. Each text ends with a unique 0 sentinel.
LARGEST_SYMBOL = 511

# The text is split into lanes of this length, which are scanned in lockstep.
LANE = 128

_SYMBOL_BITS = LARGEST_SYMBOL.bit_length()
_COMPARISON_CHUNK_SIZE = 16


def build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse (the row of each position) by prefix doubling."""
    size, depth = len(text), 63 // _SYMBOL_BITS
    keys = np.zeros(size, np.int64)
    for shift in range(min(depth, size)):
        keys <<= _SYMBOL_BITS
        keys[: size - shift] |= text[shift:]
    suffixes = np.argsort(keys)
    rows = np.empty(size, np.int32)
    tied = np.arange(size, dtype=np.int32)
    positions = suffixes
    keys = keys[suffixes]
    while len(tied):
        is_group_start = changes(keys)
        ranks = np.maximum.accumulate(tied * is_group_start)
        rows[positions] = ranks
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied[still_tied]
        positions = positions[still_tied]
        keys = ranks[still_tied].astype(np.int64) << 32 | rows[positions + depth]
        order = np.argsort(keys, kind="stable")
        positions = positions[order]
        keys = keys[order]
        depth = depth * 2
    suffixes[rows] = np.arange(size)
    return suffixes, rows


@dataclass(frozen=True)
class MatchingStatistics:
    """Per text position: suffix array ``row``, ``source`` position of the previous row and common prefix ``length``."""

    row: np.ndarray
    source: np.ndarray
    length: np.ndarray


class RunIndex:
    """Run-length BWT index of one text. Stores the text and a few values per run and lane, but no suffix array."""

    def __init__(self, text: np.ndarray) -> None:
        suffixes, rows = build_suffix_array(text)
        bwt = text[suffixes - 1]
        self.text = text
        self.run_starts = np.flatnonzero(changes(bwt)).astype(np.int32)
        self.run_symbols = bwt[self.run_starts]
        lengths = np.diff(self.run_starts, append=len(text))
        self.end_samples = suffixes[self.run_starts + lengths - 1]

        by_symbol = np.argsort(self.run_symbols, kind="stable")
        self._stepped_starts, self._previous_run = np.empty(
            (2, len(by_symbol)), np.int32
        )
        self._stepped_starts[by_symbol] = (
            np.cumsum(lengths[by_symbol]) - lengths[by_symbol]
        )
        self._previous_run[by_symbol] = np.roll(by_symbol, 1)

        self._lane_rows = rows[
            np.arange(LANE - 1, len(text) + LANE - 1, LANE) % len(text)
        ]
        self._lane_sources = suffixes[self._lane_rows - 1]

    def matching_statistics(self, max_length: int) -> MatchingStatistics:
        """Compute matching statistics by scanning the text backwards, capping match lengths at ``max_length``."""
        size = len(self.text)
        rows, sources = np.empty((2, LANE, len(self._lane_rows)), np.int32)
        row = self._lane_rows
        source = self._lane_sources.copy()
        for step in reversed(range(LANE)):
            rows[step], sources[step] = row, source
            run = np.searchsorted(self.run_starts, row, "right") - 1
            run_offset = row - self.run_starts[run]
            at_run_start = np.flatnonzero(run_offset == 0)
            source[at_run_start] = self.end_samples[
                self._previous_run[run[at_run_start]]
            ]
            row = self._stepped_starts[run] + run_offset
            source = source - 1
        rows = rows.T.ravel()[:size]
        sources = sources.T.ravel()[:size] % size

        extends_next = (sources[:-1] + 1 == sources[1:]) & (
            self.text[:-1] == self.text[sources[:-1]]
        )
        breakpoints = np.flatnonzero(~np.append(extends_next, False))
        match_ends = breakpoints + self._common_lengths(
            breakpoints, sources[breakpoints], max_length
        )
        lengths = np.repeat(match_ends, np.diff(breakpoints, prepend=-1)) - np.arange(
            size
        )
        return MatchingStatistics(
            rows, sources, np.minimum(lengths, max_length) * (rows > 0)
        )

    def _common_lengths(
        self, left: np.ndarray, right: np.ndarray, max_length: int
    ) -> np.ndarray:
        windows = sliding_window_view(
            np.pad(self.text, (0, max_length + _COMPARISON_CHUNK_SIZE)),
            _COMPARISON_CHUNK_SIZE,
        )
        lengths = np.zeros(len(left), np.int64)
        matching = np.arange(len(left))
        for offset in range(0, max_length, _COMPARISON_CHUNK_SIZE):
            mismatches = (
                windows[left[matching] + offset] != windows[right[matching] + offset]
            )
            first_mismatch = mismatches.argmax(axis=1)
            all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
            lengths[matching] += np.where(
                all_equal, _COMPARISON_CHUNK_SIZE, first_mismatch
            )
            matching = matching[all_equal]
        return lengths

    def repeats(self, length: int) -> np.ndarray:
        """Return a mask of the positions whose substring of ``length`` symbols also occurs at an earlier position."""
        statistics = self.matching_statistics(length)
        positions = np.arange(len(self.text))
        is_new_substring = np.empty(len(positions), bool)
        is_new_substring[statistics.row] = statistics.length < length
        substring_ids = np.cumsum(is_new_substring)[statistics.row]
        first_occurrence = np.full(len(positions) + 1, len(positions))
        np.minimum.at(first_occurrence, substring_ids, positions)
        return first_occurrence[substring_ids] < positions
