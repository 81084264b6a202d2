"""Batched byte-pair encoding (BPE): tokenize by greedy longest match, verify, and fall back to exact merging.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own text
(Berglund and van der Merwe, 2023). A cheap greedy tokenization can thus be verified pairwise, for all words at once.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np

from sightline.llm.arrays import changes, lengths_to_offsets, lengths_to_segment_ids

# Greedy tokenization almost always fails for longer words, so they go straight to exact merging.
MAX_GUESS_LENGTH = 64

_NO_MERGE_RANK = np.iinfo(np.int32).max


class _PairTable:
    """A vectorized lookup table from pairs of small integers to integers."""

    def __init__(self, entries: dict[tuple[int, int], int], missing: int) -> None:
        keys = np.array([left << 32 | right for left, right in entries], np.int64)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._values = np.append(
            np.array(list(entries.values()), np.int64)[order], missing
        )
        self._missing = missing

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        positions = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[positions] == keys, self._values[positions], self._missing
        )


class MergeTable:
    """BPE merge rules for a vocabulary of ``size`` IDs, given as ``(left, right, merged)`` tuples in rank order."""

    def __init__(self, size: int, merges: Sequence[tuple[int, int, int]]) -> None:
        self._merged = [merged for _, _, merged in merges]
        self._token_of_rank = np.array(self._merged, np.int64)
        self._rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._ranks = _PairTable(
            {(left, right): rank for rank, (left, right, _) in enumerate(merges)},
            _NO_MERGE_RANK,
        )
        self._born, self._left, self._right = np.full((3, size), -1, np.int64)
        symbols_by_token = {
            token: (token,) for token in set(range(size)) - set(self._merged)
        }
        for rank, (left, right, merged) in enumerate(merges):
            if (
                merged in symbols_by_token
                or left not in symbols_by_token
                or right not in symbols_by_token
            ):
                raise ValueError(
                    f"merge {rank} does not make a new token out of earlier ones"
                )
            symbols_by_token[merged] = symbols_by_token[left] + symbols_by_token[right]
            self._born[merged], self._left[merged], self._right[merged] = (
                rank,
                left,
                right,
            )

        # A token that is not the encoding of its own text can never be valid, so leave it out of the trie.
        trie_edges: dict[tuple[int, int], int] = {}
        token_by_node = {}
        for token, symbols in symbols_by_token.items():
            if self.merge(symbols) == [token]:
                node = 0
                for symbol in symbols:
                    node = trie_edges.setdefault((node, symbol), len(trie_edges) + 1)
                token_by_node[node] = token
        self._edges = _PairTable(trie_edges, 0)
        self._token_at = np.array(
            [token_by_node.get(node, -1) for node in range(len(trie_edges) + 1)]
        )

    def encode(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words given as concatenated ``symbols`` and ``lengths``, returning tokens and counts per word."""
        offsets = lengths_to_offsets(lengths)
        short_words = np.flatnonzero((lengths > 0) & (lengths <= MAX_GUESS_LENGTH))
        token_slots = self.propose(
            symbols, offsets[short_words], offsets[short_words + 1]
        )
        word_ids = lengths_to_segment_ids(lengths)
        tokens = token_slots[token_slots >= 0]
        token_word_ids = word_ids[token_slots >= 0]
        pair_starts = np.flatnonzero(token_word_ids[1:] == token_word_ids[:-1])
        unique_pairs, pair_ids = np.unique(
            tokens[pair_starts] << 32 | tokens[pair_starts + 1], return_inverse=True
        )
        is_invalid = np.zeros(len(lengths), bool)
        is_invalid[
            token_word_ids[
                pair_starts[
                    ~self.compatible(unique_pairs >> 32, unique_pairs & 0xFFFFFFFF)[
                        pair_ids
                    ]
                ]
            ]
        ] = True

        fallback_mask = is_invalid[word_ids]
        token_slots[fallback_mask] = self.merge_together(
            symbols[fallback_mask], word_ids[fallback_mask]
        )
        for long_word in np.flatnonzero(lengths > MAX_GUESS_LENGTH):
            exact_tokens = self.merge(
                symbols[offsets[long_word] : offsets[long_word + 1]].tolist()
            )
            token_slots[offsets[long_word] : offsets[long_word] + len(exact_tokens)] = (
                exact_tokens
            )
        return token_slots[token_slots >= 0], np.bincount(
            word_ids[token_slots >= 0], minlength=len(lengths)
        )

    def propose(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Tokenize words by greedy longest match. Each token is stored at its start offset, with -1 elsewhere."""
        token_slots = np.full(len(symbols), -1, np.int64)
        while len(starts):
            match_ends = starts + 1
            active = np.arange(len(starts))
            nodes = np.zeros(len(starts), np.int64)
            positions = starts
            while len(active):
                nodes = self._edges.get(nodes, symbols[positions])
                positions = positions + 1
                tokens = self._token_at[nodes]
                matched = np.flatnonzero(tokens >= 0)
                token_slots[starts[active[matched]]], match_ends[active[matched]] = (
                    tokens[matched],
                    positions[matched],
                )
                still_active = np.flatnonzero((nodes > 0) & (positions < ends[active]))
                active = active[still_active]
                nodes = nodes[still_active]
                positions = positions[still_active]
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]
        return token_slots

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each token pair is the BPE encoding of its own text.

        The merges that produced the two tokens are undone in reverse order. A pair is incompatible if, at any step,
        the tokens on either side of the boundary have a merge that would apply before the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        rank_limit = np.full(len(left), _NO_MERGE_RANK)
        while len(active):
            has_conflict = self._ranks.get(left, right) < rank_limit
            is_compatible[active[has_conflict]] = False
            left_rank = self._born[left]
            right_rank = self._born[right]
            undo_left = left_rank > right_rank
            # Equal ranks apply leftmost first, so a merge across the boundary takes priority over the right token's.
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
            still_active = ~has_conflict & (np.maximum(left_rank, right_rank) >= 0)
            active = active[still_active]
            rank_limit = rank_limit[still_active]
            left = left[still_active]
            right = right[still_active]
        return is_compatible

    def merge_together(self, symbols: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Run ``merge`` on many short words at once, one merge per word per step, with ``propose``'s output layout."""
        token_slots = symbols.astype(np.int64)
        positions = np.arange(len(symbols))
        ranks = np.full(len(positions), _NO_MERGE_RANK, np.int64)
        stale = positions
        while len(positions):
            stale = stale[(stale >= 0) & (stale < len(positions) - 1)]
            stale = stale[word_ids[stale] == word_ids[stale + 1]]
            ranks[stale] = self._ranks.get(
                token_slots[positions[stale]], token_slots[positions[stale + 1]]
            )
            word_starts = np.flatnonzero(changes(word_ids))
            best_pairs = (
                np.minimum.reduceat(
                    ranks << 32 | np.arange(len(positions)), word_starts
                )
                & 0xFFFFFFFF
            )
            has_merge = ranks[best_pairs] < _NO_MERGE_RANK
            to_merge = best_pairs[has_merge]
            keep_mask = np.repeat(
                has_merge, np.diff(word_starts, append=len(positions))
            )
            token_slots[positions[to_merge]], token_slots[positions[to_merge + 1]] = (
                self._token_of_rank[ranks[to_merge]],
                -1,
            )
            ranks[to_merge], keep_mask[to_merge + 1] = _NO_MERGE_RANK, False
            merged = np.cumsum(keep_mask)[to_merge] - 1
            positions = positions[keep_mask]
            word_ids = word_ids[keep_mask]
            ranks = ranks[keep_mask]
            stale = np.concatenate([merged - 1, merged])
        return token_slots

    def merge(self, symbols: Sequence[int]) -> list[int]:
        """Return the exact encoding of one word by repeatedly merging the lowest-ranked pair, leftmost first."""
        get_rank = self._rank_of.get
        tokens = [*symbols, -1]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens)))
        heap = [
            (rank, pos)
            for pos in range(len(symbols) - 1)
            if (rank := get_rank(tokens[pos] << 32 | tokens[pos + 1])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if get_rank(tokens[pos] << 32 | tokens[right_pos]) != rank:
                continue
            tokens[pos], tokens[right_pos] = self._merged[rank], -1
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (rank := get_rank(tokens[left] << 32 | tokens[right])) is not None:
                    heapq.heappush(heap, (rank, left))
        return [token for token in tokens if token >= 0]
