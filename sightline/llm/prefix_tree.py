"""Jaccard similarity join for a single tile, using a prefix tree of ordered sets and vectorized probing."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

from sightline.llm.arrays import lengths_to_offsets, lengths_to_segment_ids

# Probes are batched to keep the token-by-probe membership table under this many bytes.
_TABLE_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class OrderedSet:
    """A set with non-empty, ascending ``tokens``. Its ``size`` also counts tokens that appear in no other set."""

    tokens: np.ndarray
    size: int


@dataclass
class Node:
    """A prefix tree node. Its sets share a prefix of ``depth`` tokens: the labels from the root through ``label``."""

    label: np.ndarray
    depth: int
    longest: int
    smallest: int
    ending: list[int] = field(default_factory=list)
    children: list[Node] = field(default_factory=list)


def build_prefix_tree(sets: Sequence[OrderedSet]) -> Node:
    """Build a path-compressed prefix tree from one or more ``sets``."""
    order = sorted(
        range(len(sets)),
        key=lambda set_idx: sets[set_idx].tokens.astype(">u4").tobytes(),
    )
    rows = [sets[set_idx].tokens for set_idx in order]
    lengths = np.array([len(row) for row in rows])
    sizes = np.array([sets[set_idx].size for set_idx in order])
    roots: list[Node] = []
    stack = [(roots, 0, len(rows), 0)]
    while stack:
        siblings, start, stop, parent_depth = stack.pop()
        first, last = rows[start], rows[stop - 1]
        min_length = min(len(first), len(last))
        mismatches = np.flatnonzero(
            first[parent_depth:min_length] != last[parent_depth:min_length]
        )
        depth = parent_depth + int(mismatches[0]) if len(mismatches) else min_length
        node = Node(
            first[parent_depth:depth],
            depth,
            int(lengths[start:stop].max()),
            int(sizes[start:stop].min()),
        )
        siblings.append(node)
        while start < stop and lengths[start] == depth:
            node.ending.append(order[start])
            start += 1
        while start < stop:
            end = bisect_right(
                rows, rows[start][depth], start, stop, key=lambda row, i=depth: row[i]
            )
            stack.append((node.children, start, end, depth))
            start = end
    return roots[0]


def find_similar_sets(
    indexed_sets: Sequence[OrderedSet],
    probes: Sequence[OrderedSet],
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(set index, probe indices)`` for pairs with a Jaccard similarity of at least ``threshold``."""
    root = build_prefix_tree(indexed_sets)
    vocab_size = 1 + max(
        int(token_set.tokens[-1]) for token_set in (*indexed_sets, *probes)
    )
    batch_size = max(1, _TABLE_BYTES // vocab_size)
    for start in range(0, len(probes), batch_size):
        for i, matches in _traverse_tree(
            root,
            indexed_sets,
            probes[start : start + batch_size],
            vocab_size,
            threshold,
        ):
            yield i, matches + start


def _traverse_tree(
    root: Node,
    indexed_sets: Sequence[OrderedSet],
    probes: Sequence[OrderedSet],
    vocab_size: int,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Traverse the tree, accumulating each probe's overlap so that shared prefixes are compared only once.

    A subtree is pruned for a probe if the threshold is unreachable even when all remaining tokens of the probe,
    or of the subtree's longest set, match.
    """
    lengths = np.array([len(probe.tokens) for probe in probes])
    sizes = np.array([probe.size for probe in probes])
    probe_ids = lengths_to_segment_ids(lengths)
    tokens = np.concatenate([probe.tokens for probe in probes])
    membership = np.zeros((vocab_size, len(probes)), bool)
    membership[tokens, probe_ids] = True
    sorted_keys = probe_ids * vocab_size + tokens
    ends = lengths_to_offsets(lengths)[1:]

    def meets_threshold(
        overlap: np.ndarray, active: np.ndarray, size: int
    ) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (sizes[active] + size - overlap) * threshold.numerator
        )

    stack = [(root, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
    while stack:
        node, active, overlap = stack.pop()
        remaining = lengths[active]
        if len(node.label):
            overlap = overlap + membership[node.label].take(active, axis=1).sum(
                axis=0, dtype=np.int32
            )
            remaining = ends[active] - np.searchsorted(
                sorted_keys, active * vocab_size + node.label[-1], "right"
            )
        for set_idx in node.ending:
            if len(
                matches := active[
                    meets_threshold(overlap, active, indexed_sets[set_idx].size)
                ]
            ):
                yield set_idx, matches
        if node.children:
            viable = meets_threshold(
                overlap + np.minimum(remaining, node.longest - node.depth),
                active,
                node.smallest,
            )
            if viable.any():
                active, overlap = active[viable], overlap[viable]
                stack += [(child, active, overlap) for child in node.children]
