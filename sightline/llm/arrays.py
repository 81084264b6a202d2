"""Helpers for the numpy and Arrow arrays that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

_BYTES_PER_ROW = 64


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], size: int, text: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that end with the row at which column ``text`` reaches ``size`` bytes."""
    pending, room = [], size
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[text]).to_numpy().astype(np.int64) + _BYTES_PER_ROW
        )
        start, taken = 0, 0
        while start < len(batch):
            stop = min(int(np.searchsorted(ends, taken + room)) + 1, len(batch))
            pending.append(batch.slice(start, stop - start))
            room -= ends[stop - 1] - taken
            start, taken = stop, ends[stop - 1]
            if room <= 0:
                yield pa.concat_batches(pending)
                pending, room = [], size
    if pending:
        yield pa.concat_batches(pending)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these ``lengths`` begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive pieces of these ``lengths``, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, one after the other."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each of ``values`` is the first or differs from the one before it."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """The distinct ``values``, ascending."""
    ordered = np.sort(values)
    return ordered[changes(ordered)]


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of 64-bit hashes. Sorting their upper bits with the position below is much faster."""
    low_bits = np.uint64(2 ** len(hashes).bit_length() - 1)
    tagged = hashes & ~low_bits
    tagged |= np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    tagged &= low_bits
    order = tagged.view(np.int64)
    nearly = hashes[order]
    return (
        order[np.argsort(nearly, kind="stable")]
        if (nearly[1:] < nearly[:-1]).any()
        else order
    )


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 64-bit ``hashes``, ascending, and the position of each hash among them."""
    order = argsort_hashes(hashes)
    ordered = hashes[order]
    is_first = changes(ordered)
    positions = np.empty(len(order), np.int32)
    positions[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return ordered[is_first], positions


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the exclusive ends of the maximal runs of true ``flags``."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def sum_by_group(owners: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """The sum of the whole-number or boolean ``values`` of each of ``count`` owners."""
    return np.bincount(owners, values, count).astype(np.int64)


def combine_hashes(parts: Iterable[np.ndarray]) -> np.ndarray:
    """One 64-bit hash for each position of equally long 64-bit arrays, which depends on their order."""
    state = GOLDEN_RATIO_64
    for part in parts:
        state = state ^ part.view(np.uint64)
        state *= _HASH_MIX_MULTIPLIER
        state ^= state >> np.uint64(32)
        state *= GOLDEN_RATIO_64
        state ^= state >> np.uint64(29)
    return state


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts at ASCII white space, with A-Z in lower case.

    Returns the number of words of each text, each word as an index into the distinct words, and those.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    pieces = lists.flatten()
    is_word = pc.binary_length(pieces).to_numpy() > 0
    words = pieces.filter(is_word).dictionary_encode()
    return (
        np.diff(lengths_to_offsets(is_word)[lists.offsets.to_numpy()]),
        words.indices.to_numpy(),
        words.dictionary,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))
