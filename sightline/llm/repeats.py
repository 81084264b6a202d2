"""Corpus-wide exact substring deduplication using run-length indexes.

A *window* is a substring of ``min_bytes`` bytes. The corpus does not fit in one index, so windows are first
partitioned to co-locate duplicates:

1. Each window selects a content-defined *anchor* within it (winnowing), so identical windows have identical
   anchors. A window whose anchor is unique in the corpus cannot be a duplicate.
2. The remaining windows are grouped by their anchor's *leader*, one canonical occurrence of it. Adjacent windows
   usually share a leader and are shuffled as a single passage, so each group is highly repetitive.
3. A run-length index computes each group's matching statistics, and long matches are marked.

Groups too large for one index are split into slices. Unmarked windows in those slices are routed again, with
whole windows as anchors, until no group is split. Hashes are only used for routing: every match is verified by
comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    col,
    collect_list,
    count,
    expr,
    flatten,
    length,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from sightline import runtime
from sightline.llm import arrays, blocks, corpus
from sightline.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA
from sightline.llm.packing import Arrays
from sightline.llm.run_index import LARGEST_SYMBOL, RunIndex
from sightline.operators.skew import join_many_to_one
from sightline.storage.scratch import materialize_measured, release

_NGRAM_BYTES = 8
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)

# Bytes map to index symbols 1 to 256. Higher symbols are passage separators.
_FIRST_SEPARATOR = 257

# Building an index uses several times more memory per byte than other block operations.
_SLICES_PER_BLOCK = 8
# Small groups share an index of about this size, which fits in the CPU cache.
_SHARED_INDEX_BYTES = 128 * 1024

_PASSAGES_SCHEMA = f"{DOC_KEY_SCHEMA}, start bigint, text binary"
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start offset, and may overlap. Matches are computed on the original
    input and never span documents. Nothing is removed from null, empty or shorter texts. Different texts with the
    same id are ordered by hash, and null ids sort last. Duplicate rows count as one document, but each produces an
    output row.

    Returns:
        One row per input row with ``doc_id``, ``n_bytes``, ``spans`` (maximal removed byte ranges, end-exclusive),
        ``kept`` (the remaining bytes) and ``text`` (``kept`` decoded, with U+FFFD replacing partial characters).
    """
    texts = corpus.select_keyed_texts(docs).withColumn(
        "text", col("text").cast("binary")
    )
    ranges = _find_repeated_ranges(texts, min_bytes).groupBy(DOC_KEY)
    ranges = ranges.agg(
        flatten(array_sort(collect_list(array("start", "end")))).alias("marks")
    )
    deduped = join_many_to_one(texts, ranges, DOC_KEY).mapInArrow(
        partial(_remove_marked_ranges, blocks.get_block_bytes(docs.sparkSession)),
        "doc bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary",
    )
    text = make_valid_utf8(col("kept").cast("string"))
    return deduped.select(
        corpus.restore_doc_id().alias("doc_id"),
        "n_bytes",
        "spans",
        "kept",
        text.alias("text"),
    )


def _find_repeated_ranges(texts: DataFrame, window_len: int) -> DataFrame:
    """Return possibly overlapping byte ranges (``DOC_KEY``, ``start``, ``end``) covering all repeated windows."""
    if window_len < _NGRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {_NGRAM_BYTES}, not {window_len}")
    spark = texts.sparkSession
    slice_bytes = max(
        blocks.get_block_bytes(spark) // _SLICES_PER_BLOCK, 64 * window_len
    )
    passages = texts.filter(length("text") >= window_len).select(
        *DOC_KEY, expr("0L AS start"), "text"
    )
    anchor_len = max(_NGRAM_BYTES, window_len // 2 // _NGRAM_BYTES * _NGRAM_BYTES)
    range_dfs = []
    with corpus.lean_storage(spark):
        while True:
            routed, size = _route_passages(
                passages, window_len, anchor_len, slice_bytes
            )
            marked, metrics = materialize_measured(
                _mark_repeats(routed, size, window_len, slice_bytes), open=count("text")
            )
            release(routed)
            range_dfs.append(marked.filter("text IS NULL").drop("text"))
            if not metrics["open"]:
                return reduce(DataFrame.union, range_dfs)
            passages, anchor_len = (
                marked.filter("text IS NOT NULL").drop("end"),
                window_len,
            )


def _byte_ngrams(text: np.ndarray) -> np.ndarray:
    """Return the 8-byte n-gram at each position as a uint64."""
    return np.ndarray(len(text) - _NGRAM_BYTES + 1, "<u8", text, strides=1)


def _select_anchors(text: np.ndarray, window_len: int, anchor_len: int) -> np.ndarray:
    """Return each window's anchor position: the leftmost minimum-hash position at which an anchor fits."""
    ranks = _byte_ngrams(text)[: len(text) - anchor_len + 1] * arrays.GOLDEN_RATIO_64
    ranks &= ~_LOW_32_BITS_MASK
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    width = 1
    n_candidates = window_len - anchor_len + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        width = width + step
    return (ranks & _LOW_32_BITS_MASK).view(np.int64)


class _AnchorRuns:
    """Runs of consecutive windows in a block that share an anchor."""

    def __init__(self, block: Arrays, window_len: int, anchor_len: int) -> None:
        self.passage = arrays.lengths_to_segment_ids(block["stretches"])
        self.first = arrays.lengths_to_offsets(block["windows"])[:-1] + self.passage * (
            window_len - 1
        )
        self.start = (
            self.first
            + (block["start"] - arrays.lengths_to_offsets(block["lengths"])[:-1])[
                self.passage
            ]
        )
        ngrams = _byte_ngrams(block["text"])
        anchors = self.first + block["anchor_offsets"]
        shifts = [
            *range(0, anchor_len - _NGRAM_BYTES, _NGRAM_BYTES),
            anchor_len - _NGRAM_BYTES,
        ]
        hashes = arrays.combine_hashes(ngrams[anchors + shift] for shift in shifts)
        self.keys, self.key = arrays.factorize_hashes(hashes)


def _route_passages(
    passages: DataFrame, window_len: int, anchor_len: int, slice_bytes: int
) -> tuple[DataFrame, int]:
    """Return the parts of ``passages`` with non-unique anchors, each tagged with its ``leader``, and their total size.

    Each leader identifies a document segment short enough that its distinct windows fill at most half a slice.
    This guarantees that a split group shrinks on every pass.
    """
    segment_len = slice_bytes // (2 * window_len)

    def encode(batch: pa.RecordBatch) -> Arrays:
        texts = [np.frombuffer(text, np.uint8) for text in batch["text"].to_pylist()]
        window_counts, offsets = [], []
        for text in texts:
            anchors = _select_anchors(text, window_len, anchor_len)
            run_starts = np.flatnonzero(arrays.changes(anchors))
            window_counts.append(np.append(run_starts[1:], len(anchors)) - run_starts)
            offsets.append(anchors[run_starts] - run_starts)
        return {name: batch[name].to_numpy() for name in (*DOC_KEY, "start")} | {
            "text": np.concatenate(texts),
            "lengths": np.array([len(text) for text in texts]),
            "stretches": np.array([len(counts) for counts in window_counts]),
            "windows": np.concatenate(window_counts),
            "anchor_offsets": np.concatenate(offsets),
        }

    def aggregate_anchors(block: Arrays) -> Arrays:
        runs = _AnchorRuns(block, window_len, anchor_len)
        segment_hashes = arrays.combine_hashes(
            [
                *(block[name][runs.passage] for name in DOC_KEY),
                runs.start // segment_len,
            ]
        )
        leaders = np.full(len(runs.keys), np.iinfo(np.int64).max)
        np.minimum.at(
            leaders, runs.key, (segment_hashes >> np.uint64(2)).view(np.int64) + 1
        )
        return {"key": runs.keys, "count": np.bincount(runs.key), "leader": leaders}

    def mask_unique_anchors(totals: Arrays, _partition: int) -> Arrays:
        return {"leader": totals["leader"] * (totals["count"] > 1)}

    def extract_candidates(block: Arrays, totals: Arrays) -> pa.Table:
        runs = _AnchorRuns(block, window_len, anchor_len)
        leaders = totals["leader"][runs.key]
        is_boundary = np.any(
            [
                arrays.changes(keys)
                for keys in (leaders, runs.passage, runs.start // segment_len)
            ],
            0,
        )
        first_runs = np.flatnonzero(is_boundary)
        lengths = np.add.reduceat(block["windows"], first_runs) + window_len - 1
        first_runs, lengths = (
            first_runs[leaders[first_runs] > 0],
            lengths[leaders[first_runs] > 0],
        )
        return pa.table(
            {name: block[name][runs.passage[first_runs]] for name in DOC_KEY}
            | {
                "start": runs.start[first_runs],
                "text": _extract_substrings(
                    block["text"], runs.first[first_runs], lengths
                ),
                "leader": leaders[first_runs],
            }
        )

    # With whole windows as anchors, each byte uses as much memory as an entire anchor run normally does.
    stored = blocks.build_blocks(
        passages, encode, slice_bytes if anchor_len == window_len else None
    )
    totals = blocks.aggregate_by_key(
        stored, aggregate_anchors, least=["leader"], finish=mask_unique_anchors
    )
    routed = blocks.map_blocks_with_totals(
        stored, [totals], extract_candidates, f"{_PASSAGES_SCHEMA}, leader bigint"
    )
    routed, metrics = materialize_measured(
        routed.withColumn("size", length("text")), size=F.sum("size")
    )
    release(stored.table)
    return routed, metrics["size"] or 0


def _extract_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    buffer = text.tobytes()
    bounds = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
    return pa.array([buffer[start:end] for start, end in bounds], pa.binary())


def _mark_repeats(
    routed: DataFrame, size: int, window_len: int, slice_bytes: int
) -> DataFrame:
    """Return repeated ranges (null ``text``) and the unresolved passages of split groups (non-null ``text``)."""

    def mark_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("group")
        starts = np.flatnonzero(arrays.changes(shard["group"].to_numpy()))
        splits = starts[
            arrays.changes(
                arrays.lengths_to_offsets(shard["size"].to_numpy())[starts]
                // _SHARED_INDEX_BYTES
            )
        ]
        chunks = map(shard.slice, splits, np.diff(splits, append=len(shard)))
        return pa.concat_tables(
            _mark_passage_repeats(chunk, window_len) for chunk in chunks
        )

    split_groups = (
        routed.groupBy("leader")
        .agg(ceil(F.sum("size") / slice_bytes).alias("slices"))
        .filter("slices > 1")
    )
    group = xxhash64("leader", pmod(xxhash64(*DOC_KEY, "start"), col("slices")))
    shard = pmod(group, lit(size // (2 * _SHARED_INDEX_BYTES) + 1))
    return (
        join_many_to_one(routed, split_groups, "leader")
        .withColumns(
            {"group": group, "shard": shard, "is_cut": col("slices").isNotNull()}
        )
        .repartition(runtime.task_count(routed.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(
            mark_shard, f"{DOC_KEY_SCHEMA}, start bigint, end bigint, text binary"
        )
    )


def _mark_passage_repeats(passages: pa.Table, window_len: int) -> pa.Table:
    """Mark repeated windows in ``passages``, sorting them first so that index order matches corpus order."""
    sort_cols = [*DOC_KEY, "start"]
    passages = passages.sort_by([(name, "ascending") for name in sort_cols])
    passages = passages.filter(
        np.any(
            [arrays.changes(passages[name].to_numpy()) for name in sort_cols], axis=0
        )
    )
    lengths = passages["size"].to_numpy().astype(np.int64)
    starts = arrays.lengths_to_offsets(lengths + 1)[:-1]
    text = np.frombuffer(b"\0".join([*passages["text"].to_pylist(), b""]), np.uint8)
    symbols = text.astype(np.uint16) + 1
    symbols[starts + lengths] = _FIRST_SEPARATOR + np.arange(len(starts)) % (
        LARGEST_SYMBOL + 1 - _FIRST_SEPARATOR
    )

    # Skip exact duplicates of earlier passages: they are fully repeated and add nothing to the index.
    content_ids = pc.dictionary_encode(
        passages["text"].combine_chunks()
    ).indices.to_numpy()
    is_indexed = np.repeat(
        arrays.changes(np.maximum.accumulate(content_ids)), lengths + 1
    )
    is_repeat = np.ones(len(text), bool)
    is_repeat[is_indexed] = RunIndex(np.pad(symbols[is_indexed], (0, 1))).repeats(
        window_len
    )[:-1]

    def to_rows(mask: np.ndarray, with_text: bool) -> pa.Table:
        run_starts, run_ends = arrays.find_true_runs(mask)
        sizes = run_ends - run_starts + window_len - 1
        passage_ids = np.searchsorted(starts, run_starts, "right") - 1
        offsets = (
            run_starts - starts[passage_ids] + passages["start"].to_numpy()[passage_ids]
        )
        return pa.table(
            {name: passages[name].take(passage_ids) for name in DOC_KEY}
            | {
                "start": offsets,
                "end": offsets + sizes,
                "text": (
                    _extract_substrings(text, run_starts, sizes)
                    if with_text
                    else pa.nulls(len(run_starts), pa.binary())
                ),
            }
        )

    is_window = np.repeat(starts + lengths - window_len, lengths + 1) >= np.arange(
        len(text)
    )
    is_split = np.repeat(passages["is_cut"].to_numpy(), lengths + 1)
    return pa.concat_tables(
        [
            to_rows(is_window & is_repeat, False),
            to_rows(is_window & is_split & ~is_repeat, True),
        ]
    )


def _remove_marked_ranges(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_bytes(batches, size):
        spans = [_merge_ranges(bounds or []) for bounds in batch["marks"].to_pylist()]
        deduped_texts = map(_remove_spans, batch["text"].to_pylist(), spans)
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        )


def _merge_ranges(bounds: list[int]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges, given as a flat ``[start, end, ...]`` list sorted by start."""
    spans: list[tuple[int, int]] = []
    for start, end in zip(bounds[::2], bounds[1::2], strict=True):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], end))
        else:
            spans.append((start, end))
    return spans


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
