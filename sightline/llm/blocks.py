"""Corpus-wide aggregation of keys too numerous for one Spark row each, such as all bigrams or shingles.

This is "group by key, then join the totals back", on arrays. The corpus is stored as *blocks*, each a row with the
arrays for a few megabytes of text. Each block emits a *partial aggregate* with one entry per key, so hot keys are
combined map-side before the shuffle. Partials are grouped by key range and merged, and the totals are cogrouped
with the blocks, in each block's key order.

A partial is split into at most the number of rows configured by ``FAN_OUT_KEY``. A corpus that needs more key
ranges uses a multi-level tree aggregation. At any scale, a group therefore has about as many keys as one block,
with many keys packed into each row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from sightline.llm.arrays import (
    changes,
    argsort_hashes,
    lengths_to_offsets,
    rebatch_by_bytes,
)
from sightline.llm.packing import Arrays, pack, pack_slices, unpack, unpack_slices
from sightline.storage.scratch import materialize_measured

BLOCK_BYTES_KEY = "spark.sightline.llm.blockBytes"
FAN_OUT_KEY = "spark.sightline.llm.fanOut"

# Maps a block's arrays to ``key`` (distinct 64-bit hashes, ascending) and any value arrays, with one entry per key.
PartialAggregator = Callable[[Arrays], Arrays]

_PARTIALS_SCHEMA = "sender bigint, part bigint, asks boolean, arrays binary"
_TOTALS_SCHEMA = "block bigint, part bigint, arrays binary"


@dataclass(frozen=True)
class BlockTable:
    """A materialized ``(block, arrays)`` table, its row count, and the sums of any requested metrics."""

    table: DataFrame
    count: int
    sums: Mapping[str, int]


def get_block_bytes(spark: SparkSession) -> int:
    """Return how many bytes of text a Python task processes at a time. It needs about 30 times that in memory."""
    return int(spark.conf.get(BLOCK_BYTES_KEY, str(8 * 1024 * 1024)))


def build_blocks(
    texts: DataFrame,
    encode: Callable[[pa.RecordBatch], Arrays],
    block_bytes: int | None = None,
) -> BlockTable:
    """Batch rows into about ``block_bytes`` bytes of ``text``, ``encode`` each batch and materialize the blocks."""
    block_bytes = block_bytes or get_block_bytes(texts.sparkSession)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, block_bytes):
            yield pa.record_batch({"arrays": [pack(encode(batch))]})

    return _materialize_blocks(
        texts.mapInArrow(encode_batches, "arrays binary").withColumn(
            "block", monotonically_increasing_id()
        )
    )


def aggregate_by_key(
    blocks: BlockTable,
    aggregator: PartialAggregator,
    *,
    least: Sequence[str] = (),
    finish: Callable[[Arrays, int], Arrays] | None = None,
    also: tuple[BlockTable, PartialAggregator] | None = None,
) -> DataFrame:
    """Aggregate values by key across ``blocks``, returning totals for ``map_blocks_with_totals`` or ``update_blocks``.

    The totals include an ``owned`` flag, which is set for each key in exactly one of the blocks that emit it.

    Args:
        blocks: The blocks that contribute values and receive totals.
        aggregator: Computes a block's keys and partial values.
        least: Names of the values to aggregate with min. All others are summed.
        finish: Computes the final result from a key range's totals and index. It sees each key once.
        also: Additional blocks, with their aggregator, that contribute values but receive no totals.
    """
    fan_out = max(2, int(blocks.table.sparkSession.conf.get(FAN_OUT_KEY, "256")))
    depth = 1
    while fan_out**depth < blocks.count:
        depth += 1
    fan_out = max(1, math.ceil(blocks.count ** (1 / depth)))

    def aggregate_level(partials_df: DataFrame, level: int) -> DataFrame:
        num_partitions = fan_out**level
        num_buckets = fan_out ** (depth - level)
        bucket_key: Column = (
            xxhash64("sender")
            if level == 1
            else expr(f"sender div {num_partitions // fan_out}")
        )
        groups = partials_df.withColumn(
            "group", pmod(bucket_key, lit(num_buckets)) * num_partitions + col("part")
        ).groupBy("group")

        def finalize_totals(
            group_key: tuple[pa.Scalar], partials: pa.Table
        ) -> pa.Table:
            merged = _MergedPartials(partials, least)
            totals = (
                finish(merged.totals, group_key[0].as_py()) if finish else merged.totals
            )
            return merged.answers(totals | {"owned": np.ones(len(merged.keys), bool)})

        def merge_and_repartition(
            group_key: tuple[pa.Scalar], partials: pa.Table
        ) -> pa.Table:
            merged = _MergedPartials(partials, least)
            return _partition_partials(
                group_key[0].as_py(),
                merged.totals | {"key": merged.keys},
                num_partitions * fan_out,
                True,
            )

        def propagate_totals(partials: pa.Table, totals: pa.Table) -> pa.Table:
            return _MergedPartials(partials, least).answers(_concat_partitions(totals))

        if level == depth:
            return groups.applyInArrow(finalize_totals, _TOTALS_SCHEMA)
        parent_totals_df = aggregate_level(
            groups.applyInArrow(merge_and_repartition, _PARTIALS_SCHEMA), level + 1
        )
        return groups.cogroup(parent_totals_df.groupBy("block")).applyInArrow(
            propagate_totals, _TOTALS_SCHEMA
        )

    block_partials_df = _compute_partials(blocks, aggregator, fan_out, asks=True)
    return aggregate_level(
        (
            block_partials_df.union(_compute_partials(*also, fan_out, asks=False))
            if also
            else block_partials_df
        ),
        1,
    )


def map_blocks_with_totals(
    blocks: BlockTable,
    totals_dfs: Sequence[DataFrame],
    func: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block, passing the block's arrays followed by its totals from each of ``totals_dfs``."""
    tags = range(len(totals_dfs))
    tagged_df = reduce(
        DataFrame.union, (totals_dfs[tag].withColumn("topic", lit(tag)) for tag in tags)
    )

    def map_block(block: pa.Table, tagged_totals: pa.Table) -> pa.Table:
        totals = [
            _concat_partitions(
                tagged_totals.filter(tagged_totals["topic"].to_numpy() == tag)
            )
            for tag in tags
        ]
        return func(unpack(block["arrays"][0].as_py()), *totals)

    return (
        blocks.table.groupBy("block")
        .cogroup(tagged_df.groupBy("block"))
        .applyInArrow(map_block, schema)
    )


def update_blocks(
    blocks: BlockTable,
    totals_dfs: Sequence[DataFrame],
    update: Callable[..., Arrays],
    metric_names: Sequence[str] = (),
) -> BlockTable:
    """Like ``map_blocks_with_totals``, but materialize new blocks and sum the scalar outputs in ``metric_names``."""

    def update_block(*inputs: Arrays) -> pa.Table:
        arrays = update(*inputs)
        metrics = {name: [int(arrays.pop(name))] for name in metric_names}
        return pa.table({"arrays": [pack(arrays)], **metrics})

    updated_df = map_blocks_with_totals(
        blocks,
        totals_dfs,
        update_block,
        ", ".join(["arrays binary", *(f"{name} bigint" for name in metric_names)]),
    )
    return _materialize_blocks(
        updated_df.withColumn("block", monotonically_increasing_id()), metric_names
    )


def _materialize_blocks(df: DataFrame, metric_names: Sequence[str] = ()) -> BlockTable:
    """Materialize the blocks. Block ids are read only from the stored table, so task retries cannot change them."""
    sum_exprs = {name: coalesce(F.sum(name), lit(0)) for name in metric_names}
    table, metrics = materialize_measured(df, blocks=F.count("*"), **sum_exprs)
    return BlockTable(
        table, metrics["blocks"], {name: metrics[name] for name in metric_names}
    )


def _compute_partials(
    blocks: BlockTable,
    aggregator: PartialAggregator,
    num_partitions: int,
    *,
    asks: bool,
) -> DataFrame:
    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, arrays in zip(batch["block"], batch["arrays"], strict=True):
                yield from _partition_partials(
                    block_id.as_py(),
                    aggregator(unpack(arrays.as_py())),
                    num_partitions,
                    asks,
                ).to_batches()

    return blocks.table.mapInArrow(aggregate_batches, _PARTIALS_SCHEMA)


def _partition_partials(
    sender_id: int, partial: Arrays, num_partitions: int, asks: bool
) -> pa.Table:
    """Partition a partial into equal key ranges: one row per non-empty range, or a single row if it has no keys."""
    partition_ids = (
        (partial["key"] >> np.uint64(32)) * np.uint64(num_partitions) >> np.uint64(32)
    ).view(np.int64)
    starts = np.flatnonzero(changes(partition_ids)) if len(partition_ids) else [0]
    return pa.table(
        {
            "sender": [sender_id] * len(starts),
            "part": partition_ids[starts] if len(partition_ids) else [0],
            "asks": [asks] * len(starts),
            "arrays": pack_slices(partial, [*starts, len(partition_ids)]),
        }
    )


class _MergedPartials:
    """The distinct ``keys`` of a group of partial aggregates, and the ``totals`` of their values."""

    def __init__(self, partials: pa.Table, least: Sequence[str]) -> None:
        partials = partials.sort_by([("asks", "descending"), ("sender", "ascending")])
        self._asking = partials.drop_columns("arrays").filter(partials["asks"])
        values, lengths = unpack_slices(partials["arrays"].to_pylist())
        self._bounds = lengths_to_offsets(lengths[: len(self._asking)])
        self._order = argsort_hashes(values["key"])
        keys = values.pop("key")[self._order]
        self._is_first = changes(keys)
        self._firsts = np.flatnonzero(self._is_first)
        self.keys = keys[self._firsts]
        self.totals = {
            name: self._total(column, name in least) for name, column in values.items()
        }

    def _total(self, column: np.ndarray, least: bool) -> np.ndarray:
        ordered = column.take(self._order, axis=0).astype(np.int64, copy=False)
        if least:
            return np.minimum.reduceat(ordered, self._firsts)
        prefix_sums = np.cumulative_sum(ordered, axis=0, include_initial=True)
        return np.diff(
            prefix_sums.take(np.append(self._firsts, len(ordered)), axis=0), axis=0
        )

    def answers(self, totals: Arrays) -> pa.Table:
        """Return the ``totals`` for each partial with ``asks`` set. Each owned key gets one owner, chosen uniformly."""
        key_indices = np.empty(len(self._order), np.int64)
        key_indices[self._order] = np.cumsum(self._is_first, dtype=np.int32) - 1
        key_counts = np.diff(self._firsts, append=len(self._order)).astype(np.uint32)
        is_owner = np.zeros(len(self._order), bool)
        is_owner[
            self._order[self._firsts + self.keys.astype(np.uint32) % key_counts]
        ] = totals["owned"]
        requested_indices = key_indices[: self._bounds[-1]]
        requested_totals = {
            name: column.take(requested_indices, axis=0)
            for name, column in totals.items()
            if name != "owned"
        }
        packed = pa.array(
            pack_slices(
                requested_totals | {"owned": is_owner[: len(requested_indices)]},
                self._bounds,
            ),
            pa.binary(),
        )
        return pa.table(
            {
                "block": self._asking["sender"],
                "part": self._asking["part"],
                "arrays": packed,
            }
        )


def _concat_partitions(totals: pa.Table) -> Arrays:
    return unpack_slices(totals.sort_by("part")["arrays"].to_pylist())[0]
