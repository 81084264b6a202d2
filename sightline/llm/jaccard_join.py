"""Cluster near-duplicate documents with an exact, prefix-tree-based Jaccard similarity join on word shingles.

1. Filter out documents with too many unshared shingles to reach the threshold, and deduplicate identical sets.
2. Sort the shingles of the remaining sets by ascending global frequency, so that any two similar sets share a
   prefix shingle. Both land in the *group* keyed by that shingle's *leader*, the smallest set ID containing it.
3. Split groups into tiles of bounded size and join each tile with a prefix tree. A group's most representative set
   is replicated to all its tiles, which connects most of a large group of near-duplicates in linear time.
4. Join only the sets still outside their group's largest component against the rest of the group.

No edge that could change a component is skipped. Shingles and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from sightline.llm import arrays, blocks, corpus
from sightline.llm.components import connected_components, merge_components
from sightline.llm.corpus import DOC_KEY
from sightline.llm.packing import Arrays
from sightline.llm.prefix_tree import OrderedSet, find_similar_sets
from sightline.operators.skew import attach, join_many_to_one
from sightline.storage.scratch import materialize, materialize_measured, release

# Each set counts as at least this many shingles when sizing tiles, which bounds the pairs per tile for short texts.
_MIN_TILE_LOAD = 512
_BYTES_PER_SHINGLE = 16

_ORDERED_SETS_SCHEMA = pa.schema(
    [
        ("set_id", pa.int64()),
        ("size", pa.int64()),
        ("shingles", pa.binary()),
        ("frequencies", pa.binary()),
        ("leaders", pa.list_(pa.int64())),
    ]
)


def jaccard_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` (a row count) for each input row.

    Each document is represented by its distinct shingles of ``shingle_words`` words, with A-Z lowercased; a shorter
    text forms one shingle. Documents are connected if their Jaccard similarity is at least ``threshold``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component, or null if all its IDs are null. A text
    that is null or has no words has no shingles and matches nothing. Duplicate rows each produce an output row,
    other columns are ignored, and an empty corpus returns no rows.
    """
    return _cluster_documents(docs, shingle_words, threshold).select(
        corpus.restore_doc_id().alias("doc_id"),
        "n_shingles",
        corpus.restore_doc_id("first.doc").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first row of each component found by ``jaccard_components``, with all its columns.

    Repeated rows are deduplicated. Texts that are null or have no words never count as duplicates and are all kept.
    """
    clustered = _cluster_documents(docs, shingle_words, threshold).filter(
        "component_size > 1"
    )
    keep_flags = clustered.select(
        *DOC_KEY, (struct(*DOC_KEY) == col("first")).alias("is_first")
    ).distinct()
    flagged = corpus.join_results(docs, keep_flags)
    return corpus.unpack_row(
        flagged.filter("is_first IS NULL").union(
            flagged.filter("is_first").dropDuplicates(DOC_KEY)
        )
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each row's ``DOC_KEY`` and ``n_shingles``, with its component's size and smallest key (``first``)."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = corpus.select_keyed_texts(docs)
    with corpus.lean_storage(docs.sparkSession):
        sets = _prefilter_sets(texts, shingle_words, exact_threshold)
        candidates = sets.filter("linkable")
        representatives = (
            candidates.groupBy("set_id")
            .agg(F.min(struct(*DOC_KEY)).alias("key"))
            .select("set_id", "key.*")
        )
        ordered_sets = _order_shingles_by_frequency(
            join_many_to_one(texts, representatives, DOC_KEY, "inner").dropDuplicates(
                ["set_id"]
            ),
            shingle_words,
            exact_threshold,
        )
        components = _cluster_similar_sets(
            ordered_sets, exact_threshold
        ).withColumnRenamed("node", "set_id")
        release(ordered_sets)
        labelled = join_many_to_one(candidates, components, "set_id").withColumn(
            "component", coalesce("component", "set_id")
        )
        component_stats = labelled.groupBy("component").agg(
            F.min(struct(*DOC_KEY)).alias("first"), F.count("*").alias("component_size")
        )
        clustered = join_many_to_one(labelled, component_stats, "component").select(
            *DOC_KEY, "n_shingles", "first", "component_size"
        )
    return clustered.union(
        sets.filter("NOT linkable").select(
            *DOC_KEY, "n_shingles", struct(*DOC_KEY), lit(1)
        )
    )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    lengths, tokens, words = arrays.split_words(texts)
    offsets = arrays.lengths_to_offsets(lengths + shingle_words - 1)
    padded = np.zeros(offsets[-1] + shingle_words, np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], lengths)] = arrays.hash_strings(words)[
        tokens
    ]
    hashes = arrays.combine_hashes(
        padded[shift : shift + offsets[-1]] for shift in range(shingle_words)
    )
    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    return [
        arrays.sorted_unique(hashes[start : start + count])
        for start, count in zip(offsets[:-1], counts, strict=True)
    ]


def _min_overlap(size: Any, threshold: Fraction) -> Any:
    return -(-size * threshold.numerator // threshold.denominator)


def _prefilter_sets(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each row's ``DOC_KEY``, ``set_id``, ``n_shingles`` and whether it is a join candidate (``linkable``).

    A set cannot match if it has more unshared shingles than the threshold allows. Scanning a fraction of the hash
    space of about ``2 * (1 - threshold)`` is enough to rule out most such sets; the rest go on to the join.
    """
    max_hash = np.uint64(
        int(min(1, 2 * (1 - threshold) + Fraction(1, 50)) * (2**64 - 1))
    )

    def encode(batch: pa.RecordBatch) -> Arrays:
        sets = _build_shingle_sets(batch["text"], shingle_words)
        sampled_sets = [
            shingles[: np.searchsorted(shingles, max_hash, "right")]
            for shingles in sets
        ]
        return {name: batch[name].to_numpy() for name in DOC_KEY} | {
            "set_id": np.array(
                [xxhash.xxh3_64_intdigest(shingles) for shingles in sets], np.uint64
            ).view(np.int64),
            "n_shingles": np.array([len(shingles) for shingles in sets]),
            "lengths": np.array([len(shingles) for shingles in sampled_sets]),
            "shingles": np.concatenate(sampled_sets),
        }

    def count_shingles(block: Arrays) -> Arrays:
        keys, counts = np.unique(block["shingles"], return_counts=True)
        return {"key": keys, "count": counts}

    def flag_candidates(block: Arrays, totals: Arrays) -> pa.Table:
        is_unshared = (
            totals["count"][arrays.factorize_hashes(block.pop("shingles"))[1]] == 1
        )
        sizes = block["n_shingles"]
        n_unshared = arrays.sum_by_group(
            arrays.lengths_to_segment_ids(block.pop("lengths")), is_unshared, len(sizes)
        )
        return pa.table(
            block
            | {
                "linkable": (sizes > 0)
                & (sizes - n_unshared >= _min_overlap(sizes, threshold))
            }
        )

    encoded_blocks = blocks.build_blocks(texts, encode)
    schema = (
        f"{corpus.DOC_KEY_SCHEMA}, set_id bigint, n_shingles bigint, linkable boolean"
    )
    sets = materialize(
        blocks.map_blocks_with_totals(
            encoded_blocks,
            [blocks.aggregate_by_key(encoded_blocks, count_shingles)],
            flag_candidates,
            schema,
        )
    )
    release(encoded_blocks.table)
    return sets


def _order_shingles_by_frequency(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each set's shared shingles in ascending frequency order, with the ``leaders`` of its prefix."""

    def encode(batch: pa.RecordBatch) -> Arrays:
        sets = _build_shingle_sets(batch["text"], shingle_words)
        keys, shingle_ids = arrays.factorize_hashes(np.concatenate(sets))
        sizes = np.array([len(shingles) for shingles in sets])
        return {
            "set_id": batch["set_id"].to_numpy(),
            "size": sizes,
            "key": keys,
            "members": shingle_ids,
        }

    def compute_shingle_stats(block: Arrays) -> Arrays:
        leaders = np.full(len(block["key"]), np.iinfo(np.int64).max)
        np.minimum.at(
            leaders, block["members"], np.repeat(block["set_id"], block["size"])
        )
        return {
            "key": block["key"],
            "count": np.bincount(block["members"]),
            "leader": leaders,
        }

    def sort_shingles(block: Arrays, totals: Arrays) -> pa.Table:
        rows = []
        sets = np.split(block["members"], np.cumsum(block["size"])[:-1])
        for set_id, shingle_ids in zip(block["set_id"].tolist(), sets, strict=True):
            shared = shingle_ids[totals["count"][shingle_ids] > 1]
            prefix_length = len(shared) - _min_overlap(len(shingle_ids), threshold) + 1
            if prefix_length > 0:
                shared = shared[np.argsort(totals["count"][shared], kind="stable")]
                rows.append(
                    {
                        "set_id": set_id,
                        "size": len(shingle_ids),
                        "shingles": block["key"][shared].tobytes(),
                        "frequencies": totals["count"][shared].tobytes(),
                        "leaders": arrays.sorted_unique(
                            totals["leader"][shared[:prefix_length]]
                        ),
                    }
                )
        return pa.Table.from_pylist(rows, _ORDERED_SETS_SCHEMA)

    encoded_blocks = blocks.build_blocks(texts, encode)
    totals = blocks.aggregate_by_key(
        encoded_blocks, compute_shingle_stats, least=["leader"]
    )
    schema = "set_id bigint, size bigint, shingles binary, frequencies binary, leaders array<bigint>"
    ordered_sets = materialize(
        blocks.map_blocks_with_totals(encoded_blocks, [totals], sort_shingles, schema)
    )
    release(encoded_blocks.table)
    return ordered_sets


def _cluster_similar_sets(ordered_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the connected components of the set similarity graph."""
    tile_capacity = max(
        4 * _MIN_TILE_LOAD,
        blocks.get_block_bytes(ordered_sets.sparkSession) // _BYTES_PER_SHINGLE,
    )
    tile_count = least(
        F.count("*"), ceil(F.sum(greatest("size", lit(_MIN_TILE_LOAD))) / tile_capacity)
    )
    members = ordered_sets.selectExpr(
        "set_id",
        "size",
        "length(shingles) / size AS typicality",
        "explode(leaders) AS leader",
    )
    groups = members.groupBy("leader").agg(
        tile_count.alias("rows"),
        expr("max_by(set_id, (typicality, set_id)) AS hub"),
        expr("count(*) AS sets"),
    )
    members, metrics = materialize_measured(
        attach(members, groups.filter("sets > 1"), "leader", "inner"),
        cut=expr("count_if(rows > 1)"),
    )
    initial_tiles = members.select(
        "set_id",
        "leader",
        explode(
            when(expr("set_id = hub"), _all_bucket_ids("rows")).otherwise(
                array(_hash_bucket_id("rows"))
            )
        ).alias("row"),
        lit(0).alias("col"),
        lit(True).alias("stored"),
        lit(True).alias("probes"),
        col("set_id").alias("component"),
    )
    components = connected_components(
        _find_edges_in_tiles(initial_tiles, ordered_sets, threshold)
    )
    if not metrics["cut"]:
        return components

    split_members = members.filter("rows > 1").join(
        components.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    split_members = materialize(
        split_members.withColumn("component", coalesce("component", "set_id"))
    )
    return merge_components(
        components,
        _find_edges_in_tiles(
            _build_cross_component_tiles(split_members, tile_count),
            ordered_sets,
            threshold,
        ),
    )


def _build_cross_component_tiles(members: DataFrame, tile_count: Column) -> DataFrame:
    """Build a tile grid per group that pairs each set outside the group's largest component with every member."""
    component_sizes = members.groupBy("leader", "component").count()
    main_components = component_sizes.groupBy("leader").agg(
        expr("max_by(component, (count, component)) AS main")
    )
    unmerged_sets = join_many_to_one(
        members, main_components, "leader", "inner"
    ).filter("component != main")
    grid_widths = unmerged_sets.groupBy("leader", "main").agg(tile_count.alias("cols"))
    grid_members = join_many_to_one(members, grid_widths, "leader", "inner")
    build_side = grid_members.filter("component != main").withColumns(
        {"row": explode(_all_bucket_ids("rows")), "col": _hash_bucket_id("cols")}
    )
    probe_side = grid_members.withColumns(
        {"row": _hash_bucket_id("rows"), "col": explode(_all_bucket_ids("cols"))}
    )
    tiles = build_side.withColumn("stored", lit(True)).unionByName(
        probe_side.withColumn("stored", lit(False))
    )
    return tiles.selectExpr(
        "set_id", "leader", "row", "col", "stored", "NOT stored AS probes", "component"
    )


def _hash_bucket_id(bucket_count_col: str) -> Column:
    return pmod(xxhash64("leader", "set_id"), col(bucket_count_col))


def _all_bucket_ids(bucket_count_col: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(bucket_count_col) - 1)


def _find_edges_in_tiles(
    tiles: DataFrame, ordered_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges ``(a, b)`` between the components of similar sets that share a tile."""

    def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = np.concatenate(
                [_join_tile(tile.values, threshold) for tile in batch["sets"]], axis=1
            )
            yield pa.record_batch({"a": edges[0], "b": edges[1]})

    member = struct("component", "size", "shingles", "frequencies", "stored", "probes")
    sets_by_tile = attach(tiles, ordered_sets, "set_id", "inner").groupBy(
        "leader", "row", "col"
    )
    return (
        sets_by_tile.agg(collect_list(member).alias("sets"))
        .select("sets")
        .mapInArrow(join_tiles, "a bigint, b bigint")
    )


def _join_tile(members: pa.StructArray, threshold: Fraction) -> np.ndarray:
    """Return the fewest edges that connect all similar sets in a tile, as a ``(2, n)`` array of component IDs."""
    build_indices, probe_indices = (
        np.flatnonzero(members.field(side).to_numpy(False))
        for side in ("stored", "probes")
    )
    components, component_indices = np.unique(
        members.field("component").to_numpy(), return_inverse=True
    )
    roots = np.arange(len(components))
    if len(build_indices) and len(probe_indices) and len(components) > 1:
        sets = _rank_shingles(members)
        for build_pos, matches in find_similar_sets(
            [sets[i] for i in build_indices],
            [sets[i] for i in probe_indices],
            threshold,
        ):
            matched_roots = roots[
                component_indices[
                    np.append(probe_indices[matches], build_indices[build_pos])
                ]
            ]
            if matched_roots.min() < matched_roots.max():
                roots[np.isin(roots, matched_roots, kind="table")] = matched_roots.min()
    merged_indices = np.flatnonzero(roots != np.arange(len(roots)))
    return np.stack([components[merged_indices], components[roots[merged_indices]]])


def _rank_shingles(members: pa.StructArray) -> list[OrderedSet]:
    """Return a tile's sets with their shingles replaced by zero-based ranks that preserve the global order."""
    buffers = members.field("shingles").to_pylist()
    shingles, shingle_ids = np.unique(
        np.frombuffer(b"".join(buffers), np.uint64), return_inverse=True
    )
    frequencies, ranks = np.empty((2, len(shingles)), np.int64)
    frequencies[shingle_ids] = np.frombuffer(
        b"".join(members.field("frequencies").to_pylist()), np.int64
    )
    ranks[np.argsort(frequencies, kind="stable")] = np.arange(len(shingles))
    rows = np.split(
        ranks[shingle_ids],
        np.cumsum([len(buffer) // shingles.itemsize for buffer in buffers])[:-1],
    )
    return [
        OrderedSet(row, size)
        for row, size in zip(rows, members.field("size").to_pylist(), strict=True)
    ]
