"""Traverse ``(node, parent)`` edges to any depth, in graphs with or without cycles.

Traversing one level per Spark job would take as many jobs as the graph has levels. Whole-graph traversals
instead self-join the intermediate result, which multiplies the depth covered in each pass. Each pass writes a
checkpoint that replaces the previous one, so lineage stays short and executor loss reruns only in-flight tasks.
"""

from __future__ import annotations

from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from sightline.functions.columns import estimate_total_bytes
from sightline.operators.skew import spread_join
from sightline.storage.scratch import (
    materialize,
    materialize_measured,
    materialize_with_size,
    release,
)

# With one parent per node, a pointer jump adds no rows, so a pass can chain several: two passes cover 16 levels.
JUMPS_PER_PASS = 3

_HOPS = [f"hop{index}" for index in range(JUMPS_PER_PASS + 1)]


class _PassCheckpointer:
    """Checkpoints the traversal state after each pass, then releases the previous checkpoint."""

    def __init__(self) -> None:
        self._stored: list[DataFrame] = []

    def store(
        self, state: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        state, metrics = materialize_measured(state, **aggregates)
        release(*self._stored)
        self._stored = [state]
        return state, metrics


def _join_hops(state_df: DataFrame) -> DataFrame:
    """Self-join ``state_df`` so each row becomes the struct ``hop0``, its ``next`` node's row ``hop1``, and so on.

    A row with a null ``next`` uses its own node as the join key, since null keys would all go to one partition.
    """
    hops_df = state_df.selectExpr("struct(*) AS hop0")
    for prev_hop, hop in pairwise(_HOPS):
        join_condition = f"coalesce({prev_hop}.next, hop0.node) = {hop}.node AND {prev_hop}.next IS NOT NULL"
        hops_df = hops_df.join(
            state_df.selectExpr(f"struct(*) AS {hop}"), expr(join_condition), "left"
        )
    return hops_df


def ancestor_paths(links: DataFrame) -> DataFrame:
    """Compute the ancestor path of every node, given one ``(node, parent)`` row per node.

    Returns ``node`` and:

    - ``path``: the node followed by its ancestors, nearest first and without duplicates;
    - ``unknown_parent``: the parent id of the last node in the path, if that parent does not exist;
    - ``loops``: whether the path reaches a cycle;
    - ``on_cycle``: whether the node itself is part of that cycle.
    """
    paths_df = links.selectExpr(
        "node",
        "array(node) AS path",
        "parent AS next",
        f"cast(NULL AS {links.schema['parent'].dataType.simpleString()}) AS unknown_parent",
        "false AS loops",
        "false AS on_cycle",
    )
    checkpointer = _PassCheckpointer()
    while True:
        paths_df, metrics = checkpointer.store(
            _extend_paths(paths_df), unfinished=count("next")
        )
        if not metrics["unfinished"]:
            return paths_df.drop("next")


def _extend_paths(paths_df: DataFrame) -> DataFrame:
    """Concatenate the paths of all hops, and terminate any path that revisits a node."""
    hop_paths_expr = ", ".join(f"coalesce({hop}.path, array())" for hop in _HOPS[1:])
    unknown_parent_exprs = [f"{hop}.unknown_parent" for hop in _HOPS]
    unknown_parent_exprs += [
        f"if({hop} IS NULL, {prev_hop}.next, NULL)" for prev_hop, hop in pairwise(_HOPS)
    ]
    any_hop_has_cycle = " OR ".join(f"{hop}.loops" for hop in _HOPS)
    extended_df = _join_hops(paths_df).selectExpr(
        "hop0.node",
        f"concat(hop0.path, {hop_paths_expr}) AS walk",
        f"{_HOPS[-1]}.next",
        f"coalesce({', '.join(unknown_parent_exprs)}) AS unknown_parent",
        f"{any_hop_has_cycle} AS met_loop",
        "hop0.on_cycle",
    )
    has_cycle = "(met_loop OR array_contains(walk, next)) IS TRUE"
    returns_to_start = (
        "next <=> node OR array_contains(slice(walk, 2, size(walk)), node)"
    )
    return extended_df.selectExpr(
        "node",
        f"if({has_cycle}, array_distinct(walk), walk) AS path",
        f"if({has_cycle}, NULL, next) AS next",
        "unknown_parent",
        f"{has_cycle} AS loops",
        f"on_cycle OR ({has_cycle} AND ({returns_to_start})) AS on_cycle",
    )


def find_tops(links: DataFrame) -> DataFrame:
    """Return each node's root and depth as ``(node, top, steps)``, given one ``(node, parent)`` row per node.

    An unknown parent is treated as no parent. Nodes on or below a cycle have no root and are omitted. Paths
    are not stored, so the cost stays near linear even for a single long chain.
    """
    state_df = links.selectExpr("node", "node AS top", "0L AS steps", "parent AS next")
    root_candidates_expr = ", ".join(f"{hop}.top" for hop in reversed(_HOPS))
    level_count_expr = " + ".join(f"coalesce({hop}.steps + 1, 0)" for hop in _HOPS)
    depth, checkpointer = 1, _PassCheckpointer()
    while True:
        state_df = _join_hops(state_df).selectExpr(
            "hop0.node",
            f"coalesce({root_candidates_expr}) AS top",
            f"{level_count_expr} - 1 AS steps",
            f"{_HOPS[-1]}.next",
        )
        depth *= JUMPS_PER_PASS + 1
        state_df, metrics = checkpointer.store(
            state_df, levels=expr("max(if(next IS NULL, steps + 1, 0))")
        )
        # Every path with fewer than `depth` levels has reached its root. Levels are contiguous, so if the
        # deepest of them is empty, all unresolved nodes must be on or below a cycle.
        if (metrics["levels"] or 0) < depth - 1:
            return state_df.filter("next IS NULL").selectExpr(
                "node", "top", "int(steps) AS steps"
            )


def transitive_closure(edges: DataFrame, inherited: str | None = None) -> DataFrame:
    """Return ``(node, ancestor, distance)`` for all pairs connected by one or more ``(node, parent)`` edges.

    ``distance`` is the shortest path length. A node on a cycle is its own ancestor. ``inherited`` names an
    edge column whose first non-null value along a path applies to the whole path; a pair then has one row
    per distinct inherited value.

    A shortest path longer than the depth covered so far ends in a shortest path of exactly that
    length, so only those pairs are used to extend paths (the "smart" closure of Ioannidis, VLDB 1986).
    """
    inherited_cols = [inherited] if inherited else []
    pairs_df = edges.selectExpr(
        "node", "parent AS ancestor", *inherited_cols, "1 AS distance"
    )
    depth, checkpointer = 1, _PassCheckpointer()
    while True:
        pairs_df = pairs_df.groupBy("node", "ancestor", *inherited_cols).agg(
            expr("min(distance) AS distance")
        )
        is_frontier = f"distance = {depth}"
        pairs_df, metrics = checkpointer.store(
            pairs_df, longest=estimate_total_bytes(pairs_df, is_frontier)
        )
        if not metrics["longest"]:
            return pairs_df
        frontier_df = pairs_df.filter(is_frontier).selectExpr(
            "node AS ancestor", "struct(* EXCEPT (node)) AS further"
        )
        joined_df = spread_join(
            pairs_df,
            frontier_df,
            "ancestor",
            right_bytes=metrics["longest"],
            left_is_spread=True,
        )
        extended_df = joined_df.selectExpr(
            "node",
            "further.ancestor",
            *(f"coalesce({name}, further.{name}) AS {name}" for name in inherited_cols),
            "distance + further.distance AS distance",
        )
        pairs_df = pairs_df.unionByName(extended_df)
        depth *= 2


def longest_paths_to_roots(roots_df: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, steps)``, the length of each node's longest path along ``(node, parent)`` edges to a root.

    ``roots_df`` lists the nodes without a parent. Nodes that can reach a cycle are omitted.

    An unresolved node has one ``tip`` row for each ancestor exactly ``depth`` steps above it, and is
    resolved as soon as all of those ancestors are.
    """
    resolved_df = roots_df.selectExpr("node", "0 AS steps")
    state = edges.selectExpr("node", "parent AS tip").unionByName(
        resolved_df, allowMissingColumns=True
    )
    depth, checkpointer = 1, _PassCheckpointer()
    while True:
        state, metrics = checkpointer.store(
            state,
            levels=expr("max(steps) + 1"),
            unsettled=count("tip"),
            size=estimate_total_bytes(state),
        )
        resolved_df = state.filter("tip IS NULL").drop("tip")
        if not metrics["unsettled"] or (metrics["levels"] or 0) < depth:
            return resolved_df
        unresolved_df = state.filter("tip IS NOT NULL").drop("steps")
        newly_resolved_df = (
            unresolved_df.join(
                resolved_df.withColumnRenamed("node", "tip"), "tip", "left"
            )
            .groupBy("node")
            .agg(
                expr(
                    f"if(every(steps IS NOT NULL), max(steps) + {depth}, NULL) AS steps"
                )
            )
            .filter("steps IS NOT NULL")
        )
        next_hop_df = unresolved_df.selectExpr("node AS tip", "tip AS next_tip")
        frontier_df = (
            spread_join(
                unresolved_df,
                next_hop_df,
                "tip",
                right_bytes=metrics["size"],
                left_is_spread=True,
            )
            .selectExpr("node", "next_tip AS tip")
            .distinct()
        )
        state = frontier_df.unionByName(
            resolved_df.unionByName(newly_resolved_df), allowMissingColumns=True
        )
        depth *= 2


def find_cycle_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that is part of a cycle of ``(node, parent)`` edges.

    Only nodes that ``longest_paths_to_roots`` cannot resolve can reach a cycle, so the transitive closure
    is computed over their edges only.
    """
    roots_df = (
        edges.selectExpr("parent AS node").distinct().join(edges, "node", "left_anti")
    )
    resolved_df = longest_paths_to_roots(roots_df, edges).selectExpr("node AS parent")
    return (
        transitive_closure(edges.join(resolved_df, "parent", "left_anti"))
        .filter("node = ancestor")
        .select("node")
    )


def find_reachable_nodes(start_nodes_df: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(start, node, distance)`` for each ``node`` in ``start_nodes_df`` and every node reachable from it.

    This is a breadth-first search over ``edges``, given as (source, destination) rows. The cost scales with
    the size of the result rather than the graph, and the number of passes scales with the result's depth.
    """
    edges, edges_bytes = materialize_with_size(edges.toDF("node", "next"))
    visited_df = materialize(
        start_nodes_df.selectExpr("node AS start", "node", "0 AS distance")
    )
    depth = 0
    checkpointer = _PassCheckpointer()
    while True:
        frontier_df = visited_df.filter(f"distance = {depth}")
        for _ in _HOPS:
            neighbors_df = spread_join(
                frontier_df, edges, "node", right_bytes=edges_bytes, left_is_spread=True
            )
            frontier_df = neighbors_df.selectExpr(
                "start", "next AS node", "distance + 1 AS distance"
            ).distinct()
            visited_df = visited_df.union(frontier_df)
        depth += len(_HOPS)
        shortest_df = visited_df.groupBy("start", "node").agg(
            expr("min(distance) AS distance")
        )
        visited_df, metrics = checkpointer.store(
            shortest_df, farthest=F.max("distance")
        )
        if metrics["farthest"] != depth:
            return visited_df
