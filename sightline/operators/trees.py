"""Dimensions and roll-ups of hierarchies with at most one parent per node.

All of these functions fail on a node with multiple parents. Cycles and multiple roots are allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from sightline.functions.columns import column
from sightline.operators import graph
from sightline.operators.grouping import collect_ordered_list
from sightline.operators.hierarchy import Hierarchy
from sightline.operators.ordering import with_sort_key
from sightline.operators.skew import join_many_to_one

_REACHES_ROOT = "NOT loops AND unknown_parent IS NULL"


def closure_lists(
    hierarchy: Hierarchy, fields: Sequence[str] = (), order_by: str | None = None
) -> DataFrame:
    """Return each ``node`` not on a cycle with its ``fields`` and ``subordinate_ids`` (descendants, then itself).

    A list starts with the node's children, followed recursively by the descendants of each child in turn.
    Siblings are ordered by the column ``order_by``, or by id if it is omitted.

    That order is the same under every ancestor, so the nodes are ranked once and each list is sorted by
    rank. A root's list holds its whole tree in one row; ``closure_pairs`` has no such limit on tree size.
    """
    paths = hierarchy.paths.filter("NOT on_cycle")
    paths = (
        _with_sort_keys(paths, hierarchy, order_by)
        if order_by
        else paths.withColumn("keys", col("path"))
    )
    keyed_paths = paths.selectExpr(
        "node", "path", "reverse(slice(keys, 2, size(keys))) AS above", "keys[0] AS own"
    )
    subordinate_lists = (
        with_sort_key(keyed_paths, ["above", "own"], "rank")
        .selectExpr("node AS member", "rank", "explode(path) AS head")
        .selectExpr("head AS node", "member", "member = head AS is_self", "rank")
        .groupBy("node")
        .agg(
            collect_ordered_list(col("member"), ["is_self", "rank"]).alias(
                "subordinate_ids"
            ),
            expr("any(is_self) AS listed"),
        )
        .filter("listed")
        .drop("listed")
    )
    return hierarchy.fields(fields).join(subordinate_lists, "node", "right")


def _with_sort_keys(paths: DataFrame, hierarchy: Hierarchy, order_by: str) -> DataFrame:
    """Add ``keys``, an array with the sort key that orders each node on the path among its siblings."""
    sort_keys = hierarchy.fields([order_by]).toDF("step", "order")
    path_nodes = paths.selectExpr("node", "posexplode(path) AS (distance, step)").join(
        sort_keys, "step"
    )
    keys = path_nodes.groupBy("node").agg(
        collect_ordered_list(struct("order", "step"), "distance").alias("keys")
    )
    return paths.join(keys, "node")


def count_levels(hierarchy: Hierarchy) -> int:
    """Return the number of levels in the deepest tree that has a valid root."""
    return (
        hierarchy.paths.filter(_REACHES_ROOT)
        .selectExpr("coalesce(max(size(path)), 0)")
        .first()[0]
    )


def flatten_levels(hierarchy: Hierarchy, fields: Sequence[str] = ()) -> DataFrame:
    """Build a flattened dimension with ``level_1`` to ``level_N``, the node's ``level`` and its ``fields``.

    The level columns hold the path from the root down to the node, padded with the node itself. Nodes that
    do not reach a root are excluded; ``find_unrooted_nodes`` lists them.
    """
    level_exprs = [
        f"coalesce(try_element_at(path, -{n}), node) AS level_{n}"
        for n in range(1, count_levels(hierarchy) + 1)
    ]
    flattened = hierarchy.paths.filter(_REACHES_ROOT).selectExpr(
        "node AS _node", *level_exprs, "size(path) AS level"
    )
    return flattened.join(
        hierarchy.fields(fields, id_as="_node"), "_node", "left"
    ).drop("_node")


def find_unrooted_nodes(hierarchy: Hierarchy) -> DataFrame:
    """Return ``(node, reason)`` for nodes whose ancestor path ends in a cycle or at an unknown parent."""
    reason = "CASE WHEN on_cycle THEN 'on_cycle' WHEN loops THEN 'below_cycle' ELSE 'unknown_parent' END AS reason"
    return hierarchy.paths.filter(f"NOT ({_REACHES_ROOT})").selectExpr("node", reason)


def compute_tree_stats(hierarchy: Hierarchy) -> DataFrame:
    """Return each tree's ``root_id``, ``depth`` in levels, ``headcount`` and the size of its ``widest`` level."""
    level_sizes = graph.find_tops(hierarchy.links).groupBy("top", "steps").count()
    return level_sizes.groupBy(col("top").alias("root_id")).agg(
        expr("max(steps) + 1 AS depth"),
        expr("sum(count) AS headcount"),
        expr("max(count) AS widest"),
    )


def find_nearest_matching_ancestor(
    hierarchy: Hierarchy, condition: Column
) -> DataFrame:
    """Return ``(node, nearest_id)``: the nearest ancestor matching ``condition``, including the node itself.

    Nodes whose ancestor path ends or cycles without a match are omitted.
    """
    matches = hierarchy.rows.filter(condition).select(
        column(hierarchy.id_column).alias("node")
    )
    edges = hierarchy.links.join(
        matches.selectExpr("node", "true AS matches"), "node", "left"
    )
    roots = graph.find_tops(
        edges.selectExpr("node", "if(matches, NULL, parent) AS parent")
    )
    return roots.join(matches.toDF("top"), "top", "left_semi").selectExpr(
        "node", "top AS nearest_id"
    )


def propagate_to_ancestors(
    hierarchy: Hierarchy, facts: DataFrame, owner_column: str
) -> DataFrame:
    """Replicate each fact for its owner and all of the owner's ancestors, adding ``ancestor_id`` and ``distance``.

    Facts whose owner is not in the hierarchy are dropped.
    """
    paths = hierarchy.paths.select(
        col("node").alias(owner_column), col("path").alias("_path")
    )
    facts_with_paths = join_many_to_one(facts, paths, owner_column, "inner")
    return facts_with_paths.selectExpr(
        "* EXCEPT (_path)", "posexplode(_path) AS (distance, ancestor_id)"
    )


def roll_up(
    hierarchy: Hierarchy, facts: DataFrame, owner_column: str, measures: Sequence[str]
) -> DataFrame:
    """Sum each measure per ``node``, over its own facts (``own_<measure>``) and its subtree (``total_<measure>``).

    A sum is null if there are no values. Facts are pre-aggregated per owner before being propagated to ancestors.
    """
    owner_totals = facts.groupBy(column(owner_column)).agg(
        *(F.sum(column(name)).alias(name) for name in measures)
    )
    is_owner = col("distance") == 0
    sums = (
        propagate_to_ancestors(hierarchy, owner_totals, owner_column)
        .groupBy(col("ancestor_id").alias("node"))
        .agg(
            *(
                F.sum(when(is_owner, column(name))).alias(f"own_{name}")
                for name in measures
            ),
            *(F.sum(column(name)).alias(f"total_{name}") for name in measures),
        )
    )
    return hierarchy.nodes.join(sums, "node", "left")
