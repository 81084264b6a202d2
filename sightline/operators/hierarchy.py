"""Reporting hierarchies that allow cycles and any number of managers per node."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from sightline.errors import fail_on_rows
from sightline.functions.columns import ColumnNames, to_column_names, column
from sightline.functions.text import is_blank
from sightline.operators import graph
from sightline.operators.grouping import collect_ordered_list
from sightline.operators.joins import fetch_by_ids
from sightline.operators.skew import attach, join_many_to_one, spread_join
from sightline.storage.scratch import materialize


@dataclass(frozen=True)
class Hierarchy:
    """An adjacency list with one row per node. Derived DataFrames are built on first access and then reused.

    Attributes:
        rows: The node records, which also supply any additional fields that operators select.
        id_column: The column that identifies a node. Ids may have any atomic type and are never null.
        parent_columns: Columns that each contain one parent id or an array of them.
        position_column: If set, parent ids reference this column rather than node ids, and every holder of
            a position manages every node that references it.
        blank_ids: Whether a blank parent id references a node. By default it is treated as null.
    """

    rows: DataFrame
    id_column: str
    parent_columns: Sequence[str]
    position_column: str | None = None
    blank_ids: bool = False

    def fields(
        self, names: Sequence[str], *, id_as: str = "node", prefix: str = ""
    ) -> DataFrame:
        """Select the id and the given fields of every node."""
        field_cols = [column(name).alias(prefix + name) for name in names]
        return self.rows.select(column(self.id_column).alias(id_as), *field_cols)

    def _names_someone(self, parent_col: Column) -> Column:
        return parent_col.isNotNull() if self.blank_ids else ~is_blank(parent_col)

    @property
    def has_single_parents(self) -> bool:
        """Whether the columns alone guarantee at most one manager per node, which allows cheaper query plans."""
        primary_col, *other_cols = self.parent_columns
        return not (
            other_cols or self.position_column or _is_array(self.rows, primary_col)
        )

    @cached_property
    def nodes(self) -> DataFrame:
        """All node ids, in a single ``node`` column."""
        return self.fields(())

    @cached_property
    def named(self) -> DataFrame:
        """``(node, parent, is_primary)`` for every parent reference, whether or not the parent exists.

        References from the first parent column are primary.
        """
        primary = self.parent_columns[0]
        parent_arrays = [
            _parent_entries(self.rows, name, primary=name == primary)
            for name in self.parent_columns
        ]
        parent_refs_df = self.rows.select(
            column(self.id_column).alias("node"), inline(concat(*parent_arrays))
        )
        return parent_refs_df.filter(self._names_someone(col("parent")))

    @cached_property
    def roots(self) -> DataFrame:
        """Each ``node`` that has no parent reference."""
        return self.nodes.join(self.named, "node", "left_anti")

    @cached_property
    def _holders(self) -> DataFrame:
        position_col = column(self.position_column or self.id_column)
        return self.rows.select(
            position_col.alias("parent"), column(self.id_column).alias("holder")
        )

    @cached_property
    def edges(self) -> DataFrame:
        """Distinct ``(node, parent, is_primary)`` edges between existing nodes."""
        join_func = spread_join if self.position_column else DataFrame.join
        resolved_df = join_func(self.named, self._holders, "parent")
        return resolved_df.groupBy("node", col("holder").alias("parent")).agg(
            expr("any(is_primary) AS is_primary")
        )

    @cached_property
    def unknown(self) -> DataFrame:
        """``(node, parent)`` for references to parents that do not exist."""
        positions_df = self._holders.select("parent").distinct()
        return attach(self.named, positions_df, "parent", "left_anti").select(
            "node", "parent"
        )

    @cached_property
    def links(self) -> DataFrame:
        """``(node, parent)`` with exactly one row per node. Raises an error if a node has multiple managers."""
        if self.has_single_parents:
            parent_col = column(self.parent_columns[0])
            parent_or_null = when(self._names_someone(parent_col), parent_col)
            return self.rows.select(
                column(self.id_column).alias("node"), parent_or_null.alias("parent")
            )
        fail_on_rows(_nodes_with_multiple_parents(self), "nodes have several managers")
        orphans_df = (
            self.unknown.join(self.edges, "node", "left_anti")
            .groupBy("node")
            .agg(F.min("parent"))
        )
        return self.nodes.join(
            self.edges.select("node", "parent").union(orphans_df), "node", "left"
        )

    @cached_property
    def paths(self) -> DataFrame:
        """The ancestor path of every node, computed from ``links`` by ``graph.ancestor_paths``."""
        return graph.ancestor_paths(self.links)

    @cached_property
    def reachable(self) -> DataFrame:
        """``graph.transitive_closure`` of the edges. Positions are traversed first, then joined to their holders."""
        if not self.position_column:
            return graph.transitive_closure(self.edges)
        parent_refs_df = self.named.select("node", "parent")
        position_edges_df = parent_refs_df.join(
            self._holders.toDF("position", "node"), "node"
        ).drop("node")
        position_closure_df = graph.transitive_closure(
            position_edges_df.withColumnRenamed("position", "node")
        )
        indirect_df = spread_join(
            parent_refs_df,
            position_closure_df.withColumnRenamed("node", "parent"),
            "parent",
        )
        positions_df = (
            parent_refs_df.selectExpr("node", "parent", "1 AS distance")
            .union(indirect_df.selectExpr("node", "ancestor", "distance + 1"))
            .groupBy("node", "parent")
            .agg(expr("min(distance) AS distance"))
        )
        return spread_join(positions_df, self._holders, "parent").selectExpr(
            "node", "holder AS ancestor", "distance"
        )


def build_hierarchy(
    df: DataFrame,
    id_column: str,
    parent_columns: ColumnNames,
    *,
    position_column: str | None = None,
    fail_on_unknown: bool = False,
) -> Hierarchy:
    """Build a ``Hierarchy`` from the rows of ``df`` that have a non-null id.

    An unknown parent id is treated as no parent, or raises an error if ``fail_on_unknown`` is set.
    """
    nodes_df = df.filter(column(id_column).isNotNull())
    hierarchy = Hierarchy(
        nodes_df, id_column, to_column_names(parent_columns), position_column
    )
    if fail_on_unknown:
        fail_on_rows(hierarchy.unknown, "nodes name an unknown manager")
    return hierarchy


def _is_array(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, ArrayType)


def _parent_entries(df: DataFrame, name: str, *, primary: bool) -> Column:
    def build_entry(parent_col: Column) -> Column:
        return struct(parent_col.alias("parent"), lit(primary).alias("is_primary"))

    if _is_array(df, name):
        return coalesce(transform(column(name), build_entry), array())
    return array(build_entry(column(name)))


def _nodes_with_multiple_parents(hierarchy: Hierarchy) -> DataFrame:
    return hierarchy.edges.groupBy("node").count().filter("count > 1").select("node")


def closure(hierarchy: Hierarchy, *, include_self: bool = True) -> DataFrame:
    """Return the closure table: one row per ``(ancestor_id, descendant_id)`` with the shortest ``distance``.

    Self-pairs are included, at distance 0, only if ``include_self`` is set. This also applies to nodes on a cycle.
    """
    if hierarchy.has_single_parents:
        pairs_df = hierarchy.paths.selectExpr(
            "node", "posexplode(path) AS (distance, ancestor)"
        )
    else:
        self_pairs_df = hierarchy.nodes.selectExpr(
            "node", "node AS ancestor", "0 AS distance"
        )
        pairs_df = hierarchy.reachable.filter("node != ancestor").unionByName(
            self_pairs_df
        )
    pairs_df = pairs_df.selectExpr(
        "ancestor AS ancestor_id", "node AS descendant_id", "distance"
    )
    return pairs_df if include_self else pairs_df.filter("distance > 0")


def _find_reachable_nodes(
    hierarchy: Hierarchy, ids_df: DataFrame, edges_df: DataFrame, include_self: bool
) -> DataFrame:
    reachable_df = graph.find_reachable_nodes(
        fetch_by_ids(hierarchy.nodes, ids_df.toDF("node"), "node"), edges_df
    )
    return reachable_df if include_self else reachable_df.filter("distance > 0")


def descendants(
    hierarchy: Hierarchy, ids_df: DataFrame, *, include_self: bool = False
) -> DataFrame:
    """Traverse down from the nodes in the single-column ``ids_df`` and return ``closure`` rows for their descendants."""
    reachable_df = _find_reachable_nodes(
        hierarchy, ids_df, hierarchy.edges.select("parent", "node"), include_self
    )
    return reachable_df.selectExpr(
        "start AS ancestor_id", "node AS descendant_id", "distance"
    )


def ancestors(
    hierarchy: Hierarchy, ids_df: DataFrame, *, include_self: bool = False
) -> DataFrame:
    """Traverse up from the nodes in the single-column ``ids_df`` and return ``closure`` rows for their ancestors."""
    reachable_df = _find_reachable_nodes(
        hierarchy, ids_df, hierarchy.edges.select("node", "parent"), include_self
    )
    return reachable_df.selectExpr(
        "node AS ancestor_id", "start AS descendant_id", "distance"
    )


def closure_pairs(hierarchy: Hierarchy, fields: Sequence[str] = ()) -> DataFrame:
    """Pair each node with itself and its descendants as ``(user_id, subordinate_id)``, adding the user's ``fields``."""
    pairs_df = closure(hierarchy).selectExpr(
        "ancestor_id AS user_id", "descendant_id AS subordinate_id"
    )
    return (
        join_many_to_one(pairs_df, hierarchy.fields(fields, id_as="user_id"), "user_id")
        if fields
        else pairs_df
    )


def descendant_lists(hierarchy: Hierarchy, fields: Sequence[str] = ()) -> DataFrame:
    """List each node's descendants, like ``trees.closure_lists`` but for any hierarchy.

    Each list is sorted by distance and then id, with the node itself last.
    """
    lists_df = (
        closure(hierarchy)
        .withColumn("is_self", col("distance") == 0)
        .groupBy(col("ancestor_id").alias("node"))
        .agg(
            collect_ordered_list(col("descendant_id"), ["is_self", "distance"]).alias(
                "subordinate_ids"
            )
        )
        .join(nodes_on_cycles(hierarchy), "node", "left_anti")
    )
    return hierarchy.fields(fields).join(lists_df, "node", "right")


def direct_relations(hierarchy: Hierarchy, fields: Sequence[str] = ()) -> DataFrame:
    """Return ``(manager_id, subordinate_id, is_primary)`` for each edge, with the ``fields`` of both nodes."""
    relations_df = hierarchy.edges.selectExpr(
        "parent AS manager_id", "node AS subordinate_id", "is_primary"
    )
    for role in ("subordinate", "manager") if fields else ():
        relations_df = relations_df.join(
            hierarchy.fields(fields, id_as=f"{role}_id", prefix=f"{role}_"),
            f"{role}_id",
            "left",
        )
    return relations_df


def manager_chains(hierarchy: Hierarchy) -> DataFrame:
    """Return each ``node`` with its ancestors in ``manager_ids``, sorted by distance and then id."""
    chains_df = (
        closure(hierarchy)
        .groupBy(col("descendant_id").alias("node"))
        .agg(collect_ordered_list(col("ancestor_id"), "distance").alias("from_self"))
    )
    return chains_df.selectExpr(
        "node", "slice(from_self, 2, size(from_self)) AS manager_ids"
    )


def assign_levels(
    hierarchy: Hierarchy, *, below: DataFrame | None = None, strict: bool = False
) -> DataFrame:
    """Assign each ``node`` a ``level``: 1 if it has no manager, otherwise its deepest manager's level plus one.

    Nodes on or below a cycle get a null level, or raise an error if ``strict`` is set. If ``below`` is given
    as a single column of node ids, levels are computed only on the subgraph of those nodes and their descendants.
    """
    nodes_df = hierarchy.nodes
    edges_df = hierarchy.edges
    if below is not None:
        nodes_df = (
            descendants(hierarchy, below, include_self=True)
            .selectExpr("descendant_id AS node")
            .distinct()
        )
        edges_df = fetch_by_ids(edges_df, nodes_df.toDF("parent"), "parent")
    depths_df = graph.longest_paths_to_roots(
        nodes_df.join(edges_df, "node", "left_anti"), edges_df
    )
    levels_df = nodes_df.join(depths_df, "node", "left").selectExpr(
        "node", "steps + 1 AS level"
    )
    if strict:
        fail_on_rows(
            levels_df.filter("level IS NULL").select("node"),
            "nodes are on or below a cycle",
        )
    return levels_df


def nodes_on_cycles(hierarchy: Hierarchy) -> DataFrame:
    """Return each ``node`` that is part of a reporting cycle."""
    if hierarchy.has_single_parents:
        return hierarchy.paths.filter("on_cycle").select("node")
    edges_df = materialize(hierarchy.edges.select("node", "parent"))
    return graph.find_cycle_nodes(edges_df)


def violations(hierarchy: Hierarchy) -> DataFrame:
    """Return ``(node, violation)`` for every problem that prevents the hierarchy from being a single tree."""
    roots_df = hierarchy.roots
    multiple_roots_df = roots_df.filter(roots_df.select(count("*")).scalar() > 1)
    return (
        multiple_roots_df.selectExpr("node", "'several_roots' AS violation")
        .union(
            _nodes_with_multiple_parents(hierarchy).selectExpr(
                "node", "'several_managers'"
            )
        )
        .union(hierarchy.unknown.selectExpr("node", "'unknown_manager'").distinct())
        .union(nodes_on_cycles(hierarchy).selectExpr("node", "'cycle'"))
    )


def classify_nodes(hierarchy: Hierarchy) -> DataFrame:
    """Return each ``node`` with its ``direct_reports`` count and four classification flags.

    A leaf has a manager and no reports. A node with neither is standalone, and is not a leaf.
    """
    endpoints_df = hierarchy.edges.selectExpr(
        "stack(2, parent, 1, false, node, 0, true) AS (node, reports, managed)"
    )
    return (
        endpoints_df.union(hierarchy.nodes.selectExpr("node", "0", "false"))
        .groupBy("node")
        .agg(
            expr("sum(reports) AS direct_reports"), expr("any(managed) AS has_manager")
        )
        .selectExpr(
            "node",
            "direct_reports",
            "direct_reports > 0 AS is_manager",
            "has_manager",
            "has_manager AND direct_reports = 0 AS is_leaf",
            "NOT has_manager AND direct_reports = 0 AS is_standalone",
        )
    )


def colleagues(hierarchy: Hierarchy) -> DataFrame:
    """Return ``(node, colleague_id, shared_managers)`` for every ordered pair with a manager in common.

    The result is quadratic in team size, so large teams are distributed across many tasks. Each pair is
    emitted only for its lowest shared manager id, which avoids a shuffle to deduplicate the result.
    """
    teams_df = (
        hierarchy.edges.groupBy("node")
        .agg(expr("collect_list(parent) AS managers"))
        .selectExpr(
            "explode(managers) AS parent",
            "node",
            "if(size(managers) > 1, managers, NULL) AS managers",
        )
    )
    pairs_df = spread_join(
        teams_df,
        teams_df.toDF("parent", "colleague_id", "colleague_managers"),
        "parent",
    )
    return (
        pairs_df.withColumn("shared", array_intersect("managers", "colleague_managers"))
        .filter(
            "node != colleague_id AND (shared IS NULL OR parent = array_min(shared))"
        )
        .selectExpr(
            "node",
            "colleague_id",
            "bigint(coalesce(array_size(shared), 1)) AS shared_managers",
        )
    )


def check_relations(
    hierarchy: Hierarchy, pairs_df: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    """Add flags for whether ``first_col`` manages or reports to ``second_col``, directly or at any depth.

    All four flags are false for self-pairs and for ids that are not in the hierarchy.
    """
    closure_df = closure(hierarchy, include_self=False)
    joined_df = attach(
        pairs_df,
        closure_df.toDF(first_col, second_col, "_down"),
        [first_col, second_col],
    )
    return attach(
        joined_df,
        closure_df.toDF(second_col, first_col, "_up"),
        [first_col, second_col],
    ).select(
        *map(column, pairs_df.columns),
        expr("_down <=> 1 AS manages_directly"),
        expr("_down IS NOT NULL AS manages"),
        expr("_up <=> 1 AS reports_directly"),
        expr("_up IS NOT NULL AS reports"),
    )
