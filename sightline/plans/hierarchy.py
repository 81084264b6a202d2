"""Queries over the CRM's user reporting and role hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sightline.operators import hierarchy, roles, trees
from sightline.operators.changes import live_records
from sightline.operators.hierarchy import Hierarchy, build_hierarchy
from sightline.sources.warehouse import read_table

__all__ = [
    "check_relations",
    "classify_nodes",
    "colleagues",
    "direct_relations",
    "hierarchy_depths",
    "hierarchy_levels",
    "manager_chains",
    "matrix_descendants",
    "role_based_subordinates",
    "role_hierarchy_edges",
    "role_rollup",
    "subordinate_record_access",
    "validate_hierarchy",
]


def read_line_hierarchy(spark: SparkSession, warehouse: str) -> Hierarchy:
    """Build the user hierarchy from line managers only."""
    return build_hierarchy(
        read_table(spark, warehouse, "crm_users"), "user_id", "manager_id"
    )


def read_matrix_hierarchy(spark: SparkSession, warehouse: str) -> Hierarchy:
    """Build the user hierarchy from both line and dotted-line managers."""
    return build_hierarchy(
        read_table(spark, warehouse, "crm_users"),
        "user_id",
        ["manager_id", "other_manager_ids"],
    )


def _rename_node_to_user_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("node", "user_id")


def direct_relations(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return all line and dotted-line reporting edges with manager and subordinate names."""
    return hierarchy.direct_relations(
        read_matrix_hierarchy(spark, warehouse), ["display_name"]
    ).selectExpr(
        "manager_id",
        "subordinate_id",
        "is_primary AS is_line",
        "manager_display_name AS manager_name",
        "subordinate_display_name AS subordinate_name",
    )


def matrix_descendants(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the matrix hierarchy's transitive closure, including self-pairs, with shortest-path distances."""
    return hierarchy.closure(read_matrix_hierarchy(spark, warehouse))


def manager_chains(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each user's direct and indirect managers, nearest first."""
    return _rename_node_to_user_id(
        hierarchy.manager_chains(read_matrix_hierarchy(spark, warehouse))
    )


def hierarchy_levels(
    spark: SparkSession, warehouse: str, *, strict: bool = False
) -> DataFrame:
    """Return each user's maximum depth, or null if in or below a cycle. If ``strict``, raise on cycles."""
    return _rename_node_to_user_id(
        hierarchy.assign_levels(read_matrix_hierarchy(spark, warehouse), strict=strict)
    )


def hierarchy_depths(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the depth, headcount and maximum width of each line-management tree."""
    return trees.compute_tree_stats(read_line_hierarchy(spark, warehouse))


def validate_hierarchy(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the violations that prevent the reporting hierarchy from being a single valid tree."""
    return _rename_node_to_user_id(
        hierarchy.violations(read_matrix_hierarchy(spark, warehouse))
    )


def classify_nodes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Flag whether each user is a manager, a subordinate, a leaf or standalone."""
    return _rename_node_to_user_id(
        hierarchy.classify_nodes(read_matrix_hierarchy(spark, warehouse))
    )


def colleagues(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return pairs of users who share a direct manager."""
    return _rename_node_to_user_id(
        hierarchy.colleagues(read_matrix_hierarchy(spark, warehouse))
    )


def check_relations(spark: SparkSession, warehouse: str) -> DataFrame:
    """Check whether either user manages the other for each distinct pair of record editor and owner."""
    pairs = (
        read_table(spark, warehouse, "record_versions")
        .select("modified_by_id", "owner_id")
        .dropna()
        .distinct()
    )
    return hierarchy.check_relations(
        read_matrix_hierarchy(spark, warehouse), pairs, "modified_by_id", "owner_id"
    )


def role_hierarchy_edges(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return direct reporting edges from the role hierarchy, with placeholders for vacant roles."""
    return roles.role_edges(
        read_table(spark, warehouse, "crm_users"),
        read_table(spark, warehouse, "crm_roles"),
    )


def role_based_subordinates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Pair each user with themselves and all subordinates in the role hierarchy, traversing vacant roles."""
    return roles.role_subordinates(
        read_table(spark, warehouse, "crm_users"),
        read_table(spark, warehouse, "crm_roles"),
    )


def subordinate_record_access(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the live records owned by each user or any of their direct and indirect line reports."""
    records = live_records(
        read_table(spark, warehouse, "record_versions"), ["record_id", "owner_id"]
    )
    access = trees.propagate_to_ancestors(
        read_line_hierarchy(spark, warehouse), records, "owner_id"
    )
    return access.selectExpr("ancestor_id AS user_id", "record_id", "distance")


def role_rollup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each role's own live record count, plus the count and total amount rolled up over its subtree."""
    records = live_records(
        read_table(spark, warehouse, "record_versions"), ["owner_id", "amount"]
    )
    owner_roles = read_table(spark, warehouse, "crm_users").selectExpr(
        "user_id AS owner_id", "role_id"
    )
    owner_totals = records.groupBy("owner_id").agg(
        expr("count(*) AS records"), expr("sum(amount) AS amount")
    )
    role_tree = roles.role_hierarchy(read_table(spark, warehouse, "crm_roles"))
    return trees.roll_up(
        role_tree,
        owner_totals.join(owner_roles, "owner_id"),
        "role_id",
        ["records", "amount"],
    ).selectExpr(
        "node AS role_id",
        "coalesce(own_records, 0) AS own_records",
        "coalesce(total_records, 0) AS total_records",
        "cast(coalesce(total_amount, 0) AS decimal(24, 2)) AS total_amount",
    )
