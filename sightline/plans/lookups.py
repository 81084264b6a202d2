"""Basic lookup joins and aggregations on the CRM tables, as a starting point for other analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.operators.grouping import group_rows
from sightline.operators.joins import lookup_join, lookup_join_full
from sightline.sources.warehouse import read_table

__all__ = [
    "shares_by_record",
    "users_permission_full_lookup",
    "users_permission_lookup",
    "users_roles_full_join",
]


def users_permission_lookup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Left join users to permission sets on profile. The join is null-safe, so a match does not imply access."""
    users, permission_sets = (
        read_table(spark, warehouse, name) for name in ("crm_users", "permission_sets")
    )
    return lookup_join(users, permission_sets, "profile_id").select(
        "user_id", "permission_set_id", "profile_id", "display_name"
    )


def users_permission_full_lookup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return ``users_permission_lookup`` plus the first permission set of each profile that has no users."""
    users, permission_sets = (
        read_table(spark, warehouse, name) for name in ("crm_users", "permission_sets")
    )
    joined = lookup_join_full(
        users, permission_sets, "profile_id", first_unmatched_by="permission_set_id"
    )
    return joined.select("user_id", "permission_set_id", "profile_id", "display_name")


def users_roles_full_join(spark: SparkSession, warehouse: str) -> DataFrame:
    """Full outer join users and roles, keeping users with no role and roles with no users."""
    roles = read_table(spark, warehouse, "crm_roles").selectExpr(
        "*", "true AS has_role"
    )
    return lookup_join_full(
        read_table(spark, warehouse, "crm_users"), roles, "role_id"
    ).selectExpr(
        "user_id",
        "role_id",
        "display_name",
        "parent_role_id",
        "portal_type",
        "CASE WHEN user_id IS NULL THEN 'role_only' WHEN has_role THEN 'both' ELSE 'user_only' END AS side",
    )


def shares_by_record(spark: SparkSession, warehouse: str) -> DataFrame:
    """Collect shares into one array per record and row cause, ordered by creation time."""
    return group_rows(
        read_table(spark, warehouse, "record_shares"),
        key=["record_id", "row_cause"],
        order_by=["created_at", "share_id"],
        fields=["share_id", "principal_id", "access_level"],
    ).withColumnRenamed("rows", "shares")
