"""Queries that compute CRM record visibility and audit the sharing model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sightline.jobs.visibility import refresh_visibility, revoke_visibility
from sightline.operators import audiences, reach, sharing, visibility
from sightline.operators.reach import ResolvedSharingModel
from sightline.operators.role_mining import find_candidate_groups
from sightline.plans.deployment import GROUP_SIMILARITY, VISIBILITY_STORED_AT
from sightline.sources.crm import read_sharing_model
from sightline.sources.warehouse import read_table
from sightline.storage.scratch import scratch_path

__all__ = [
    "approx_visible_records",
    "classify_share_principals",
    "group_effective_users",
    "group_listed_members",
    "nested_group_walk",
    "record_visibility",
    "role_group_holders",
    "role_mining",
    "share_removal_impact",
    "sharing_model_audit",
    "team_role_mining",
    "user_share_access",
    "view_all_pairs",
    "view_all_users",
    "visibility_explained",
    "visibility_refresh",
    "visibility_revocation",
]


def read_visibility_inputs(
    spark: SparkSession, warehouse: str
) -> tuple[ResolvedSharingModel, DataFrame, DataFrame]:
    """Return the resolved sharing model, the shares and the records, including deleted records."""
    resolved_model = reach.resolve_model(read_sharing_model(spark, warehouse))
    return (
        resolved_model,
        read_table(spark, warehouse, "record_shares"),
        read_table(spark, warehouse, "record_versions"),
    )


def record_visibility(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the records visible to each active user through shares, groups, roles and view-all permissions."""
    return visibility.record_visibility(*read_visibility_inputs(spark, warehouse))


def visibility_explained(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each visible user-record pair with the shares that grant access and a view-all flag."""
    return visibility.explain_visibility(*read_visibility_inputs(spark, warehouse))


def share_removal_impact(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the users each share grants access to, and those who would lose access if it were removed."""
    return visibility.share_removal_impact(*read_visibility_inputs(spark, warehouse))


def approx_visible_records(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate each user's visible record count, to size the visibility table and find overprivileged users."""
    return visibility.estimate_visible_records(
        *read_visibility_inputs(spark, warehouse)
    )


def visibility_refresh(spark: SparkSession, warehouse: str) -> DataFrame:
    """Incrementally refresh a visibility table from newer shares and return the new grants with timestamps."""
    table_path = scratch_path(spark, "visibility")
    return refresh_visibility(
        spark, warehouse=warehouse, table=table_path, since=VISIBILITY_STORED_AT
    )


def visibility_revocation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the user-record pairs revoked by share deletions, role changes and group member removals."""
    run_dir = scratch_path(spark, "revocation")
    return revoke_visibility(
        spark,
        warehouse=warehouse,
        table=f"{run_dir}/table",
        reports=f"{run_dir}/reports",
    )


def user_share_access(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the access granted by shares to individual users, directly or inherited up the role hierarchy."""
    model = read_sharing_model(spark, warehouse)
    return visibility.user_share_access(
        model, read_table(spark, warehouse, "record_shares")
    )


def classify_share_principals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Classify each share principal as user, group or unknown, with its distinct share and record counts."""
    principals = (
        read_table(spark, warehouse, "record_shares")
        .groupBy("principal_id")
        .agg(
            expr("count(DISTINCT share_id) AS shares"),
            expr("count(DISTINCT record_id) AS records"),
        )
    )
    classified = sharing.classify_principals(
        principals, read_sharing_model(spark, warehouse)
    )
    return classified.select("principal_id", "kind", "shares", "records")


def role_group_holders(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the users in each role-based group, including subordinate roles if the group type covers them."""
    return audiences.role_group_holders(read_sharing_model(spark, warehouse))


def group_listed_members(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each group's direct members, classified as user, group or unknown."""
    return sharing.direct_members(read_sharing_model(spark, warehouse))


def nested_group_walk(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the transitive closure of group nesting, with the effective include-bosses flag for each pair."""
    return sharing.nested_groups(read_sharing_model(spark, warehouse))


def group_effective_users(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each group's effective users, resolved through nested groups, roles and ancestor roles."""
    return reach.effective_users(read_sharing_model(spark, warehouse))


def view_all_users(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the active users with view-all permission on each object type."""
    return sharing.view_all_users(read_sharing_model(spark, warehouse))


def view_all_pairs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the user-record pairs granted by view-all permissions."""
    model = read_sharing_model(spark, warehouse)
    return visibility.view_all_pairs(
        model, read_table(spark, warehouse, "record_versions")
    )


def sharing_model_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find broken references, vacant roles and cycles that silently affect access."""
    return sharing.audit_model(read_sharing_model(spark, warehouse))


def role_mining(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find candidate groups of users with similar record access, and the number of shares each would save."""
    shares, users = (
        read_table(spark, warehouse, name) for name in ("record_shares", "crm_users")
    )
    return find_candidate_groups(shares, users, min_similarity=GROUP_SIMILARITY)


def team_role_mining(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find candidate groups of users who work on the same records, based on team shares."""
    shares, users = (
        read_table(spark, warehouse, name) for name in ("team_shares", "crm_users")
    )
    return find_candidate_groups(shares, users)
