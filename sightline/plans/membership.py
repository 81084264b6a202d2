"""Queries that reconcile the analytics service's accounts and tenant members with the user feed and the CRM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.jobs.membership import check_user_feed
from sightline.jobs.nightly import refresh_tenant
from sightline.jobs.provisioning import provision_tenant
from sightline.operators import membership
from sightline.operators.audits import find_inactive_user_memberships
from sightline.operators.joins import diff_rows
from sightline.plans.deployment import DIRECTORY_NAME, SYNC_ACCOUNT, TENANT
from sightline.sources.service import ServiceState
from sightline.sources.warehouse import read_table
from sightline.storage.scratch import scratch_path

__all__ = [
    "known_users",
    "leaver_access_audit",
    "membership_row_diff",
    "nightly_tenant_refresh",
    "normalize_user_feed",
    "tenant_provisioning_job",
]

_MEMBERSHIP_COLUMNS = ("tenant_id", "login", "role_name")


def normalize_user_feed(spark: SparkSession, warehouse: str) -> DataFrame:
    """Normalize the user feed to the standard user schema, flagging rows with a missing or invalid login."""
    feed = read_table(spark, warehouse, "user_feed")
    users = check_user_feed(
        spark,
        feed=feed,
        output=scratch_path(spark, "user-feed"),
        directory_name=DIRECTORY_NAME,
    )
    return users.drop("customer_code")


def known_users(spark: SparkSession, warehouse: str) -> DataFrame:
    """Union the main tenant's members with the directory and deduplicate by login, preferring directory rows."""
    service = ServiceState(spark, warehouse)
    return membership.known_users(
        service.table("members", TENANT), service.table("directory")
    ).drop("sso_provider")


def membership_row_diff(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the two-way row diff between the raw user feed and the stored memberships."""
    desired = read_table(spark, warehouse, "user_feed").select(*_MEMBERSHIP_COLUMNS)
    return diff_rows(
        desired,
        ServiceState(spark, warehouse).table("members").select(*_MEMBERSHIP_COLUMNS),
    )


def leaver_access_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the memberships of inactive CRM users, each with the user's nearest active manager."""
    members = (
        ServiceState(spark, warehouse).table("members").select(*_MEMBERSHIP_COLUMNS)
    )
    return find_inactive_user_memberships(
        members, read_table(spark, warehouse, "crm_users")
    )


def nightly_tenant_refresh(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the main tenant's nightly pipeline and summarize the records visible to each member afterwards."""
    run_dir = scratch_path(spark, "nightly")
    return refresh_tenant(
        spark,
        warehouse=warehouse,
        state=f"{run_dir}/state",
        output=f"{run_dir}/output",
        tenant=TENANT,
        caller=SYNC_ACCOUNT,
    )


def tenant_provisioning_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Provision the main tenant from the CRM's active users, and return each login's action and filter."""
    run_dir = scratch_path(spark, "provisioning")
    return provision_tenant(
        spark,
        warehouse=warehouse,
        state=f"{run_dir}/state",
        reports=f"{run_dir}/reports",
        tenant=TENANT,
        caller=SYNC_ACCOUNT,
    )
