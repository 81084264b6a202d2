"""Provision a tenant directly from the CRM, giving members access to their own and their subordinates' records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from sightline.errors import require_arguments
from sightline.functions.text import is_true, is_valid_login
from sightline.functions.uris import new_object_uri
from sightline.operators import filter_sync, membership
from sightline.operators.expressions import compile_filters
from sightline.operators.grants import Label, grants_from_columns
from sightline.operators.hierarchy import build_hierarchy, closure
from sightline.operators.skew import join_many_to_one
from sightline.runtime import run_concurrently
from sightline.sources.service import ServiceState
from sightline.sources.warehouse import read_table
from sightline.storage.files import write_table
from sightline.storage.scratch import materialize


def provision_tenant(
    spark: SparkSession,
    *,
    warehouse: str,
    state: str,
    reports: str,
    tenant: str,
    caller: str,
    whitelist: Sequence[str] | None = None,
    label: str = "owner",
) -> DataFrame:
    """Sync the tenant's members to the active CRM users, assigning each one filter for themselves and their subtree.

    Missing logins are first added to the user directory. Members, filters and filter assignments are then updated
    in a single commit, so a member never exists without their filter.
    Returns ``(login, action, expression, filters_dropped)``.

    Args:
        spark: The Spark session.
        warehouse: The directory containing the CRM users, the tenant's value dictionary and the service's export.
        state: The directory that updated service tables are committed to.
        reports: The directory for the ``plan`` table.
        tenant: The tenant to provision. Other tenants are not modified.
        caller: The login of the account that runs the job. Protected from removal if there is no ``whitelist``.
        whitelist: Logins that remain members, without a filter, even if they are missing from the CRM.
        label: The label whose values are the user ids of record owners.
    """
    require_arguments(state=state, reports=reports, tenant=tenant, caller=caller)
    service = ServiceState(spark, warehouse, state)
    users = read_table(spark, warehouse, "crm_users")
    accounts = users.filter(is_true(col("is_active")) & is_valid_login(col("login")))
    null_columns = [
        f"string(NULL) AS {field}"
        for field in ("line_id", "role_name", *membership.PROFILE_FIELDS)
    ]
    desired_members = accounts.selectExpr("login", *null_columns).withColumn(
        "tenant_id", lit(tenant)
    )

    def add_accounts() -> DataFrame:
        directory_plan = membership.plan_directory(
            desired_members, service.table("directory")
        )
        return service.commit(directory=directory_plan.drop("action"))["directory"]

    def build_subtree_grants() -> DataFrame:
        closure_table = closure(build_hierarchy(users, "user_id", "manager_id"))
        owners = join_many_to_one(
            closure_table,
            accounts.selectExpr("user_id AS ancestor_id", "login"),
            "ancestor_id",
            "inner",
        )
        return grants_from_columns(owners, [Label(label, "descendant_id")], "login")

    protected = membership.protected_logins(caller, whitelist)
    member_plan = membership.plan_members(
        desired_members, service.table("members", tenant), protected
    )
    directory, grants, member_plan = run_concurrently(
        spark, add_accounts, build_subtree_grants, partial(materialize, member_plan)
    )
    members = membership.apply_member_plan(member_plan, directory)
    filters = compile_filters(
        grants, read_table(spark, warehouse, "label_elements"), members
    )
    filters = materialize(filters.select("login", "user_uri", "expression"))

    assignments = _get_assigned_filters(
        member_plan.filter("action != 'add'"), service, tenant
    ).join(filters, "login", "left")
    filter_diff = assignments.groupBy("login").agg(
        expr("min(if(body = expression, filter_uri, NULL)) AS kept_uri"),
        expr("count_if((body = expression) IS NOT TRUE) AS filters_dropped"),
    )
    plan = (
        member_plan.select("login", "action")
        .join(filters, "login", "left")
        .join(filter_diff, "login", "left")
    )
    plan = write_table(plan.fillna({"filters_dropped": 0}), f"{reports}/plan")

    filter_uri = coalesce(
        "kept_uri", new_object_uri(tenant, col("user_uri"), col("expression"))
    )
    updated_assignments = plan.filter("expression IS NOT NULL").withColumn(
        "filter_uri", filter_uri
    )
    service.commit(
        tenant,
        members=members,
        user_filters=updated_assignments.select("filter_uri", "expression").distinct(),
        filter_holders=filter_sync.collect_filter_uris_by_user(updated_assignments),
    )
    return plan.select("login", "action", "expression", "filters_dropped")


def _get_assigned_filters(
    members: DataFrame, service: ServiceState, tenant: str
) -> DataFrame:
    """Return ``(login, filter_uri, body)`` for each distinct stored filter assigned to one of ``members``."""
    assignments = service.table("filter_holders", tenant).selectExpr(
        "user_uri", "login AS owner", "filter_uris"
    )
    matched = (
        members.select("login", "user_uri")
        .join(assignments, "user_uri")
        .filter("owner IS NULL OR owner = login")
    )
    expressions = service.table("user_filters", tenant).selectExpr(
        "filter_uri", "expression AS body"
    )
    login_filter_pairs = matched.selectExpr(
        "login", "explode(filter_uris) AS filter_uri"
    ).distinct()
    return join_many_to_one(login_filter_pairs, expressions, "filter_uri", "inner")
