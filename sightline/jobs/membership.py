"""Sync the user directory and tenant memberships from a customer's user file."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sightline.errors import DataError, fail_on_rows, require_arguments, require_choice
from sightline.operators import membership
from sightline.operators.membership import UserColumns
from sightline.operators.skew import join_many_to_one
from sightline.sources.service import ServiceState
from sightline.sources.uploads import read_upload
from sightline.storage.files import write_tables
from sightline.storage.scratch import materialize

SYNC_MODES = (
    "directory",
    "directory_and_tenant",
    "all_tenants",
    "one_tenant",
    "custom_id",
)
_SINGLE_TENANT_MODES = ("directory_and_tenant", "one_tenant")


@dataclass(frozen=True)
class SyncPlans:
    """The plans applied to the user ``directory`` and tenant ``members``; None if that table was not synced."""

    directory: DataFrame | None
    members: DataFrame | None


@dataclass(frozen=True)
class _TenantRouting:
    """The result of routing feed rows to tenants.

    Attributes:
        wanted: Feed rows with their target tenant.
        synced: Existing members of the tenants being synced.
        untouched: Existing members outside the scope of the sync; None in single-tenant modes.
        reports: Report tables by name.
    """

    wanted: DataFrame
    synced: DataFrame
    untouched: DataFrame | None
    reports: dict[str, DataFrame]


def sync_users(
    spark: SparkSession,
    *,
    feed: str | DataFrame,
    warehouse: str,
    state: str,
    reports: str,
    mode: str = "directory_and_tenant",
    tenant: str | None = None,
    caller: str | None = None,
    whitelist: Sequence[str] | None = None,
    columns: UserColumns | None = None,
    sso_provider: str | None = None,
    ignore_failures: bool = False,
) -> SyncPlans:
    """Sync a user file into the service's tables.

    The user directory is committed first so that every member has an account. A removed member's filter
    assignments are deleted in the same commit as the membership. A single-tenant sync writes only that tenant's rows.

    Args:
        spark: The Spark session.
        feed: CSV file with a header, or a DataFrame. Later rows take precedence; a CSV without a line id
            column uses file order.
        warehouse: The directory containing the service's export.
        state: The directory that updated service tables are committed to.
        reports: The directory for sync plans, rejected rows and skipped tenants.
        mode: ``directory`` only upserts accounts. ``directory_and_tenant`` also syncs the members of
            ``tenant`` from the whole file. ``one_tenant`` syncs ``tenant`` from the rows with its tenant
            id, and ``all_tenants`` does so for every tenant in the file. ``custom_id`` syncs ``tenant``, or
            every tenant if omitted, from the rows that match the customer code in its settings.
        tenant: The tenant id, for modes that accept one.
        caller: The login of the account that runs the sync. Protected from removal if there is no ``whitelist``.
        whitelist: Logins protected from removal. Every mode except ``directory`` requires this or ``caller``.
        columns: Overrides for the file's default column names.
        sso_provider: An SSO provider to set for all users, overriding the value in the file.
        ignore_failures: Quarantine rows with an invalid login instead of failing.
    """
    require_choice("mode", mode, SYNC_MODES)
    require_arguments(feed=feed, state=state, reports=reports)
    if mode in _SINGLE_TENANT_MODES:
        require_arguments(tenant=tenant)
    protected = (
        () if mode == "directory" else membership.protected_logins(caller, whitelist)
    )
    rows = _read_feed(spark, feed, columns or UserColumns(), mode, sso_provider)
    valid_users = rows.filter("problem IS NULL")
    report_tables = {"rejected_users": rows.filter("problem IS NOT NULL")}
    if not ignore_failures:
        fail_on_rows(
            report_tables["rejected_users"].select("login"),
            "rows have an unusable login",
        )

    service = ServiceState(spark, warehouse, state)
    if mode in ("directory", "directory_and_tenant"):
        report_tables["directory_plan"] = membership.plan_directory(
            valid_users, service.table("directory")
        )
    routing = (
        None
        if mode == "directory"
        else _route_users_to_tenants(valid_users, service, mode, tenant)
    )
    if routing:
        report_tables |= {
            "members_plan": membership.plan_members(
                routing.wanted, routing.synced, protected
            ),
            **routing.reports,
        }
    written = write_tables(spark, reports, **report_tables)
    plans = SyncPlans(written.get("directory_plan"), written.get("members_plan"))

    if plans.directory is not None:
        service.commit(directory=plans.directory.drop("action"))
    if routing:
        updated_members = membership.apply_member_plan(
            plans.members, service.table("directory")
        )
        scope = None if mode == "all_tenants" else tenant
        service.commit(
            scope,
            members=(
                routing.untouched.unionByName(updated_members)
                if scope is None
                else updated_members
            ),
            filter_holders=membership.prune_filter_assignments(
                plans.members, service.table("filter_holders", scope)
            ),
        )
    return plans


def _read_feed(
    spark: SparkSession,
    feed: str | DataFrame,
    columns: UserColumns,
    mode: str,
    sso_provider: str | None,
) -> DataFrame:
    is_file = isinstance(feed, str)
    rows = read_upload(spark, feed, position_column="_line") if is_file else feed
    if is_file and columns.line_id in rows.columns:
        rows = rows.withColumn(columns.line_id, rows[columns.line_id].cast("bigint"))
    elif is_file:
        columns = replace(columns, line_id="_line")

    # Only the login and routing columns are required: without them, no row would match and every member
    # would be removed.
    routing_columns = {
        "one_tenant": columns.tenant_id,
        "all_tenants": columns.tenant_id,
        "custom_id": columns.customer_code,
    }
    if missing_columns := {
        columns.login,
        routing_columns.get(mode, columns.login),
    } - set(rows.columns):
        raise DataError(
            f"the user file has no column {' or '.join(sorted(missing_columns))}"
        )
    users = membership.normalize_users(rows, columns, sso_provider=sso_provider).drop(
        "directory_name"
    )
    return materialize(users) if is_file else users


def _route_users_to_tenants(
    users: DataFrame, service: ServiceState, mode: str, tenant: str | None
) -> _TenantRouting:
    members = service.table("members", None if mode == "all_tenants" else tenant)
    in_tenant = col("tenant_id") == tenant
    if mode in _SINGLE_TENANT_MODES:
        routed_users = (
            users.filter(in_tenant)
            if mode == "one_tenant"
            else users.withColumn("tenant_id", lit(tenant))
        )
        return _TenantRouting(routed_users, members, None, {})

    if mode == "all_tenants":
        known_tenants = members.selectExpr("tenant_id", "true AS _known").distinct()
        flagged_users = join_many_to_one(users, known_tenants, "tenant_id")
        tenants = users.select("tenant_id").distinct()
        routed_users = flagged_users.filter("_known")
        reports = {
            "unknown_tenants": flagged_users.filter("_known IS NULL").drop("_known")
        }
    else:
        tenant_codes = materialize(
            membership.tenant_codes(
                service.table("members", tenant), service.table("settings")
            )
        )
        tenants = tenant_codes.filter("customer_code IS NOT NULL")
        if tenant and tenants.isEmpty():
            raise DataError(
                f"tenant {tenant!r} has no {membership.CUSTOM_ID_KEY} setting"
            )
        routed_users = membership.route_by_code(users, tenants)
        reports = {
            "failed_tenants": tenant_codes.filter("customer_code IS NULL").select(
                "tenant_id"
            )
        }
    members = join_many_to_one(
        members, tenants.selectExpr("tenant_id", "true AS _synced"), "tenant_id"
    )
    return _TenantRouting(
        routed_users,
        members.filter("_synced"),
        members.filter("_synced IS NULL").drop("_synced"),
        reports,
    )


def check_user_feed(
    spark: SparkSession,
    *,
    feed: str | DataFrame,
    output: str,
    directory_name: str,
    columns: UserColumns | None = None,
    sso_provider: str | None = None,
) -> DataFrame:
    """Normalize a user file, write ``valid`` and ``rejected`` tables under ``output``, and return their union."""
    require_arguments(feed=feed, output=output, directory_name=directory_name)
    rows = read_upload(spark, feed) if isinstance(feed, str) else feed
    users = membership.normalize_users(
        rows, columns, directory_name=directory_name, sso_provider=sso_provider
    )
    written = write_tables(
        spark,
        output,
        valid=users.filter("problem IS NULL"),
        rejected=users.filter("problem IS NOT NULL"),
    )
    return written["valid"].union(written["rejected"])
