"""Row-level security queries for the main tenant: grants, stored filters and filtered records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from sightline.functions.columns import total_amount
from sightline.jobs.filters import SyncOptions, sync_user_filters, sync_variable_filters
from sightline.operators import expressions, filter_sync, grants, row_security
from sightline.operators.audits import count_overexposed_records
from sightline.operators.changes import live_records
from sightline.operators.grant_scores import score_grants
from sightline.plans.deployment import LABELS, TENANT, VARIABLE
from sightline.plans.hierarchy import read_line_hierarchy
from sightline.plans.membership import known_users
from sightline.plans.visibility import read_visibility_inputs
from sightline.runtime import run_concurrently
from sightline.sources.service import ServiceState
from sightline.sources.warehouse import read_table, table_path
from sightline.storage.scratch import scratch_path

__all__ = [
    "apply_bridge_filters",
    "apply_filters",
    "collect_filter_definitions",
    "compile_filters",
    "current_filters",
    "describe_filters",
    "filter_overexposure",
    "filtered_stage_totals",
    "filters_by_login",
    "filters_from_hierarchy",
    "label_cardinality",
    "missing_filter_users",
    "missing_filter_values",
    "plan_filter_changes",
    "ragged_filters_sync_job",
    "staff_grant_scores",
    "unusual_grant_scores",
    "variable_filters_sync_job",
]

# Labels that filter directly on a record column, most selective first.
_RECORD_LABELS = {"territory": "territory", "product_line": "product_line"}


def _read_grants(spark: SparkSession, warehouse: str) -> DataFrame:
    return grants.grants_from_columns(
        read_table(spark, warehouse, "filter_grants"), LABELS, "login"
    )


def _read_label_elements(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "label_elements")


def _read_live_records(spark: SparkSession, warehouse: str, *columns: str) -> DataFrame:
    return live_records(read_table(spark, warehouse, "record_versions"), columns)


def collect_filter_definitions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate the grants file into one filter definition per login and label."""
    return grants.collect_filters(_read_grants(spark, warehouse))


def filters_by_login(spark: SparkSession, warehouse: str) -> DataFrame:
    """Group filter definitions by login into the nested format that a variable sync accepts."""
    return grants.filters_by_login(collect_filter_definitions(spark, warehouse))


def missing_filter_users(
    spark: SparkSession, warehouse: str, *, strict: bool = False
) -> DataFrame:
    """Return grantee logins missing from both the tenant and the directory. If ``strict``, raise if any exist."""
    return grants.find_missing_users(
        read_table(spark, warehouse, "filter_grants"),
        known_users(spark, warehouse),
        strict=strict,
    )


def missing_filter_values(
    spark: SparkSession, warehouse: str, *, strict: bool = False
) -> DataFrame:
    """Return granted values with no matching label element. If ``strict``, raise if any exist."""
    return grants.missing_values(
        _read_grants(spark, warehouse),
        _read_label_elements(spark, warehouse),
        strict=strict,
    )


def label_cardinality(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each label's cardinality and whether it is small enough to preload."""
    return expressions.label_cardinality(_read_label_elements(spark, warehouse))


def compile_filters(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compile the grants file into one filter expression per login and label."""
    filters = expressions.compile_filters(
        _read_grants(spark, warehouse),
        _read_label_elements(spark, warehouse),
        known_users(spark, warehouse),
    )
    return filters.select(
        "login", "label_name", "user_uri", "allow_all", "element_uris", "expression"
    )


def filters_from_hierarchy(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build an owner filter for each user that matches the user and their direct and indirect line reports."""
    filters = expressions.build_subtree_filters(
        read_line_hierarchy(spark, warehouse),
        _read_label_elements(spark, warehouse),
        "owner",
    )
    return filters.selectExpr("node AS user_id", "expression", "unresolved")


def current_filters(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the tenant's stored mandatory filters and their assigned users."""
    service = ServiceState(spark, warehouse)
    return filter_sync.current_filters(
        service.table("user_filters", TENANT), service.table("filter_holders", TENANT)
    )


def plan_filter_changes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the filters that a sync would create or delete, without applying any changes."""
    desired_filters = compile_filters(spark, warehouse).select(
        "user_uri", "expression", "login", "label_name"
    )
    return filter_sync.plan_filter_changes(
        desired_filters, current_filters(spark, warehouse)
    )


def describe_filters(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return all tenants' stored filter expressions with element URIs replaced by display values."""
    filter_objects = read_table(spark, warehouse, "service_objects").filter(
        "object_type IN ('user_filter', 'variable_filter')"
    )
    filters = filter_objects.selectExpr("uri AS filter_uri", "body AS expression")
    return expressions.describe_filters(
        filters, _read_label_elements(spark, warehouse)
    ).withColumnRenamed("filter_uri", "uri")


def apply_filters(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the live records allowed by each login's territory and product line filters."""
    records = _read_live_records(
        spark, warehouse, "record_id", "object_type", *_RECORD_LABELS.values()
    )
    visible_records = row_security.apply_filters(
        records, _read_grants(spark, warehouse), _RECORD_LABELS
    )
    return visible_records.select("login", "record_id", "object_type")


def filtered_stage_totals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the live record count and total amount per login and stage, after applying row filters.

    Records that are equivalent under a login's filters are pre-aggregated before being joined to that login.
    """
    records = _read_live_records(
        spark, warehouse, "stage", "amount", *_RECORD_LABELS.values()
    ).withColumn("records", lit(1))
    return (
        row_security.apply_filters(
            records,
            _read_grants(spark, warehouse),
            _RECORD_LABELS,
            summed=["records", "amount"],
        )
        .groupBy("login", "stage")
        .agg(
            expr("sum(records) AS records"),
            total_amount("amount").alias("total_amount"),
        )
    )


def apply_bridge_filters(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the live records shared with any of a login's granted teams, deduplicated per login."""
    records = _read_live_records(spark, warehouse, "record_id", "amount")
    shares = read_table(spark, warehouse, "record_shares")
    return row_security.apply_bridge_filters(
        records,
        _read_grants(spark, warehouse),
        "team",
        shares,
        tested="principal_id",
        key="record_id",
    )


def filter_overexposure(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the records that each login's row filters allow but the CRM's sharing rules would deny."""
    filters, (reach, shares, versions) = run_concurrently(
        spark,
        lambda: row_security.RowFilters(_read_grants(spark, warehouse), _RECORD_LABELS),
        lambda: read_visibility_inputs(spark, warehouse),
    )
    records = _read_live_records(spark, warehouse, "record_id", *filters.columns)
    return count_overexposed_records(
        filters,
        records,
        read_table(spark, warehouse, "crm_users"),
        reach,
        shares,
        versions,
    )


def unusual_grant_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score how unusual each grant is among the grantee's peers in the role hierarchy, for access reviews."""
    users, roles = (
        read_table(spark, warehouse, name) for name in ("crm_users", "crm_roles")
    )
    return score_grants(_read_grants(spark, warehouse), users, roles)


def staff_grant_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score how unusual each grant submitted by staff for access review is among the grantee's role peers."""
    users, roles, staff_grants = (
        read_table(spark, warehouse, name)
        for name in ("crm_users", "crm_roles", "staff_grants")
    )
    return score_grants(
        grants.grants_from_columns(staff_grants, LABELS, "login"), users, roles
    )


def _trial_sync_args(spark: SparkSession, warehouse: str) -> dict:
    """Build the arguments to sync the main tenant into an isolated state directory, allowing unknown users."""
    run_dir = scratch_path(spark, "filter-sync")
    paths = {
        "warehouse": warehouse,
        "state": f"{run_dir}/state",
        "reports": f"{run_dir}/reports",
    }
    return {**paths, "tenant": TENANT, "options": SyncOptions(users_must_exist=False)}


def ragged_filters_sync_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Sync mandatory filters from staged ``login,territory,...`` lines and return the sync plan."""
    return sync_user_filters(
        spark,
        source=table_path(warehouse, "staged_lines"),
        folder="territory_grants",
        labels=[grants.Label("territory")],
        **_trial_sync_args(spark, warehouse),
    )


def variable_filters_sync_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Sync a variable's filters from staged ``login,label,value,...`` lines and return the sync plan."""
    return sync_variable_filters(
        spark,
        variable=VARIABLE,
        shorthand=table_path(warehouse, "staged_lines"),
        folder="variable_grants",
        **_trial_sync_args(spark, warehouse),
    )
