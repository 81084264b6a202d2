"""Sync a tenant's mandatory row filters, or a variable's per-user values, with uploaded grants."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sightline.errors import require_arguments
from sightline.functions.uris import new_object_uri
from sightline.operators import filter_sync
from sightline.operators.expressions import compile_filters
from sightline.operators.grants import (
    Label,
    grants_from_columns,
    grants_from_definitions,
    grants_from_rows,
    grants_from_shorthand,
    find_missing_users,
    missing_values,
)
from sightline.operators.joins import union_all
from sightline.operators.membership import known_users
from sightline.operators.ordering import collect_batches
from sightline.sources import uploads
from sightline.sources.service import ServiceState
from sightline.sources.warehouse import read_table
from sightline.storage.files import write_table, write_tables
from sightline.storage.scratch import materialize

# Maximum number of filters the service accepts per request.
FILTERS_PER_REQUEST = 200

_DEFINITIONS_SCHEMA = """
    login string,
    filters array<struct<label_name: string, over_name: string, to_name: string, filter_values: array<string>>>"""


@dataclass(frozen=True)
class SyncOptions:
    """Validation and execution options for a filter sync.

    Attributes:
        users_must_exist: Fail on an unknown login instead of reporting and skipping it.
        values_must_exist: Fail on a value with no matching label element instead of skipping it.
        use_directory: Also accept logins that are in the directory but not in the tenant.
        on_empty: Whether a filter without values should ``allow`` or ``deny`` everything.
        dry_run: Return the plan without writing state or reports.
    """

    users_must_exist: bool = True
    values_must_exist: bool = False
    use_directory: bool = True
    on_empty: str = "allow"
    dry_run: bool = False


def sync_user_filters(
    spark: SparkSession,
    *,
    source: str | DataFrame,
    labels: Sequence[Label],
    tenant: str,
    warehouse: str,
    state: str,
    reports: str,
    login_column: str | int = 0,
    folder: str | None = None,
    options: SyncOptions | None = None,
) -> DataFrame:
    """Assign each user one mandatory filter per label, and return the plan ``(user_uri, expression, action)``.

    Filters are revoked from users absent from the grants, and unassigned filters are deleted. The filter
    table and the user assignments are committed atomically, so a user's filters are never partially updated.

    Args:
        spark: The Spark session.
        source: A DataFrame, or a path to CSV with a header, with one column per label. For a single label
            with no ``column``, the CSV is headerless and each line contains a login and any number of values.
        labels: The labels to filter on.
        tenant: The tenant to sync. Other tenants are unaffected.
        warehouse: The folder containing the tenant's value dictionary and the service's export.
        state: The folder where the updated service tables are committed.
        reports: The output folder for the plan, unknown logins, missing values and malformed lines.
        login_column: The name or position of the login column. Headerless input requires a position.
        folder: Read headerless lines from this folder of the staging table at ``source``.
        options: See ``SyncOptions``.
    """
    require_arguments(
        source=source, labels=labels, tenant=tenant, state=state, reports=reports
    )
    options = options or SyncOptions()
    service = ServiceState(spark, warehouse, state)
    quarantine_tables = {}
    if isinstance(source, DataFrame):
        grants_df = grants_from_columns(source, labels, login_column)
    elif len(labels) == 1 and labels[0].column is None:
        if not isinstance(login_column, int):
            raise ValueError(
                f"headerless grants have no column {login_column!r}; give its position"
            )
        lines_df = uploads.read_lines(spark, source, folder)
        quarantine_tables["malformed_lines"] = uploads.malformed_lines(lines_df)
        grants_df = grants_from_rows(
            uploads.with_cells(lines_df), labels[0], login_column
        )
    elif folder is not None:
        raise ValueError(
            "only headerless grants can be read from a folder of the staging table"
        )
    else:
        grants_df = grants_from_columns(
            uploads.read_upload(spark, source), labels, login_column
        )

    current_df = filter_sync.get_assigned_filters(
        service.table("user_filters", tenant), service.table("filter_holders", tenant)
    )
    elements_df = read_table(spark, warehouse, "label_elements")
    plan_df, validation_reports = _build_sync_plan(
        grants_df, current_df, service, elements_df, tenant, options
    )
    if options.dry_run:
        return plan_df

    plan_df = write_tables(
        spark, reports, plan=plan_df, **validation_reports, **quarantine_tables
    )["plan"]
    updated_df = filter_sync.apply_filter_plan(
        plan_df, current_df, new_object_uri(tenant, col("user_uri"), col("expression"))
    )
    assignments_df = filter_sync.collect_filter_uris_by_user(
        updated_df.withColumn("login", lit(None).cast("string"))
    )
    service.commit(
        tenant,
        user_filters=updated_df.drop("user_uri").distinct(),
        filter_holders=assignments_df,
    )
    return plan_df


def sync_variable_filters(
    spark: SparkSession,
    *,
    variable: str,
    tenant: str,
    warehouse: str,
    state: str,
    reports: str,
    shorthand: str | None = None,
    definitions: str | DataFrame | None = None,
    folder: str | None = None,
    options: SyncOptions | None = None,
) -> DataFrame:
    """Set the per-user values of a variable, and return the plan ``(variable_id, user_uri, expression, action)``.

    Args:
        spark: The Spark session.
        variable: The variable to sync. Other variables are unaffected.
        tenant: The tenant that owns the variable.
        warehouse: The folder containing the tenant's value dictionary and the service's export.
        state: The folder where the updated service tables are committed.
        reports: The output folder for the plan, rejected input and ``creations`` (the new filters, one
            batch per request).
        shorthand: The path to headerless CSV where each line contains a login, a label and any number of values.
        definitions: Full definitions, as a DataFrame or a JSON Lines path, with the schema returned by
            ``grants.filters_by_login``.
        folder: Read the shorthand from this folder of the staging table at ``shorthand``.
        options: See ``SyncOptions``.
    """
    require_arguments(variable=variable, tenant=tenant, state=state, reports=reports)
    if not (shorthand or definitions):
        raise ValueError("give shorthand, definitions or both")
    options = options or SyncOptions()
    service = ServiceState(spark, warehouse, state)
    grant_dfs, quarantine_tables = [], {}
    if shorthand:
        lines_df = uploads.read_lines(spark, shorthand, folder)
        quarantine_tables["malformed_lines"] = uploads.malformed_lines(lines_df)
        grant_dfs.append(grants_from_shorthand(uploads.with_cells(lines_df)))
    if definitions:
        if isinstance(definitions, str):
            definitions = spark.read.json(
                definitions, schema=_DEFINITIONS_SCHEMA, mode="FAILFAST"
            )
        grant_dfs.append(
            grants_from_definitions(definitions.selectExpr("login", "inline(filters)"))
        )

    stored_df = service.table("variable_filters", tenant)
    is_target_variable = col("variable_id").eqNullSafe(variable)
    current_df = stored_df.filter(is_target_variable)
    elements_df = read_table(spark, warehouse, "label_elements")
    plan_df, validation_reports = _build_sync_plan(
        union_all(grant_dfs), current_df, service, elements_df, tenant, options
    )
    plan_df = plan_df.select(lit(variable).alias("variable_id"), "*")
    if options.dry_run:
        return plan_df

    plan_df = write_tables(
        spark, reports, plan=plan_df, **validation_reports, **quarantine_tables
    )["plan"]
    new_uri = new_object_uri(tenant, lit(variable), col("user_uri"), col("expression"))
    new_filters_df = filter_sync.get_filters_to_create(plan_df, new_uri).selectExpr(
        "struct(*) AS filter"
    )
    write_table(
        collect_batches(new_filters_df, [], "filter", FILTERS_PER_REQUEST),
        f"{reports}/creations",
    )
    updated_df = filter_sync.apply_filter_plan(plan_df, current_df, new_uri).withColumn(
        "variable_id", lit(variable)
    )
    service.commit(
        tenant,
        variable_filters=stored_df.filter(~is_target_variable)
        .drop("tenant_id")
        .unionByName(updated_df),
    )
    return plan_df


def _build_sync_plan(
    grants_df: DataFrame,
    current_df: DataFrame,
    service: ServiceState,
    elements_df: DataFrame,
    tenant: str,
    options: SyncOptions,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Validate the grants per ``options``, and return the sync plan with reports of skipped logins and values."""
    grants_df = materialize(grants_df.distinct())
    users_df = service.table("members", tenant)
    if options.use_directory:
        users_df = known_users(users_df, service.table("directory"))
    validation_reports = {
        "unknown_logins": find_missing_users(
            grants_df, users_df, strict=options.users_must_exist
        ).select("login"),
        "missing_values": missing_values(
            grants_df, elements_df, strict=options.values_must_exist
        ),
    }
    desired_df = compile_filters(
        grants_df, elements_df, users_df, on_empty=options.on_empty
    ).filter("user_uri IS NOT NULL")
    return filter_sync.reconcile_filters(desired_df, current_df), validation_reports
