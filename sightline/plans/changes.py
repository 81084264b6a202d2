"""Extracts, histories and profiles of the CRM's change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from sightline.functions.columns import column
from sightline.functions.times import to_epoch_seconds
from sightline.jobs.extracts import (
    backfill_extracts,
    extract_full,
    extract_incremental,
    extract_objects,
    write_month_ends,
)
from sightline.jobs.replicas import reconcile_replica
from sightline.operators import changes, history, profiling
from sightline.operators.grouping import first_and_last
from sightline.operators.joins import fetch_by_ids, union_all
from sightline.operators.ordering import collect_batches
from sightline.plans import deployment
from sightline.sources.csv_files import read_csv
from sightline.sources.extracts import read_extracts
from sightline.sources.objects import CRM_OBJECTS
from sightline.sources.warehouse import read_table
from sightline.storage.scratch import scratch_path

__all__ = [
    "approx_arrival_lag",
    "approx_field_cardinality",
    "changed_id_batches",
    "changes_behind_cursor",
    "extract_backfill",
    "fetch_records_by_ids",
    "field_change_history",
    "first_and_last_versions",
    "full_extract_job",
    "incremental_extract_job",
    "month_end_snapshots",
    "replica_reconciliation_job",
    "sharing_model_extract_job",
]

_TEXT_FIELDS = (
    "owner_id",
    "modified_by_id",
    "record_name",
    "territory",
    "product_line",
    "stage",
)
_CONTENT_FIELDS = (*_TEXT_FIELDS, "amount", "close_date", "description")


def _read_versions(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "record_versions")


def full_extract_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write a full extract of every object type, and return the rows read back from its files."""
    output = scratch_path(spark, "extracts")
    fields = extract_full(
        spark, warehouse=warehouse, output=output, run_at=deployment.FULL_EXTRACT_AT
    )
    return read_extracts(spark, output, fields)


def incremental_extract_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Extract the records changed since the main tenant's stored cursors, and return them."""
    run_dir = scratch_path(spark, "incremental")
    changed = extract_incremental(
        spark,
        warehouse=warehouse,
        output=f"{run_dir}/extracts",
        state=f"{run_dir}/state",
        tenant=deployment.TENANT,
        run_at=deployment.INCREMENTAL_EXTRACT_AT,
    )
    version_columns = ("record_id", "object_type", "delivery_id", "system_modstamp")
    return changed.select(
        *version_columns, "owner_id", "stage", "amount", "window_start", "next_cursor"
    )


def extract_backfill(spark: SparkSession, warehouse: str) -> DataFrame:
    """Backfill one quarter's nightly extracts, and return a log of each run's window and size."""
    return backfill_extracts(
        spark,
        warehouse=warehouse,
        output=scratch_path(spark, "backfill"),
        first_run=deployment.FIRST_BACKFILL_RUN,
        last_run=deployment.LAST_BACKFILL_RUN,
    )


def sharing_model_extract_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Extract every sharing model object, and return each record with its header as read back from the CSV files."""
    run_at = deployment.FULL_EXTRACT_AT
    output = scratch_path(spark, "objects")
    paths = extract_objects(
        spark,
        warehouse=warehouse,
        output=output,
        run_at=run_at,
        objects=list(CRM_OBJECTS),
    )
    extracts = {name: read_csv(spark, path) for name, path in paths.items()}
    return union_all(
        records.select(
            lit(to_epoch_seconds(run_at)).cast("bigint").alias("run_epoch"),
            lit(name).alias("object_name"),
            lit(records.columns).alias("field_names"),
            array(*map(column, records.columns)).alias("field_values"),
        )
        for name, records in extracts.items()
    )


def replica_reconciliation_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build a replica from a full extract and two months of nightly extracts, and report drift from the source."""
    return reconcile_replica(
        spark,
        warehouse=warehouse,
        output=scratch_path(spark, "replica"),
        full_run=deployment.REPLICA_STARTED_AT,
        last_run=deployment.LAST_BACKFILL_RUN,
    )


def changed_id_batches(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the ids changed in the lookback window, split into ordered request batches per object type."""
    end = deployment.INCREMENTAL_EXTRACT_AT
    changed = changes.changed_between(
        _read_versions(spark, warehouse), end - changes.DEFAULT_LOOKBACK, end
    )
    ids = changed.select("object_type", "record_id").distinct()
    batches = collect_batches(ids, "object_type", "record_id", changes.IDS_PER_REQUEST)
    return batches.withColumnRenamed("batch", "record_ids")


def changes_behind_cursor(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return late-arriving changes that a nightly extract misses because their window has already closed."""
    return changes.changes_behind_cursor(_read_versions(spark, warehouse))


def fetch_records_by_ids(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the full current row of each manually shared record."""
    manual_shares = read_table(spark, warehouse, "record_shares").filter(
        "row_cause = 'Manual'"
    )
    versions = fetch_by_ids(
        _read_versions(spark, warehouse), manual_shares, "record_id"
    )
    return changes.live_records(
        versions, ["record_id", "object_type", "system_modstamp", *_CONTENT_FIELDS]
    )


def first_and_last_versions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the first and last delivered version of each record, with its delivery count."""
    summary = first_and_last(
        _read_versions(spark, warehouse),
        "record_id",
        "delivery_id",
        ["delivery_id", "owner_id", "stage"],
    )
    return summary.withColumnRenamed("row_count", "deliveries")


def field_change_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each change to a record's field with its validity period, excluding no-op updates."""
    return history.build_field_history(
        _read_versions(spark, warehouse), ["is_deleted", *_CONTENT_FIELDS]
    )


def month_end_snapshots(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write and return a snapshot of every record as of each month end."""
    fields = ["object_type", "owner_id", "stage", "amount"]
    return write_month_ends(
        spark,
        warehouse=warehouse,
        output=scratch_path(spark, "month-ends"),
        fields=fields,
    )


def approx_field_cardinality(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate the cardinality of each text field per object type, to identify candidate filter labels."""
    return profiling.field_cardinality(
        _read_versions(spark, warehouse), ["record_id", *_TEXT_FIELDS, "description"]
    )


def approx_arrival_lag(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate the arrival lag of changes per object type, to help size the extract lookback window."""
    return profiling.arrival_lag(_read_versions(spark, warehouse))
