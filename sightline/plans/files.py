"""Queries for customer file imports and exports: raw CSV, typed datasets and the object catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sightline.jobs.catalog import export_catalog, plan_exports, update_catalog
from sightline.jobs.datasets import load_dataset
from sightline.operators.catalog import EDITABLE_FIELDS, EDIT_COLUMNS
from sightline.operators.joins import union_all
from sightline.plans.deployment import DEALS_MANIFEST
from sightline.sources import uploads
from sightline.sources.csv_files import read_csv, write_split_by_encoding
from sightline.sources.warehouse import read_table, table_path
from sightline.storage.files import write_table
from sightline.storage.scratch import scratch_path

__all__ = [
    "catalog_bulk_update_job",
    "catalog_export_job",
    "csv_encoding_round_trip",
    "dataset_load_job",
    "export_plan_job",
    "read_headed_csv",
    "read_ragged_csv",
]


def _read_validated_lines(
    spark: SparkSession, warehouse: str, folders: list[str], quarantine: str | None
) -> DataFrame:
    lines = read_table(spark, warehouse, "staged_lines").filter(
        col("folder").isin(folders)
    )
    write_table(
        uploads.malformed_lines(lines),
        quarantine or scratch_path(spark, "malformed-lines"),
    )
    return lines


def read_headed_csv(
    spark: SparkSession, warehouse: str, *, quarantine: str | None = None
) -> DataFrame:
    """Read the catalog edit files, aligning columns by header name. Write malformed lines to ``quarantine``."""
    lines = _read_validated_lines(spark, warehouse, ["catalog_edits"], quarantine)
    return uploads.parse_rows_with_header(lines, EDIT_COLUMNS).drop(
        "folder", "line_text"
    )


def read_ragged_csv(
    spark: SparkSession, warehouse: str, *, quarantine: str | None = None
) -> DataFrame:
    """Parse each headerless CSV line into a key and an array of values. Write malformed lines to ``quarantine``."""
    lines = _read_validated_lines(
        spark,
        warehouse,
        ["territory_grants", "variable_grants", "export_requests"],
        quarantine,
    )
    return uploads.parse_headerless_rows(lines).drop("file_name", "line_text")


def csv_encoding_round_trip(spark: SparkSession, warehouse: str) -> DataFrame:
    """Round-trip the records' free-text columns through ISO-8859-1 CSV, falling back to UTF-8 where needed."""
    text_df = read_table(spark, warehouse, "record_versions").select(
        "delivery_id", "record_name", "description"
    )
    paths_by_encoding = write_split_by_encoding(text_df, scratch_path(spark, "encoded"))
    dfs = [
        read_csv(spark, path, encoding=encoding, schema=text_df.schema).withColumn(
            "file_encoding", lit(encoding)
        )
        for encoding, path in paths_by_encoding.items()
    ]
    return union_all(dfs).select(
        "delivery_id", "file_encoding", "record_name", "description"
    )


def dataset_load_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the uploaded deals using their manifest and return each line's values or its first invalid column."""
    run_dir = scratch_path(spark, "dataset-load")
    return load_dataset(
        spark,
        dataset="deals",
        source=table_path(warehouse, "staged_lines"),
        folder="deals",
        manifest=DEALS_MANIFEST,
        output=f"{run_dir}/datasets",
        reports=f"{run_dir}/reports",
    )


def catalog_export_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Export all tenants' reports to editable CSV and return the exported rows."""
    return export_catalog(
        spark,
        warehouse=warehouse,
        output=scratch_path(spark, "catalog"),
        object_types=["report"],
    )


def catalog_bulk_update_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Apply the uploaded edits and return all reports in the updated catalog."""
    run_dir = scratch_path(spark, "catalog-update")
    catalog = update_catalog(
        spark,
        source=table_path(warehouse, "staged_lines"),
        folder="catalog_edits",
        warehouse=warehouse,
        state=f"{run_dir}/state",
        reports=f"{run_dir}/reports",
    )
    return catalog.filter("object_type = 'report'").select(
        "uri", *EDITABLE_FIELDS, "edit_line_id"
    )


def export_plan_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build the export plan for the uploaded requests, with one item per report and per dashboard tab."""
    return plan_exports(
        spark,
        source=table_path(warehouse, "staged_lines"),
        folder="export_requests",
        warehouse=warehouse,
        output=scratch_path(spark, "exports"),
    )
