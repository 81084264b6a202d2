"""Load uploaded CSV files into a typed dataset."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from sightline.errors import DataError, require_arguments
from sightline.functions.uris import setting_uri
from sightline.operators.manifests import convert_rows, parse_manifest
from sightline.runtime import run_concurrently
from sightline.sources import uploads
from sightline.sources.service import ServiceState
from sightline.storage.files import write_table
from sightline.storage.scratch import materialize

# Manifests are stored in the tenant's settings, keyed by this prefix plus the dataset name.
MANIFEST_PREFIX = "manifest_"

_LINE_COLUMNS = ("line_id", "file_name", "line_text")


def get_stored_manifest(service: ServiceState, tenant: str, dataset: str) -> str:
    """Return the JSON manifest for ``dataset`` from the tenant's settings."""
    uri = setting_uri(lit(tenant), lit(MANIFEST_PREFIX + dataset))
    setting = (
        service.table("settings")
        .filter((col("uri") == uri) & col("value").isNotNull())
        .first()
    )
    if setting is None:
        raise DataError(
            f"tenant {tenant!r} has no manifest for the dataset {dataset!r}"
        )
    return setting["value"]


def load_dataset(
    spark: SparkSession,
    *,
    dataset: str,
    source: str,
    output: str,
    reports: str,
    folder: str | None = None,
    manifest: str | None = None,
    warehouse: str | None = None,
    tenant: str | None = None,
) -> DataFrame:
    """Overwrite a dataset with the uploaded rows that pass type conversion. Return every data row with its status.

    Args:
        spark: The Spark session.
        dataset: The dataset name.
        source: The path to CSV files, each with its own header, or to a staging table if ``folder`` is set.
        output: The root folder for datasets. This one is written as Parquet to ``<output>/<dataset>``.
        reports: The output folder for ``rejected_lines`` and ``malformed_lines``. Both include the raw text.
        folder: The folder of the staging table to load.
        manifest: The JSON manifest (see ``operators.manifests``). Defaults to the manifest stored for
            ``tenant`` in the service's export in ``warehouse``.
        warehouse: See ``manifest``.
        tenant: See ``manifest``.
    """
    require_arguments(dataset=dataset, source=source, output=output, reports=reports)
    if not re.fullmatch(r"\w[\w.-]*", dataset):
        raise ValueError(f"{dataset!r} cannot be the name of a dataset's folder")
    if manifest is None:
        require_arguments(warehouse=warehouse, tenant=tenant)
        manifest = get_stored_manifest(ServiceState(spark, warehouse), tenant, dataset)
    column_specs = parse_manifest(manifest)
    lines_df = uploads.read_lines(spark, source, folder).select(*_LINE_COLUMNS)
    parsed_df = uploads.parse_rows_with_header(
        lines_df, list(dict.fromkeys(spec.source for spec in column_specs))
    )
    rejected_text = expr("if(failed_column IS NULL, NULL, line_text)")
    typed_df = materialize(
        convert_rows(parsed_df, column_specs, _LINE_COLUMNS).withColumn(
            "line_text", rejected_text
        )
    )
    valid_df = typed_df.filter("failed_column IS NULL").drop(
        *_LINE_COLUMNS, "failed_column"
    )
    rejected_df = typed_df.filter("failed_column IS NOT NULL").select(
        *_LINE_COLUMNS, "failed_column"
    )
    run_concurrently(
        spark,
        lambda: write_table(valid_df, f"{output}/{dataset}"),
        lambda: write_table(rejected_df, f"{reports}/rejected_lines"),
        lambda: write_table(
            uploads.malformed_lines(lines_df), f"{reports}/malformed_lines"
        ),
    )
    return typed_df.drop("file_name", "line_text")
