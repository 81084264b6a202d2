"""Export the object catalog for editing, apply the edits, and plan the export of reports and dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sightline.errors import require_arguments
from sightline.operators import catalog
from sightline.sources import uploads
from sightline.sources.csv_files import read_csv, write_csv
from sightline.sources.service import ServiceState
from sightline.storage.files import write_tables
from sightline.storage.scratch import materialize


def export_catalog(
    spark: SparkSession,
    *,
    warehouse: str,
    output: str,
    object_types: Sequence[str] = ("report",),
    state: str | None = None,
) -> DataFrame:
    """Overwrite ``output`` with a CSV of ``type, uri, title, summary, tags``, and return the written rows."""
    require_arguments(output=output, object_types=object_types)
    editable_df = catalog.select_editable_objects(
        ServiceState(spark, warehouse, state).table("catalog"), object_types
    )
    write_csv(editable_df, output)
    return read_csv(spark, output, schema=editable_df.schema)


def update_catalog(
    spark: SparkSession,
    *,
    source: str,
    warehouse: str,
    state: str,
    reports: str,
    folder: str | None = None,
) -> DataFrame:
    """Overwrite the title, summary and tags of reports from edited CSV files, and commit the catalog.

    ``source`` is the path to the files, or to a staging table if ``folder`` is set. Malformed lines and edits
    to other object types or unknown URIs are written to ``reports``. Returns the updated catalog with the
    ``edit_line_id`` applied to each object.
    """
    require_arguments(source=source, state=state, reports=reports)
    service = ServiceState(spark, warehouse, state)
    catalog_df = service.table("catalog")
    lines_df = uploads.read_lines(spark, source, folder)
    edits_df = materialize(
        catalog.validate_edits(
            uploads.parse_rows_with_header(lines_df, catalog.EDIT_COLUMNS).drop(
                "line_text"
            ),
            catalog_df,
        )
    )
    write_tables(
        spark,
        reports,
        malformed_lines=uploads.malformed_lines(lines_df),
        rejected_edits=edits_df.filter("problem IS NOT NULL"),
    )
    return service.commit(catalog=catalog.apply_edits(catalog_df, edits_df))["catalog"]


def plan_exports(
    spark: SparkSession,
    *,
    warehouse: str,
    output: str,
    source: str | None = None,
    folder: str | None = None,
    tenant: str | None = None,
    ids: Sequence[str | int] = (),
    state: str | None = None,
) -> DataFrame:
    """Build and return the list of exports for the service to render from the requested object IDs.

    Requests come either from ``ids`` for a single ``tenant``, or from ``source``, where each line contains a
    tenant and its IDs. ``source`` is headerless CSV, or a staging table if ``folder`` is set. The tables
    ``work_list``, ``unknown_ids`` and, if ``source`` is set, ``malformed_lines`` are written under ``output``.
    """
    require_arguments(output=output)
    quarantine_tables = {}
    if source is None:
        require_arguments(ids=ids, tenant=tenant)
        requests_df = (
            spark.range(1)
            .select(lit(tenant), lit(list(map(str, ids))))
            .toDF("line_key", "cell_values")
        )
    else:
        require_arguments(source=source)
        lines_df = uploads.read_lines(spark, source, folder)
        requests_df = uploads.parse_headerless_rows(lines_df)
        quarantine_tables["malformed_lines"] = uploads.malformed_lines(lines_df)

    catalog_df = ServiceState(spark, warehouse, state).table("catalog")
    parsed_requests_df = catalog.parse_object_requests(requests_df)
    work_list_df = catalog.plan_exports(parsed_requests_df, catalog_df)
    unknown_ids_df = parsed_requests_df.join(catalog_df, "uri", "left_anti")
    return write_tables(
        spark,
        output,
        work_list=work_list_df,
        unknown_ids=unknown_ids_df,
        **quarantine_tables,
    )["work_list"]
