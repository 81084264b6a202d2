"""Maintain the object catalog: ``(uri, object_type, title, summary, tags, tabs)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, trim

from sightline.functions.uris import object_uri
from sightline.operators.joins import bulk_update

EDITABLE_FIELDS = ("title", "summary", "tags")
EDIT_COLUMNS = ("type", "uri", *EDITABLE_FIELDS)


def select_editable_objects(
    catalog: DataFrame, object_types: Sequence[str]
) -> DataFrame:
    """Select the ``EDIT_COLUMNS`` for objects of the given types."""
    objects = catalog.filter(col("object_type").isin(list(object_types)))
    return objects.withColumnRenamed("object_type", "type").select(*EDIT_COLUMNS)


def validate_edits(edits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``problem``: ``other_type``, ``unknown_uri``, or null if the edit and its target both have type ``report``."""
    problem_sql = """CASE WHEN type IS DISTINCT FROM 'report' OR object_type != 'report' THEN 'other_type'
                      WHEN object_type IS NULL THEN 'unknown_uri' END"""
    joined = edits.join(catalog.select("uri", "object_type"), "uri", "left")
    return joined.withColumn("problem", expr(problem_sql)).drop("object_type")


def apply_edits(catalog: DataFrame, validated_edits: DataFrame) -> DataFrame:
    """Apply each report's last valid edit and return the full catalog, with the edit's line in ``edit_line_id``."""
    updated = bulk_update(
        catalog,
        validated_edits.filter("problem IS NULL"),
        "uri",
        EDITABLE_FIELDS,
        "line_id",
    )
    return updated.withColumnRenamed("updated_by", "edit_line_id")


def parse_object_requests(requests: DataFrame) -> DataFrame:
    """Parse distinct ``(uri, id)`` pairs from ragged rows with a tenant as ``line_key`` and object ids as values."""
    ids = requests.filter("line_key IS NOT NULL").selectExpr(
        "line_key", "explode(cell_values) AS id"
    )
    return ids.select(
        object_uri(col("line_key"), trim("id")).alias("uri"), trim("id").alias("id")
    ).distinct()


def plan_exports(requested: DataFrame, catalog: DataFrame) -> DataFrame:
    """List the items to export: one ``<id>`` per requested report and one ``<id>_<n>`` per dashboard tab."""
    objects = requested.join(
        catalog.filter("object_type IN ('report', 'dashboard')"), "uri"
    )
    items = objects.selectExpr(
        "*",
        "posexplode_outer(if(object_type = 'dashboard', tabs, NULL)) AS (tab_index, tab_id)",
    )
    return items.filter("object_type = 'report' OR tab_index IS NOT NULL").selectExpr(
        "uri",
        "concat_ws('_', id, tab_index) AS item_name",
        "object_type",
        "tab_index",
        "tab_id",
    )
