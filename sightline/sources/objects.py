"""CRM object definitions and their source tables in the warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, inline
from pyspark.sql.types import ArrayType, StructType

from sightline.errors import require_arguments
from sightline.functions.columns import column
from sightline.sources.warehouse import read_all_columns


@dataclass(frozen=True)
class SourceObject:
    """A CRM object that can be extracted.

    Attributes:
        name: The name used for the object's extracts.
        table: The source warehouse table. Each row is one record, with array columns dropped.
        list_column: If set, this array column is exploded instead, giving one record per element, including nulls.
        key_column: The column that identifies the parent row of each exploded element.
        element_name: The output column name for non-struct elements. Defaults to ``list_column``.
    """

    name: str
    table: str
    list_column: str | None = None
    key_column: str | None = None
    element_name: str | None = None

    def read(self, spark: SparkSession, warehouse: str) -> DataFrame:
        """Read the object's records, using the schema found in the source table's files."""
        df = read_all_columns(spark, warehouse, self.table)
        if self.list_column is None:
            return df.select(
                [
                    column(field.name)
                    for field in df.schema
                    if not isinstance(field.dataType, ArrayType)
                ]
            )
        require_arguments(key_column=self.key_column)
        key_col = column(self.key_column)
        array_col = column(self.list_column)
        if isinstance(df.schema[self.list_column].dataType.elementType, StructType):
            return df.select(key_col, inline(array_col))
        return df.select(
            key_col, explode(array_col).alias(self.element_name or self.list_column)
        )


CRM_OBJECTS = {
    source.name: source
    for source in (
        SourceObject("User", "crm_users"),
        SourceObject("UserRole", "crm_roles"),
        SourceObject("Group", "crm_groups"),
        SourceObject(
            "GroupMember", "crm_groups", "member_ids", "group_id", "member_id"
        ),
        SourceObject("PermissionSet", "permission_sets"),
        SourceObject(
            "ObjectPermissions",
            "permission_sets",
            "object_permissions",
            "permission_set_id",
        ),
        SourceObject("Share", "record_shares"),
    )
}
