"""Schemas and readers for the warehouse, a folder with one ``<name>.parquet`` table per entry in ``SCHEMAS``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "crm_users": """
        user_id string, login string, display_name string, manager_id string,
        other_manager_ids array<string>, role_id string, profile_id string, is_active string""",
    "crm_roles": "role_id string, parent_role_id string, display_name string, portal_type string",
    "crm_groups": """
        group_id string, display_name string, group_type string, related_id string,
        includes_bosses string, member_ids array<string>""",
    "permission_sets": """
        permission_set_id string, profile_id string, display_name string,
        object_permissions array<struct<object_type: string, view_all: string>>""",
    "record_shares": """
        share_id string, object_type string, record_id string, principal_id string,
        access_level string, row_cause string, created_at timestamp""",
    "record_versions": """
        delivery_id bigint, arrived_at timestamp, record_id string, object_type string,
        system_modstamp timestamp, is_deleted string, owner_id string, modified_by_id string,
        record_name string, territory string, product_line string, stage string,
        amount decimal(14, 2), close_date date, description string""",
    "label_elements": "element_uri string, label_name string, attribute_uri string, display_value string",
    "service_users": """
        login string, realm string, user_uri string, first_name string, last_name string, email string,
        sso_provider string, role_name string, filter_uris array<string>""",
    "service_objects": """
        uri string, tenant_id string, object_type string, title string, summary string, tags string,
        tabs array<string>, body string, variable_id string, related_uri string""",
    "user_feed": """
        line_id bigint, tenant_id string, customer_code string, login string, first_name string,
        last_name string, email string, initial_password string, role_name string, sso_provider string""",
    "filter_grants": "login string, territory string, product_line string, team string",
    "sharing_changes": """
        change_id bigint, changed_at timestamp, change_type string, subject_id string, target_id string""",
    "team_shares": "share_id string, object_type string, record_id string, principal_id string, row_cause string",
    "staff_grants": "login string, territory string, product_line string, team string",
    "staged_lines": "line_id bigint, folder string, file_name string, line_text string",
}


def table_path(warehouse: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single file or a folder."""
    return f"{warehouse}/{name}.parquet"


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(warehouse, name))


def read_all_columns(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read a table with the merged schema of all its files, using declared column types where available."""
    path = table_path(warehouse, name)
    declared_fields = (
        {field.name: field for field in StructType.fromDDL(SCHEMAS[name])}
        if name in SCHEMAS
        else {}
    )
    fields = [
        declared_fields.get(field.name, field)
        for field in spark.read.parquet(path, mergeSchema=True).schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)
