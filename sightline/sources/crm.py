"""Read a sharing model from the warehouse or from the CRM's CSV exports."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sightline.functions.columns import column
from sightline.operators.grouping import first_per_key
from sightline.operators.sharing import SharingModel
from sightline.runtime import run_concurrently
from sightline.sources.uploads import read_upload
from sightline.sources.warehouse import read_table
from sightline.storage.scratch import materialize

# Maps CRM header names to model column names for each export.
_HEADERS = {
    "users": {
        "Id": "user_id",
        "UserRoleId": "role_id",
        "ProfileId": "profile_id",
        "IsActive": "is_active",
    },
    "roles": {
        "Id": "role_id",
        "ParentRoleId": "parent_role_id",
        "PortalType": "portal_type",
    },
    "groups": {
        "Id": "group_id",
        "Type": "group_type",
        "RelatedId": "related_id",
        "DoesIncludeBosses": "includes_bosses",
    },
    "group_members": {"GroupId": "group_id", "UserOrGroupId": "member_id"},
    "permission_sets": {"Id": "permission_set_id", "ProfileId": "profile_id"},
    "object_permissions": {
        "ParentId": "permission_set_id",
        "SobjectType": "object_type",
        "PermissionsViewAllRecords": "view_all",
    },
}


@dataclass(frozen=True)
class ModelFiles:
    """Paths of the six CSV exports that make up a sharing model, relative to ``folder``."""

    folder: str
    users: str = "User.csv"
    roles: str = "UserRole.csv"
    groups: str = "Group.csv"
    group_members: str = "GroupMember.csv"
    permission_sets: str = "PermissionSet.csv"
    object_permissions: str = "ObjectPermissions.csv"


def read_sharing_model(spark: SparkSession, warehouse: str) -> SharingModel:
    """Read the sharing model from the warehouse tables."""
    table_names = ("crm_users", "crm_roles", "crm_groups", "permission_sets")
    return SharingModel.from_nested(
        *(read_table(spark, warehouse, name) for name in table_names)
    )


def read_sharing_model_csv(
    spark: SparkSession, exports: ModelFiles, encoding: str = "UTF-8"
) -> SharingModel:
    """Read the sharing model from the CRM's CSV exports, deduplicating by ``Id`` and keeping the first row."""

    def read_export(name: str) -> DataFrame:
        path = f"{exports.folder}/{getattr(exports, name)}"
        column_map = _HEADERS[name]
        df = read_upload(
            spark, path, encoding=encoding, position_column="_position"
        ).select(*column_map, "_position")
        if "Id" in column_map:
            df = first_per_key(df.filter("Id IS NOT NULL"), "Id", "_position")
        return materialize(
            df.select(
                [column(header).alias(alias) for header, alias in column_map.items()]
            )
        )

    users, roles, groups, members, permission_sets, permissions = run_concurrently(
        spark, *(partial(read_export, name) for name in _HEADERS)
    )
    return SharingModel(
        users,
        roles,
        groups,
        members,
        permissions.join(permission_sets, "permission_set_id"),
    )
