"""A CRM's sharing model: users, roles, nested groups and view-all permissions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from sightline.functions.text import is_true
from sightline.operators import graph
from sightline.operators.joins import union_all
from sightline.operators.skew import attach

# Group types whose membership is derived from a role. All other types list their members explicitly.
ROLE = "Role"
SUBTREE = "RoleAndSubordinates"
INTERNAL_SUBTREE = "RoleAndSubordinatesInternal"
ROLE_GROUP_TYPES = (ROLE, SUBTREE, INTERNAL_SUBTREE)

# Portal types of internal roles, as opposed to partner and customer roles.
INTERNAL_PORTAL_TYPES = ("None", "Standard")


@dataclass(frozen=True)
class SharingModel:
    """The tables that determine who gains access from a share. IDs are unique within each of the first three.

    Attributes:
        users: ``user_id, role_id, profile_id, is_active``
        roles: ``role_id, parent_role_id, portal_type``
        groups: ``group_id, group_type, related_id, includes_bosses``
        members: ``group_id, member_id``, where a member is a user or a group
        permissions: ``profile_id, object_type, view_all``
    """

    users: DataFrame
    roles: DataFrame
    groups: DataFrame
    members: DataFrame
    permissions: DataFrame

    @classmethod
    def from_nested(
        cls,
        users: DataFrame,
        roles: DataFrame,
        groups: DataFrame,
        permission_sets: DataFrame,
    ) -> SharingModel:
        """From groups with a ``member_ids`` array and permission sets with an ``object_permissions`` array."""
        members = groups.selectExpr("group_id", "explode(member_ids) AS member_id")
        permissions = permission_sets.selectExpr(
            "profile_id", "inline(object_permissions)"
        )
        return cls(users, roles, groups.drop("member_ids"), members, permissions)

    @property
    def internal_roles(self) -> DataFrame:
        """Each ``role_id`` with an ``internal`` flag."""
        return self.roles.select(
            "role_id", col("portal_type").isin(*INTERNAL_PORTAL_TYPES).alias("internal")
        )

    @property
    def role_groups(self) -> DataFrame:
        """Groups whose membership is derived from a role."""
        return self.groups.filter(_is_role_group())

    @property
    def list_groups(self) -> DataFrame:
        """Groups with explicit member lists, including those with a null type."""
        return self.groups.filter(~_is_role_group())


def _is_role_group() -> Column:
    return col("group_type").isin(*ROLE_GROUP_TYPES).eqNullSafe(True)


def classify_principals(
    df: DataFrame, model: SharingModel, principal_col: str = "principal_id"
) -> DataFrame:
    """Add ``kind``: ``user``, ``group`` or ``unknown``. An ID that matches both a user and a group is a ``user``."""
    ids = model.users.selectExpr("user_id AS id", "true AS is_user").union(
        model.groups.selectExpr("group_id", "false")
    )
    kinds = ids.groupBy(col("id").alias(principal_col)).agg(
        expr("if(any(is_user), 'user', 'group') AS kind")
    )
    return attach(df, kinds, principal_col).fillna({"kind": "unknown"})


def direct_members(model: SharingModel) -> DataFrame:
    """Return distinct ``(group_id, member_id, kind)`` for explicit group members. Role groups are excluded."""
    explicit_members = model.members.join(
        model.list_groups, "group_id", "left_semi"
    ).distinct()
    return classify_principals(explicit_members, model, "member_id").select(
        "group_id", "member_id", "kind"
    )


def _nesting_edges(model: SharingModel) -> DataFrame:
    """Return an edge from each list group to each of its member groups.

    ``includes_bosses`` comes from the outer group, falling back to the inner group if null.
    """
    outer_groups = model.list_groups.selectExpr(
        "group_id", "includes_bosses AS outer_flag"
    )
    inner_groups = model.groups.selectExpr(
        "group_id AS member_id", "includes_bosses AS inner_flag"
    )
    inner_groups = inner_groups.join(
        model.users.selectExpr("user_id AS member_id"), "member_id", "left_anti"
    )
    return (
        attach(model.members, inner_groups, "member_id", "inner")
        .join(outer_groups, "group_id")
        .selectExpr(
            "group_id AS node",
            "member_id AS parent",
            "coalesce(outer_flag, inner_flag) AS includes_bosses",
        )
    )


def nested_groups(model: SharingModel) -> DataFrame:
    """Pair each group with itself and every group nested in it, as ``(top_group_id, group_id, includes_bosses)``.

    The outermost non-null flag on a path applies to the whole path, so the same pair may appear with
    several flag values.
    """
    closure = graph.transitive_closure(
        _nesting_edges(model), inherited="includes_bosses"
    )
    self_pairs = model.groups.selectExpr(
        "group_id AS top_group_id", "group_id", "includes_bosses"
    )
    return self_pairs.union(
        closure.select("node", "ancestor", "includes_bosses")
    ).distinct()


def view_all_profiles(model: SharingModel) -> DataFrame:
    """Return distinct ``(profile_id, object_type)`` where the profile has view-all permission on the type."""
    granted = model.permissions.filter(
        is_true(col("view_all")) & col("object_type").isNotNull()
    )
    return granted.select("profile_id", "object_type").distinct()


def view_all_users(model: SharingModel) -> DataFrame:
    """Return ``(object_type, user_id, profile_id)`` for active users with view-all permission on the type."""
    active_users = model.users.filter(is_true(col("is_active")))
    viewers = attach(active_users, view_all_profiles(model), "profile_id", "inner")
    return viewers.select("object_type", "user_id", "profile_id")


def audit_model(model: SharingModel) -> DataFrame:
    """Return ``(subject_id, problem)`` for dangling references, vacant roles, ignored members and group cycles.

    Each of these problems affects who gets access.
    """
    known_roles = model.roles.select("role_id")
    users_with_role = model.users.filter("role_id IS NOT NULL")
    role_groups = model.role_groups.selectExpr("group_id", "related_id AS role_id")
    vacant_roles = known_roles.join(
        users_with_role.select("role_id").distinct(), "role_id", "left_anti"
    )
    ids_by_problem = {
        "unknown_role": users_with_role.join(
            known_roles, "role_id", "left_anti"
        ).select("user_id"),
        "unknown_related_role": role_groups.join(
            known_roles, "role_id", "left_anti"
        ).select("group_id"),
        "vacant_role": attach(role_groups, vacant_roles, "role_id", "left_semi").select(
            "group_id"
        ),
        "ignored_members": model.members.select("group_id").join(
            role_groups, "group_id", "left_semi"
        ),
        "unknown_member": direct_members(model)
        .filter("kind = 'unknown'")
        .select("group_id"),
        "cycle": graph.transitive_closure(_nesting_edges(model))
        .filter("node = ancestor")
        .select("node"),
    }
    findings = [
        ids.toDF("subject_id").withColumn("problem", lit(problem))
        for problem, ids in ids_by_problem.items()
    ]
    return union_all(findings).distinct()
