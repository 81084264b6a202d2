"""Resolve audiences: the user sets that sharing rules are built from, keyed by ``(kind, audience_id)``.

=====================  ===============  ==========================================================
Kind                   Id               Users
=====================  ===============  ==========================================================
``USER``               a user           That user
``ROLE``               a role           Users assigned to the role
``SUBTREE``            a role           Users in the role or its descendants
``INTERNAL_SUBTREE``   a role           Subtree users whose role is internal
``BOSSES``             a role           Users in its ancestor roles
``BOSSES_IN_SUBTREE``  a role           Subtree users who are above a user with an internal role
``VIEWERS``            an object type   Users with view-all access to the type
=====================  ===============  ==========================================================

For a full subtree, only the managers of its root are needed, since all other managers are already members.
An internal subtree may have portal roles between its internal roles, so it also needs ``BOSSES_IN_SUBTREE``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from sightline.functions.columns import estimate_total_bytes
from sightline.functions.text import is_true
from sightline.operators.roles import role_paths
from sightline.operators.sharing import (
    INTERNAL_SUBTREE,
    ROLE,
    SUBTREE,
    SharingModel,
    view_all_profiles,
)
from sightline.operators.skew import attach, repartition_distinct, spread_join
from sightline.operators.user_sets import UserBitmapIndex, union_by
from sightline.storage.scratch import materialize, materialize_measured

USER = "User"
BOSSES = "Bosses"
BOSSES_IN_SUBTREE = "BossesInSubtree"
VIEWERS = "Viewers"

AUDIENCE_KEY = ["kind", "audience_id"]


class Audiences:
    """All audiences of a sharing model, resolved once and materialized as user bitmaps (see ``user_sets``).

    With ``active_only``, inactive users are excluded from every set, but their roles still count as assigned.
    """

    def __init__(self, model: SharingModel, *, active_only: bool) -> None:
        is_included = is_true(col("is_active")) if active_only else lit(True)
        users = model.users.select(
            "user_id", "role_id", "profile_id", is_included.alias("counts")
        )
        self.seating = UserBitmapIndex(_with_role_attributes(users, model))
        user_sets = union_by(
            _audience_member_masks(model, self.seating).filter("mask != 0"),
            *AUDIENCE_KEY,
        )
        size_metrics = {
            "all": estimate_total_bytes(user_sets),
            "viewers": estimate_total_bytes(user_sets, f"kind = '{VIEWERS}'"),
        }
        self._sets, self._sizes = materialize_measured(user_sets, **size_metrics)

    def resolve(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` and join it on the audience key to each audience's ``(block, mask)`` rows."""
        deduplicated = repartition_distinct(df)
        return spread_join(
            deduplicated,
            self._sets,
            AUDIENCE_KEY,
            right_bytes=self._sizes["all"],
            left_is_spread=True,
        )

    def resolve_viewers(self, df: DataFrame) -> DataFrame:
        """Join ``df`` on ``object_type`` to the ``(block, mask)`` rows of that type's view-all users."""
        return spread_join(
            df, self.viewers(), "object_type", right_bytes=self._sizes["viewers"]
        )

    def viewers(self) -> DataFrame:
        """Return the view-all users of each object type as ``(object_type, block, mask)``."""
        return self._sets.filter(f"kind = '{VIEWERS}'").selectExpr(
            "audience_id AS object_type", "block", "mask"
        )


def role_group_audiences(model: SharingModel) -> DataFrame:
    """Return ``(group_id, kind, audience_id)`` for each non-empty role-based group.

    A group whose role has no users is empty even if descendant roles have users. An internal group on a portal
    role is also empty.
    """
    groups = model.role_groups.selectExpr(
        "group_id", "group_type", "related_id AS role_id"
    )
    assigned_roles = (
        model.users.select("role_id")
        .distinct()
        .join(model.internal_roles, "role_id", "left")
    )
    return (
        attach(groups, assigned_roles, "role_id", "inner")
        .filter(f"group_type != '{INTERNAL_SUBTREE}' OR internal")
        .selectExpr("group_id", "group_type AS kind", "role_id AS audience_id")
    )


def role_group_holders(model: SharingModel) -> DataFrame:
    """Return ``(group_id, user_id, group_type)`` for members of role-based groups, including inactive users.

    A user belongs to such a group through only one path, so no deduplication or bitmaps are needed.
    """
    role_members = _with_role_attributes(
        model.users.select("role_id", "user_id").filter("role_id IS NOT NULL"), model
    )
    memberships = spread_join(
        _explode_role_audiences(role_members), role_group_audiences(model), AUDIENCE_KEY
    )
    return memberships.selectExpr("group_id", "user_id", "kind AS group_type")


def _with_role_attributes(users: DataFrame, model: SharingModel) -> DataFrame:
    """Add the ``internal`` flag and ancestor roles (``above``) of each user's role."""
    roles = role_paths(model.roles).join(model.internal_roles, "role_id")
    return attach(users, roles, "role_id").withColumn(
        "above", expr("coalesce(above, array())")
    )


def _explode_subtrees(role_members: DataFrame) -> DataFrame:
    """Explode rows with role attributes into one row for the role and each of its ancestors, as ``audience_id``."""
    return role_members.selectExpr(
        "*",
        "explode(array_prepend(array_remove(above, role_id), role_id)) AS audience_id",
    )


def _explode_role_audiences(role_members: DataFrame) -> DataFrame:
    """Explode rows with role attributes into one row per role, subtree and internal subtree they belong to."""
    kinds = f"if(audience_id = role_id, '{ROLE}', NULL), '{SUBTREE}', if(internal, '{INTERNAL_SUBTREE}', NULL)"
    return (
        _explode_subtrees(role_members)
        .selectExpr("*", f"explode(array({kinds})) AS kind")
        .filter("kind IS NOT NULL")
    )


def _audience_member_masks(
    model: SharingModel, user_index: UserBitmapIndex
) -> DataFrame:
    """Return ``(kind, audience_id, block, mask)`` for the members of every audience, before merging by block."""
    indexed_users = user_index.seats
    role_members = materialize(
        union_by(
            indexed_users.filter("role_id IS NOT NULL"), "role_id", "above", "internal"
        )
    )
    ancestor_roles = role_members.selectExpr(
        "role_id AS audience_id", "explode(above) AS role_id", "internal"
    )
    ancestors_of_internal = (
        ancestor_roles.filter("internal").select("role_id").distinct()
    )
    viewers = attach(indexed_users, view_all_profiles(model), "profile_id", "inner")
    masks_by_kind = {
        USER: indexed_users.withColumnRenamed("user_id", "audience_id"),
        BOSSES: spread_join(
            repartition_distinct(ancestor_roles),
            role_members.select("role_id", "block", "mask"),
            "role_id",
            right_bytes=user_index.size,
            left_is_spread=True,
        ),
        BOSSES_IN_SUBTREE: _explode_subtrees(
            attach(role_members, ancestors_of_internal, "role_id", "left_semi")
        ),
        VIEWERS: viewers.withColumnRenamed("object_type", "audience_id"),
    }
    members = _explode_role_audiences(role_members).select(
        *AUDIENCE_KEY, "block", "mask"
    )
    for kind, masks in masks_by_kind.items():
        members = members.union(
            masks.selectExpr(f"'{kind}'", "audience_id", "block", "mask")
        )
    return members
