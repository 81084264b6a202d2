"""Operators for role hierarchies, where each role has zero or more users.

Inputs are ``roles(role_id, parent_role_id)`` and ``users(user_id, role_id)``, with one row per ID.
Only the roles are traversed; users are joined afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sightline.operators.hierarchy import Hierarchy
from sightline.operators.skew import spread_join


def role_hierarchy(roles: DataFrame) -> Hierarchy:
    """Build the role hierarchy, without users."""
    return Hierarchy(roles, "role_id", ["parent_role_id"], blank_ids=True)


def role_paths(roles: DataFrame) -> DataFrame:
    """Return ``(role_id, above)``, where ``above`` lists the role's distinct ancestors, nearest first.

    A parent missing from ``roles`` is still included, since users may be assigned to it. A role on a cycle
    is its own ancestor.
    """
    last_sql = "if(on_cycle, node, unknown_parent)"
    return role_hierarchy(roles).paths.selectExpr(
        "node AS role_id",
        f"slice(if({last_sql} IS NULL, path, array_append(path, {last_sql})), 2, size(path)) AS above",
    )


def role_nodes(users: DataFrame, roles: DataFrame) -> DataFrame:
    """Return ``(role_id, parent_role_id, node, vacant)`` for each user in each role.

    A vacant role gets one placeholder row with the role ID as its ``node``.
    """
    roles = roles.select("role_id", "parent_role_id")
    assigned = users.select("role_id", "user_id").join(roles, "role_id")
    vacant = roles.join(users.select("role_id").distinct(), "role_id", "left_anti")
    return assigned.selectExpr(
        "role_id", "parent_role_id", "user_id AS node", "false AS vacant"
    ).union(vacant.selectExpr("role_id", "parent_role_id", "role_id", "true"))


def role_edges(users: DataFrame, roles: DataFrame) -> DataFrame:
    """Return direct manager-subordinate edges, pairing every node of a role with every node of its parent role."""
    nodes = role_nodes(users, roles)
    subordinates = nodes.selectExpr(
        "parent_role_id",
        "node AS subordinate_id",
        "vacant AS subordinate_vacant",
        "role_id AS subordinate_role_id",
    )
    managers = nodes.selectExpr(
        "role_id AS parent_role_id", "node AS manager_id", "vacant AS manager_vacant"
    )
    return spread_join(subordinates, managers, "parent_role_id").select(
        "manager_id",
        "manager_vacant",
        "subordinate_id",
        "subordinate_vacant",
        "subordinate_role_id",
    )


def role_subordinates(users: DataFrame, roles: DataFrame) -> DataFrame:
    """Pair each user with themselves and all users in descendant roles, as ``(user_id, subordinate_id, role_steps)``.

    Vacant roles are traversed and count as steps. Sharing a role does not make users subordinates of each other.
    """
    user_roles = users.select("role_id", "user_id").filter("role_id IS NOT NULL")
    ancestor_roles = user_roles.join(role_paths(roles), "role_id").selectExpr(
        "user_id AS subordinate_id", "posexplode(above) AS (roles_between, role_id)"
    )
    pairs = spread_join(ancestor_roles, user_roles, "role_id").filter(
        "user_id != subordinate_id"
    )
    return pairs.selectExpr(
        "user_id", "subordinate_id", "roles_between + 1 AS role_steps"
    ).union(users.selectExpr("user_id", "user_id", "0"))
