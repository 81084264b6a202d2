"""Resolve principals (users or groups) to their effective users, once per principal rather than once per share.

A principal's effective users are those who gain access from a share to it. They are the union of a few of
the user sets in ``audiences``.
"""

from __future__ import annotations

from contextvars import copy_context
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr

from sightline.functions.text import is_true
from sightline.operators.audiences import (
    AUDIENCE_KEY,
    BOSSES,
    BOSSES_IN_SUBTREE,
    USER,
    Audiences,
    role_group_audiences,
)
from sightline.operators.sharing import INTERNAL_SUBTREE, SharingModel, nested_groups
from sightline.operators.skew import spread_join
from sightline.operators.user_lists import merge_lists
from sightline.operators.user_sets import union_by
from sightline.runtime import run_concurrently, task_count
from sightline.storage.scratch import materialize, materialize_with_size

# A principal with at most this many effective users is stored as a single list of user IDs.
MAX_LISTED_USERS = 256


class PrincipalUserLists:
    """Each principal's effective users in ``user_lists`` format, so that a share remains a single row.

    Large principals have dense bitmasks and stay in that form until a record's shares have been merged.
    """

    def __init__(self, audiences: Audiences, principals: DataFrame) -> None:
        self._seating = audiences.seating
        user_sets = principals.select("principal_id", "block", "mask")
        user_counts = user_sets.groupBy("principal_id").agg(
            expr("sum(bit_count(mask)) AS users")
        )
        large = materialize(
            user_counts.filter(f"users > {MAX_LISTED_USERS}").select("principal_id")
        )
        small = self._seating.list_users(
            user_sets.join(large, "principal_id", "left_anti")
        )
        viewers = merge_lists(
            self._seating.as_lists(audiences.viewers()), ["object_type"]
        )
        self._narrow, self._wide, self._viewers = run_concurrently(
            user_sets.sparkSession,
            lambda: materialize_with_size(
                small.groupBy("principal_id").agg(
                    collect_list("user_id").alias("user_ids")
                )
            ),
            lambda: materialize_with_size(
                user_sets.join(large, "principal_id", "left_semi")
            ),
            lambda: materialize_with_size(viewers.select("object_type", "user_ids")),
        )

    def of_shares(self, shares: DataFrame) -> DataFrame:
        """Replace ``principal_id`` with lists of its effective ``user_ids``. Expects evenly partitioned input."""
        small, large = (
            spread_join(
                shares, lookup, "principal_id", right_bytes=size, left_is_spread=True
            ).drop("principal_id")
            for lookup, size in (self._narrow, self._wide)
        )
        return small.unionByName(
            self._seating.as_lists(
                union_by(large, *shares.drop("principal_id").columns)
            )
        )

    def of_view_all(self, records: DataFrame) -> DataFrame:
        """Join ``records`` to the lists of view-all users on ``object_type``."""
        viewers, size = self._viewers
        return spread_join(records, viewers, "object_type", right_bytes=size)


class ResolvedSharingModel:
    """A resolved sharing model. Its tables are materialized, so it can be reused across jobs or batches.

    Args:
        audiences: The model's audiences.
        principal_audiences: ``(principal_id, kind, audience_id)`` for each audience of each principal.

    Attributes:
        seating: The mapping between users and their block and bit positions.
        principals: ``(principal_id, block, mask, member_mask)``. ``mask`` holds all effective users of the
            principal, and ``member_mask`` excludes those who have access only as managers.
    """

    def __init__(self, audiences: Audiences, principal_audiences: DataFrame) -> None:
        member_mask_sql = f"if(kind IN ('{BOSSES}', '{BOSSES_IN_SUBTREE}'), 0L, mask)"
        self._audiences = audiences
        self._context = copy_context()
        self.seating = audiences.seating
        self.principals, self._size = materialize_with_size(
            audiences.resolve(principal_audiences)
            .groupBy("principal_id", "block")
            .agg(
                expr("bit_or(mask) AS mask"),
                expr(f"bit_or({member_mask_sql}) AS member_mask"),
            )
        )

    @cached_property
    def listing(self) -> PrincipalUserLists:
        """The effective users as lists, materialized on first use in the same scratch scope as the other tables."""
        return self._context.copy().run(
            PrincipalUserLists, self._audiences, self.principals
        )

    def of_shares(self, shares: DataFrame) -> DataFrame:
        """Join ``shares`` to ``principals`` on ``principal_id``. Expects evenly partitioned input."""
        return spread_join(
            shares,
            self.principals,
            "principal_id",
            right_bytes=self._size,
            left_is_spread=True,
        )

    def of_view_all(self, records: DataFrame) -> DataFrame:
        """Join ``records`` to the ``(block, mask)`` rows of view-all users on ``object_type``."""
        return self._audiences.resolve_viewers(records)


def resolve_model(model: SharingModel) -> ResolvedSharingModel:
    """Resolve every user and group to its active effective users.

    An ID that matches both a user and a group resolves to the user. Inactive users are excluded from all
    sets, but still hold their roles and propagate access to their managers.
    """
    audiences, group_audiences = _resolve_groups(model, active_only=True)
    user_ids = model.users.selectExpr("user_id AS principal_id")
    return ResolvedSharingModel(
        audiences,
        group_audiences.join(user_ids, "principal_id", "left_anti").union(
            _user_audiences(model)
        ),
    )


def resolve_users(model: SharingModel) -> ResolvedSharingModel:
    """Like ``resolve_model``, but for user principals only."""
    return ResolvedSharingModel(
        Audiences(model, active_only=True), _user_audiences(model)
    )


def effective_users(model: SharingModel) -> DataFrame:
    """Return ``(group_id, user_id, only_as_boss)`` for each group's effective users, including inactive ones."""
    resolved = ResolvedSharingModel(*_resolve_groups(model, active_only=False))
    return resolved.seating.list_users(resolved.principals).selectExpr(
        "principal_id AS group_id",
        "user_id",
        "bit_get(member_mask, seat) = 0 AS only_as_boss",
    )


def _user_audiences(model: SharingModel) -> DataFrame:
    """Return ``(principal_id, kind, audience_id)`` for every user. A share to a user always includes their managers."""
    audiences_sql = (
        f"stack(2, '{USER}', user_id, '{BOSSES}', role_id) AS (kind, audience_id)"
    )
    return model.users.selectExpr("user_id AS principal_id", audiences_sql)


def _resolve_groups(
    model: SharingModel, *, active_only: bool
) -> tuple[Audiences, DataFrame]:
    """Return the audiences and each group's ``(principal_id, kind, audience_id)`` rows, including nested groups.

    The role hierarchy and the group nesting are traversed concurrently.
    """
    audiences, (nested, nested_bytes), direct_audiences = run_concurrently(
        model.users.sparkSession,
        lambda: Audiences(model, active_only=active_only),
        lambda: materialize_with_size(nested_groups(model)),
        lambda: materialize(_direct_group_audiences(model)),
    )
    is_included = is_true(col("includes_bosses")) | expr(
        "included = 'always' OR (included = 'unless_refused' AND includes_bosses IS NULL)"
    )
    inherited = spread_join(
        direct_audiences,
        nested,
        "group_id",
        right_bytes=nested_bytes,
        left_is_spread=True,
    )
    return audiences, inherited.filter(is_included).selectExpr(
        "top_group_id AS principal_id", *AUDIENCE_KEY
    )


def _direct_group_audiences(model: SharingModel) -> DataFrame:
    """Return each group's direct ``(group_id, kind, audience_id)`` rows, with the inclusion rule as ``included``.

    If no group on a path sets ``includes_bosses``, managers are included for explicit user members but not for roles.
    """
    user_audiences_sql = f"""stack(2,
        '{USER}', member_id, 'always',
        '{BOSSES}', role_id, 'unless_refused'
    ) AS (kind, audience_id, included)"""
    role_audiences_sql = f"""stack(3,
        kind, audience_id, 'always',
        '{BOSSES}', audience_id, 'on_request',
        '{BOSSES_IN_SUBTREE}', if(kind = '{INTERNAL_SUBTREE}', audience_id, NULL), 'on_request'
    )"""
    member_audiences = (
        model.members.join(model.list_groups, "group_id", "left_semi")
        .join(model.users.selectExpr("user_id AS member_id", "role_id"), "member_id")
        .selectExpr("group_id", user_audiences_sql)
    )
    audiences = member_audiences.union(
        role_group_audiences(model).selectExpr("group_id", role_audiences_sql)
    )
    return (
        audiences.filter("audience_id IS NOT NULL")
        .distinct()
        .repartition(task_count(audiences.sparkSession))
    )
