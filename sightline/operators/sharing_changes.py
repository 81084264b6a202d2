"""Apply a sharing change log: ``(change_id, changed_at, change_type, subject_id, target_id)``.

Each change overwrites the state of one key, so replaying the log in order is equivalent to taking the latest change
per key. Changes with other types or unknown subjects are ignored.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sightline.operators.grouping import last_per_key
from sightline.operators.sharing import SharingModel

_LOG_ORDER = ("changed_at", "change_id")
_MEMBERSHIP_KEY = ["group_id", "member_id"]


def apply_share_deletions(shares: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the ``shares`` that have no ``share_deleted`` event."""
    deleted_ids = (
        changes.filter("change_type = 'share_deleted'")
        .selectExpr("subject_id AS share_id")
        .distinct()
    )
    return shares.join(deleted_ids, "share_id", "left_anti")


def apply_model_changes(model: SharingModel, changes: DataFrame) -> SharingModel:
    """Return the model with all ``role_changed``, ``member_joined`` and ``member_left`` events applied."""
    role_changes = last_per_key(
        changes.filter("change_type = 'role_changed'"), "subject_id", _LOG_ORDER
    )
    role_changes = role_changes.selectExpr(
        "subject_id AS user_id", "struct(target_id AS role_id) AS _moved"
    )
    users = model.users.join(role_changes, "user_id", "left")
    users = users.withColumn(
        "role_id", expr("if(_moved IS NULL, role_id, _moved.role_id)")
    ).drop("_moved")

    events = changes.filter(
        "change_type IN ('member_joined', 'member_left') AND target_id IS NOT NULL"
    )
    events = events.withColumnsRenamed(
        {"subject_id": "group_id", "target_id": "member_id"}
    )
    latest_events = last_per_key(events, _MEMBERSHIP_KEY, _LOG_ORDER)
    added = latest_events.filter("change_type = 'member_joined'").join(
        model.groups, "group_id", "left_semi"
    )
    members = model.members.join(
        latest_events, _MEMBERSHIP_KEY, "left_anti"
    ).unionByName(added.select(_MEMBERSHIP_KEY))
    return replace(model, users=users, members=members)
