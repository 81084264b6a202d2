"""Audit reports that compare access in the analytics service with access in the CRM."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, explode, expr, translate, trim

from sightline.functions.columns import total_amount
from sightline.functions.text import is_true
from sightline.operators.hierarchy import build_hierarchy
from sightline.operators.reach import ResolvedSharingModel
from sightline.operators.row_security import RowFilters
from sightline.operators.skew import attach, broadcast_if_small, join_many_to_one
from sightline.operators.trees import find_nearest_matching_ancestor
from sightline.operators.visibility import RECORD_KEY, visible_user_sets
from sightline.storage.scratch import materialize, materialize_with_size


def _normalize_login(login_col: str) -> Column:
    """Trim spaces and lowercase ASCII letters, since logins are entered inconsistently across systems."""
    return translate(
        trim(login_col), string.ascii_uppercase, string.ascii_lowercase
    ).alias("person")


def find_inactive_user_memberships(members: DataFrame, users: DataFrame) -> DataFrame:
    """Return the ``members`` whose login exists in the CRM but matches only inactive ``users``.

    Adds the lowest matching ``user_id`` and that user's nearest active manager, if any, as ``reviewer_id``.
    """
    is_active = is_true(col("is_active"))
    inactive_users = (
        users.groupBy(_normalize_login("login"))
        .agg(expr("min(user_id) AS user_id"), bool_or(is_active).alias("active"))
        .filter("NOT active")
    )
    managers = find_nearest_matching_ancestor(
        build_hierarchy(users, "user_id", "manager_id"), is_active
    ).toDF("user_id", "reviewer_id")
    inactive_users = inactive_users.join(managers, "user_id", "left").drop("active")
    return attach(
        members.select("*", _normalize_login("login")),
        inactive_users,
        "person",
        "inner",
    ).drop("person")


def login_totals(
    visibility_lists: DataFrame, users: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the count and ``total_amount`` of visible ``records`` per ``login`` and ``object_type``.

    ``visibility_lists`` is ``record_visibility`` in list form. A record is visible to a login if it is visible to any
    of its ``users``. Amounts are joined first, so the lists are exploded only in the stage that aggregates them.
    Only users who share a login stay at record granularity, to avoid double counting.
    """
    user_logins = users.select("user_id", "login").filter("login IS NOT NULL")
    shared_logins = user_logins.groupBy("login").count().filter("count > 1")
    shared_login_users = (
        attach(user_logins, shared_logins, "login", "left_semi")
        .selectExpr("user_id", "true AS shares_login")
        .distinct()
    )
    with_amounts = attach(
        visibility_lists, records.select(*RECORD_KEY, "amount"), RECORD_KEY, "inner"
    )
    user_totals = (
        join_many_to_one(
            with_amounts.withColumn("user_id", explode("user_ids")).drop("user_ids"),
            shared_login_users,
            "user_id",
        )
        .groupBy(
            "user_id",
            "object_type",
            expr("if(shares_login, record_id, NULL) AS record_id"),
        )
        .agg(expr("count(*) AS records"), expr("sum(amount) AS amount"))
    )
    login_subtotals = (
        attach(user_totals, user_logins, "user_id", "inner").drop("user_id").distinct()
    )
    aggregations = expr("coalesce(sum(records), 0) AS records"), total_amount(
        "amount"
    ).alias("total_amount")
    return login_subtotals.groupBy("login", "object_type").agg(*aggregations)


def count_overexposed_records(
    filters: RowFilters,
    records: DataFrame,
    users: DataFrame,
    model: ResolvedSharingModel,
    shares: DataFrame,
    versions: DataFrame,
) -> DataFrame:
    """Count, per login, the ``records`` that its row filters allow but that it cannot see in the CRM.

    Returns ``(login, has_active_user, filter_records, overexposed)``. Records allowed by the filters are counted
    without being enumerated. The overlap with the CRM is computed by filtering the ``visible_user_sets`` of ``shares``
    and ``versions`` before merging by ``record_id``, which limits the shuffle mostly to the matching sets.
    """
    records, size_bytes = materialize_with_size(
        records.select("record_id", *filters.columns)
    )
    record_counts = records.groupBy(filters.columns).agg(expr("count(*) AS records"))
    filter_counts = (
        filters.apply(record_counts)
        .groupBy("login")
        .agg(expr("sum(records) AS filter_records"))
    )
    active_users = users.filter(is_true(col("is_active"))).select("user_id", "login")
    record_attributes = broadcast_if_small(records, size_bytes)
    allowed_sets = visible_user_sets(
        model,
        shares.select(*RECORD_KEY, "principal_id").join(record_attributes, "record_id"),
        versions.select(*RECORD_KEY).join(record_attributes, "record_id"),
        by="record_id",
        keep=lambda user_sets: filters.keep_allowed(
            user_sets, model.seating.as_sets(active_users)
        ),
        fields=filters.columns,
    )
    visible_records = model.seating.list_logins(materialize(allowed_sets), active_users)
    covered_counts = visible_records.groupBy("login").agg(expr("count(*) AS covered"))
    return (
        filter_counts.join(covered_counts, "login", "left")
        .join(
            active_users.selectExpr("login", "true AS active").distinct(),
            "login",
            "left",
        )
        .selectExpr(
            "login",
            "active IS NOT NULL AS has_active_user",
            "filter_records",
            "filter_records - coalesce(covered, 0) AS overexposed",
        )
    )
