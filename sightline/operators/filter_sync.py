"""Reconcile users' current filters with their desired filters.

Filters are matched on ``(user_uri, expression)``; ``filter_uri`` only identifies where a filter is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from sightline.operators.joins import diff_rows
from sightline.storage.scratch import materialize

RECONCILIATION_KEY = ["user_uri", "expression"]


def _explode_filter_assignments(assignments: DataFrame) -> DataFrame:
    return assignments.selectExpr(
        "explode(filter_uris) AS filter_uri", "user_uri"
    ).distinct()


def get_assigned_filters(filters: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return ``(filter_uri, user_uri, expression)`` for each stored filter and each user it is assigned to."""
    return _explode_filter_assignments(assignments).join(
        filters.select("filter_uri", "expression"), "filter_uri"
    )


def current_filters(filters: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the rows of ``get_assigned_filters`` plus one row with a null ``user_uri`` per unassigned filter."""
    unassigned = filters.join(
        _explode_filter_assignments(assignments).select("filter_uri").distinct(),
        "filter_uri",
        "left_anti",
    )
    return get_assigned_filters(filters, assignments).unionByName(
        unassigned.select("filter_uri", "expression"), allowMissingColumns=True
    )


def plan_filter_changes(desired: DataFrame, current: DataFrame) -> DataFrame:
    """Return the desired rows to ``create`` and the current rows to ``delete``, preserving all their columns."""
    # Materialize because the diff reads each side twice and compiled filters are expensive to recompute.
    return diff_rows(materialize(desired), current, RECONCILIATION_KEY)


def reconcile_filters(desired: DataFrame, assigned: DataFrame) -> DataFrame:
    """Return the ``action`` for each ``(user_uri, expression)`` in either input: ``create``, ``delete`` or ``keep``."""
    combined = desired.selectExpr(*RECONCILIATION_KEY, "true AS wanted").union(
        assigned.selectExpr(*RECONCILIATION_KEY, "false")
    )
    action_sql = "CASE WHEN every(wanted) THEN 'create' WHEN any(wanted) THEN 'keep' ELSE 'delete' END AS action"
    return combined.groupBy(RECONCILIATION_KEY).agg(expr(action_sql))


def get_filters_to_create(plan: DataFrame, new_uri: Column) -> DataFrame:
    """Return ``(filter_uri, user_uri, expression)`` for each ``create`` action in a ``reconcile_filters`` plan."""
    return plan.filter("action = 'create'").select(
        new_uri.alias("filter_uri"), *RECONCILIATION_KEY
    )


def apply_filter_plan(
    plan: DataFrame, assigned: DataFrame, new_uri: Column
) -> DataFrame:
    """Return ``(filter_uri, user_uri, expression)`` after applying the plan. Retained filters keep their URI."""
    retained = assigned.join(
        plan.filter("action = 'keep'"), RECONCILIATION_KEY, "left_semi"
    ).select("filter_uri", *RECONCILIATION_KEY)
    return retained.union(get_filters_to_create(plan, new_uri))


def collect_filter_uris_by_user(assigned: DataFrame) -> DataFrame:
    """Collect the sorted, distinct ``filter_uris`` assigned to each ``user_uri`` and ``login``."""
    return assigned.groupBy("user_uri", "login").agg(
        expr("sort_array(collect_set(filter_uri)) AS filter_uris")
    )
