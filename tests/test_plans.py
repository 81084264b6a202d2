"""Tests that every deterministic built-in query returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sightline.plans import (
    changes,
    changes_sql,
    files,
    files_sql,
    filters,
    filters_sql,
    hierarchy,
    hierarchy_sql,
    lookups,
    lookups_sql,
    membership,
    membership_sql,
    visibility,
    visibility_sql,
)
from tests.support import LARGE_SCALE_CONF, assert_matches_sql, physical_plan

STATEMENTS = {
    hierarchy.direct_relations: hierarchy_sql.DIRECT_RELATIONS,
    hierarchy.matrix_descendants: hierarchy_sql.MATRIX_DESCENDANTS,
    hierarchy.manager_chains: hierarchy_sql.MANAGER_CHAINS,
    hierarchy.hierarchy_levels: hierarchy_sql.HIERARCHY_LEVELS,
    hierarchy.hierarchy_depths: hierarchy_sql.HIERARCHY_DEPTHS,
    hierarchy.validate_hierarchy: hierarchy_sql.VALIDATE_HIERARCHY,
    hierarchy.classify_nodes: hierarchy_sql.CLASSIFY_NODES,
    hierarchy.colleagues: hierarchy_sql.COLLEAGUES,
    hierarchy.check_relations: hierarchy_sql.CHECK_RELATIONS,
    hierarchy.role_hierarchy_edges: hierarchy_sql.ROLE_HIERARCHY_EDGES,
    hierarchy.role_based_subordinates: hierarchy_sql.ROLE_BASED_SUBORDINATES,
    hierarchy.subordinate_record_access: hierarchy_sql.SUBORDINATE_RECORD_ACCESS,
    hierarchy.role_rollup: hierarchy_sql.ROLE_ROLLUP,
    visibility.record_visibility: visibility_sql.RECORD_VISIBILITY,
    visibility.visibility_explained: visibility_sql.VISIBILITY_EXPLAINED,
    visibility.share_removal_impact: visibility_sql.SHARE_REMOVAL_IMPACT,
    visibility.visibility_refresh: visibility_sql.VISIBILITY_REFRESH,
    visibility.visibility_revocation: visibility_sql.VISIBILITY_REVOCATION,
    visibility.user_share_access: visibility_sql.USER_SHARE_ACCESS,
    visibility.classify_share_principals: visibility_sql.CLASSIFY_SHARE_PRINCIPALS,
    visibility.role_group_holders: visibility_sql.ROLE_GROUP_HOLDERS,
    visibility.group_listed_members: visibility_sql.GROUP_LISTED_MEMBERS,
    visibility.nested_group_walk: visibility_sql.NESTED_GROUP_WALK,
    visibility.group_effective_users: visibility_sql.GROUP_EFFECTIVE_USERS,
    visibility.view_all_users: visibility_sql.VIEW_ALL_USERS,
    visibility.view_all_pairs: visibility_sql.VIEW_ALL_PAIRS,
    visibility.sharing_model_audit: visibility_sql.SHARING_MODEL_AUDIT,
    filters.collect_filter_definitions: filters_sql.COLLECT_FILTER_DEFINITIONS,
    filters.filters_by_login: filters_sql.FILTERS_BY_LOGIN,
    filters.missing_filter_users: filters_sql.MISSING_FILTER_USERS,
    filters.missing_filter_values: filters_sql.MISSING_FILTER_VALUES,
    filters.label_cardinality: filters_sql.LABEL_CARDINALITY,
    filters.compile_filters: filters_sql.COMPILE_FILTERS,
    filters.filters_from_hierarchy: filters_sql.FILTERS_FROM_HIERARCHY,
    filters.current_filters: filters_sql.CURRENT_FILTERS,
    filters.plan_filter_changes: filters_sql.PLAN_FILTER_CHANGES,
    filters.describe_filters: filters_sql.DESCRIBE_FILTERS,
    filters.apply_filters: filters_sql.APPLY_FILTERS,
    filters.filtered_stage_totals: filters_sql.FILTERED_STAGE_TOTALS,
    filters.apply_bridge_filters: filters_sql.APPLY_BRIDGE_FILTERS,
    filters.filter_overexposure: filters_sql.FILTER_OVEREXPOSURE,
    filters.ragged_filters_sync_job: filters_sql.RAGGED_FILTERS_SYNC,
    filters.variable_filters_sync_job: filters_sql.VARIABLE_FILTERS_SYNC,
    membership.normalize_user_feed: membership_sql.NORMALIZE_USER_FEED,
    membership.known_users: membership_sql.KNOWN_USERS,
    membership.membership_row_diff: membership_sql.MEMBERSHIP_ROW_DIFF,
    membership.leaver_access_audit: membership_sql.LEAVER_ACCESS_AUDIT,
    membership.nightly_tenant_refresh: membership_sql.NIGHTLY_TENANT_REFRESH,
    membership.tenant_provisioning_job: filters_sql.TENANT_PROVISIONING,
    changes.full_extract_job: changes_sql.FULL_EXTRACT,
    changes.incremental_extract_job: changes_sql.INCREMENTAL_EXTRACT,
    changes.extract_backfill: changes_sql.EXTRACT_BACKFILL,
    changes.sharing_model_extract_job: changes_sql.SHARING_MODEL_EXTRACT,
    changes.replica_reconciliation_job: changes_sql.REPLICA_RECONCILIATION,
    changes.changed_id_batches: changes_sql.CHANGED_ID_BATCHES,
    changes.changes_behind_cursor: changes_sql.CHANGES_BEHIND_CURSOR,
    changes.fetch_records_by_ids: changes_sql.FETCH_RECORDS_BY_IDS,
    changes.first_and_last_versions: changes_sql.FIRST_AND_LAST_VERSIONS,
    changes.field_change_history: changes_sql.FIELD_CHANGE_HISTORY,
    changes.month_end_snapshots: changes_sql.MONTH_END_SNAPSHOTS,
    files.read_headed_csv: files_sql.READ_HEADED_CSV,
    files.read_ragged_csv: files_sql.READ_RAGGED_CSV,
    files.csv_encoding_round_trip: files_sql.ENCODED_TEXTS,
    files.dataset_load_job: files_sql.DATASET_LOAD,
    files.catalog_export_job: files_sql.CATALOG_EXPORT,
    files.catalog_bulk_update_job: files_sql.CATALOG_BULK_UPDATE,
    files.export_plan_job: files_sql.EXPORT_PLAN,
    lookups.users_permission_lookup: lookups_sql.USERS_PERMISSION_LOOKUP,
    lookups.users_permission_full_lookup: lookups_sql.USERS_PERMISSION_FULL_LOOKUP,
    lookups.users_roles_full_join: lookups_sql.USERS_ROLES_FULL_JOIN,
    lookups.shares_by_record: lookups_sql.SHARES_BY_RECORD,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_warehouse, odd_warehouse):
    """Yield a comparison future per selected test. They run concurrently, as each mostly waits on small Spark jobs.

    The edge-case ("odd") tables are queried with the large-scale plans and a non-UTC session time zone.
    """
    large_scale_session = spark.newSession()
    for key, value in {
        **LARGE_SCALE_CONF,
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }.items():
        large_scale_session.conf.set(key, value)
    setups = {
        "sample": (spark, sample_warehouse),
        "odd": (large_scale_session, odd_warehouse),
    }

    def compare_with_sql(query, tables):
        session, warehouse = setups[tables]
        result_df = query(session, warehouse)
        assert_matches_sql(result_df, STATEMENTS[query], warehouse)
        return result_df

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(compare_with_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_query_matches_sql_without_cartesian_products_or_python_udfs(
    comparisons, query, tables
):
    plan = physical_plan(comparisons[query, tables].result())

    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if operator in plan
    ]
