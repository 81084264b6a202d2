"""Check the built-in queries against hand-computed results for a small fictional company."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from sightline.plans import changes, filters, hierarchy, membership, visibility
from tests.support import assert_rows, at, write_warehouse

JAN_5, JAN_9, FEB_3, FEB_7, MAR_2 = map(
    at, ("2024-01-05", "2024-01-09", "2024-02-03", "2024-02-07", "2024-03-02")
)
JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))


def table(header, *rows):
    return [dict(zip(header.split(), row, strict=True)) for row in rows]


# Ada manages Ben, who has left the company, and Ben manages Cy. Dee and Eve manage each other, forming a cycle.
# The role between Ada's and Ben's is vacant.
TABLES = {
    "crm_users": table(
        "user_id login manager_id other_manager_ids role_id profile_id is_active",
        ("ada", "ada@x", " ", None, "top", "admin", "true"),
        ("ben", "Ben@x ", "ada", None, "mid", "admin", "TRUE"),
        ("cy", "cy@x", "ben", ["ada", "ben", "gone"], "low", None, "true"),
        ("dee", "dee@x", "eve", None, "lost", "plain", "false"),
        ("eve", None, "dee", None, None, "plain", None),
    ),
    "crm_roles": table(
        "role_id parent_role_id portal_type",
        ("top", None, "None"),
        ("vacant", "top", "None"),
        ("mid", "vacant", "Partner"),
        ("low", "mid", "Standard"),
    ),
    "crm_groups": table(
        "group_id group_type related_id includes_bosses member_ids",
        ("lows", "Role", "low", "true", ["eve"]),
        ("inside", "RoleAndSubordinatesInternal", "top", None, None),
        ("nobody", "RoleAndSubordinates", "vacant", None, None),
        ("outer", None, None, "false", ["lows", "outer", "dee", "gone"]),
    ),
    "permission_sets": table(
        "permission_set_id profile_id object_permissions",
        (
            "s1",
            "admin",
            table(
                "object_type view_all",
                ("Case", "true"),
                ("Case", "false"),
                ("Lead", "TRUE"),
            ),
        ),
        ("s2", None, table("object_type view_all", ("Lead", "true"))),
    ),
    "record_shares": table(
        "share_id object_type record_id principal_id row_cause",
        ("1", "Lead", "deal", "ben", "Manual"),
        ("1", "Lead", "deal", "ben", "Manual"),
        ("2", "Case", "case", "lows", "Rule"),
        ("3", "Case", "case", "outer", "Rule"),
        ("4", "Case", "dead", "lows", "Manual"),
        ("5", "Lead", "unlisted", "cy", "Manual"),
        ("6", "Lead", "deal", None, "manual"),
    ),
    "record_versions": table(
        "delivery_id record_id object_type system_modstamp arrived_at is_deleted owner_id territory stage amount",
        (1, "deal", "Lead", JAN_5, JAN_5, None, "cy", "north", "Draft", Decimal(5)),
        (2, "deal", "Lead", JAN_5, FEB_7, None, "cy", "north", "New", Decimal(5)),
        (3, "deal", "Lead", FEB_3, FEB_7, None, "cy", "north", None, Decimal(5)),
        (4, "deal", "Lead", MAR_2, MAR_2, None, "cy", "north", None, Decimal(7)),
        (5, "case", "Case", JAN_9, at("2024-01-10"), "TRUE", "dee", None, "Open", None),
        (6, "dead", "Case", JAN_9, JAN_9, None, "ada", "north", "Open", Decimal(1)),
        (7, "dead", "Case", FEB_3, FEB_3, "true", "ada", "north", "Open", Decimal(1)),
    ),
    "label_elements": table(
        "element_uri label_name attribute_uri display_value",
        ("e9", "owner", "O", "ada"),
        ("e10", "owner", "O", "cy"),
        ("e1", "territory", "T", "north"),
        ("e2", "team", "G", "lows"),
    ),
    "filter_grants": table(
        "login territory product_line team",
        ("ada@x", "north", None, None),
        ("cy@x", None, None, "lows"),
        ("cy@x", None, None, "outer"),
    ),
    "service_users": table(
        "login realm user_uri first_name role_name filter_uris",
        ("ada@x", "directory", "/ada", None, None, None),
        ("ada@x", "main", "/ada", "Ada", "admin", ["f1"]),
        ("ben@x", "main", "/ben", "Ben", "viewer", ["f2"]),
        (" DEE@x", "other", "/dee", "Dee", None, None),
    ),
    "service_objects": table(
        "uri tenant_id object_type body",
        ("f1", "main", "user_filter", "TRUE"),
        ("f2", "main", "user_filter", "FALSE"),
    ),
}

EXPECTED = {
    hierarchy.direct_relations: [
        (manager, report, is_line_manager, None, None)
        for manager, report, is_line_manager in [
            ("ada", "ben", True),
            ("ben", "cy", True),
            ("ada", "cy", False),
            ("eve", "dee", True),
            ("dee", "eve", True),
        ]
    ],
    hierarchy.manager_chains: [
        ("ada", []),
        ("ben", ["ada"]),
        ("cy", ["ada", "ben"]),
        ("dee", ["eve"]),
        ("eve", ["dee"]),
    ],
    hierarchy.hierarchy_depths: [("ada", 3, 3, 1)],
    hierarchy.subordinate_record_access: [
        ("cy", "deal", 0),
        ("ben", "deal", 1),
        ("ada", "deal", 2),
        ("dee", "case", 0),
        ("eve", "case", 1),
    ],
    hierarchy.role_rollup: [
        ("top", 0, 1, 7),
        ("vacant", 0, 1, 7),
        ("mid", 0, 1, 7),
        ("low", 1, 1, 7),
    ],
    visibility.user_share_access: [
        ("Lead", "deal", "ada", False),
        ("Lead", "unlisted", "cy", True),
        ("Lead", "unlisted", "ada", False),
    ],
    visibility.classify_share_principals: [
        ("ben", "user", 1, 1),
        ("cy", "user", 1, 1),
        ("lows", "group", 2, 2),
        ("outer", "group", 1, 1),
        (None, "unknown", 1, 1),
    ],
    visibility.role_group_holders: [
        ("lows", "cy", "Role"),
        ("inside", "ada", "RoleAndSubordinatesInternal"),
        ("inside", "cy", "RoleAndSubordinatesInternal"),
    ],
    visibility.group_listed_members: [
        ("outer", "lows", "group"),
        ("outer", "outer", "group"),
        ("outer", "dee", "user"),
        ("outer", "gone", "unknown"),
    ],
    visibility.nested_group_walk: [
        ("lows", "lows", "true"),
        ("inside", "inside", None),
        ("nobody", "nobody", None),
        ("outer", "outer", "false"),
        ("outer", "lows", "false"),
    ],
    visibility.group_effective_users: [
        ("lows", "cy", False),
        ("lows", "ben", True),
        ("lows", "ada", True),
        ("inside", "ada", False),
        ("inside", "cy", False),
        ("outer", "cy", False),
        ("outer", "dee", False),
    ],
    visibility.view_all_users: [("Case", "ada", "admin")],
    visibility.view_all_pairs: [("Case", "ada", "case"), ("Case", "ada", "dead")],
    visibility.sharing_model_audit: [
        ("dee", "unknown_role"),
        ("lows", "ignored_members"),
        ("nobody", "vacant_role"),
        ("outer", "unknown_member"),
        ("outer", "cycle"),
    ],
    filters.filters_from_hierarchy: [
        ("ada", "[O] IN ([e10], [e9])", 1),
        ("ben", "[O] IN ([e10])", 1),
        ("cy", "[O] IN ([e10])", 0),
        ("dee", "FALSE", 2),
        ("eve", "FALSE", 2),
    ],
    filters.plan_filter_changes: [
        ("create", "/ada", "[T] IN ([e1])", "ada@x", "territory", None),
        ("create", None, "TRUE", "cy@x", "territory", None),
        ("create", None, "TRUE", "cy@x", "product_line", None),
        (
            "create",
            None,
            "([G] IN ([e2])) OVER [share] TO [record]",
            "cy@x",
            "team",
            None,
        ),
        ("delete", "/ben", "FALSE", None, None, "f2"),
    ],
    filters.filtered_stage_totals: [
        ("ada@x", None, 1, 7),
        ("cy@x", None, 1, 7),
        ("cy@x", "Open", 1, 0),
    ],
    filters.apply_bridge_filters: [("cy@x", "case", None)],
    filters.filter_overexposure: [("ada@x", True, 1, 0), ("cy@x", True, 2, 1)],
    membership.known_users: [
        ("ada@x", "/ada", None, None, None, "directory", True),
        ("ben@x", "/ben", "Ben", None, None, "main", True),
    ],
    membership.leaver_access_audit: [
        ("main", "ben@x", "viewer", "ben", "ada"),
        ("other", " DEE@x", None, "dee", None),
    ],
    changes.changes_behind_cursor: [
        ("deal", FEB_3, at("2024-02-04"), FEB_7, True),
        ("case", JAN_9, at("2024-01-10"), at("2024-01-10"), False),
    ],
    changes.fetch_records_by_ids: [
        ("deal", "Lead", MAR_2, "cy", None, None, "north", None, None, 7, None, None)
    ],
    changes.month_end_snapshots: [
        (JAN, "deal", "Lead", "cy", "New", 5),
        (FEB, "deal", "Lead", "cy", None, 5),
        (MAR, "deal", "Lead", "cy", None, 7),
        *((month, "case", "Case", "dee", "Open", None) for month in (JAN, FEB, MAR)),
        (JAN, "dead", "Case", "ada", "Open", 1),
    ],
}


@pytest.fixture(scope="module")
def company(spark, tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("company"), **TABLES)


@pytest.fixture(scope="module")
def comparisons(spark, company):
    """Yield a future for each query's check. Checks run concurrently because they mostly wait on small Spark jobs."""

    def check_query(query):
        assert_rows(query(spark, company), EXPECTED[query])

    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(check_query, query) for query in EXPECTED}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(comparisons, query):
    comparisons[query].result()


def test_field_change_history_omits_unchanged_values(spark, company):
    history_df = (
        changes.field_change_history(spark, company)
        .filter("record_id = 'deal'")
        .drop("record_id")
    )

    assert_rows(
        history_df.filter("field IN ('stage', 'amount', 'owner_id')"),
        [
            ("stage", JAN_5, FEB_3, "New", None),
            ("stage", FEB_3, None, None, "New"),
            ("amount", JAN_5, MAR_2, "5.00", None),
            ("amount", MAR_2, None, "7.00", "5.00"),
            ("owner_id", JAN_5, None, "cy", None),
        ],
    )
