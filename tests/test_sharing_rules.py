"""Check visibility against a recursive reference implementation of the sharing rules on random edge-case data."""

import random

from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from sightline.plans.visibility import record_visibility
from sightline.plans.visibility_sql import RECORD_VISIBILITY
from tests.odd_warehouse import generate_edge_case_tables
from tests.support import assert_rows, connect_duckdb, write_warehouse


class ReferenceSharingModel:
    def __init__(self, tables):
        self.tables = tables
        self.role_of = {
            user["user_id"]: user["role_id"] for user in tables["crm_users"]
        }
        self.parent_of = {
            role["role_id"]: role["parent_role_id"] for role in tables["crm_roles"]
        }
        self.internal = {
            role["role_id"]
            for role in tables["crm_roles"]
            if role["portal_type"] in ("None", "Standard")
        }
        self.groups = {group["group_id"]: group for group in tables["crm_groups"]}

    def above(self, role):
        ancestors = set()
        while (role := self.parent_of.get(role)) is not None and role not in ancestors:
            ancestors.add(role)
        return ancestors

    def with_bosses(self, users):
        ancestor_roles = {
            role for user in users for role in self.above(self.role_of[user])
        }
        return users | {
            user for user, role in self.role_of.items() if role in ancestor_roles
        }

    def holders(self, group_type, root_role):
        if root_role is None or root_role not in self.role_of.values():
            return set()
        roles = {root_role} | {
            role
            for role in self.parent_of
            if group_type != "Role" and root_role in self.above(role)
        }
        if group_type.endswith("Internal"):
            roles = roles & self.internal if root_role in self.internal else set()
        return {user for user, role in self.role_of.items() if role in roles}

    def reached(self, principal, includes_bosses=None, path=()):
        if principal in self.role_of:
            return (
                self.with_bosses({principal})
                if includes_bosses in (None, "true")
                else {principal}
            )
        if principal not in self.groups or (principal, includes_bosses) in path:
            return set()
        group, path = self.groups[principal], (*path, (principal, includes_bosses))
        includes_bosses = (
            group["includes_bosses"] if includes_bosses is None else includes_bosses
        )
        if (group["group_type"] or "").startswith("Role"):
            users = self.holders(group["group_type"], group["related_id"])
            return self.with_bosses(users) if includes_bosses == "true" else users
        return {
            user
            for member in group["member_ids"] or ()
            for user in self.reached(member, includes_bosses, path)
        }

    def visibility(self):
        active_user_profiles = {
            user["user_id"]: user["profile_id"]
            for user in self.tables["crm_users"]
            if user["is_active"] == "true"
        }
        view_all = {
            (permission_set["profile_id"], entry["object_type"])
            for permission_set in self.tables["permission_sets"]
            for entry in permission_set["object_permissions"] or ()
            if permission_set["profile_id"] and entry and entry["view_all"] == "true"
        }
        via_shares = [
            (share, user)
            for share in self.tables["record_shares"]
            for user in self.reached(share["principal_id"])
        ]
        via_view_all = [
            (version, user)
            for version in self.tables["record_versions"]
            for user, profile in active_user_profiles.items()
            if (profile, version["object_type"]) in view_all
        ]
        return {
            (row["object_type"], user, row["record_id"])
            for row, user in via_shares + via_view_all
            if user in active_user_profiles
        }


@given(seed=st.integers(0, 10**6))
@hypothesis_settings(max_examples=25, deadline=None, database=None, derandomize=True)
def test_visibility_sql_matches_reference_model(spark, tmp_path_factory, seed):
    tables = generate_edge_case_tables(seed)
    warehouse = write_warehouse(tmp_path_factory.mktemp("rules"), **tables)

    assert (
        set(connect_duckdb(warehouse).sql(RECORD_VISIBILITY).fetchall())
        == ReferenceSharingModel(tables).visibility()
    )


def test_visibility_matches_reference_model_regardless_of_row_order(spark, tmp_path):
    tables = generate_edge_case_tables(seed=2)
    shuffled = {
        name: random.Random(0).sample(rows, len(rows)) for name, rows in tables.items()
    }

    assert_rows(
        record_visibility(spark, write_warehouse(tmp_path, **shuffled)),
        ReferenceSharingModel(tables).visibility(),
    )
