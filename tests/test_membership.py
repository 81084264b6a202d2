"""Tests for the five user sync modes and the nightly pipeline. All logins and passwords are fake test data."""

from functools import partial

import pytest

from sightline import DataError
from sightline.jobs import nightly
from sightline.jobs.membership import check_user_feed, sync_users
from sightline.jobs.provisioning import provision_tenant
from sightline.operators.membership import UserColumns
from sightline.plans.membership_sql import NIGHTLY_TENANT_REFRESH
from sightline.runtime import run_concurrently
from sightline.sources.service import ServiceState
from sightline.storage.snapshots import SnapshotStore
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows,
    collect_rows,
    stop,
    write_text,
    write_warehouse,
)

ANN, BO, CY, BOT = (f"{name}@example.com" for name in ("ann", "bo", "cy", "bot"))

MEMBERS = {
    "t1": {BOT: "admin", ANN: "viewer", CY: "viewer"},
    "t2": {BOT: "admin", CY: "editor"},
    "t3": {CY: "admin"},
}

FEED_CSV = f"""pid,code,user,first_name,role,password
t1,c2,{ANN},,viewer,made-up-secret
t1,c2,{ANN},,admin,made-up-secret
t2,c1,{BO},Bo,editor,
nowhere,,{BO},Bo,,
t1,c1,not a login,,admin,made-up-secret
"""
COLUMNS = UserColumns(
    tenant_id="pid", customer_code="code", login="user", role_name="role"
)


@pytest.fixture
def state(spark, tmp_path):
    rows = [
        (tenant, login, role)
        for tenant, roles in MEMBERS.items()
        for login, role in roles.items()
    ]
    warehouse = write_warehouse(
        tmp_path / "warehouse",
        service_users=[
            {
                "realm": realm,
                "login": login,
                "user_uri": f"/{login}",
                "first_name": "Stored",
                "role_name": role,
            }
            for realm, login, role in [
                *rows,
                ("directory", ANN, None),
                ("directory", CY, None),
            ]
        ],
        service_objects=[
            {
                "uri": f"/{tenant}/metadata/custom_id",
                "tenant_id": tenant,
                "object_type": "setting",
                "body": code,
            }
            for tenant, code in (("t1", "c1"), ("t2", "c2"))
        ],
    )
    return ServiceState(spark, warehouse, str(tmp_path / "state"))


@pytest.fixture
def sync(spark, state, tmp_path):
    feed_path = write_text(tmp_path / "feed.csv", FEED_CSV)

    def run_sync(**options):
        paths = {
            name: str(tmp_path / name) for name in ("warehouse", "state", "reports")
        }
        defaults = {"columns": COLUMNS, "whitelist": [BOT], "ignore_failures": True}
        return sync_users(spark, feed=feed_path, **paths | defaults | options)

    return run_sync


def get_members(state):
    members = {}
    for tenant, login, role in collect_rows(
        state.table("members").select("tenant_id", "login", "role_name")
    ):
        members.setdefault(tenant, {})[login] = role
    return members


@pytest.mark.parametrize(
    ("options", "changed", "adds_accounts"),
    [
        ({"mode": "directory"}, {}, True),
        ({"tenant": "t1"}, {"t1": {BOT: "admin", ANN: "admin", BO: None}}, True),
        (
            {"mode": "one_tenant", "tenant": "t1"},
            {"t1": {BOT: "admin", ANN: "admin"}},
            False,
        ),
        (
            {"mode": "all_tenants"},
            {"t1": {BOT: "admin", ANN: "admin"}, "t2": {BOT: "admin", BO: "editor"}},
            False,
        ),
        (
            {"mode": "custom_id"},
            {"t1": {BOT: "admin", BO: "editor"}, "t2": {BOT: "admin", ANN: "admin"}},
            False,
        ),
        (
            {"mode": "custom_id", "tenant": "t2"},
            {"t2": {BOT: "admin", ANN: "admin"}},
            False,
        ),
    ],
    ids=[
        "directory",
        "directory_and_tenant",
        "one_tenant",
        "all_tenants",
        "custom_id",
        "custom_id_of_one",
    ],
)
def test_sync_mode_updates_only_its_scope_and_is_idempotent(
    sync, state, options, changed, adds_accounts
):
    sync(**options)

    assert get_members(state) == MEMBERS | changed
    accounts = (
        [(ANN, "Stored", ANN), (BO, "Bo", BO)]
        if adds_accounts
        else [(ANN, "Stored", None)]
    )
    assert_rows(
        state.table("directory").select("login", "first_name", "email"),
        [*accounts, (CY, "Stored", None)],
    )

    rerun_result = sync(**options)
    for plan in (rerun_result.directory, rerun_result.members):
        assert plan is None or plan.filter("action != 'keep'").isEmpty()


def test_rejected_rows_are_reported_without_passwords(spark, sync, state, tmp_path):
    sync(mode="all_tenants")
    sync(mode="custom_id")

    def read_report(name):
        return spark.read.parquet(str(tmp_path / "reports" / name))

    assert_rows(
        read_report("rejected_users").select("login", "problem"),
        [("not a login", "bad_login")],
    )
    assert_rows(read_report("unknown_tenants").select("tenant_id"), [("nowhere",)])
    assert_rows(read_report("failed_tenants"), [("t3",)])
    assert (ANN, f"/{ANN}") in collect_rows(
        state.table("members", "t2").select("login", "user_uri")
    )
    for table_dir in {
        path.parent
        for name in ("state", "reports")
        for path in (tmp_path / name).rglob("*.parquet")
    }:
        assert "made-up-secret" not in str(
            collect_rows(spark.read.parquet(str(table_dir)))
        )


def test_interrupted_sync_leaves_state_unchanged_and_rerun_succeeds(
    sync, state, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(SnapshotStore, "_publish", stop)
        sync(tenant="t3")
    assert get_members(state) == MEMBERS

    sync(tenant="t3")
    assert get_members(state) == MEMBERS | {"t3": {ANN: "admin", BO: None}}


@pytest.mark.parametrize(
    ("options", "error", "message"),
    [
        ({"mode": "everything"}, ValueError, "mode must be one of"),
        (
            {"tenant": "t1", "whitelist": None},
            ValueError,
            "cannot remove its own account",
        ),
        ({"mode": "one_tenant"}, ValueError, "tenant must not be empty"),
        (
            {"mode": "directory", "ignore_failures": False},
            DataError,
            "1 rows have an unusable login: 'not a login'",
        ),
        ({"mode": "custom_id", "tenant": "t3"}, DataError, "no custom_id"),
        (
            {
                "mode": "one_tenant",
                "tenant": "t1",
                "columns": UserColumns(login="user"),
            },
            DataError,
            "no column tenant_id",
        ),
    ],
)
def test_sync_validation_fails_before_writing(sync, tmp_path, options, error, message):
    with pytest.raises(error, match=message):
        sync(**options)
    assert not (tmp_path / "state").exists()


def test_check_user_feed_separates_rejected_rows_and_overrides_sso_provider(
    spark, tmp_path
):
    feed_path = write_text(
        tmp_path / "feed.csv", f"login,sso_provider\n{ANN},theirs\n,theirs\n"
    )

    check_user_feed(
        spark,
        feed=feed_path,
        output=str(tmp_path),
        directory_name="corp",
        sso_provider="ours",
    )

    valid_df, rejected_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("valid", "rejected")
    )
    assert_rows(
        valid_df.select("email", "last_name", "sso_provider", "directory_name"),
        [(ANN, None, "ours", "corp")],
    )
    assert_rows(rejected_df.select("problem"), [("missing_login",)])


def test_nightly_refresh_skips_completed_stages_on_restart(
    spark, odd_warehouse, tmp_path, monkeypatch
):
    paths = {
        "warehouse": odd_warehouse,
        "state": str(tmp_path / "state"),
        "output": str(tmp_path / "night"),
    }
    job_kwargs = {**paths, "tenant": "main", "whitelist": ["sync.bot@example.com"]}
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(nightly, "sync_users", stop)
        nightly.refresh_tenant(spark, **job_kwargs)

    monkeypatch.setattr(nightly, "resolve_model", stop)
    monkeypatch.setattr(nightly, "live_records", stop)
    assert_matches_sql(
        nightly.refresh_tenant(spark, **job_kwargs),
        NIGHTLY_TENANT_REFRESH,
        odd_warehouse,
    )


def test_concurrent_tenant_syncs_retain_caller_and_write_only_their_own_rows(
    spark, sync, state, tmp_path
):
    run = partial(sync, mode="one_tenant", caller=BOT, whitelist=None)

    run_concurrently(
        spark,
        *(
            partial(run, tenant=tenant, reports=str(tmp_path / tenant))
            for tenant in ("t1", "t2")
        ),
    )

    expected = MEMBERS | {
        "t1": {BOT: "admin", ANN: "admin"},
        "t2": {BOT: "admin", BO: "editor"},
    }
    assert get_members(state) == expected
    holders_df = state.table("filter_holders").select("tenant_id", "login")
    assert_rows(
        holders_df,
        [
            (tenant, login)
            for tenant in expected
            for login in expected[tenant]
            if login != BO
        ],
    )
    written_df = spark.read.parquet(*map(str, (tmp_path / "state").glob("*/members*")))
    assert_rows(written_df.groupBy("tenant_id").count(), [("t1", 2), ("t2", 2)])


def test_provisioning_syncs_from_crm_and_is_idempotent(spark, tmp_path, monkeypatch):
    crm_rows = [
        ("a", ANN, None, "true"),
        ("c", CY, "a", "false"),
        ("b", BO, "c", "true"),
        ("x", "?", None, "true"),
    ]
    assignments = [
        ("t1", ANN, ["right", "stale"]),
        ("t1", CY, ["stale"]),
        ("t1", BOT, None),
        ("t2", CY, ["theirs"]),
    ]
    full_tree_expr = "[attr] IN ([ea], [eb], [ec])"
    warehouse = write_warehouse(
        tmp_path / "warehouse",
        crm_users=[
            dict(zip(("user_id", "login", "manager_id", "is_active"), row, strict=True))
            for row in crm_rows
        ],
        label_elements=[
            {
                "element_uri": f"e{user}",
                "label_name": "owner",
                "attribute_uri": "attr",
                "display_value": user,
            }
            for user in "abc"
        ],
        service_users=[
            {
                "realm": realm,
                "login": login,
                "user_uri": f"/{login}",
                "filter_uris": uris,
            }
            for realm, login, uris in assignments
        ],
        service_objects=[
            {
                "uri": uri,
                "tenant_id": tenant,
                "object_type": "user_filter",
                "body": body,
            }
            for uri, tenant, body in (
                ("right", "t1", full_tree_expr),
                ("stale", "t1", None),
                ("theirs", "t2", "TRUE"),
            )
        ],
    )
    paths = {
        "warehouse": warehouse,
        "state": str(tmp_path / "state"),
        "reports": str(tmp_path / "reports"),
    }
    provision = partial(provision_tenant, spark, tenant="t1", caller=BOT, **paths)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(SnapshotStore, "_publish", stop)
        provision()

    expected = [
        (ANN, "keep", full_tree_expr, 1),
        (BO, "add", "[attr] IN ([eb])", 0),
        (BOT, "keep", None, 0),
    ]
    assert_rows(provision(), [*expected, (CY, "remove", None, 1)])
    assert_rows(
        provision(),
        [(login, "keep", expression, 0) for login, _, expression, _ in expected],
    )
    state = ServiceState(spark, warehouse, paths["state"])
    assert_rows(state.table("directory").select("login"), [(ANN,), (BO,)])
    assert_rows(
        state.table("filter_holders").select("tenant_id", "login"),
        [("t1", ANN), ("t1", BO), ("t2", CY)],
    )
    retained_filters_df = state.table("user_filters").filter(
        "filter_uri NOT LIKE '/t1/obj/%'"
    )
    assert_rows(retained_filters_df.select("filter_uri"), [("right",), ("theirs",)])
