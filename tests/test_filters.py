"""Tests for compiling, applying and syncing row filters."""

import pytest

from sightline import DataError
from sightline.jobs.filters import SyncOptions, sync_user_filters, sync_variable_filters
from sightline.operators import grants
from sightline.operators.expressions import compile_filters, describe_filters
from sightline.operators.filter_sync import current_filters
from sightline.operators.grants import Label
from sightline.operators.row_security import apply_filters
from sightline.sources.service import ServiceState
from sightline.sources.warehouse import read_table
from sightline.storage.snapshots import SnapshotStore
from tests.support import (
    Stopped,
    assert_rows,
    collect_rows,
    stop,
    write_text,
    write_warehouse,
)

TWO_VALUE_FILTER = "[attr] IN ([e10], [e9])"
GRANTS_CSV = "dept,login\nEng,a\nOps,a\nEng,a\n,b\nTypo,c\nEng,ghost\n"
PLAN = [
    ("/a", TWO_VALUE_FILTER, "keep"),
    ("/b", "TRUE", "create"),
    ("/c", "FALSE", "create"),
    ("/d", "TRUE", "delete"),
]
LENIENT_OPTIONS = SyncOptions(users_must_exist=False)


def stored(uri, tenant, object_type, body, variable_id=None, user_uri=None):
    return {
        "uri": uri,
        "tenant_id": tenant,
        "object_type": object_type,
        "body": body,
        "variable_id": variable_id,
        "related_uri": user_uri,
    }


@pytest.fixture
def service(spark, tmp_path):
    """Write a small test warehouse and return the common keyword arguments for sync jobs."""
    users = [
        ("a", "main", ["f1"]),
        ("b", "main", None),
        ("c", "directory", None),
        ("d", "main", ["f2"]),
        ("d", "other", ["f4"]),
    ]
    users += [(f"many{n}", "directory", None) for n in range(450)]
    warehouse = write_warehouse(
        tmp_path / "warehouse",
        label_elements=[
            {
                "element_uri": uri,
                "label_name": "dept",
                "attribute_uri": "attr",
                "display_value": value,
            }
            for uri, value in (("e9", "Eng"), ("e10", "Ops"), ("e11", "[e9]"))
        ],
        service_users=[
            {
                "login": login,
                "realm": realm,
                "user_uri": f"/{login}",
                "filter_uris": filter_uris,
            }
            for login, realm, filter_uris in users
        ],
        service_objects=[
            stored("f1", "main", "user_filter", TWO_VALUE_FILTER),
            stored("f2", "main", "user_filter", "TRUE"),
            stored("f3", "main", "user_filter", "TRUE"),
            stored("f4", "other", "user_filter", "TRUE"),
            stored("v1", "main", "variable_filter", TWO_VALUE_FILTER, "reach", "/a"),
            stored("v2", "main", "variable_filter", "TRUE", "reach", "/d"),
            stored("v3", "main", "variable_filter", "TRUE", None, "/d"),
            stored("v4", "other", "variable_filter", "TRUE", "reach", "/d"),
        ],
    )
    return {
        "tenant": "main",
        "warehouse": warehouse,
        "state": str(tmp_path / "state"),
        "reports": str(tmp_path / "reports"),
    }


@pytest.fixture
def state(spark, service):
    return ServiceState(spark, service["warehouse"], service["state"])


@pytest.fixture
def sync(spark, service, tmp_path):
    def run_sync(options):
        source = write_text(tmp_path / "grants.csv", GRANTS_CSV)
        return sync_user_filters(
            spark,
            source=source,
            labels=[Label("dept", 0)],
            login_column=1,
            options=options,
            **service,
        )

    return run_sync


@pytest.mark.parametrize(
    ("on_empty", "without_values"), [("allow", "TRUE"), ("deny", "FALSE")]
)
def test_compiles_grants_to_filter_expressions(
    spark, service, state, on_empty, without_values
):
    source_df = spark.createDataFrame(
        [("a", "Eng"), ("a", "Ops"), ("b", None), ("ghost", "Typo")],
        "login string, dept string",
    )
    grants_df = grants.grants_from_columns(
        source_df, [Label("dept", "dept", over="bridge", to="facts")]
    )
    elements_df = read_table(spark, service["warehouse"], "label_elements")

    compiled_df = compile_filters(
        grants_df, elements_df, state.table("members", "main"), on_empty=on_empty
    )

    assert_rows(
        compiled_df.select("user_uri", "expression"),
        [
            ("/a", f"({TWO_VALUE_FILTER}) OVER [bridge] TO [facts]"),
            ("/b", without_values),
            (None, "FALSE"),
        ],
    )


def test_describe_filters_does_not_resolve_values_recursively(spark, service):
    filters = spark.createDataFrame(
        [("f", "[attr] IN ([e11], [e9], [e9) e9]")],
        "filter_uri string, expression string",
    )

    described_df = describe_filters(
        filters, read_table(spark, service["warehouse"], "label_elements")
    )

    assert_rows(described_df, [("f", "[attr] IN ([[e9]], [Eng], [e9) e9]", 2)])


def test_apply_filters_matches_any_value_and_all_labels(spark):
    facts_df = spark.createDataFrame(
        [(1, "n", "x", 1), (2, "n", "y", 2), (3, "s", "x", 2), (4, None, "x", None)],
        "id int, area string, kind string, size int",
    )
    grant_rows = [
        ("both", "n", "x", None),
        ("both", "s", None, None),
        ("last", None, "x", "2"),
        ("all", None, None, None),
    ]
    columns = {"area": "area", "kind": "kind", "size": "size"}
    wide_df = spark.createDataFrame(
        grant_rows, "login string, area string, kind string, size string"
    )

    visible_df = apply_filters(
        facts_df,
        grants.grants_from_columns(wide_df, [Label(name) for name in columns]),
        columns,
    )

    assert_rows(
        visible_df.select("login", "id"),
        [("both", 1), ("both", 3), ("last", 3), *(("all", n) for n in (1, 2, 3, 4))],
    )


def test_sync_preserves_uris_drops_orphaned_filters_and_is_idempotent(
    spark, sync, service, state
):
    assert_rows(sync(LENIENT_OPTIONS), PLAN)

    assigned_df = current_filters(
        state.table("user_filters", "main"), state.table("filter_holders", "main")
    )
    assert_rows(
        assigned_df.drop("filter_uri"),
        [("/a", TWO_VALUE_FILTER), ("/b", "TRUE"), ("/c", "FALSE")],
    )
    assert ("f1", "/a", TWO_VALUE_FILTER) in collect_rows(assigned_df)
    assert_rows(state.table("user_filters", "other"), [("other", "f4", "TRUE")])
    assert_rows(state.table("filter_holders", "other"), [("other", "/d", ["f4"], "d")])
    assert_rows(
        spark.read.parquet(f"{service['reports']}/unknown_logins"), [("ghost",)]
    )
    assert_rows(
        spark.read.parquet(f"{service['reports']}/missing_values"),
        [("dept", "Typo", 1)],
    )

    assert_rows(sync(LENIENT_OPTIONS).select("action"), [("keep",)] * 3)


def test_interrupted_sync_leaves_state_unchanged_and_succeeds_on_retry(
    sync, state, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(SnapshotStore, "_publish", stop)
        sync(LENIENT_OPTIONS)
    assert_rows(
        state.table("user_filters", "main").select("filter_uri"),
        [("f1",), ("f2",), ("f3",)],
    )

    assert_rows(sync(LENIENT_OPTIONS), PLAN)
    assert_rows(
        state.table("user_filters", "main").select("expression"),
        [(TWO_VALUE_FILTER,), ("TRUE",), ("FALSE",)],
    )


def test_dry_run_writes_nothing(sync, tmp_path):
    assert_rows(sync(SyncOptions(users_must_exist=False, dry_run=True)), PLAN)
    assert not (tmp_path / "state").exists() and not (tmp_path / "reports").exists()


@pytest.mark.parametrize(
    ("options", "message"),
    [
        (SyncOptions(), "^1 logins .*'ghost'"),
        (SyncOptions(use_directory=False), "^2 logins .*'c', 'ghost'"),
        (
            SyncOptions(users_must_exist=False, values_must_exist=True),
            "^1 granted values .*Typo",
        ),
    ],
)
def test_strict_sync_fails_before_writing(sync, tmp_path, options, message):
    with pytest.raises(DataError, match=message):
        sync(options)
    assert not (tmp_path / "state").exists() and not (tmp_path / "reports").exists()


def test_sync_reads_headerless_csv_and_reports_malformed_lines(
    spark, service, tmp_path
):
    source = write_text(
        tmp_path / "grants.csv", 'a,Eng\nb\nc,Typo,,\na,"Ops"\nd,"made-up damage\n'
    )

    assert_rows(
        sync_user_filters(spark, source=source, labels=[Label("dept")], **service), PLAN
    )
    assert_rows(
        spark.read.parquet(f"{service['reports']}/malformed_lines").select("line_text"),
        [('d,"made-up damage',)],
    )


def test_variable_sync_batches_creations_and_preserves_unrelated_filters(
    spark, service, state, tmp_path
):
    shorthand_csv = "a,dept,Eng,Ops\n" + "".join(f"many{n},dept\n" for n in range(450))
    bridge_grants_df = grants.grants_from_columns(
        spark.sql("SELECT 'b', 'Eng'"), [Label("dept", 1, "bridge", "facts")]
    )
    grants.filters_by_login(grants.collect_filters(bridge_grants_df)).write.json(
        str(tmp_path / "definitions")
    )
    inputs = {
        "shorthand": write_text(tmp_path / "short.csv", shorthand_csv),
        "definitions": str(tmp_path / "definitions"),
    }

    plan_df = sync_variable_filters(spark, variable="reach", **inputs, **service)

    assert_rows(
        plan_df.groupBy("action").count(), [("keep", 1), ("delete", 1), ("create", 451)]
    )
    assert (
        "reach",
        "/b",
        "([attr] IN ([e9])) OVER [bridge] TO [facts]",
        "create",
    ) in collect_rows(plan_df)
    assert_rows(
        spark.read.parquet(f"{service['reports']}/creations").selectExpr(
            "batch_no", "size(batch)"
        ),
        [(0, 200), (1, 200), (2, 51)],
    )
    synced_rows = collect_rows(state.table("variable_filters"))
    assert sorted(
        uri for _, _, uri, _, _ in synced_rows if not uri.startswith("/main/obj/")
    ) == ["v1", "v3", "v4"]

    sync_variable_filters(spark, variable="reach", **inputs, **service)
    assert_rows(state.table("variable_filters"), synced_rows)


def test_sync_accepts_dataframe_or_csv_with_custom_login_column(
    spark, service, tmp_path
):
    def build_plan(source, login_column):
        common_kwargs = {
            "labels": [Label("dept")],
            "options": SyncOptions(dry_run=True),
            **service,
        }
        return sync_user_filters(
            spark, source=source, login_column=login_column, **common_kwargs
        )

    df = spark.createDataFrame(
        [("Eng", "a"), ("Ops", "a"), (None, "b"), ("Typo", "c")],
        "dept string, who string",
    )
    csv_path = write_text(tmp_path / "grants.csv", "Eng,a,Ops\n,b\nTypo,c\n")

    assert_rows(build_plan(df, "who"), PLAN)
    assert_rows(build_plan(csv_path, 1), PLAN)
    with pytest.raises(ValueError, match="give its position"):
        build_plan(csv_path, "who")
