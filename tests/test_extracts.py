"""Tests for extracts, incremental cursors and field logs."""

from decimal import Decimal

import pytest

from sightline.jobs.extracts import (
    Extract,
    backfill_extracts,
    extract_full,
    extract_incremental,
    extract_objects,
    log_fields,
    write_month_ends,
)
from sightline.jobs.replicas import merge_extracts, reconcile_replica
from sightline.operators.changes import extract_changes, live_records
from sightline.sources.objects import SourceObject
from sightline.sources.service import ServiceState
from sightline.sources.warehouse import read_table, table_path
from sightline.storage.snapshots import SnapshotStore
from tests.support import (
    Stopped,
    assert_rows,
    at,
    read_csv_files,
    read_csv_rows,
    physical_plan,
    collect_rows,
    settings,
    stop,
    write_text,
    write_warehouse,
)

VERSIONS = [
    ("Account", "too-old", "2024-01-01T23:59:59", "false"),
    ("Account", "first", "2024-01-02T00:00:00", "false"),
    ("Account", "deleted", "2024-01-02T10:00:00", "false"),
    ("Account", "deleted", "2024-01-03T10:00:00", "true"),
    ("Account", "on-the-edge", "2024-01-31T00:00:00", "false"),
    ("Lead", "before-cursor", "2024-01-03T12:00:00", "false"),
]


@pytest.fixture
def folders(spark, tmp_path):
    versions = [
        {
            "delivery_id": delivery_id,
            "arrived_at": at(modified_at),
            "object_type": object_type,
            "record_id": record_id,
            "system_modstamp": at(modified_at),
            "is_deleted": is_deleted,
            "amount": Decimal("-1250"),
        }
        for delivery_id, (object_type, record_id, modified_at, is_deleted) in enumerate(
            VERSIONS
        )
    ]
    cursor = {
        "uri": "/main/metadata/cursor_Lead",
        "object_type": "setting",
        "body": "2024-06-01T00:00:00Z",
    }
    warehouse = write_warehouse(
        tmp_path / "warehouse", record_versions=versions, service_objects=[cursor]
    )
    return {"warehouse": warehouse, "output": str(tmp_path / "extracts")}


@pytest.fixture
def extracted(tmp_path):
    """Return a function that reads the extracted record IDs for a given run date, or for all runs."""

    def read_record_ids(day=None):
        run_dirs = (tmp_path / "extracts").glob(
            f"*/run_epoch={int(at(day).timestamp()) if day else '*'}"
        )
        return sorted(
            row[0]
            for run_dir in run_dirs
            for rows in read_csv_files(run_dir)
            for row in rows[1:]
        )

    return read_record_ids


@pytest.fixture
def incremental(spark, folders, tmp_path):
    def run(day):
        object_types = ["Account", "Lead", "Case"]
        return extract_incremental(
            spark,
            **folders,
            state=str(tmp_path / "state"),
            tenant="main",
            run_at=at(day),
            object_types=object_types,
        )

    return run


def test_full_extract_quotes_all_values_and_discovers_new_fields(
    spark, folders, tmp_path
):
    projected_df = read_table(
        spark, folders["warehouse"], "record_versions"
    ).selectExpr(
        "delivery_id",
        "object_type",
        "record_id",
        "system_modstamp",
        "is_deleted",
        "amount",
        "stage",
        "7 AS added",
    )
    projected_df.write.parquet(table_path(tmp_path, "record_versions"))

    extract_full(
        spark,
        warehouse=str(tmp_path),
        output=folders["output"],
        run_at=at("1970-01-02"),
        object_types=["Lead"],
    )

    (path,) = (tmp_path / "extracts").rglob("part-*")
    assert path.parent == tmp_path / "extracts/object_type=Lead/run_epoch=86400"
    assert path.read_text().splitlines() == [
        '"record_id","system_modstamp","is_deleted","amount","stage","added"',
        '"before-cursor","2024-01-03T12:00:00Z","false","-1250.00","","7"',
    ]


def test_full_extract_rerun_overwrites_only_its_own_partitions(
    spark, folders, extracted
):
    for day in ("2024-02-01", "2024-02-02", "2024-02-02"):
        extract_full(spark, **folders, run_at=at(day))

    assert (
        extracted("2024-02-01")
        == extracted("2024-02-02")
        == [
            "before-cursor",
            "first",
            "on-the-edge",
            "too-old",
        ]
    )


def test_windows_are_contiguous_and_cursors_are_monotonic(
    spark, folders, incremental, extracted, tmp_path
):
    incremental("2024-01-31")
    assert incremental("2024-01-31").isEmpty()
    incremental("2024-02-01")

    assert (extracted("2024-01-31"), extracted("2024-02-01")) == (
        ["first"],
        ["on-the-edge"],
    )
    assert dict(
        collect_rows(
            ServiceState(spark, folders["warehouse"], str(tmp_path / "state")).table(
                "settings"
            )
        )
    ) == {
        "/main/metadata/cursor_Account": "2024-02-01T00:00:00Z",
        "/main/metadata/cursor_Case": "2024-02-01T00:00:00Z",
        "/main/metadata/cursor_Lead": "2024-06-01T00:00:00Z",
    }


def test_earliest_window_start_is_pushed_down_to_scan(spark, folders):
    versions_df = read_table(spark, folders["warehouse"], "record_versions")
    windows_df = spark.sql(
        "SELECT 'Account' AS object_type, TIMESTAMP '2024-01-03T00:00:00Z' AS window_start"
    )

    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(extract_changes(versions_df, windows_df, at("2024-02-01")))

    assert "GreaterThanOrEqual(system_modstamp" in plan


def test_live_records_prunes_unrequested_columns(spark, folders):
    plan = physical_plan(
        live_records(
            read_table(spark, folders["warehouse"], "record_versions"), ["amount"]
        )
    )

    assert "amount" in plan and "description" not in plan


def test_later_restart_recovers_interrupted_run_without_loss_or_duplicates(
    incremental, extracted, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(SnapshotStore, "commit", stop)
        incremental("2024-01-30")

    incremental("2024-01-31")

    assert extracted() == ["first", "too-old"]


def test_backfill_resumes_from_ledger(spark, folders, extracted, tmp_path):
    backfill_extracts(
        spark, **folders, first_run=at("2024-01-02"), last_run=at("2024-01-03")
    )
    existing_files = set((tmp_path / "extracts").glob("object_type=*/*/part-*"))

    ledger_df = backfill_extracts(
        spark, **folders, first_run=at("2024-01-02"), last_run=at("2024-01-04")
    )

    assert all(path.exists() for path in existing_files)
    assert [extracted(f"2024-01-0{day}") for day in (2, 3, 4)] == [
        ["too-old"],
        ["deleted", "first"],
        ["before-cursor"],
    ]
    counts = {"Account": (1, 2, 0), "Lead": (0, 0, 1)}
    expected = [
        (name, at(f"2024-01-0{day}"), count)
        for name in counts
        for day, count in enumerate(counts[name], 2)
    ]
    assert_rows(ledger_df.select("object_type", "run_at", "extracted"), expected)


def test_backfill_requires_midnight_run_times(spark, folders):
    with pytest.raises(ValueError, match="midnights"):
        backfill_extracts(
            spark,
            **folders,
            first_run=at("2024-01-02T06:00:00"),
            last_run=at("2024-01-04"),
        )


def test_log_fields_appends_only_new_extracts(spark, tmp_path):
    accounts = Extract(
        "Account",
        write_text(tmp_path / "accounts.csv", "Id,Stamp,Name\na1,t1,Acme\na2,t2,\n"),
    )
    leads = Extract(
        "Lead",
        write_text(tmp_path / "leads.csv", "Name,Phone/Fax,Stamp,Id\nLee,555,t3,l1\n"),
    )

    for extracts in ([accounts], [accounts, leads]):
        log_fields(
            spark,
            extracts=extracts,
            output=str(tmp_path / "logs"),
            id_column="Id",
            stamp_column="Stamp",
        )

    assert len(read_csv_rows(tmp_path / "logs")) == 2 * 3 + 4
    assert read_csv_rows(tmp_path / "logs/log=Name") == [
        ["Name", "", "a2", "t2", "Account"],
        ["Name", "Acme", "a1", "t1", "Account"],
        ["Name", "Lee", "l1", "t3", "Lead"],
    ]


def lead(delivery_id, record_id, modified_at, arrived_at=None, **fields):
    timestamps = {
        "system_modstamp": at(modified_at),
        "arrived_at": at(arrived_at or modified_at),
    }
    return {
        "delivery_id": delivery_id,
        "object_type": "Lead",
        "record_id": record_id,
        **timestamps,
        **fields,
    }


def test_full_extract_merges_schemas_across_files(spark, folders, tmp_path):
    versions_df = read_table(spark, folders["warehouse"], "record_versions")
    for extra_col in ("early", "late"):
        versions_df.selectExpr("*", f"1 AS {extra_col}").write.parquet(
            table_path(tmp_path, "record_versions"), "append"
        )

    fields = extract_full(
        spark,
        warehouse=str(tmp_path),
        output=folders["output"],
        run_at=at("2024-02-01"),
    )

    assert {"early", "late"} < set(fields)


def test_unchanged_object_type_produces_header_only_file(incremental, tmp_path):
    incremental("2024-01-31")

    for object_type in ("Case", "Lead"):
        ((header,),) = read_csv_files(tmp_path / f"extracts/object_type={object_type}")
        assert header[:2] == ["record_id", "system_modstamp"]


def test_rerun_clears_stale_object_type_and_month_partitions(
    spark, tmp_path, extracted
):
    initial_versions = [
        lead(1, "a", "2024-01-05"),
        lead(2, "b", "2024-01-05", object_type="a/b"),
    ]
    for versions in (
        initial_versions,
        [initial_versions[0], lead(3, "a", "2024-01-06", is_deleted="true")],
    ):
        warehouse = write_warehouse(tmp_path / "warehouse", record_versions=versions)
        extract_full(
            spark,
            warehouse=warehouse,
            output=str(tmp_path / "extracts"),
            run_at=at("2024-02-01"),
        )
        months_df = write_month_ends(
            spark,
            warehouse=warehouse,
            output=str(tmp_path / "months"),
            fields=["stage"],
        )

    assert extracted() == [] and len(read_csv_files(tmp_path / "extracts")) == 2
    assert months_df.isEmpty() and not list((tmp_path / "months").glob("month_start=*"))


def test_extract_objects_uses_per_object_source_and_fields(spark, tmp_path):
    groups = [{"group_id": "g", "member_ids": ["u", None, "u"]}, {"group_id": "empty"}]
    warehouse = write_warehouse(tmp_path / "warehouse", crm_groups=groups)
    spark.sql("SELECT 7 AS number, array(1) AS tags").write.parquet(
        table_path(warehouse, "notes")
    )
    objects = ["User", "GroupMember", SourceObject("Note", "notes")]

    for day in ("1970-01-01", "1970-01-02", "1970-01-02"):
        paths = extract_objects(
            spark,
            warehouse=warehouse,
            output=str(tmp_path),
            run_at=at(day),
            objects=objects,
        )

    assert read_csv_rows(paths["GroupMember"], ["group_id", "member_id"]) == [
        ["g", ""],
        ["g", "u"],
        ["g", "u"],
    ]
    assert read_csv_rows(tmp_path / "object_type=Note", ["number"]) == [["7"], ["7"]]
    assert [row[0] for row in read_csv_rows(paths["User"])] == ["user_id"]


def test_reconcile_classifies_replica_drift_and_merge_is_order_independent(
    spark, tmp_path
):
    versions = [
        lead(1, "current", "2024-01-05"),
        lead(2, "current", "2024-02-02", stage="Won"),
        lead(3, "current", "2024-02-02", "2024-02-09", stage="Won"),
        lead(4, "stale", "2024-01-05"),
        lead(5, "stale", "2024-01-05", "2024-02-01", stage=""),
        lead(6, "ghost", "2024-01-05"),
        lead(7, "ghost", "2024-02-03", is_deleted="true"),
        lead(8, "missing", "2024-02-03", "2024-02-04"),
    ]
    warehouse = write_warehouse(tmp_path / "warehouse", record_versions=versions)
    run_times = {"full_run": at("2024-02-01"), "last_run": at("2024-03-01")}

    drift_df = reconcile_replica(
        spark, warehouse=warehouse, output=str(tmp_path), **run_times
    )

    delivery_ids_by_status = {
        "current": (2, 3),
        "stale": (4, 5),
        "ghost": (6, None),
        "missing": (None, 8),
    }
    assert_rows(
        drift_df,
        [(status, status, *ids) for status, ids in delivery_ids_by_status.items()],
    )
    schema = read_table(spark, warehouse, "record_versions").schema
    for day in ("2024-02-03", "2024-02-01", "2024-02-01"):
        epochs = [int(at(day).timestamp())]
        replica_df = merge_extracts(
            spark, str(tmp_path / "extracts"), str(tmp_path / "other"), schema, epochs
        )
    assert_rows(replica_df.select("delivery_id"), [(2,), (4,), (6,)])
