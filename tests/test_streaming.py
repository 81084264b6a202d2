"""Tests for stopping and restarting streaming jobs as files arrive. All logins and passwords are fake."""

import itertools
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from sightline.jobs.visibility import refresh_visibility
from sightline.storage import files
from sightline.streaming import upserts
from sightline.streaming.changes import (
    ingest_changes,
    maintain_current_records,
    stream_field_logs,
)
from sightline.streaming.directory import upsert_directory
from sightline.streaming.feeds import FileStreamSource
from sightline.streaming.visibility import stream_visibility
from tests.support import assert_rows, at, stop, write_parquet, write_warehouse


@pytest.fixture
def stream(tmp_path):
    return {
        "feed": FileStreamSource(
            str(tmp_path / "feed"), str(tmp_path / "checkpoint"), 1
        ),
        "output": str(tmp_path / "output"),
    }


@pytest.fixture
def deliver(spark, tmp_path):
    file_ids = itertools.count()
    return lambda table, *rows: write_parquet(
        tmp_path / f"feed/{next(file_ids)}.parquet", table, list(rows)
    )


@pytest.fixture
def killed_after_writing(monkeypatch):
    """Return a runner that fails a stream after its first batch is written but before the checkpoint commit."""

    def run_with_failure(job, spark, **kwargs):
        write_table = files.write_table
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            patch.setattr(files, "write_table", lambda *args: stop(write_table(*args)))
            job(spark, **kwargs)

    return run_with_failure


def version(delivery_id, record_id, day, **fields):
    modified_at = at(f"2024-01-{day:02d}")
    return {
        "delivery_id": delivery_id,
        "record_id": record_id,
        "object_type": "Case",
        "system_modstamp": modified_at,
        **fields,
    }


def test_ingests_each_row_exactly_once_across_restarts(
    spark, stream, deliver, tmp_path
):
    deliver(
        "record_versions", version(1, "a", 20), version(2, "b", 20, object_type="Lead")
    )
    ingest_changes(spark, **stream)
    deliver("record_versions", version(3, "a", 1), version(4, "a", 20))
    ingest_changes(spark, **stream)

    ingested_df = ingest_changes(spark, **stream)

    assert_rows(
        ingested_df.select("delivery_id", "object_type"),
        [(1, "Case"), (2, "Lead"), (3, "Case"), (4, "Case")],
    )
    assert (tmp_path / "output/object_type=Lead").is_dir()


def test_field_logs_are_appended_after_restart(spark, stream, deliver):
    deliver("record_versions", version(1, "a", 1, stage="New"))
    stream_field_logs(spark, **stream)
    deliver("record_versions", version(2, "a", 2))

    logs_df = stream_field_logs(spark, **stream)

    assert logs_df.count() == 2 * 12
    assert_rows(
        logs_df.filter("field = 'stage'").select("delivery_id", "value"),
        [(1, "New"), (2, None)],
    )


def test_late_versions_do_not_overwrite_newer_ones(
    spark, stream, deliver, killed_after_writing, monkeypatch, tmp_path
):
    monkeypatch.setattr(upserts, "CHANGES_BEFORE_FOLD", 1)
    deliver(
        "record_versions",
        version(1, "kept", 5),
        *(
            version(2, record_id, 5, is_deleted="true")
            for record_id in ("gone", "back")
        ),
    )
    killed_after_writing(maintain_current_records, spark, **stream)
    deliver("record_versions", version(4, "back", 6))
    maintain_current_records(spark, **stream)
    deliver(
        "record_versions", version(5, "kept", 4, stage="Stale"), version(6, "gone", 4)
    )

    current_df = maintain_current_records(spark, **stream)

    assert_rows(
        current_df.select("record_id", "delivery_id", "stage"),
        [("kept", 1, None), ("back", 4, None)],
    )
    assert list((tmp_path / "output").glob("*-full"))


def test_stream_visibility_deduplicates_repeated_grants(
    spark, stream, deliver, killed_after_writing, tmp_path
):
    def make_share(record_id, user_id):
        return {"object_type": "Case", "record_id": record_id, "principal_id": user_id}

    user_roles = {"boss": "top", "ann": "low", "bo": "low"}
    warehouse = write_warehouse(
        tmp_path / "warehouse",
        crm_roles=[{"role_id": "top"}, {"role_id": "low", "parent_role_id": "top"}],
        crm_users=[
            {"user_id": user, "role_id": role, "is_active": "true"}
            for user, role in user_roles.items()
        ],
    )
    deliver("record_shares", make_share("x", "ann"))
    killed_after_writing(stream_visibility, spark, warehouse=warehouse, **stream)
    deliver(
        "record_shares",
        make_share("x", "ann"),
        make_share("x", "bo"),
        make_share("y", "boss"),
    )

    visibility_df = stream_visibility(spark, warehouse=warehouse, **stream)

    assert_rows(
        visibility_df.drop("object_type"),
        [("ann", "x"), ("bo", "x"), ("boss", "x"), ("boss", "y")],
    )


def test_directory_upsert_keeps_latest_value_per_field(
    spark, stream, deliver, tmp_path
):
    login = "ann@example.com"
    existing_user = {
        "login": login,
        "realm": "directory",
        "first_name": "stored",
        "last_name": "stored",
        "sso_provider": "stored",
    }
    paths = {
        "warehouse": write_warehouse(
            tmp_path / "warehouse", service_users=[existing_user]
        ),
        "reports": str(tmp_path / "reports"),
    }
    deliver(
        "user_feed",
        {"line_id": 9, "login": login, "first_name": ""},
        {"line_id": 8, "initial_password": "made-up"},
    )
    upsert_directory(spark, **paths, **stream)
    deliver(
        "user_feed",
        {
            "line_id": 1,
            "login": login,
            "first_name": "late",
            "last_name": "late",
            "email": "late",
        },
    )

    directory_df = upsert_directory(spark, **paths, **stream)

    assert_rows(directory_df, [(login, "", "late", login, "stored", 9)])
    rejected_df = spark.read.parquet(str(tmp_path / "reports/rejected_users"))
    assert_rows(rejected_df.select("line_id", "problem"), [(8, "missing_login")])
    assert "initial_password" not in rejected_df.columns
    assert rejected_df.filter("length(stream) = 36").count() == 1


def test_new_checkpoint_on_existing_table_does_not_skip_rows(
    spark, stream, deliver, tmp_path
):
    deliver("record_versions", version(1, "old", 1))
    maintain_current_records(spark, **stream)
    write_parquet(
        tmp_path / "second/0.parquet", "record_versions", [version(2, "new", 1)]
    )
    feed = replace(
        stream["feed"], path=str(tmp_path / "second"), checkpoint=str(tmp_path / "anew")
    )

    current_df = maintain_current_records(spark, feed=feed, output=stream["output"])

    assert_rows(current_df.select("record_id"), [("old",), ("new",)])


def test_stream_updates_table_created_by_batch_refresh(
    spark, stream, deliver, tmp_path
):
    old_share, new_share = (
        {
            "object_type": "Case",
            "record_id": record_id,
            "principal_id": "ann",
            "created_at": at("2024-01-01"),
        }
        for record_id in ("old", "new")
    )
    users = [{"user_id": "ann", "is_active": "true"}]
    warehouse = write_warehouse(
        tmp_path / "warehouse", crm_users=users, record_shares=[old_share]
    )
    refresh_visibility(
        spark, warehouse=warehouse, table=stream["output"], since=at("2024-02-01")
    )
    deliver("record_shares", old_share, new_share)

    visibility_df = stream_visibility(spark, warehouse=warehouse, **stream)

    assert_rows(visibility_df, [("Case", "ann", "old"), ("Case", "ann", "new")])
