"""Tests for scratch tables and snapshots."""

from types import SimpleNamespace

import pytest

from sightline.runtime import run_concurrently
from sightline.storage import files
from sightline.storage.scratch import (
    CHECKPOINT_DIR,
    WAREHOUSE_DIR,
    materialize,
    materialize_with_size,
    release,
    scratch_scope,
    get_scratch_root,
)
from sightline.storage.snapshots import SnapshotStore


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    paths = materialize(spark.range(10)).inputFiles()

    assert paths and all(spark.conf.get(CHECKPOINT_DIR) in path for path in paths)


def test_scratch_root_falls_back_to_warehouse_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={WAREHOUSE_DIR: "hdfs:///warehouse/"}, sparkContext=context
    )

    assert get_scratch_root(session) == "hdfs:///warehouse"


def test_release_deletes_files_only_for_the_materialized_dataframe(spark):
    materialized_df = materialize(spark.range(3))
    paths = materialized_df.inputFiles()

    release(materialized_df.select("id"), spark.read.parquet(*paths))
    assert materialized_df.count() == 3
    release(materialized_df)
    assert not any(files.exists(spark, path) for path in paths)


def test_materialize_with_size_reports_uncompressed_size(spark):
    compressible_df = spark.range(1000).selectExpr(
        "repeat('x', 1000) AS text", "array_repeat('y', 250) AS texts"
    )

    assert materialize_with_size(compressible_df)[1] == pytest.approx(
        2_000_000, rel=0.05
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))

    with scratch_scope(spark):
        (scoped_paths,) = run_concurrently(
            spark, lambda: materialize(spark.range(3)).inputFiles()
        )

    assert not any(files.exists(spark, path) for path in scoped_paths)
    assert outer_df.count() == materialize(outer_df).count() == 3


def test_commit_does_not_overwrite_concurrent_commit(spark, tmp_path):
    slow_store = SnapshotStore(spark, str(tmp_path))
    fast_store = SnapshotStore(spark, str(tmp_path))
    assert slow_store.latest("members") is None
    fast_store.commit(members=spark.range(1))

    slow_store.commit(catalog=spark.range(2))
    with pytest.raises(RuntimeError, match="another job changed members"):
        slow_store.commit(members=spark.range(3))

    assert [
        spark.read.parquet(fast_store.latest(name)).count()
        for name in ("members", "catalog")
    ] == [1, 2]


def test_commits_conflict_only_when_scopes_overlap(spark, tmp_path):
    store_a, store_b, stale_store, unscoped_store = (
        SnapshotStore(spark, str(tmp_path)) for _ in range(4)
    )
    assert not any(
        store.folders("members")
        for store in (store_a, store_b, stale_store, unscoped_store)
    )

    store_a.commit("a/b", members=spark.range(1))
    store_b.commit("", members=spark.range(2))
    for store, scope in ((stale_store, "a/b"), (unscoped_store, None)):
        with pytest.raises(RuntimeError, match="another job changed members"):
            store.commit(scope, members=spark.range(3))

    assert {
        scope: spark.read.parquet(path).count()
        for scope, path in store_a.folders("members").items()
    } == {
        "a/b": 1,
        "": 2,
    }
