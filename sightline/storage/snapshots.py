"""Versioned job state, stored as numbered snapshot folders of plain Parquet tables.

    <root>/00000007-<tag>/<table>/...           a full table
    <root>/00000008-<tag>/<table>@<scope>/...   the rows of one scope, such as a tenant (name is hex-encoded)
    <root>/00000008-<tag>/_COMMITTED

A snapshot becomes visible only once its commit marker exists, so multi-table commits are atomic and an
interrupted job leaves the state unchanged. This module never overwrites or deletes data.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sightline.runtime import run_concurrently
from sightline.storage import files

_COMMIT_MARKER = "_COMMITTED"

# A table's current folders by scope: None maps to the full snapshot, other keys to scopes committed after it.
Folders = dict[str | None, str]


class SnapshotStore:
    """A single job's view of the snapshots under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._read: dict[str, Folders] = {}

    def _find(self, table: str) -> Folders:
        folders_by_scope: Folders = {}
        for path in reversed(
            files.find_paths(self._spark, self._root, f"[0-9]*/{{{table},{table}@*}}")
        ):
            snapshot_id, name = path.split("/")
            scope = (
                None
                if name == table
                else bytes.fromhex(name.partition("@")[2]).decode()
            )
            if scope not in folders_by_scope and files.exists(
                self._spark, f"{self._root}/{snapshot_id}/{_COMMIT_MARKER}"
            ):
                folders_by_scope[scope] = f"{self._root}/{path}"
                if scope is None:
                    break
        return folders_by_scope

    def _new_folder(self) -> str:
        """Return the next snapshot path, with a unique tag because concurrent jobs may pick the same version."""
        versions = [
            int(name[:8])
            for name in files.list_names(self._spark, self._root)
            if name[:8].isdigit()
        ]
        return (
            f"{self._root}/{max(versions, default=0) + 1:08d}-{uuid.uuid4().hex[:12]}"
        )

    def folders(self, table: str) -> Folders:
        """Return the committed folders that currently make up ``table``."""
        folders_by_scope = self._find(table)
        self._read.setdefault(table, folders_by_scope)
        return dict(folders_by_scope)

    def latest(self, table: str) -> str | None:
        """Return the latest committed path of a table that is always written in full, or None if there is none."""
        return self.folders(table).get(None)

    def commit(
        self, scope: str | None = None, /, **tables: DataFrame
    ) -> dict[str, DataFrame]:
        """Atomically commit new versions of ``tables``, either in full or for a single ``scope``.

        Returns the written tables. To prevent lost updates, raises if another job has committed any of the same
        rows since this job first read them. Commits to different scopes do not conflict.
        """
        folder = self._new_folder()
        paths = {
            name: f"{folder}/{name}"
            + ("" if scope is None else f"@{scope.encode().hex()}")
            for name in tables
        }
        written = run_concurrently(
            self._spark,
            *(partial(files.write_table, tables[name], paths[name]) for name in tables),
        )
        for name in tables.keys() & self._read.keys():
            changed_scopes = {
                scope_key
                for scope_key, _ in self._find(name).items() ^ self._read[name].items()
            }
            if changed_scopes if scope is None else changed_scopes & {None, scope}:
                raise RuntimeError(
                    f"another job changed {name} in {self._root} meanwhile; run this one again"
                )
        self._publish(folder)
        for name in tables.keys() & self._read.keys():
            self._read[name] = ({} if scope is None else self._read[name]) | {
                scope: paths[name]
            }
        return dict(zip(tables, written, strict=True))

    def _publish(self, folder: str) -> None:
        files.touch(self._spark, f"{folder}/{_COMMIT_MARKER}")
