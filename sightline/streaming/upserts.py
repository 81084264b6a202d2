"""Upserts into plain Parquet, with a cost that scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sightline.storage import files

# Once this many change batches accumulate, the next upsert compacts them and its own batch into a full snapshot.
CHANGES_BEFORE_FOLD = 20

_VERSION_DIGITS = 12


class UpsertTable:
    """A merge-on-read table: the latest ``<version>-full`` folder under ``path`` plus any later ``<version>-changes``.

    ``merge`` must reduce its input to one row per key, with the same result regardless of batching or
    duplicates. This ensures that batch boundaries and replayed batches do not affect the table's contents.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge

    def _version(self, number: int) -> str:
        return f"{self._path}/{number:0{_VERSION_DIGITS}d}"

    def _current_folders(self) -> list[str]:
        folders = []
        for name in reversed(files.list_names(self._spark, self._path)):
            if files.is_committed(self._spark, f"{self._path}/{name}"):
                folders.append(f"{self._path}/{name}")
                if name.endswith("-full"):
                    break
        return folders

    def _rows(self, folders: list[str]) -> DataFrame:
        return files.read_folders(self._spark, folders, self._schema)

    def read(self) -> DataFrame:
        """Return one row per key, as of the last committed batch."""
        return self._merge(self._rows(self._current_folders()))

    def start_with(self, rows: DataFrame) -> None:
        """Write ``rows`` (one per key) as version 0, unless the table is already initialized."""
        if not self._current_folders():
            files.write_table(rows, f"{self._version(0)}-full")

    def upsert(self, rows: DataFrame) -> None:
        """Merge a batch into the table as its next version, regardless of which stream or job produced it."""
        folders = self._current_folders()
        names = files.list_names(self._spark, self._path)
        path_prefix = self._version(
            max(
                (
                    int(name[:_VERSION_DIGITS])
                    for name in names
                    if name[:_VERSION_DIGITS].isdigit()
                ),
                default=0,
            )
            + 1
        )
        if len(folders) < CHANGES_BEFORE_FOLD:
            files.write_table(self._merge(rows), f"{path_prefix}-changes")
        else:
            files.write_table(
                self._merge(rows.unionByName(self._rows(folders))),
                f"{path_prefix}-full",
            )
