"""A persisted table of ``(object_type, user_id, record_id)``, appended to in numbered batches.

    <path>/additions=<first>-<last>/bucket=<n>/...

User-record pairs are bucketed and sorted by record, so a small batch only scans part of the table. Every
``FOLDED_AT_ONCE`` batches are compacted into one folder, and compacted folders are merged in turn at the same ratio.
This tiered compaction limits both folder count and write amplification. A folder supersedes those within its range.

A stored row holds either a single pair or, as a ``user_ids`` array, several pairs for the same record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from sightline import runtime
from sightline.operators.joins import union_all
from sightline.operators.user_lists import bucket_of
from sightline.operators.visibility import (
    USER_RECORD_KEY,
    RECORD_KEY,
    explode_user_record_pairs,
)
from sightline.storage import files

FOLDED_AT_ONCE = 16

_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in USER_RECORD_KEY),
        "user_ids array<string>",
        "bucket int",
    ]
)
_ADDITIONS_PREFIX = "additions="
_BUCKETS_MARKER = "_buckets-"


class VisibilityTable:
    """The visibility table at ``path``. A new table uses the session's shuffle partition count as its bucket count."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        markers = files.find_paths(spark, path, f"{_BUCKETS_MARKER}*")
        self._buckets = (
            int(markers[0].removeprefix(_BUCKETS_MARKER))
            if markers
            else runtime.task_count(spark)
        )

    def exists(self) -> bool:
        """Return whether the table has a committed write. Interrupted writes are ignored."""
        return bool(self._spans())

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the stored pairs, optionally pruning to the buckets of the records in ``near``."""
        return explode_user_record_pairs(self.read_lists(near))

    def read_lists(self, near: DataFrame | None = None) -> DataFrame:
        """Like ``read``, but return ``(object_type, record_id, user_ids)``. A record may have multiple rows."""
        user_lists = self._lists(self._spans())
        if near is not None:
            user_lists = user_lists.filter(
                col("bucket").isin(near.select(collect_set(self._bucket())).first()[0])
            )
        return user_lists.drop("bucket")

    def add(self, pairs: DataFrame) -> DataFrame:
        """Append ``pairs`` as the next batch and return the written rows. The pairs must not already be stored."""
        batch_number = self._next_number()
        appended = self._write(pairs, batch_number, batch_number)
        tier_size = 1
        while batch_number and batch_number % (tier_size * FOLDED_AT_ONCE) == 0:
            tier_size *= FOLDED_AT_ONCE
        if (
            len(
                spans := [
                    span for span in self._spans() if span[0] > batch_number - tier_size
                ]
            )
            > 1
        ):
            self._write(self._lists(spans).drop("bucket"), spans[-1][0], batch_number)
        return appended

    def replace(self, pairs: DataFrame) -> None:
        """Atomically replace the table's contents with ``pairs``."""
        self._write(pairs, 0, self._next_number())

    def _bucket(self) -> Column:
        return bucket_of(RECORD_KEY, self._buckets)

    def _folder(self, first: int, last: int) -> str:
        return f"{self._path}/{_ADDITIONS_PREFIX}{first}-{last}"

    def _spans(self) -> list[tuple[int, int]]:
        """Return the batch ranges of committed folders that have not been superseded, newest first."""
        names = files.find_paths(self._spark, self._path, f"{_ADDITIONS_PREFIX}*")
        all_spans = [
            tuple(map(int, name.removeprefix(_ADDITIONS_PREFIX).split("-")))
            for name in names
        ]
        spans: list[tuple[int, int]] = []
        for first, last in sorted(all_spans, key=lambda span: (-span[1], span[0])):
            if (not spans or last < spans[-1][0]) and files.is_committed(
                self._spark, self._folder(first, last)
            ):
                spans.append((first, last))
        return spans

    def _next_number(self) -> int:
        return max((last + 1 for _, last in self._spans()), default=0)

    def _lists(self, spans: list[tuple[int, int]]) -> DataFrame:
        folders = [[self._folder(*span)] for span in spans] or [[]]
        rows = union_all(
            files.read_folders(self._spark, folder, _SCHEMA) for folder in folders
        )
        return rows.selectExpr(
            *RECORD_KEY, "coalesce(user_ids, array(user_id)) AS user_ids", "bucket"
        )

    def _write(self, pairs: DataFrame, first: int, last: int) -> DataFrame:
        files.touch(self._spark, f"{self._path}/{_BUCKETS_MARKER}{self._buckets}")
        bucketed = pairs.withColumn("bucket", self._bucket())
        # Merged user lists are already partitioned by bucket if the bucket count matches the shuffle partition count.
        if "bucket" not in pairs.columns or self._buckets != runtime.task_count(
            self._spark
        ):
            bucketed = bucketed.hint("rebalance", "bucket")
        sorted_pairs = bucketed.sortWithinPartitions("bucket", *RECORD_KEY)
        return files.write_table(
            sorted_pairs, self._folder(first, last), "bucket"
        ).drop("bucket")
