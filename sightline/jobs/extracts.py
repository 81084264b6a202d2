"""Full, incremental and month-end extracts of the change feed, and field logs derived from extracts."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, expr, lit, unix_seconds

from sightline.errors import require_arguments, require_choice
from sightline.functions.columns import column
from sightline.functions.times import (
    SECONDS_PER_DAY,
    to_epoch_seconds,
    format_timestamp,
    timestamp_literal,
    parse_timestamp,
)
from sightline.functions.uris import setting_uri
from sightline.operators import changes
from sightline.operators.history import unpivot_fields, month_end_snapshots
from sightline.operators.joins import union_all
from sightline.runtime import run_concurrently
from sightline.sources.extracts import (
    get_extract_path,
    list_run_folders,
    write_extract,
    write_extracts,
    write_field_logs,
    write_run,
)
from sightline.sources.objects import CRM_OBJECTS, SourceObject
from sightline.sources.service import ServiceState
from sightline.sources.uploads import read_upload
from sightline.sources.warehouse import read_all_columns
from sightline.storage import files
from sightline.storage.scratch import materialize
from sightline.storage.snapshots import SnapshotStore

# Cursors are stored in the tenant's settings, keyed by this prefix plus the object type.
CURSOR_PREFIX = "cursor_"


@dataclass(frozen=True)
class Extract:
    """A CSV extract at ``path``, and the ``source`` name under which its entries are logged."""

    source: str
    path: str


class _CursorStore:
    """Stores one cursor per object type in a tenant's settings."""

    def __init__(self, service: ServiceState, tenant: str) -> None:
        self._service = service
        self._uri = setting_uri(
            lit(tenant), concat(lit(CURSOR_PREFIX), "object_type")
        ).alias("uri")

    def read(self, object_types: DataFrame) -> DataFrame:
        """Return ``(object_type, cursor)`` rows. Missing or unparseable cursors are null."""
        stored_df = object_types.select("object_type", self._uri).join(
            self._service.table("settings"), "uri", "left"
        )
        return stored_df.select(
            "object_type", parse_timestamp(col("value")).alias("cursor")
        )

    def store(self, df: DataFrame, cursor: Column) -> None:
        """Upsert the cursor for each ``object_type`` in ``df``."""
        updates_df = df.select(self._uri, format_timestamp(cursor).alias("value"))
        self._service.commit(
            settings=self._service.table("settings")
            .join(updates_df, "uri", "left_anti")
            .union(updates_df)
        )


def _read_versions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the change feed with all columns in its files, so that fields added in the CRM are also extracted."""
    return read_all_columns(spark, warehouse, "record_versions")


def _filter_by_object_types(
    df: DataFrame, object_types: Sequence[str] | None
) -> DataFrame:
    """Filter by object type. Apply after version selection, since the selected version determines a record's type."""
    return (
        df
        if object_types is None
        else df.filter(col("object_type").isin(list(object_types)))
    )


def _get_object_types(
    versions_df: DataFrame, object_types: Sequence[str] | None
) -> DataFrame:
    if object_types is None:
        return versions_df.select("object_type").distinct()
    type_names = lit(sorted(set(object_types))).cast("array<string>")
    return versions_df.sparkSession.range(1).select(
        explode(type_names).alias("object_type")
    )


def _select_extract_columns(
    df: DataFrame, fields: Sequence[str], *extra_columns: Column
) -> DataFrame:
    return df.select("object_type", *map(column, fields), *extra_columns)


def extract_objects(
    spark: SparkSession,
    *,
    warehouse: str,
    output: str,
    run_at: datetime,
    objects: Sequence[SourceObject | str] = ("User",),
) -> dict[str, str]:
    """Write one extract per object, using that object's source and fields, and return the output folders.

    Each object is a name from ``CRM_OBJECTS`` or a ``SourceObject``. An object with no records produces a
    header-only file. Earlier runs are preserved, and a rerun overwrites only its own extracts.
    """
    require_arguments(output=output, objects=objects)
    for name in (obj for obj in objects if isinstance(obj, str)):
        require_choice("an object", name, CRM_OBJECTS)
    sources = list(dict.fromkeys(CRM_OBJECTS.get(obj, obj) for obj in objects))
    folders = {
        source.name: get_extract_path(
            spark, output, source.name, to_epoch_seconds(run_at)
        )
        for source in sources
    }
    if len(folders) < len(sources):
        raise ValueError("each object needs a name of its own")

    def extract_object(source: SourceObject) -> None:
        write_extract(source.read(spark, warehouse), folders[source.name])

    run_concurrently(spark, *(partial(extract_object, source) for source in sources))
    return folders


def extract_full(
    spark: SparkSession,
    *,
    warehouse: str,
    output: str,
    run_at: datetime,
    object_types: Sequence[str] | None = None,
) -> list[str]:
    """Write a full extract of live records for each object type, and return the field names.

    The fields are derived from the change feed's schema. ``run_at`` identifies the run and is not a filter.
    Earlier runs are preserved, and a rerun overwrites only its own extracts. All types are extracted by
    default. A type with no live records produces a header-only file.
    """
    require_arguments(output=output)
    versions_df = _read_versions(spark, warehouse)
    fields = changes.record_fields(versions_df)
    epoch = to_epoch_seconds(run_at)
    target_folders = [
        get_extract_path(spark, output, name, epoch)
        for (name,) in _get_object_types(versions_df, object_types).toLocalIterator()
    ]
    if object_types is None:
        target_folders += list_run_folders(spark, output, epoch)
    write_run(
        _select_extract_columns(
            _filter_by_object_types(changes.live_records(versions_df), object_types),
            fields,
        ),
        output,
        epoch,
        target_folders,
    )
    return fields


def extract_incremental(
    spark: SparkSession,
    *,
    warehouse: str,
    output: str,
    state: str,
    tenant: str,
    run_at: datetime,
    object_types: Sequence[str] | None = None,
) -> DataFrame:
    """Extract the records changed between each type's cursor and ``run_at``, then advance the cursors.

    Cursors are stored in the settings of ``tenant`` and committed to ``state`` only after the data is written.
    An interrupted run is first completed with its original run time, so no records are lost or duplicated
    even if the job restarts with a later ``run_at``. A type with no changes produces a header-only file.
    Returns the extracted rows with ``window_start`` and ``next_cursor``.
    """
    require_arguments(output=output, state=state, tenant=tenant)
    versions_df = _read_versions(spark, warehouse)
    cursor_store = _CursorStore(ServiceState(spark, warehouse, state), tenant)
    started_path = f"{output}/_started"
    finished_path = f"{output}/_finished"

    def run_extract(epoch: int) -> DataFrame:
        run_time = datetime.fromtimestamp(epoch, UTC)
        files.touch(spark, f"{started_path}/{epoch}")
        windows_df = materialize(
            changes.compute_extract_windows(
                cursor_store.read(_get_object_types(versions_df, object_types)),
                run_time,
            )
        )
        changed_df = materialize(
            changes.extract_changes(versions_df, windows_df, run_time)
        )
        # Preserve a type's existing extract if its cursor has already reached this run's time.
        existing_folders = list_run_folders(spark, output, epoch)
        target_folders = []
        for name, is_window_open in windows_df.select(
            "object_type", col("window_start") < timestamp_literal(run_time)
        ).toLocalIterator():
            if (
                folder := get_extract_path(spark, output, name, epoch)
            ) not in existing_folders or is_window_open:
                target_folders.append(folder)
        write_run(
            _select_extract_columns(changed_df, changes.record_fields(versions_df)),
            output,
            epoch,
            target_folders,
        )
        cursor_store.store(windows_df, col("next_cursor"))
        files.touch(spark, f"{finished_path}/{epoch}")
        return changed_df

    incomplete_runs = set(files.list_names(spark, started_path)) - set(
        files.list_names(spark, finished_path)
    )
    for epoch in sorted(
        int(name) for name in incomplete_runs if int(name) < to_epoch_seconds(run_at)
    ):
        run_extract(epoch)
    return run_extract(to_epoch_seconds(run_at))


def backfill_extracts(
    spark: SparkSession,
    *,
    warehouse: str,
    output: str,
    first_run: datetime,
    last_run: datetime,
    object_types: Sequence[str] | None = None,
) -> DataFrame:
    """Backfill the nightly extracts for every UTC midnight from ``first_run`` to ``last_run`` in a single pass.

    Returns the ledger of all runs so far. After the data is written, the ledger and one cursor per type are
    committed to ``_state`` under ``output``. A restart, or a later call with a longer range, writes only the
    runs after the cursors.
    """
    require_arguments(output=output)
    first_epoch = to_epoch_seconds(first_run)
    last_epoch = to_epoch_seconds(last_run)
    if (
        first_epoch % SECONDS_PER_DAY
        or last_epoch % SECONDS_PER_DAY
        or first_epoch > last_epoch
    ):
        raise ValueError("first_run and last_run must be UTC midnights, in this order")
    versions_df = _read_versions(spark, warehouse)
    fields = changes.record_fields(versions_df)
    extracted_df = _filter_by_object_types(
        changes.backfill_nightly_extracts(versions_df, first_run, last_run),
        object_types,
    )
    ledger_input_df = changes.backfill_nightly_extracts(
        changes.select_version_fields(versions_df, ["object_type", "arrived_at"]),
        first_run,
        last_run,
    )
    ledger_df = changes.summarize_nightly_runs(
        ledger_input_df,
        _get_object_types(versions_df, object_types),
        first_run,
        last_run,
    )

    state = SnapshotStore(spark, f"{output}/_state")
    if cursors_path := state.latest("cursors"):
        cursors_df = spark.read.parquet(cursors_path)
        extracted_df = _filter_after_cursors(extracted_df, cursors_df)
        ledger_df = spark.read.parquet(state.latest("ledger")).unionByName(
            _filter_after_cursors(ledger_df, cursors_df)
        )
    output_df = _select_extract_columns(
        extracted_df, fields, unix_seconds("run_at").alias("run_epoch")
    )
    write_output = partial(
        write_extracts, output_df.hint("rebalance", "object_type", "run_epoch"), output
    )
    _, ledger_df = run_concurrently(
        spark, write_output, partial(materialize, ledger_df)
    )
    state.commit(
        ledger=ledger_df,
        cursors=ledger_df.groupBy("object_type").agg(expr("max(run_at) AS cursor")),
    )
    return ledger_df


def _filter_after_cursors(df: DataFrame, cursors_df: DataFrame) -> DataFrame:
    return (
        df.join(cursors_df, "object_type", "left")
        .filter("cursor IS NULL OR run_at > cursor")
        .drop("cursor")
    )


def write_month_ends(
    spark: SparkSession, *, warehouse: str, output: str, fields: Sequence[str]
) -> DataFrame:
    """Overwrite ``output`` with month-end snapshots of ``fields``, partitioned by month, and return them."""
    require_arguments(output=output)
    return files.write_table(
        month_end_snapshots(_read_versions(spark, warehouse), fields),
        output,
        "month_start",
    )


def log_fields(
    spark: SparkSession,
    *,
    extracts: Sequence[Extract],
    output: str,
    id_column: str = "record_id",
    stamp_column: str = "system_modstamp",
) -> None:
    """Unpivot ``extracts`` and append each value to its field's log, with the record ID and modification time.

    Field names come from each extract's header. Entries from earlier extracts are preserved. An extract is
    identified by its source, path and modification time, so logging the same one again creates no duplicates.
    """
    require_arguments(extracts=extracts, output=output)

    def build_log_entries(extract: Extract) -> DataFrame:
        extract_df = read_upload(spark, extract.path)
        extract_key = f"{extract.source}\n{extract.path}\n{files.last_modified(spark, extract.path)}"
        metadata_columns = [
            column(id_column).alias("record_id"),
            column(stamp_column).alias("system_modstamp"),
            lit(extract.source).alias("source"),
            lit(hashlib.sha256(extract_key.encode()).hexdigest()[:32]).alias("extract"),
        ]
        return unpivot_fields(extract_df, extract_df.columns, metadata_columns)

    log_dfs = run_concurrently(
        spark,
        *(partial(build_log_entries, extract) for extract in dict.fromkeys(extracts)),
    )
    write_field_logs(union_all(log_dfs), output)
