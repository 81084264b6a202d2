"""Process a change data capture (CDC) feed with late, out-of-order and duplicate record versions.

``versions`` contains ``record_id``, ``object_type``, ``system_modstamp`` (the event time),
``is_deleted``, any other record fields, and two delivery metadata columns:
``delivery_id`` and ``arrived_at``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    sha2,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
)

from sightline.functions.columns import column
from sightline.functions.text import is_true
from sightline.functions.times import (
    SECONDS_PER_DAY,
    to_epoch_seconds,
    timestamp_literal,
    next_utc_midnight,
)
from sightline.operators.grouping import last_per_key
from sightline.operators.skew import attach

DELIVERY_COLUMNS = ("delivery_id", "arrived_at")
VERSION_ORDER = ("system_modstamp", "delivery_id")

# Lookback for an object type's initial extract, and the maximum number of ids per CRM request.
DEFAULT_LOOKBACK = timedelta(days=29)
IDS_PER_REQUEST = 50


def record_fields(versions: DataFrame) -> list[str]:
    """Return the record's field names in schema order, excluding delivery metadata and ``object_type``."""
    return [
        name
        for name in versions.columns
        if name not in (*DELIVERY_COLUMNS, "object_type")
    ]


def latest_versions(versions: DataFrame, *, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest version for each ``record_id`` and any ``per`` columns, including deletions."""
    return last_per_key(versions, ["record_id", *per], VERSION_ORDER)


def exclude_deleted(versions: DataFrame) -> DataFrame:
    """Filter out versions marked as deleted."""
    return versions.filter(~is_true(col("is_deleted")))


def select_version_fields(versions: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select ``fields`` plus the columns needed to deduplicate versions, as Spark does not prune through that step."""
    return versions.select(
        *map(
            column, dict.fromkeys(["record_id", *VERSION_ORDER, "is_deleted", *fields])
        )
    )


def live_records(versions: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Return the latest version of each non-deleted record, selecting ``fields`` (all columns by default)."""
    fields = fields or versions.columns
    return exclude_deleted(
        latest_versions(select_version_fields(versions, fields))
    ).select(*map(column, fields))


def changed_between(versions: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the versions with ``system_modstamp`` in ``[start, end)``."""
    return versions.filter(
        (col("system_modstamp") >= timestamp_literal(start))
        & (col("system_modstamp") < timestamp_literal(end))
    )


def compute_extract_windows(cursors: DataFrame, run_at: datetime) -> DataFrame:
    """Compute ``window_start`` and ``next_cursor`` for each ``(object_type, cursor)`` row.

    A type without a cursor uses the 29-day default lookback. Cursors never move backwards.
    """
    return cursors.select(
        "object_type",
        coalesce("cursor", timestamp_literal(run_at - DEFAULT_LOOKBACK)).alias(
            "window_start"
        ),
        greatest("cursor", timestamp_literal(run_at)).alias("next_cursor"),
    )


def extract_changes(
    versions: DataFrame, windows: DataFrame, run_at: datetime
) -> DataFrame:
    """Return the non-deleted records that changed within their type's window, as of ``run_at``.

    Versions older than the earliest window cannot qualify, so the scan skips them.
    """
    min_start_micros = windows.select(unix_micros(F.min("window_start"))).first()[0]
    modified_at = col("system_modstamp")
    recent = versions.filter(
        (modified_at >= timestamp_micros(lit(min_start_micros)))
        & (modified_at < timestamp_literal(run_at))
    )
    return (
        live_records(recent)
        .join(windows, "object_type")
        .filter("system_modstamp >= window_start")
    )


def backfill_nightly_extracts(
    versions: DataFrame, first_run: datetime, last_run: datetime
) -> DataFrame:
    """Reconstruct the extract for each UTC midnight in the range, with that midnight as ``run_at``.

    Each run covers the previous day and includes only versions that arrived before it. All runs are computed in one pass.
    """
    in_range = changed_between(versions, first_run - timedelta(days=1), last_run)
    on_time = in_range.withColumn(
        "run_at", next_utc_midnight(col("system_modstamp"))
    ).filter("arrived_at < run_at")
    return exclude_deleted(latest_versions(on_time, per=["run_at"]))


def summarize_nightly_runs(
    extracted: DataFrame,
    object_types: DataFrame,
    first_run: datetime,
    last_run: datetime,
) -> DataFrame:
    """Return the window, ``extracted`` row count and ``newest_change`` per object type and run, including empty runs."""
    run_epochs = f"sequence({to_epoch_seconds(first_run)}L, {to_epoch_seconds(last_run)}L, {SECONDS_PER_DAY}L)"
    runs = object_types.selectExpr(
        "object_type", f"explode({run_epochs}) AS epoch"
    ).selectExpr(
        "object_type",
        "timestamp_seconds(epoch) AS run_at",
        f"timestamp_seconds(epoch - {SECONDS_PER_DAY}) AS window_start",
    )
    run_stats = extracted.groupBy("object_type", "run_at").agg(
        expr("count(*) AS extracted"), expr("max(system_modstamp) AS newest_change")
    )
    return runs.join(run_stats, ["object_type", "run_at"], "left").fillna(
        {"extracted": 0}
    )


def changes_behind_cursor(versions: DataFrame) -> DataFrame:
    """Return late-arriving changes, first delivered after the nightly extract for their day had run.

    ``superseded`` is true if a later change to the same record arrived on time and replaced the missed one.
    """
    changes = (
        versions.groupBy("record_id", "system_modstamp")
        .agg(expr("min(arrived_at) AS first_arrival"))
        .withColumn("window_end", next_utc_midnight(col("system_modstamp")))
    )
    on_time = versions.filter(
        col("arrived_at") < next_utc_midnight(col("system_modstamp"))
    )
    latest_on_time = on_time.groupBy("record_id").agg(
        expr("max(system_modstamp) AS last_in_time")
    )
    return attach(
        changes.filter("first_arrival >= window_end"), latest_on_time, "record_id"
    ).selectExpr(
        "record_id",
        "system_modstamp",
        "window_end",
        "first_arrival",
        "(last_in_time > system_modstamp) IS TRUE AS superseded",
    )


def detect_replica_drift(replica: DataFrame, source: DataFrame) -> DataFrame:
    """Return the ``status`` and each side's ``delivery_id`` for every ``record_id`` in either table.

    The status is ``missing`` (source only), ``ghost`` (replica only), ``stale`` (a field differs) or
    ``current``. Fields are compared by hash to avoid shuffling full records.
    """
    fields = [name for name in source.columns if name not in DELIVERY_COLUMNS]
    # JSON serialization would truncate timestamps to milliseconds.
    micros_columns = {
        name: unix_micros(column(name))
        for name, dtype in source.dtypes
        if dtype == "timestamp"
    }
    row_hash = sha2(
        to_json(
            struct(
                *(micros_columns.get(name, column(name)).alias(name) for name in fields)
            )
        ),
        256,
    )

    def hash_records(records: DataFrame, side: str) -> DataFrame:
        return records.select(
            "record_id",
            col("delivery_id").alias(f"{side}_delivery_id"),
            row_hash.alias(side),
        )

    status_sql = """CASE WHEN replica IS NULL THEN 'missing' WHEN source IS NULL THEN 'ghost'
                     WHEN replica = source THEN 'current' ELSE 'stale' END AS status"""
    joined = hash_records(replica, "replica").join(
        hash_records(source, "source"), "record_id", "full"
    )
    return joined.selectExpr(
        "record_id", status_sql, "replica_delivery_id", "source_delivery_id"
    )
