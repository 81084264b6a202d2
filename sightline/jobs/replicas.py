"""Maintain a typed replica of CRM records using only extracts, and detect drift from the source."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds
from pyspark.sql.types import StructType

from sightline.errors import require_arguments
from sightline.functions.times import (
    SECONDS_PER_DAY,
    to_epoch_seconds,
    timestamp_literal,
)
from sightline.operators import changes
from sightline.sources.warehouse import read_all_columns
from sightline.storage.files import write_table
from sightline.streaming.upserts import UpsertTable


def merge_extracts(
    spark: SparkSession,
    extracts_path: str,
    replica_path: str,
    schema: StructType,
    run_epochs: Sequence[int] | None = None,
) -> DataFrame:
    """Upsert the typed extracts for ``run_epochs`` (all runs by default) into the replica and return its records.

    The latest version of each record is kept, so merging is idempotent and order-independent.
    """
    rows = spark.read.schema(StructType(list(schema)).add("run_epoch", "long")).parquet(
        extracts_path
    )
    if run_epochs is not None:
        rows = rows.filter(col("run_epoch").isin(list(run_epochs)))
    table = UpsertTable(spark, replica_path, schema, changes.latest_versions)
    table.upsert(rows.drop("run_epoch"))
    return table.read()


def reconcile_replica(
    spark: SparkSession,
    *,
    warehouse: str,
    output: str,
    full_run: datetime,
    last_run: datetime,
) -> DataFrame:
    """Build a replica from a full extract and subsequent nightly extracts, and report drift per record.

    The full extract is a snapshot of the live records known as of ``full_run``, a UTC midnight. A nightly extract
    follows at each midnight through ``last_run``. Extracts use Parquet because quoted CSV cannot distinguish nulls
    from empty strings. Writes ``extracts``, ``replica`` and ``drift`` under ``output``; see
    ``changes.detect_replica_drift``.
    """
    require_arguments(output=output)
    start_epoch = to_epoch_seconds(full_run)
    end_epoch = to_epoch_seconds(last_run)
    if (
        start_epoch % SECONDS_PER_DAY
        or end_epoch % SECONDS_PER_DAY
        or start_epoch > end_epoch
    ):
        raise ValueError("full_run and last_run must be UTC midnights, in this order")
    versions = read_all_columns(spark, warehouse, "record_versions")
    initial_versions = versions.filter(
        (col("system_modstamp") < timestamp_literal(full_run))
        & (col("arrived_at") < timestamp_literal(full_run))
    )
    full_extract = changes.live_records(initial_versions).withColumn(
        "run_at", timestamp_literal(full_run)
    )
    extracts = full_extract.unionByName(
        changes.backfill_nightly_extracts(
            versions, full_run + timedelta(days=1), last_run
        )
    )
    extracts = (
        extracts.withColumn("run_epoch", unix_seconds("run_at"))
        .drop("run_at")
        .hint("rebalance", "run_epoch")
    )
    extracts.write.option("partitionOverwriteMode", "dynamic").parquet(
        f"{output}/extracts", "overwrite", "run_epoch"
    )
    replica = merge_extracts(
        spark, f"{output}/extracts", f"{output}/replica", versions.schema
    )
    return write_table(
        changes.detect_replica_drift(replica, changes.live_records(versions)),
        f"{output}/drift",
    )
