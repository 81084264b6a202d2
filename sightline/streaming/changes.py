"""Streaming jobs for the change feed: raw ingestion, per-field logs and current-record upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.operators.changes import latest_versions, record_fields, exclude_deleted
from sightline.operators.history import unpivot_fields
from sightline.sources.warehouse import SCHEMAS
from sightline.streaming.feeds import FileStreamSource
from sightline.streaming.upserts import UpsertTable

_VERSIONS_SCHEMA = SCHEMAS["record_versions"]
_LOG_ENTRIES_SCHEMA = "delivery_id bigint, field string, value string, record_id string, system_modstamp timestamp"


def ingest_changes(
    spark: SparkSession, *, feed: FileStreamSource, output: str
) -> DataFrame:
    """Append each feed row exactly once to a table partitioned by ``object_type``, and return that table."""
    feed.run(
        feed.read(spark, _VERSIONS_SCHEMA)
        .writeStream.format("parquet")
        .partitionBy("object_type")
        .option("path", output)
    )
    # Spark writes empty strings and nulls to the same partition. object_type is never null, so restore "".
    return (
        spark.read.schema(_VERSIONS_SCHEMA).parquet(output).fillna({"object_type": ""})
    )


def stream_field_logs(
    spark: SparkSession, *, feed: FileStreamSource, output: str
) -> DataFrame:
    """Append every field of every version exactly once to that field's log, and return all logs."""
    versions = feed.read(spark, _VERSIONS_SCHEMA)
    log_entries = unpivot_fields(
        versions,
        record_fields(versions),
        ["delivery_id", "record_id", "system_modstamp"],
    )
    feed.run(
        log_entries.writeStream.format("parquet")
        .partitionBy("field")
        .option("path", output)
    )
    return spark.read.schema(_LOG_ENTRIES_SCHEMA).parquet(output)


def _latest_versions_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, _VERSIONS_SCHEMA, latest_versions)


def read_current_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-deleted records from the table that ``maintain_current_records`` writes to ``path``."""
    return exclude_deleted(_latest_versions_table(spark, path).read())


def maintain_current_records(
    spark: SparkSession, *, feed: FileStreamSource, output: str
) -> DataFrame:
    """Upsert each batch into a table of current records, and return the non-deleted records.

    Deletes are stored as tombstones, so a late-arriving older version cannot restore a deleted record.
    """
    table = _latest_versions_table(spark, output)
    feed.run(
        feed.read(spark, _VERSIONS_SCHEMA).writeStream.foreachBatch(
            lambda versions, _batch_id: table.upsert(versions)
        )
    )
    return read_current_records(spark, output)
