"""Incrementally update the user directory from a stream of user rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sightline.operators.membership import PROFILE_FIELDS, normalize_users
from sightline.sources.service import ServiceState
from sightline.sources.warehouse import SCHEMAS
from sightline.storage import files
from sightline.streaming.feeds import FileStreamSource
from sightline.streaming.upserts import UpsertTable

# Store each value with its source line_id, so a late-arriving row cannot overwrite a newer value.
_SCHEMA = ", ".join(
    [
        "login string",
        *(
            f"{field} struct<line_id: bigint, value: string>"
            for field in PROFILE_FIELDS
        ),
        "last_line_id bigint",
    ]
)


def _attach_line_ids(rows: DataFrame) -> DataFrame:
    fields = [
        f"if({field} IS NULL, NULL, struct(line_id, {field} AS value)) AS {field}"
        for field in PROFILE_FIELDS
    ]
    return rows.selectExpr("login", *fields, "line_id AS last_line_id")


def _merge_latest_values(rows: DataFrame) -> DataFrame:
    return rows.groupBy("login").agg(
        *(F.max(name).alias(name) for name in (*PROFILE_FIELDS, "last_line_id"))
    )


def _directory_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, _SCHEMA, _merge_latest_values)


def read_directory(spark: SparkSession, path: str) -> DataFrame:
    """Read the user directory that ``upsert_directory`` writes to ``path``, with each login's ``last_line_id``."""
    value_exprs = [f"{field}.value AS {field}" for field in PROFILE_FIELDS]
    return (
        _directory_table(spark, path)
        .read()
        .selectExpr("login", *value_exprs, "last_line_id")
    )


def upsert_directory(
    spark: SparkSession,
    *,
    feed: FileStreamSource,
    warehouse: str,
    output: str,
    reports: str,
) -> DataFrame:
    """Upsert each batch of user rows into a user directory seeded from ``warehouse``, and return the directory.

    Each field takes its latest non-null value by ``line_id``, and users are never deleted. Rows with an invalid
    login are written to ``rejected_users`` under ``reports``. Passwords are never persisted.
    """
    table = _directory_table(spark, output)
    accounts = ServiceState(spark, warehouse).table("directory")
    table.start_with(
        _attach_line_ids(accounts.withColumn("line_id", lit(None).cast("bigint")))
    )

    def upsert_batch(users: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with each new checkpoint. The query ID changes too, which keeps the path unique.
        partition_path = f"stream={spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/batch={batch_id}"
        files.write_table(
            users.filter("problem IS NOT NULL"),
            f"{reports}/rejected_users/{partition_path}",
        )
        table.upsert(_attach_line_ids(users.filter("problem IS NULL")))

    feed.run(
        normalize_users(
            feed.read(spark, SCHEMAS["user_feed"])
        ).writeStream.foreachBatch(upsert_batch)
    )
    return read_directory(spark, output)
