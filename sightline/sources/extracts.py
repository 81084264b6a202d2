"""Partitioned storage for extracts and field logs.

    <extracts>/object_type=<type>/run_epoch=<seconds>/*.csv    fully quoted, with a header
    <logs>/log=<field>/extract=<id>/*.csv                      headerless

Each write overwrites only its own leaf partitions, so writes are idempotent and never
affect the output of other runs or extracts.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import collect_set, lit

from sightline.functions.columns import quoted
from sightline.functions.times import format_columns_as_strings
from sightline.runtime import run_concurrently, unless_set
from sightline.sources.csv_files import csv_writer, read_csv
from sightline.storage import files

LOG_COLUMNS = ("field", "value", "record_id", "system_modstamp", "source")

# Maximum concurrent log writers per task, to avoid sorting by field. Spark falls back to sorting above this limit.
OPEN_LOGS = 64


def _overwrite_partitions(
    writer: DataFrameWriter, path: str, *partition_by: str
) -> None:
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).save(
        path, mode="overwrite"
    )


def write_extracts(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as extracts partitioned by ``object_type`` and ``run_epoch``. Nulls become empty strings."""
    _overwrite_partitions(
        csv_writer(format_columns_as_strings(rows), quote_all=True),
        path,
        "object_type",
        "run_epoch",
    )


def get_extract_path(
    spark: SparkSession, path: str, object_type: str, run_epoch: int
) -> str:
    """Return the extract's partition path for an object type and run."""
    return f"{path}/{files.partition_folder_name(spark, 'object_type', object_type)}/run_epoch={run_epoch}"


def list_run_folders(spark: SparkSession, path: str, run_epoch: int) -> list[str]:
    """List the existing extract directories for a run."""
    return [
        f"{path}/{name}"
        for name in files.find_paths(
            spark, path, f"object_type=*/run_epoch={run_epoch}"
        )
    ]


def write_extract(records: DataFrame, folder: str) -> None:
    """Write a single extract, including a header even if ``records`` is empty."""
    files.check_replaceable(records.sparkSession, folder)
    csv_writer(format_columns_as_strings(records), quote_all=True).save(
        folder, mode="overwrite"
    )


def write_run(
    rows: DataFrame, path: str, run_epoch: int, expected_folders: Iterable[str]
) -> None:
    """Write one extract per ``object_type`` in one pass. ``expected_folders`` with no rows get a header-only file."""
    spark = rows.sparkSession
    observation = Observation()
    observed_df = rows.observe(observation, collect_set("object_type").alias("types"))
    write_extracts(observed_df.withColumn("run_epoch", lit(run_epoch)), path)
    empty_folders = set(expected_folders) - {
        get_extract_path(spark, path, name, run_epoch)
        for name in observation.get["types"]
    }
    run_concurrently(
        spark,
        *(
            partial(write_extract, rows.drop("object_type").limit(0), folder)
            for folder in empty_folders
        ),
    )


def read_extracts(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """Read all extracts under ``path``, returning ``run_epoch``, ``object_type`` and the ``fields`` as strings."""
    schema = ", ".join(
        [
            *(f"{quoted(name)} string" for name in fields),
            "object_type string",
            "run_epoch bigint",
        ]
    )
    # Spark writes empty strings and nulls to the same default partition, and object_type is never null.
    object_type_expr = "coalesce(object_type, '') AS object_type"
    return read_csv(spark, path, schema=schema).selectExpr(
        "run_epoch", object_type_expr, *map(quoted, fields)
    )


def write_field_logs(entries: DataFrame, path: str) -> None:
    """Write ``entries`` to the per-field logs. The input must have the ``LOG_COLUMNS`` and an ``extract`` ID."""
    df = entries.selectExpr(*LOG_COLUMNS, "field AS log", "extract")
    with unless_set(
        entries.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_LOGS)
    ):
        _overwrite_partitions(csv_writer(df, header=False), path, "log", "extract")


def read_field_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read all field log entries under ``path``."""
    schema = ", ".join(f"{name} string" for name in (*LOG_COLUMNS, "log", "extract"))
    return read_csv(spark, path, header=False, schema=schema).select(*LOG_COLUMNS)
