"""File system operations that DataFrame readers and writers do not provide.

These use Hadoop's ``FileSystem`` API, so they work on any path that Spark can read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sightline.functions.columns import column
from sightline.runtime import run_concurrently

# Name prefixes of the data files, markers and checksums in a Spark output folder.
_OUTPUT_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    ".spark-staging-",
)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _list_statuses(spark: SparkSession, path: str) -> list[Any]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        list(file_system.listStatus(hadoop_path))
        if file_system.exists(hadoop_path)
        else []
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a Spark write to ``folder`` has been committed."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    return sorted(
        status.getPath().getName() for status in _list_statuses(spark, folder)
    )


def last_modified(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file, or of a folder's newest entry, in epoch milliseconds."""
    return max(
        (status.getModificationTime() for status in _list_statuses(spark, path)),
        default=0,
    )


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths, relative to ``folder``, that match a glob such as ``*/name``."""
    escaped_folder = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder)
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escaped_folder}/{pattern}"
    )
    depth = pattern.count("/") + 1
    matches = file_system.globStatus(hadoop_path) or []
    return sorted(
        "/".join(status.getPath().toString().split("/")[-depth:]) for status in matches
    )


def partition_folder_name(spark: SparkSession, name: str, value: str) -> str:
    """Return the folder name Spark uses for the partition where column ``name`` equals ``value``."""
    catalog_utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return catalog_utils.getPartitionPathString(name, value)


def touch(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file and any missing parent folders. Return False if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.createNewFile(hadoop_path)


def create_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    folder = f"{parent}/{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def temp_path_with_cleanup(
    spark: SparkSession, parent: str, label: str
) -> tuple[str, Callable[[], object]]:
    """Return a unique path under ``parent`` and a callback that deletes anything written there."""
    path = f"{parent}/{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return path, partial(file_system.delete, hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` that is deleted when the context exits."""
    folder = f"{parent}/{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def check_replaceable(
    spark: SparkSession, path: str, partition_by: str | None = None
) -> None:
    """Raise if ``path`` contains anything other than Spark output, to prevent data loss from a mistyped path."""
    allowed_prefixes = (
        (*_OUTPUT_PREFIXES, f"{partition_by}=") if partition_by else _OUTPUT_PREFIXES
    )
    unexpected_names = [
        name
        for name in list_names(spark, path)
        if not name.startswith(allowed_prefixes)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} is not replaced: {unexpected_names[0]!r} is not the output of an earlier run"
        )


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read zero or more Parquet folders into a single DataFrame."""
    rows = spark.read.schema(schema).parquet(*folders)
    return rows if folders else rows.limit(0)


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting previous output, and return the written table."""
    check_replaceable(rows.sparkSession, path, partition_by)
    rows.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partition_by
    )
    written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written.select(*map(column, rows.columns)) if partition_by else written


def write_tables(
    spark: SparkSession, folder: str, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Write each table to ``<folder>/<name>`` concurrently using ``write_table``."""
    write_tasks = [
        partial(write_table, rows, f"{folder}/{name}") for name, rows in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_tasks), strict=True))
