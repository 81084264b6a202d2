"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a result truncates its lineage, lets it survive executor loss, and gives the optimizer accurate
size statistics. Each application uses its own subfolder, which is deleted on exit. If no checkpoint folder is
configured, the SQL warehouse folder is used instead, since it is also shared by all executors.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from sightline.functions.columns import estimate_total_bytes
from sightline.storage import files

CHECKPOINT_DIR = "spark.checkpoint.dir"
WAREHOUSE_DIR = "spark.sql.warehouse.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the root path under which scratch folders are created."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    return (checkpoint_dir or spark.conf.get(WAREHOUSE_DIR)).rstrip("/")


@lru_cache(maxsize=8)
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    return files.create_temp_folder(spark, parent, "sightline")


def _get_current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _get_application_folder(
        spark, get_scratch_root(spark)
    )


def scratch_path(spark: SparkSession, label: str = "table") -> str:
    """Return a unique path accessible to all executors, valid until the application or ``scratch_scope`` exits."""
    return f"{_get_current_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit, so they do not accumulate in long-running jobs."""
    with files.temporary_folder(spark, get_scratch_root(spark), "sightline") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads from it."""
    spark = rows.sparkSession
    path, cleanup = files.temp_path_with_cleanup(
        spark, _get_current_folder(spark), "table"
    )
    rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _cleanup_callbacks[table] = cleanup
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if cleanup := _cleanup_callbacks.pop(table, None):
            cleanup()


def materialize_measured(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return the values of ``aggregates``, observed during the same write."""
    observation = Observation()
    table = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return table, observation.get


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the estimated uncompressed size of the rows in bytes."""
    table, metrics = materialize_measured(rows, size=estimate_total_bytes(rows))
    return table, metrics["size"]
