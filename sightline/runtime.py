"""Sizing and parallelism settings, read from the session config so they can be tuned with ``--conf``."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.sightline.broadcastBytes"
ROWS_PER_TASK = "spark.sightline.rowsPerTask"

MAX_CONCURRENT_ACTIONS = 8


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, which applies to a table's measured, uncompressed size."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "200000"))


def task_count(spark: SparkSession) -> int:
    """Return the task count for a high fan-out stage, which Spark would otherwise size by its input."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 1))


@contextmanager
def unless_set(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set the session config ``name`` to ``value``, unless it is already set."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising, so no writes continue in the background.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
