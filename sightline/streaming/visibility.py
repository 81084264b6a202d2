"""Incrementally append to a visibility table from a stream of record shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.operators.reach import resolve_model
from sightline.operators.visibility import new_visibility
from sightline.sources.crm import read_sharing_model
from sightline.sources.visibility_table import VisibilityTable
from sightline.sources.warehouse import SCHEMAS
from sightline.storage.scratch import scratch_scope
from sightline.streaming.feeds import FileStreamSource


def stream_visibility(
    spark: SparkSession, *, feed: FileStreamSource, warehouse: str, output: str
) -> DataFrame:
    """Append new ``(object_type, user_id, record_id)`` rows from each batch of shares, and return the table.

    The sharing model in ``warehouse`` is resolved once at startup. View-all permissions are excluded. Pairs are
    deduplicated against the table itself, so there is no streaming state to exhaust executor resources,
    batch replays are idempotent, and the stream can continue a table built by a job or another stream.
    """
    resolved_model = resolve_model(read_sharing_model(spark, warehouse))
    table = VisibilityTable(spark, output)

    def append_batch(shares: DataFrame, _batch_id: int) -> None:
        with scratch_scope(spark):
            table.add(
                new_visibility(
                    resolved_model, shares, table.read_lists(near=shares), listed=True
                )
            )

    feed.run(
        feed.read(spark, SCHEMAS["record_shares"]).writeStream.foreachBatch(
            append_batch
        )
    )
    return table.read()
