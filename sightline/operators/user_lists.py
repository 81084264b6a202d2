"""Users represented as ``user_ids`` lists, for results that are stored or compared per record.

The few users who can see a record span many blocks, so bitmasks need nearly as many rows as user-record pairs,
while a list needs only one. A key may have any number of lists, and the users of a hot key are hashed into
sub-partitions (the ``lane`` column) so that no list or group is too large for one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    when,
    xxhash64,
)

from sightline import runtime


def bucket_of(keys: Sequence[str], num_buckets: int) -> Column:
    """Return the hash bucket id for the key columns."""
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")


def as_lists(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Normalize rows with either a ``user_ids`` list or a single ``user_id`` to ``(*keys, user_ids)``."""
    return df.select(
        *keys,
        "user_ids" if "user_ids" in df.columns else array("user_id").alias("user_ids"),
    )


def repartition_by_lane(user_lists: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``bucket`` and ``lane``, and repartition by lane. Rows with the same key and user get the same values.

    A key's lanes are numbered from its bucket id and used directly as partition ids. Hash partitioning with as many
    buckets as tasks would leave a third of the tasks empty and give others several buckets to sort.
    """
    spark = user_lists.sparkSession
    num_partitions = runtime.task_count(spark)
    hashed = user_lists.withColumn("_key", xxhash64(*keys))
    lane_count = F.expr(
        f"ceil(sum(size(user_ids)) / {runtime.rows_per_task(spark)}) AS _lanes"
    )
    hot_keys = hashed.groupBy("_key").agg(lane_count).filter("_lanes > 1")
    sublists_expr = (
        "if(_lanes IS NULL, array(user_ids), transform(user_ids, id -> array(id)))"
    )
    return (
        hashed.join(broadcast(hot_keys), "_key", "left")
        .withColumn("user_ids", F.expr(f"explode({sublists_expr})"))
        .withColumn("bucket", bucket_of(keys, num_partitions))
        .withColumn(
            "lane",
            F.expr(
                "bucket + int(coalesce(pmod(xxhash64(get(user_ids, 0)), _lanes), 0))"
            ),
        )
        .drop("_key", "_lanes")
        .repartitionById(num_partitions, "lane")
    )


def collect_user_ids(condition: str = "true") -> Column:
    """Return an aggregate that concatenates the ``user_ids`` of rows matching ``condition``, keeping duplicates."""
    return flatten(collect_list(when(F.expr(condition), col("user_ids"))))


def merge_lists(
    user_lists: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Group by ``(bucket, *keys, lane)`` and compute ``aggregates``, by default the distinct ``user_ids``."""
    aggregates = aggregates or {"user_ids": array_distinct(collect_user_ids())}
    grouped = repartition_by_lane(user_lists, keys).groupBy("bucket", *keys, "lane")
    return grouped.agg(*(expr.alias(name) for name, expr in aggregates.items()))
