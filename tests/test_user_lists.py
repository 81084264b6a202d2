"""Tests that user lists are merged in a single shuffle with balanced partitions."""

import pytest
from pyspark.sql.functions import explode, sort_array, spark_partition_id

from sightline.operators.user_lists import repartition_by_lane, merge_lists
from sightline.runtime import task_count
from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows,
    physical_plan,
    collect_rows,
    settings,
)

LISTS_PER_TASK = 500


@pytest.fixture
def tasks(spark):
    with settings(
        spark,
        LARGE_SCALE_CONF
        | {"spark.sql.shuffle.partitions": "24", "spark.sightline.rowsPerTask": "50"},
    ):
        yield task_count(spark)


@pytest.mark.parametrize(
    "record", ["id", "if(id % 5 = 0, -1, id)"], ids=["even", "crowded"]
)
def test_repartition_by_lane_balances_partitions(spark, tasks, record):
    lists_df = spark.range(tasks * LISTS_PER_TASK).selectExpr(
        f"{record} AS record", "array('u' || id) AS user_ids"
    )

    sizes = [
        size
        for _, size in collect_rows(
            repartition_by_lane(lists_df, ["record"])
            .groupBy(spark_partition_id())
            .count()
        )
    ]

    assert len(sizes) == tasks and max(sizes) < 1.3 * LISTS_PER_TASK


def test_grouping_by_lane_adds_no_shuffle(spark, tasks):
    lists_df = spark.range(10).selectExpr(
        "id AS record", "array('u' || id) AS user_ids"
    )
    pairs_df = merge_lists(lists_df, ["record"]).withColumn(
        "user_id", explode("user_ids")
    )

    plan = physical_plan(
        pairs_df.groupBy("bucket", "lane", "record", "user_id").count()
    )

    assert plan.count("Exchange") == physical_plan(
        repartition_by_lane(lists_df, ["record"])
    ).count("Exchange")


def test_merge_lists_handles_null_keys_duplicates_and_empty_lists(spark, tasks):
    rows = [
        (None, ["a"]),
        (None, ["b", "a"]),
        ("twice", ["a"]),
        ("twice", ["a"]),
        ("", []),
        ("none", None),
    ]
    lists_df = spark.createDataFrame(rows, "record string, user_ids array<string>")

    merged_df = merge_lists(lists_df, ["record"]).select(
        "record", sort_array("user_ids")
    )

    assert_rows(
        merged_df, [(None, ["a", "b"]), ("twice", ["a"]), ("", []), ("none", [])]
    )
    assert merge_lists(lists_df.limit(0), ["record"]).isEmpty()
