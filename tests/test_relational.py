"""Tests for the join, grouping and ordering operators, including skew handling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand, spark_partition_id

from sightline.operators import grouping, joins, ordering
from sightline.operators.skew import attach, spread_join
from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows,
    physical_plan,
    collect_rows,
    settings,
)

LOOKUP_ROWS = [
    ("a", "L1", 1),
    ("a", "L1", 2),
    ("b", None, 3),
    (None, "L3", 4),
    ("c", "L4", None),
]


@pytest.fixture
def left(spark):
    return spark.createDataFrame(
        [("a", "L1"), ("b", None), (None, "L3"), ("c", "L4")], "k string, v string"
    )


@pytest.fixture
def right(spark):
    rows = [
        ("a", "R1", 1),
        ("a", None, 2),
        ("b", "R3", 3),
        (None, "R4", 4),
        ("z", "R5", 5),
        ("z", "R6", 6),
    ]
    return spark.createDataFrame(rows, "k string, v string, w int")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame (300 rows, two thirds with a null key) and its values grouped by key."""
    rows = [(None if n % 3 else n % 7, n) for n in range(300)]
    groups = {key: [n for row_key, n in rows if row_key == key] for key, _ in rows}
    return spark.createDataFrame(rows, "k int, n bigint"), groups


def max_partition_fraction(df):
    partition_sizes = Counter(collect_rows(df.select(spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_lookup_join_is_null_safe_and_keeps_left_value(left, right):
    assert_rows(joins.lookup_join(left, right, "k"), LOOKUP_ROWS)


def test_lookup_join_on_composite_key_with_special_characters_in_names(spark):
    left_df = spark.createDataFrame([(1, None), (1, 2)], "`a.b` int, `c d` int")
    lookup_df = spark.createDataFrame(
        [(1, None, "found")], "x bigint, `y``` int, note string"
    )

    assert_rows(
        joins.lookup_join(left_df, lookup_df, ["a.b", "c d"], ["x", "y`"]).drop(
            "x", "y`"
        ),
        [(1, None, "found"), (1, 2, None)],
    )


def test_lookup_join_full_adds_all_or_first_unmatched_rows(left, right):
    assert_rows(
        joins.lookup_join_full(left, right, "k"),
        [*LOOKUP_ROWS, ("z", "R5", 5), ("z", "R6", 6)],
    )
    assert_rows(
        joins.lookup_join_full(left, right, "k", first_unmatched_by="w"),
        [*LOOKUP_ROWS, ("z", "R5", 5)],
    )


def test_bulk_update_applies_latest_update_even_if_null_and_never_inserts(left, right):
    updated_df = joins.bulk_update(left, right, "k", ["v"], "w")

    assert_rows(
        updated_df,
        [("a", None, 2), ("b", "R3", 3), (None, "L3", None), ("c", "L4", None)],
    )


def test_diff_rows_excludes_all_duplicates_of_matched_row(spark):
    desired_df = spark.createDataFrame(
        [("x",), ("x",), ("y",), ("y",), (None,)], "v string"
    )
    current_df = spark.createDataFrame([("y",), ("z",), (None,)], "v string")

    assert_rows(
        joins.diff_rows(desired_df, current_df),
        [("create", "x"), ("create", "x"), ("delete", "z")],
    )


def test_first_and_last_per_key_keep_whole_rows(right):
    duplicate_keys_df = right.filter("k IN ('a', 'z')")

    assert_rows(
        grouping.first_per_key(duplicate_keys_df, "k", "w"),
        [("a", "R1", 1), ("z", "R5", 5)],
    )
    assert_rows(
        grouping.last_per_key(duplicate_keys_df, "k", "w"),
        [("a", None, 2), ("z", "R6", 6)],
    )


def test_group_rows_preserves_order_and_null_key(right):
    grouped_df = grouping.group_rows(right.filter("w IN (1, 2, 4)"), "k", "w", ["v"])

    assert_rows(grouped_df, [("a", [("R1",), (None,)]), (None, [("R4",)])])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "hot_key", ["0", "-1", "NULL"], ids=["matched", "unmatched", "null"]
)
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, how, hot_key):
    left_df = spark.range(900).selectExpr(
        f"if(id % 3 = 0, id, {hot_key}) AS k", "id AS a"
    )
    right_df = spark.range(900).selectExpr("nullif(id div 2, 3) AS k", "id AS b")

    with settings(spark, LARGE_SCALE_CONF):
        joined_df = spread_join(left_df, right_df, "k", how)

        assert_rows(joined_df, collect_rows(left_df.join(right_df, "k", how)))
        assert max_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10000000"])
def test_spread_join_matches_plain_join_and_distributes_duplicate_rows(
    spark, broadcast_bytes
):
    left_df = spark.range(600, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS k", "id % 3 AS a"
    )
    right_df = spark.range(300).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS k", "id AS b"
    )
    conf = {
        "spark.sightline.broadcastBytes": broadcast_bytes,
        "spark.sightline.rowsPerTask": "100",
    }

    with settings(spark, conf):
        joined_df = spread_join(left_df, right_df, "k")

        assert_rows(joined_df, collect_rows(left_df.join(right_df, "k")))
        assert max_partition_fraction(joined_df) < 0.3


def test_attach_allows_aqe_skew_join(spark):
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 10 < 9, 0, id) AS k", "md5(string(id)) AS text"
    )
    lookup_df = spark.range(100).groupBy(col("id").alias("k")).agg(rand().alias("r"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }

    with settings(spark, skew_join_conf):
        joined_df = attach(df, lookup_df, "k")

        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in physical_plan(joined_df)


def test_rows_are_numbered_across_partitions(spark, lopsided):
    df, groups = lopsided

    with settings(spark, LARGE_SCALE_CONF):
        numbered_df = ordering.number_rows(df, "k", "n", "number")
        batched_df = ordering.assign_batches(df.drop("k"), [], "n", 200)

        assert_rows(
            numbered_df,
            [
                (key, n, i)
                for key, values in groups.items()
                for i, n in enumerate(values)
            ],
        )
        assert_rows(batched_df, [(n, n // 200) for n in range(300)])


@pytest.mark.parametrize("side", ["previous", "next"])
def test_adjacent_rows_are_found_across_partitions(spark, lopsided, side):
    df, groups = lopsided
    expected = []
    for key, values in groups.items():
        ordered = values if side == "previous" else values[::-1]
        expected += [
            (key, n, (ordered[i - 1],) if i else None) for i, n in enumerate(ordered)
        ]

    with settings(spark, LARGE_SCALE_CONF):
        assert ordering.has_large_group(df, "k")
        assert_rows(ordering.with_adjacent_row(df, "k", "n", ["n"], side), expected)
        assert_rows(
            ordering.with_adjacent_row(df, "k", "n", ["n"], side, split_groups=False),
            expected,
        )


def test_preceding_aggregates_accumulate_across_partitions(spark, lopsided):
    df, groups = lopsided

    with settings(spark, LARGE_SCALE_CONF):
        totals_df = ordering.with_preceding_aggregates(
            df, "k", "n", total=(F.sum, col("n"))
        )

        assert_rows(
            totals_df,
            [
                (key, n, sum(values[:i]) if i else None)
                for key, values in groups.items()
                for i, n in enumerate(values)
            ],
        )
