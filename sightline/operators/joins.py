"""Lookup joins, keyed updates, unions and diffs between tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from sightline.functions.columns import ColumnNames, to_column_names, column
from sightline.operators.grouping import first_per_key, last_per_key
from sightline.operators.skew import (
    join_many_to_one,
    prepare_for_skew_join,
    spread_join,
)


def _key(names: ColumnNames) -> Column:
    """Combine the key columns into a struct for use as a null-safe join key."""
    return struct(
        [
            column(name).alias(f"part{index}")
            for index, name in enumerate(to_column_names(names))
        ]
    )


def _anti_join(
    left_df: DataFrame, left_on: ColumnNames, right_df: DataFrame, right_on: ColumnNames
) -> DataFrame:
    right_keys_df = right_df.select(_key(right_on).alias("_key")).distinct()
    return left_df.join(
        prepare_for_skew_join(right_keys_df), _key(left_on) == col("_key"), "left_anti"
    )


def lookup_join(
    left_df: DataFrame,
    right_df: DataFrame,
    left_on: ColumnNames,
    right_on: ColumnNames | None = None,
) -> DataFrame:
    """Perform a null-safe left outer join. Columns present on both sides keep the left value, even if it is null."""
    right_only_cols = [
        column(name) for name in right_df.columns if name not in left_df.columns
    ]
    lookup_df = right_df.select(
        _key(right_on or left_on).alias("_key"), *right_only_cols
    )
    return spread_join(
        left_df.withColumn("_key", _key(left_on)), lookup_df, "_key", "left"
    ).drop("_key")


def lookup_join_full(
    left_df: DataFrame,
    right_df: DataFrame,
    left_on: ColumnNames,
    right_on: ColumnNames | None = None,
    *,
    first_unmatched_by: ColumnNames | None = None,
) -> DataFrame:
    """Perform a ``lookup_join`` and append the unmatched right rows, which keep their values in shared columns.

    If ``first_unmatched_by`` is set, only the first unmatched row per key is appended. The two parts use
    separate joins because Spark cannot split a skewed key in a full outer join.
    """
    right_on = right_on or left_on
    unmatched_df = _anti_join(right_df, right_on, left_df, left_on)
    if first_unmatched_by:
        unmatched_df = first_per_key(unmatched_df, right_on, first_unmatched_by)
    return lookup_join(left_df, right_df, left_on, right_on).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def fetch_by_ids(df: DataFrame, ids_df: DataFrame, key: ColumnNames) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``ids_df``. Duplicate ids do not duplicate rows."""
    distinct_ids_df = ids_df.select(*map(column, to_column_names(key))).distinct()
    return join_many_to_one(df, distinct_ids_df, key, "left_semi").select(
        *map(column, df.columns)
    )


def bulk_update(
    df: DataFrame,
    updates_df: DataFrame,
    key: ColumnNames,
    fields: Sequence[str],
    order_by: str,
) -> DataFrame:
    """Overwrite ``fields`` in ``df`` with the latest update for each key, including null values.

    No rows are inserted. The added ``updated_by`` column contains the ``order_by`` value of the applied
    update, and is null for rows that were not updated.
    """
    key_cols = to_column_names(key)
    changes_df = updates_df.select(
        *map(column, key_cols),
        column(order_by).alias("updated_by"),
        struct(*map(column, fields)).alias("_new"),
    )
    new_values = col("_new")
    return (
        df.join(last_per_key(changes_df, key_cols, "updated_by"), key_cols, "left")
        .withColumns(
            {
                field: when(new_values.isNull(), column(field)).otherwise(
                    new_values[field]
                )
                for field in fields
            }
        )
        .select(*map(column, df.columns), "updated_by")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def diff_rows(
    desired_df: DataFrame, current_df: DataFrame, on: ColumnNames | None = None
) -> DataFrame:
    """Return the diff from ``current_df`` to ``desired_df``, with ``action`` set to ``create`` or ``delete``.

    Rows are compared with null-safe equality on the ``on`` columns, which default to all columns of
    ``desired_df``. A single match excludes all duplicates on both sides; unmatched duplicates are all kept.
    """
    key_cols = on or desired_df.columns
    to_create_df = _anti_join(desired_df, key_cols, current_df, key_cols).selectExpr(
        "'create' AS action", "*"
    )
    to_delete_df = _anti_join(current_df, key_cols, desired_df, key_cols).selectExpr(
        "'delete' AS action", "*"
    )
    return to_create_df.unionByName(to_delete_df, allowMissingColumns=True)
