"""Compute order-dependent columns within groups that may be too large for one task.

A window function processes each group in a single task. These operators sort the table globally instead, so a
large group spans many partitions. Each partition is processed independently, then adjusted using one summary
row per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
)

from sightline import runtime
from sightline.functions.columns import ColumnNames, to_column_names, column, quoted
from sightline.operators.grouping import collect_ordered_list
from sightline.operators.skew import join_many_to_one
from sightline.storage.scratch import materialize


def with_sort_key(df: DataFrame, order_by: ColumnNames, output_col: str) -> DataFrame:
    """Add an ID that increases with ``order_by``, consecutive within a partition and with gaps between partitions.

    The IDs are not stable across evaluations, so materialize the result if it is used more than once.
    """
    return df.orderBy(*map(column, to_column_names(order_by))).withColumn(
        output_col, monotonically_increasing_id()
    )


def _sorted_slices(df: DataFrame, keys: list[str], order_by: ColumnNames) -> DataFrame:
    group_sql = f"struct({', '.join(map(quoted, keys))})" if keys else "0"
    ordered = with_sort_key(df, keys + to_column_names(order_by), "_position")
    return materialize(
        ordered.selectExpr("*", "spark_partition_id() AS _slice")
    ).selectExpr("*", f"{group_sql} AS _group")


def _group_slice_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_slice")


def number_rows(
    df: DataFrame, key: ColumnNames, order_by: ColumnNames, output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers per key. With no key columns, the whole table is one group."""
    partitioned = _sorted_slices(df, to_column_names(key), order_by)
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(expr("count(*) AS _rows"), expr("max(_position) + 1 AS _end"))
        .select(
            "_group",
            "_slice",
            (F.sum("_rows").over(_group_slice_window()) - col("_end")).alias("_offset"),
        )
    )
    with_offsets = join_many_to_one(partitioned, offsets, ["_group", "_slice"], "inner")
    return with_offsets.selectExpr(
        *map(quoted, df.columns), f"_position + _offset AS {quoted(output_col)}"
    )


def assign_batches(
    df: DataFrame, key: ColumnNames, order_by: ColumnNames, batch_size: int
) -> DataFrame:
    """Add ``batch_no``, splitting each key's ordered rows into consecutive batches of ``batch_size``."""
    if batch_size < 1:
        raise ValueError(f"the batch size must be positive, not {batch_size}")
    return number_rows(df, key, order_by, "batch_no").withColumn(
        "batch_no", expr(f"batch_no div {batch_size}")
    )


def collect_batches(
    df: DataFrame, key: ColumnNames, value_col: str, batch_size: int
) -> DataFrame:
    """Return one row per key and ``batch_no``, with its values collected in ascending order as ``batch``."""
    batched = assign_batches(df, key, value_col, batch_size).groupBy(
        *map(column, to_column_names(key)), "batch_no"
    )
    return batched.agg(
        collect_ordered_list(column(value_col), value_col).alias("batch")
    )


def has_large_group(df: DataFrame, key: ColumnNames) -> bool:
    """Return whether any key exceeds the per-task row limit."""
    group_sizes = df.groupBy(*map(column, to_column_names(key))).agg(
        expr("count(*) AS _rows")
    )
    return not group_sizes.filter(
        f"_rows > {runtime.rows_per_task(df.sparkSession)}"
    ).isEmpty()


def with_adjacent_row(
    df: DataFrame,
    key: ColumnNames,
    order_by: ColumnNames,
    fields: Sequence[str],
    direction: str,
    *,
    split_groups: bool = True,
) -> DataFrame:
    """Add a struct with the ``fields`` of the adjacent row within each key (lag or lead).

    ``direction`` is ``previous`` or ``next`` and also names the output column, which is null for the key's
    first or last row respectively. With ``split_groups=False`` this uses a plain window, which is cheaper
    when no group is large.
    """
    offset_fn, boundary_agg = {"previous": (lag, max_by), "next": (lead, min_by)}[
        direction
    ]
    row_struct = struct(*map(column, fields))
    if not split_groups:
        window = Window.partitionBy(*map(column, to_column_names(key))).orderBy(
            *map(column, to_column_names(order_by))
        )
        return df.withColumn(direction, offset_fn(row_struct).over(window))

    partitioned = _sorted_slices(df, to_column_names(key), order_by)
    boundary_rows = (
        partitioned.groupBy("_group", "_slice")
        .agg(boundary_agg(row_struct, "_position").alias("_edge"))
        .select(
            "_group",
            "_slice",
            offset_fn("_edge").over(_group_slice_window()).alias("_across"),
        )
        .filter("_across IS NOT NULL")
    )
    adjacent_in_partition = offset_fn(row_struct).over(
        Window.partitionBy("_group", "_slice").orderBy("_position")
    )
    return join_many_to_one(partitioned, boundary_rows, ["_group", "_slice"]).select(
        *map(column, df.columns),
        coalesce(adjacent_in_partition, "_across").alias(direction),
    )


def with_preceding_aggregates(
    df: DataFrame,
    key: str,
    position_col: str,
    **aggregations: tuple[Callable[..., Column], Column],
) -> DataFrame:
    """Add a running aggregate per key for each ``name=(agg_fn, value)``, excluding the current row.

    Rows are ordered by ``position_col``, which must contain unique integers. Each aggregate function must
    be able to merge its own partial results, as ``sum``, ``min`` and ``max`` can.
    """
    partition_id = expr(
        f"{quoted(position_col)} div {runtime.rows_per_task(df.sparkSession)}"
    )
    partitioned = df.withColumns(
        {
            "_slice": partition_id,
            **{name: value for name, (_, value) in aggregations.items()},
        }
    )

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(frame) for name, (agg_fn, _) in aggregations.items()
        }

    # Seed each partition with a row aggregating all earlier partitions. Its position is null, so it sorts first.
    seed_rows = (
        partitioned.groupBy(key, "_slice")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregations.items()))
        .withColumns(aggregate_preceding(Window.partitionBy(key).orderBy("_slice")))
    )
    return (
        partitioned.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            aggregate_preceding(Window.partitionBy(key, "_slice").orderBy(position_col))
        )
        .filter(column(position_col).isNotNull())
        .drop("_slice")
    )
