"""Equi-joins that handle skewed join keys.

- ``spread_join``: many-to-many, where a small input can produce most of the output.
- ``join_many_to_one``: many-to-one, against a table that is usually small but whose size Spark cannot estimate.
- ``attach``: many-to-one, against an aggregate that is about as large as the left side.

The first two measure the right side, broadcast it if it is small, and otherwise salt the hot keys. The last
leaves both decisions to adaptive query execution (AQE), like a plain join to a materialized table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    expr,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from sightline import runtime
from sightline.errors import require_choice
from sightline.functions.columns import ColumnNames, all_of, to_column_names, column
from sightline.storage.scratch import materialize_with_size

# Salt at most this many of the hottest keys, to bound the broadcast of their slice counts. Any other key is
# joined unsalted and, given its rank, produces less than 1 / MAX_TILED_KEYS of the output.
MAX_TILED_KEYS = 100_000

_PARTITION_COUNT_UPPER_BOUND = 2**24
_TILE_COLUMNS = ["_left_slice", "_right_slice"]


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for the right side of a join so that AQE can split skewed partitions.

    AQE splits a skewed partition only if both sides come directly from a shuffle, and a side that was
    just grouped by the join key would skip its shuffle. Coalescing to more partitions than exist
    moves no data, but discards the known output partitioning.
    """
    return aggregated_df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Broadcast the right side of a many-to-one join if it is small; otherwise prepare it for a skew join.

    ``size_bytes`` is a measured upper bound on the size of ``df``.
    """
    return (
        broadcast(df)
        if size_bytes <= runtime.broadcast_bytes(df.sparkSession)
        else prepare_for_skew_join(df)
    )


def attach(
    rows: DataFrame, lookup: DataFrame, on: ColumnNames, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to an aggregated ``lookup`` table, which AQE broadcasts if it is small at runtime."""
    return rows.join(prepare_for_skew_join(lookup), to_column_names(on), how)


def repartition_distinct(rows: DataFrame) -> DataFrame:
    """Deduplicate and repartition ``rows`` across all tasks in one shuffle. Assumes no row is heavily duplicated."""
    return rows.repartition(
        runtime.task_count(rows.sparkSession), *map(column, rows.columns)
    ).distinct()


def join_many_to_one(
    rows: DataFrame, lookup: DataFrame, on: ColumnNames, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with one row per key. A small lookup is broadcast to avoid a shuffle."""
    return spread_join(rows, lookup, on, how, left_is_spread=True)


def spread_join(
    left: DataFrame,
    right: DataFrame,
    on: ColumnNames,
    how: str = "inner",
    *,
    right_bytes: int | None = None,
    left_is_spread: bool = False,
) -> DataFrame:
    """Join two DataFrames, balancing the output across tasks regardless of key skew.

    If ``right`` is small, it is broadcast and ``left`` is repartitioned across all tasks. Otherwise each
    hot key is salted into tiles (pairs of a left and a right slice) that are joined independently.

    Args:
        left: The larger side.
        right: The smaller side.
        on: The join key columns.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        right_bytes: An upper bound on the size of ``right``. If omitted, ``right`` is materialized and measured.
        left_is_spread: Whether ``left`` is already balanced across many partitions, which avoids a shuffle.
    """
    require_choice("how", how, ("inner", "left", "left_semi", "left_anti"))
    spark = left.sparkSession
    keys = to_column_names(on)
    if right_bytes is None:
        right, right_bytes = materialize_with_size(right)
    if right_bytes <= runtime.broadcast_bytes(spark):
        balanced_left = (
            left if left_is_spread else left.repartition(runtime.task_count(spark))
        )
        return balanced_left.join(broadcast(right), keys, how)

    # Apply the join's implicit null filters up front so the key counts and the join reuse the same shuffles.
    right = right.filter(_keys_not_null(keys))
    if how in ("inner", "left_semi"):
        left = left.filter(_keys_not_null(keys))
    slice_counts = broadcast(
        _compute_slice_counts(left, right, keys, cut_right=how == "inner")
    )
    salted_left = _tiles(left, keys, slice_counts, own="_left", other="_right")
    salted_right = _tiles(right, keys, slice_counts, own="_right", other="_left")
    return salted_left.join(salted_right.hint("merge"), keys + _TILE_COLUMNS, how).drop(
        *_TILE_COLUMNS
    )


def _keys_not_null(keys: list[str]) -> Column:
    return all_of(column(key).isNotNull() for key in keys)


def _compute_slice_counts(
    left: DataFrame, right: DataFrame, keys: list[str], *, cut_right: bool
) -> DataFrame:
    """Compute the number of slices (salt values) on each side of the join for each hot key.

    Square tiles minimize row replication, but only an inner join can split a left row's matches across tiles.
    """
    key_columns = [column(key) for key in keys]
    sides = left.select(*key_columns, lit(True).alias("_is_left")).union(
        right.select(*key_columns, lit(False))
    )
    tile_count_expr = f"ceil(_left_rows / {runtime.rows_per_task(left.sparkSession)} * greatest(_right_rows, 1))"
    left_slices_expr = (
        "ceil(sqrt(_tiles / greatest(_right_rows, 1) * _left_rows))"
        if cut_right
        else "_left_rows"
    )
    return (
        sides.groupBy(key_columns)
        .agg(
            expr("count_if(_is_left) AS _left_rows"),
            expr("count_if(NOT _is_left) AS _right_rows"),
        )
        .withColumn("_tiles", expr(tile_count_expr))
        .filter("_tiles > 1")
        .orderBy(desc("_tiles"), *key_columns)
        .limit(MAX_TILED_KEYS)
        .withColumn("_left_cuts", expr(f"least(_tiles, {left_slices_expr})"))
        .select(
            *key_columns,
            "_left_cuts",
            expr(f"if({cut_right}, ceil(_tiles / _left_cuts), 1) AS _right_cuts"),
        )
    )


def _tiles(
    df: DataFrame, keys: list[str], slice_counts: DataFrame, *, own: str, other: str
) -> DataFrame:
    """Salt each row into one slice of its own side, and replicate it for every slice of the other side.

    The salt is a hash of the row's content and its input partition id. Unlike a random salt, it is
    deterministic across task retries, and it still separates duplicate rows from different partitions.
    Rows with a null key never match, so they can go to any partition.
    """
    hashable_columns = [
        column(name) for name, dtype in df.dtypes if "map<" not in dtype
    ]
    salt = xxhash64(*hashable_columns, spark_partition_id())
    own_slice = when(
        _keys_not_null(keys), pmod(salt, expr(f"coalesce({own}_cuts, 1)"))
    ).otherwise(salt)
    return (
        df.join(slice_counts, keys, "left")
        .withColumn(f"{own}_slice", own_slice)
        .withColumn(
            f"{other}_slice",
            expr(f"explode(sequence(0L, coalesce({other}_cuts, 1) - 1))"),
        )
        .drop("_left_cuts", "_right_cuts")
        .repartition(
            runtime.task_count(df.sparkSession), *map(column, keys), *_TILE_COLUMNS
        )
    )
