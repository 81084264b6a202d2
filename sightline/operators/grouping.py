"""Aggregate to one row per key. Partial aggregation reduces hot keys in every task before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, expr, max_by, min_by, sort_array, struct

from sightline.functions.columns import ColumnNames, to_column_names, column, quoted


def _struct(names: ColumnNames) -> Column:
    return expr(f"struct({', '.join(map(quoted, to_column_names(names)))})")


def _pick_per_key(
    df: DataFrame,
    key: ColumnNames,
    order_by: ColumnNames,
    agg_func: Callable[..., Column],
) -> DataFrame:
    key_cols = to_column_names(key)
    value_cols = [name for name in df.columns if name not in key_cols]
    deduped_df = df.groupBy(*map(column, key_cols)).agg(
        agg_func(_struct(value_cols), _struct(order_by)).alias("_row")
    )
    return deduped_df.selectExpr(
        *(
            quoted(name) if name in key_cols else f"_row.{quoted(name)}"
            for name in df.columns
        )
    )


def first_per_key(df: DataFrame, key: ColumnNames, order_by: ColumnNames) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by``. Null keys are grouped like any other."""
    return _pick_per_key(df, key, order_by, min_by)


def last_per_key(df: DataFrame, key: ColumnNames, order_by: ColumnNames) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by``. Null keys are grouped like any other."""
    return _pick_per_key(df, key, order_by, max_by)


def first_and_last(
    df: DataFrame, key: ColumnNames, order_by: ColumnNames, fields: Sequence[str]
) -> DataFrame:
    """Return ``first_<field>`` and ``last_<field>`` from each key's first and last rows, plus its ``row_count``."""
    key_cols = to_column_names(key)
    aggregated_df = df.groupBy(*map(column, key_cols)).agg(
        min_by(_struct(fields), _struct(order_by)).alias("_first"),
        max_by(_struct(fields), _struct(order_by)).alias("_last"),
        expr("count(*) AS row_count"),
    )
    field_exprs = [
        f"_{prefix}.{quoted(field)} AS {quoted(f'{prefix}_{field}')}"
        for prefix in ("first", "last")
        for field in fields
    ]
    return aggregated_df.selectExpr(*map(quoted, key_cols), *field_exprs, "row_count")


def collect_ordered_list(value_col: Column, order_by: ColumnNames) -> Column:
    """Aggregate a group's values into an array sorted by ``order_by`` and then by value, keeping duplicates."""
    sort_struct = struct(
        *map(column, to_column_names(order_by)), value_col.alias("_value")
    )
    return sort_array(collect_list(sort_struct)).getField("_value")


def group_rows(
    df: DataFrame,
    key: ColumnNames,
    order_by: ColumnNames,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Collect each key's rows, or only their ``fields``, into a sorted array column named ``rows``.

    Each group becomes a single value, so it must fit in one row. To look up rows by key, use a join instead.
    """
    rows_col = collect_ordered_list(_struct(fields or df.columns), order_by)
    return df.groupBy(*map(column, to_column_names(key))).agg(rows_col.alias("rows"))
