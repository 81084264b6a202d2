"""Field-level change history and month-end snapshots of records. See ``changes`` for the change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lead,
    lit,
    size,
    sort_array,
    struct,
    trunc,
)

from sightline.functions.columns import column
from sightline.functions.times import format_column_as_string, utc_date
from sightline.operators.changes import (
    latest_versions,
    select_version_fields,
    exclude_deleted,
)
from sightline.operators.grouping import last_per_key
from sightline.operators.ordering import has_large_group, with_adjacent_row


def unpivot_fields(
    df: DataFrame, fields: Sequence[str], passthrough_cols: Sequence[Column | str]
) -> DataFrame:
    """Unpivot to one ``(field, value, *passthrough_cols)`` row per input row and field, with values as strings.

    Nulls and unchanged values are kept. There is no shuffle, so this also works on streaming DataFrames.
    """
    entries = [
        struct(
            lit(name).alias("field"), format_column_as_string(df, name).alias("value")
        )
        for name in fields
    ]
    return df.select(inline(array(entries)), *passthrough_cols)


def build_field_history(versions_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build a history with one row per change in a field's value, including the value's validity period.

    Returns ``(record_id, field, valid_from, valid_to, value, previous_value)``, with values as strings.
    Versions of a record with the same timestamp are deduplicated, keeping the latest delivery. Whole versions
    are compared first, and only the fields that differ produce rows.
    """
    split_groups = has_large_group(versions_df, "record_id")
    states_df = versions_df.select(
        "record_id",
        col("system_modstamp").alias("valid_from"),
        "delivery_id",
        array([format_column_as_string(versions_df, name) for name in fields]).alias(
            "texts"
        ),
    )
    states_df = last_per_key(states_df, ["record_id", "valid_from"], "delivery_id")
    changes_df = (
        with_adjacent_row(
            states_df,
            "record_id",
            "valid_from",
            ["texts"],
            "previous",
            split_groups=split_groups,
        )
        .selectExpr(
            "record_id",
            "valid_from",
            "previous",
            "posexplode(texts) AS (field_no, value)",
        )
        .filter("previous IS NULL OR value IS DISTINCT FROM previous.texts[field_no]")
        .selectExpr(
            "record_id",
            "field_no",
            "valid_from",
            "value",
            "previous.texts[field_no] AS previous_value",
        )
    )
    periods_df = with_adjacent_row(
        changes_df,
        ["record_id", "field_no"],
        "valid_from",
        ["valid_from"],
        "next",
        split_groups=split_groups,
    )
    return periods_df.select(
        "record_id",
        lit(list(fields))[col("field_no")].alias("field"),
        "valid_from",
        col("next.valid_from").alias("valid_to"),
        "value",
        "previous_value",
    )


def month_end_snapshots(versions_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``(month_start, record_id, *fields)`` for each record as of the end of each UTC month with changes.

    A record's latest version in a month is forward-filled until the month of its next change. The window that
    finds that month processes at most one row per month, regardless of how many versions the record has.
    """
    month_col = trunc(utc_date(col("system_modstamp")), "month")
    sorted_months = versions_df.select(sort_array(collect_set(month_col))).scalar()
    month_ends_df = latest_versions(
        select_version_fields(versions_df, fields).withColumn("_month", month_col),
        per=["_month"],
    )
    next_change_index = lead("_from").over(
        Window.partitionBy("record_id").orderBy("_from")
    )
    periods_df = month_ends_df.withColumn(
        "_from", array_position(sorted_months, col("_month")).cast("int")
    ).withColumn(
        "_months", coalesce(next_change_index, size(sorted_months) + 1) - col("_from")
    )
    month_start_col = explode(F.slice(sorted_months, "_from", "_months")).alias(
        "month_start"
    )
    return exclude_deleted(periods_df).select(
        month_start_col, "record_id", *map(column, fields)
    )
