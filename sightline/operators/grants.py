"""Normalize uploaded grants, which define the label values that each login may access.

Every input format is converted to ``(login, label_name, over_name, to_name, value)``. A null value grants
no access, but records that the login has a filter on the label.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, get, inline, lit, struct

from sightline.errors import fail_on_rows
from sightline.functions.columns import resolve_column

FILTER_KEY = ("login", "label_name", "over_name", "to_name")


@dataclass(frozen=True)
class Label:
    """A label that rows can be filtered on.

    Attributes:
        name: The label's name in the value dictionary.
        column: The name or index of the grants file column that contains the label's values.
        over: The bridge table to filter, if the filter does not apply directly to the fact table.
        to: The target table of the bridge.
    """

    name: str
    column: str | int | None = None
    over: str | None = None
    to: str | None = None


def _label_literals(label: Label) -> list[Column]:
    label_fields = {
        "label_name": label.name,
        "over_name": label.over,
        "to_name": label.to,
    }
    return [
        lit(value).cast("string").alias(name) for name, value in label_fields.items()
    ]


def grants_from_columns(
    df: DataFrame, labels: Sequence[Label], login_column: str | int = 0
) -> DataFrame:
    """Unpivot rows with a login and one column per label into grants. Each value is an independent grant."""
    value_cols = [
        resolve_column(df, label.name if label.column is None else label.column)
        for label in labels
    ]
    grant_structs = [
        struct(*_label_literals(label), value_col.cast("string").alias("value"))
        for label, value_col in zip(labels, value_cols, strict=True)
    ]
    return df.select(
        resolve_column(df, login_column).alias("login"), inline(array(grant_structs))
    )


def grants_from_rows(df: DataFrame, label: Label, login_index: int = 0) -> DataFrame:
    """Build grants for one label from ``cells`` arrays with a login at ``login_index`` and any number of values."""
    if login_index < 0:
        raise ValueError(f"the position of the login cannot be {login_index}")
    value_col = expr(
        f"explode_outer(filter(cells, (cell, place) -> place != {login_index})) AS value"
    )
    return df.select(
        get("cells", login_index).alias("login"), *_label_literals(label), value_col
    )


def grants_from_shorthand(df: DataFrame) -> DataFrame:
    """Build grants from ``cells`` arrays of ``[login, label, *values]``, skipping rows with no login or no label."""
    return df.selectExpr(
        "get(cells, 0) AS login",
        "get(cells, 1) AS label_name",
        "string(NULL) AS over_name",
        "string(NULL) AS to_name",
        "explode_outer(slice(cells, 3, size(cells))) AS value",
    ).filter("login IS NOT NULL AND label_name IS NOT NULL")


def grants_from_definitions(definitions_df: DataFrame) -> DataFrame:
    """Explode full filter definitions, as returned by ``collect_filters``, into grants."""
    return definitions_df.filter("label_name IS NOT NULL").selectExpr(
        *FILTER_KEY, "explode_outer(filter_values) AS value"
    )


def collect_filters(grants_df: DataFrame) -> DataFrame:
    """Return one filter definition per login and label, with its sorted distinct values in ``filter_values``."""
    grouped = grants_df.filter("login IS NOT NULL").groupBy(*FILTER_KEY)
    return grouped.agg(expr("sort_array(collect_set(value)) AS filter_values"))


def filters_by_login(definitions_df: DataFrame) -> DataFrame:
    """Return one row per login, with its definitions in a ``filters`` array sorted by label."""
    definition_expr = "struct(label_name, over_name, to_name, filter_values)"
    return definitions_df.groupBy("login").agg(
        expr(f"sort_array(collect_list({definition_expr})) AS filters")
    )


def find_missing_users(
    df: DataFrame, users_df: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Return the logins in ``df`` that are not in ``users_df``, including null, with a ``grant_rows`` count.

    If ``strict`` is set, raise an error when any are found.
    """
    missing_df = (
        df.groupBy("login")
        .agg(expr("count(*) AS grant_rows"))
        .join(users_df, "login", "left_anti")
    )
    if strict:
        fail_on_rows(
            missing_df.select("login"),
            "logins are neither in the tenant nor in the directory",
        )
    return missing_df


def missing_values(
    grants_df: DataFrame, elements_df: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Return ``(label_name, missing_value, logins)`` for granted values missing from their label's dictionary.

    If ``strict`` is set, raise an error when any are found.
    """
    granted_df = grants_df.filter("login IS NOT NULL AND value IS NOT NULL")
    missing_df = (
        granted_df.groupBy("label_name", col("value").alias("missing_value"))
        .agg(expr("count(DISTINCT login) AS logins"))
        .join(
            elements_df.selectExpr(
                "label_name", "display_value AS missing_value"
            ).distinct(),
            ["label_name", "missing_value"],
            "left_anti",
        )
    )
    if strict:
        fail_on_rows(missing_df.drop("logins"), "granted values have no element")
    return missing_df
