"""Helpers to reference, filter on and aggregate columns whose names come from the caller or a file header."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import AtomicType, BinaryType, StringType

ColumnNames = str | Sequence[str]

_BYTES_PER_FIELD = 12


def to_column_names(names: ColumnNames) -> list[str]:
    """Normalize a column name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return a column reference, treating ``name`` as a literal identifier."""
    return col(quoted(name))


def resolve_column(df: DataFrame, name_or_position: str | int) -> Column:
    """Resolve a column of ``df`` by name or zero-based position."""
    is_position = isinstance(name_or_position, int)
    return column(df.columns[name_or_position] if is_position else name_or_position)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; false if there are none."""
    return reduce(or_, conditions, lit(False))


def estimate_total_bytes(df: DataFrame, predicate: str = "true") -> Column:
    """Return an aggregate that estimates the uncompressed in-memory size of the rows matching ``predicate``."""
    size_exprs = [f"{_BYTES_PER_FIELD * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"coalesce(octet_length(to_json({quoted(field.name)})), 0)"
            )
    return expr(f"coalesce(sum(if({predicate}, {' + '.join(size_exprs)}, 0)), 0)")


def total_amount(amount_column: str) -> Column:
    """Return an aggregate for the exact sum of a monetary column's non-null values, or 0 if there are none."""
    return expr(f"cast(coalesce(sum({quoted(amount_column)}), 0) AS decimal(24, 2))")
