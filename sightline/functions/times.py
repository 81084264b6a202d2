"""UTC timestamp arithmetic, parsing and formatting. Results do not depend on the session time zone."""

from __future__ import annotations

import math
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    replace,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import TimestampType

from sightline.functions.columns import column
from sightline.functions.text import is_full_match

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# ISO 8601 formats, e.g. 2024-01-31 and 2024-01-31T09:05:00Z. The calendar has no year 0, so it is rejected.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"


def to_epoch_seconds(dt: datetime) -> int:
    """Convert ``dt`` to whole seconds since the Unix epoch. Naive datetimes are treated as UTC."""
    return math.floor((dt if dt.tzinfo else dt.replace(tzinfo=UTC)).timestamp())


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal, truncated to whole seconds."""
    return timestamp_seconds(lit(to_epoch_seconds(dt)))


def _floor_div(value: Column, divisor: int) -> Column:
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def _epoch_day(timestamp: Column) -> Column:
    return _floor_div(unix_seconds(timestamp), SECONDS_PER_DAY)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(_epoch_day(timestamp).cast("int"))


def next_utc_midnight(timestamp: Column) -> Column:
    """Return the first UTC midnight strictly after ``timestamp``."""
    return timestamp_seconds((_epoch_day(timestamp) + 1) * SECONDS_PER_DAY)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in whole seconds, rounded down."""
    return _floor_div(unix_micros(end) - unix_micros(start), MICROS_PER_SECOND)


def format_timestamp(timestamp: Column) -> Column:
    """``timestamp`` written like ``2024-01-31T09:05:00Z``, fractions dropped."""
    utc_ntz = timestamp_add(
        "SECOND", unix_seconds(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return concat(replace(utc_ntz.cast("string"), lit(" "), lit("T")), lit("Z"))


def parse_timestamp(text: Column) -> Column:
    """Parse the output of ``format_timestamp``. Other formats and invalid timestamps return null."""
    return when(is_full_match(text, TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def format_column_as_string(df: DataFrame, name: str) -> Column:
    """Format a column of ``df`` as a string for extracts and logs, preserving nulls."""
    if isinstance(df.schema[name].dataType, TimestampType):
        return format_timestamp(column(name))
    return column(name).cast("string")


def format_columns_as_strings(df: DataFrame) -> DataFrame:
    """Apply ``format_column_as_string`` to every column of ``df``."""
    return df.select(
        [format_column_as_string(df, name).alias(name) for name in df.columns]
    )
