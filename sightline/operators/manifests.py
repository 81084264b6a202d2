"""Validate string columns and cast them to the types defined in a dataset's manifest.

A manifest is JSON: ``{"columns": [{"source": "Id", "target": "deal_id", "type": "string", "required": true}]}``.
Formats are validated before casting, because a cast would silently trim or round values.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from sightline.errors import require_arguments
from sightline.functions.columns import column
from sightline.functions.text import is_full_match
from sightline.functions.times import DATE_PATTERN, TIMESTAMP_PATTERN

# The regular expression that a raw value must match to be valid for each type.
_TYPE_PATTERNS = {
    "string": "(?s).*",
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?",
    "boolean": "true|false",
    "date": DATE_PATTERN,
    "timestamp": TIMESTAMP_PATTERN,
}


def _get_type_pattern(type_name: str) -> str:
    if decimal_match := re.fullmatch(r"decimal\((\d+), ?(\d+)\)", type_name):
        precision, scale = map(int, decimal_match.groups())
        integer_pattern = f"-?[0-9]{{1,{max(precision - scale, 1)}}}"
        return (
            rf"{integer_pattern}(\.[0-9]{{1,{scale}}})?" if scale else integer_pattern
        )
    if type_name not in _TYPE_PATTERNS:
        raise ValueError(
            f"unknown type {type_name!r}; use decimal(p,s) or one of {', '.join(_TYPE_PATTERNS)}"
        )
    return _TYPE_PATTERNS[type_name]


@dataclass(frozen=True)
class ManifestColumn:
    """The definition of one dataset column.

    Attributes:
        source: The column name in the header of uploaded files.
        target: The column name in the dataset.
        type: ``decimal(p,s)``, ``string``, ``int``, ``bigint``, ``double``, ``boolean``, ``date`` or ``timestamp``.
        required: Whether null and empty values are rejected.
        pattern: An additional regular expression that values must match.
    """

    source: str
    target: str
    type: str
    required: bool = False
    pattern: str | None = None

    def __post_init__(self) -> None:
        _get_type_pattern(self.type)

    def value(self) -> Column:
        """Return the source value cast to the target type, or null if validation or the cast fails."""
        source_col = column(self.source)
        is_valid = is_full_match(source_col, _get_type_pattern(self.type))
        if self.pattern:
            is_valid &= is_full_match(source_col, self.pattern)
        return when(is_valid, source_col.try_cast(self.type))

    def fails(self) -> Column:
        """Return a condition that is true when the source value causes its row to be rejected."""
        source_col = column(self.source)
        return (
            self.value().isNull() | (source_col == "")
            if self.required
            else source_col.isNotNull() & self.value().isNull()
        )


def parse_manifest(manifest_json: str) -> list[ManifestColumn]:
    """Parse a JSON manifest into its column definitions, preserving their order."""
    column_specs = [
        ManifestColumn(**entry)
        for entry in json.loads(manifest_json).get("columns", [])
    ]
    require_arguments(columns=column_specs)
    return column_specs


def convert_rows(
    df: DataFrame, manifest: Sequence[ManifestColumn], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return ``passthrough_cols``, the manifest's typed columns, and ``failed_column``.

    ``failed_column`` is the source name of the first invalid column. When it is set, all typed values are null.
    """
    first_failed_col = coalesce(*(when(spec.fails(), spec.source) for spec in manifest))
    typed_cols = [
        when(col("failed_column").isNull(), spec.value()).alias(spec.target)
        for spec in manifest
    ]
    return df.withColumn("failed_column", first_failed_col).select(
        *passthrough_cols, *typed_cols, "failed_column"
    )
