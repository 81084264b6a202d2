"""Exceptions and validation helpers for input data and job arguments."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

MAX_ERROR_EXAMPLES = 10


class DataError(ValueError):
    """Raised when the input data fails a validation check requested by the caller."""


def fail_on_rows(invalid_df: DataFrame, description: str) -> None:
    """Raise a ``DataError`` with the row count and a few examples if ``invalid_df`` is not empty."""
    count = invalid_df.count()
    if count:
        examples = invalid_df.orderBy(*invalid_df.columns).take(MAX_ERROR_EXAMPLES)
        formatted_examples = ", ".join(
            repr(row[0] if len(row) == 1 else tuple(row)) for row in examples
        )
        raise DataError(
            f"{count} {description}: {formatted_examples}{', ...' if count > len(examples) else ''}"
        )


def require_arguments(**arguments: object) -> None:
    """Raise a ``ValueError`` naming the arguments that are missing or empty."""
    missing = [name for name, value in arguments.items() if not value]
    if missing:
        raise ValueError(f"{' and '.join(missing)} must not be empty")


def require_choice(name: str, value: object, choices: Iterable[str]) -> None:
    """Raise a ``ValueError`` unless ``value`` is one of ``choices``."""
    choices = list(choices)
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, not {value!r}")
