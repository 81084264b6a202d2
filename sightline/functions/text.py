"""Null-safe string predicates. They never return null, and do not trim or case-fold their input."""

from __future__ import annotations

from pyspark.sql import Column

# A login must look like an email address.
LOGIN_PATTERN = r"[^@\s]+@[^@\s]+\.[^@\s]+"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``. Unlike ``$``, this does not ignore a trailing line break."""
    return text.isNotNull() & text.rlike(rf"\A(?:{pattern})\z")


def is_blank(value: Column) -> Column:
    """Check whether ``value`` is null, empty or only ASCII whitespace."""
    return value.isNull() | ~value.cast("string").rlike(r"\S")


def is_true(flag: Column) -> Column:
    """Check whether ``flag`` is boolean true or the exact string ``true``. ``TRUE`` and ``1`` do not match."""
    return flag.cast("string").eqNullSafe("true")


def is_valid_login(login: Column) -> Column:
    """Check whether ``login`` is formatted as an email address."""
    return is_full_match(login, LOGIN_PATTERN)
