"""Convert between a CSV record (RFC 4180) and an array of cells, for any number of columns.

Unlike Spark's CSV functions, these expressions do not require a fixed column count or silently repair
malformed quoting. An unquoted empty cell is null, a quoted one is an empty string, and nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from sightline.functions.text import is_full_match

# Possessive quantifiers keep matching linear and avoid stack overflows on long records.
_UNCLOSED_CELL_PATTERN = r'"(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?>{_UNCLOSED_CELL_PATTERN}"|[^",\r\n]*+)'


def is_well_formed(record: Column) -> Column:
    """Check whether every cell is either fully quoted, with inner quotes doubled, or free of quotes, CR and LF."""
    has_line_break = record.contains("\r") | record.contains("\n")
    return when(
        record.contains('"'),
        is_full_match(record, rf"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"),
    ).otherwise(~has_line_break)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether ``text`` is a prefix of a well-formed record and ends inside a quoted cell."""
    return is_full_match(text, rf"(?:{_CELL_PATTERN},)*+{_UNCLOSED_CELL_PATTERN}")


def unquote(cell: Column) -> Column:
    """Unquote and unescape a cell from ``split_raw_cells``. An unquoted empty cell becomes null."""
    content = cell.substr(lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(content, lit('""'), lit('"'))).when(
        cell != "", cell
    )


def split_raw_cells(record: Column) -> Column:
    """Split a well-formed record into raw cells, preserving quotes."""
    matched_cells = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_CELL_PATTERN}),")
    )
    return when(record.contains('"'), matched_cells).otherwise(split(record, ","))


def split_cells(record: Column) -> Column:
    """Split a well-formed record into unquoted cell values."""
    return transform(split_raw_cells(record), unquote)


def _quote(cell: Column) -> Column:
    quoted_cell = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
    return (
        when(cell.isNull(), "")
        .when(cell.rlike(r'\A\z|[",\r\n]'), quoted_cell)
        .otherwise(cell)
    )


def join_cells(cells: Column) -> Column:
    """Serialize ``cells`` as a CSV record, quoting only where needed."""
    return array_join(transform(cells, _quote), ",")
