"""CSV readers and writers that preserve every character and distinguish nulls from empty strings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, coalesce, concat
from pyspark.sql.types import StringType, StructType

from sightline.functions.cells import join_cells
from sightline.functions.columns import any_of, column
from sightline.functions.times import format_column_as_string
from sightline.runtime import run_concurrently
from sightline.storage import files

# Spark also reads a quoted empty string as null unless nullValue is set to something else.
_NULL_SENTINEL = "\x00null\x00"


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    *,
    encoding: str = "UTF-8",
    header: bool = True,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read CSV files produced by this module's writers. Without a ``schema``, all columns are strings.

    Spark reads each file in one task, which suits files written by one task. A header mismatch fails
    the read. For external files, use ``uploads.read_upload``, which validates and splits them.
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=header,
        encoding=encoding,
        multiLine=True,
        escape='"',
        # The default is NUL, which would strip NUL characters from quoted values.
        charToEscapeQuoteEscaping='"',
        nullValue=_NULL_SENTINEL,
        enforceSchema=False,
        unescapedQuoteHandling="RAISE_ERROR",
        # The line separator is detected from the first line break, which may be inside a value if there is no header.
        lineSep=None if header else "\n",
    )


def csv_writer(
    rows: DataFrame, *, header: bool = True, quote_all: bool = False
) -> DataFrameWriter:
    """Return an RFC 4180 CSV writer. With ``quote_all``, nulls are written as empty strings."""
    return rows.write.format("csv").options(
        header=header,
        quoteAll=quote_all,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_csv(
    rows: DataFrame, path: str, *, encoding: str = "UTF-8", compression: str = "none"
) -> None:
    """Write a directory of CSV files, each with a header, overwriting any existing output."""
    files.check_replaceable(rows.sparkSession, path)
    csv_writer(rows).options(encoding=encoding, compression=compression).save(
        path, mode="overwrite"
    )


def write_split_by_encoding(rows: DataFrame, folder: str) -> dict[str, str]:
    """Write rows as ISO-8859-1 where possible and as UTF-8 otherwise, and return the path for each encoding.

    Writing everything as ISO-8859-1 would silently replace unsupported characters with question marks.
    """
    string_columns = [
        column(field.name)
        for field in rows.schema
        if isinstance(field.dataType, StringType)
    ]
    needs_unicode = any_of(
        col.isNotNull() & col.rlike(r"[^\x00-\xFF]") for col in string_columns
    )
    dfs_by_encoding = {
        "ISO-8859-1": rows.filter(~needs_unicode),
        "UTF-8": rows.filter(needs_unicode),
    }
    paths = {encoding: f"{folder}/{encoding}" for encoding in dfs_by_encoding}
    writes = [
        partial(write_csv, df, paths[encoding], encoding=encoding)
        for encoding, df in dfs_by_encoding.items()
    ]
    run_concurrently(rows.sparkSession, *writes)
    return paths


def write_ragged_csv(
    rows: DataFrame, path: str, fixed: Sequence[str], values: str
) -> None:
    """Write variable-length CSV rows with no header: the ``fixed`` columns, then each element of ``values``."""
    files.check_replaceable(rows.sparkSession, path)
    cells = concat(
        array([format_column_as_string(rows, name) for name in fixed]),
        coalesce(column(values).cast("array<string>"), array()),
    )
    rows.select(join_cells(cells)).write.mode("overwrite").text(path)
