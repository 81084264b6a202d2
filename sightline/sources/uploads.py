"""Readers for uploaded CSV files, which may have ragged rows, inconsistent headers and malformed lines.

Uploads are represented as a *lines* DataFrame, ``(line_id, file_name, line_text)``, with one row per raw CSV record
and IDs that increase in upload order. Lines are read from a staging table or directly from the files.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    get,
    left,
    length,
    lit,
    octet_length,
    replace,
    struct,
    to_json,
    transform,
    when,
)

from sightline.errors import DataError, fail_on_rows, require_choice
from sightline.functions.cells import (
    ends_inside_quotes,
    is_well_formed,
    split_raw_cells,
    split_cells,
    unquote,
)
from sightline.functions.columns import estimate_total_bytes
from sightline.operators.grouping import collect_ordered_list
from sightline.operators.ordering import with_preceding_aggregates, with_sort_key
from sightline.operators.skew import join_many_to_one, spread_join
from sightline.sources.warehouse import SCHEMAS
from sightline.storage.scratch import materialize, materialize_measured, release


def read_upload(
    spark: SparkSession,
    path: str,
    *,
    encoding: str = "UTF-8",
    position_column: str | None = None,
) -> DataFrame:
    """Read CSV files that share a header into string columns. Files of any size use the same parallel read.

    Lines end with LF or CRLF, quoted cells are preserved exactly, and empty lines are skipped. Missing cells are
    null and extra cells are ignored. Empty or duplicate header cells are named ``_c<position>``.
    ``position_column`` names an optional extra column that sorts the rows by file name and position in the file.

    Raises:
        DataError: The headers differ or are missing, or a line is not RFC 4180 CSV in the given ``encoding``.
    """
    fragments, fragment_metrics = materialize_measured(
        _read_line_fragments(spark, path, encoding),
        odd=F.sum("odd"),
        opening=count_if("opens"),
        closing=count_if((col("odd") == 1) & _closes_quoted_cell()),
        last_block=F.max("block"),
    )
    if fragment_metrics["odd"]:
        if fragment_metrics["odd"] % 2 or fragment_metrics["odd"] > 2 * min(
            fragment_metrics["opening"], fragment_metrics["closing"]
        ):
            raise DataError(f"lines are not CSV: the quotes in {path} do not pair up")
        records = _merge_by_quote_parity(
            fragments, is_split=fragment_metrics["last_block"] > 0
        )
        lines, line_metrics = materialize_measured(
            _records_to_lines(records, "leads"), bad=count_if(_is_malformed())
        )
        release(fragments)
        candidate_lines = lines if line_metrics["bad"] else lines.filter("leads")
    else:
        lines = candidate_lines = _records_to_lines(
            fragments.withColumn("line_id", struct("block", "row"))
        )

    column_names, data_lines = _validate_and_split_header(lines, candidate_lines, path)
    cells = [
        unquote(get("cells", index)).alias(name)
        for index, name in enumerate(column_names)
    ]
    position = (
        [struct("file_name", "line_id").alias(position_column)]
        if position_column
        else []
    )
    return data_lines.withColumn("cells", split_raw_cells(col("line_text"))).select(
        *cells, *position
    )


def _merge_by_quote_parity(fragments: DataFrame, *, is_split: bool) -> DataFrame:
    """Merge the fragments of fully well-formed files into records, shuffling the text only once.

    In a well-formed file, a multiline record spans from one ``odd`` fragment to the next. Any other file yields a
    malformed record. ``leads`` flags records that contain the first non-empty line of a block, which includes every
    header. ``is_split`` indicates whether any file has multiple blocks.
    """
    if is_split:
        # Add a row per block with the cumulative count of preceding blocks. Its row number is null, so it sorts first.
        block_counts = fragments.groupBy("file_name", "block").agg(
            F.sum("odd").alias("odd")
        )
        preceding_count = F.sum("odd").over(
            Window.partitionBy("file_name").orderBy("block")
        ) - col("odd")
        fragments = fragments.unionByName(
            block_counts.withColumn("odd", preceding_count), allowMissingColumns=True
        )
    running_window = Window.partitionBy("file_name", "block").orderBy("row")
    has_text = col("text").isNotNull() & ~col("text").isin("", "\r")
    annotated = fragments.withColumns(
        {
            "before": F.sum("odd").over(running_window) - col("odd"),
            "leads": has_text & (count_if(has_text).over(running_window) == 1),
            "line_id": struct("block", "row"),
        }
    ).filter("row IS NOT NULL")
    is_single_line = expr("text IS NULL OR odd = 0 AND before % 2 = 0")
    # Route single-line `leads` records with the multiline ones, so the header scan can skip all other output files.
    is_passthrough = is_single_line & ~col("leads")
    record_key = expr("before div 2 AS number"), when(
        is_single_line, col("line_id")
    ).alias("alone")
    text = array_join(collect_ordered_list(col("text"), "line_id"), "\n")
    merged = (
        annotated.filter(~is_passthrough)
        .groupBy("file_name", *record_key)
        .agg(
            F.min("line_id").alias("line_id"),
            text.alias("text"),
            bool_or("leads").alias("leads"),
        )
        .drop("number", "alone")
    )
    return annotated.filter(is_passthrough).select(merged.columns).union(merged)


def _is_malformed() -> Column:
    return ~is_well_formed(col("line_text")).eqNullSafe(True)


def _validate_and_split_header(
    lines: DataFrame, candidate_lines: DataFrame, path: str
) -> tuple[list[str], DataFrame]:
    """Validate the lines and return the column names and the data lines.

    ``candidate_lines`` is a subset of ``lines`` that contains every header and every malformed line.
    """
    is_malformed = _is_malformed()
    file_summaries = (
        candidate_lines.filter("line_text IS DISTINCT FROM ''")
        .groupBy("file_name")
        .agg(
            expr("min(line_id) AS header_id"),
            to_json(split_cells(expr("min_by(line_text, line_id)"))).alias("header"),
            count_if(is_malformed).alias("bad_lines"),
        )
    )
    file_summaries, metrics = materialize_measured(
        file_summaries,
        bad=F.sum("bad_lines"),
        least=F.min("header"),
        greatest=F.max("header"),
        size=estimate_total_bytes(file_summaries),
    )
    if metrics["bad"]:
        fail_on_rows(
            lines.filter(is_malformed).select("file_name"), "lines are not CSV"
        )
    if metrics["least"] is None:
        raise DataError(f"{path} has no header")
    if metrics["least"] != metrics["greatest"]:
        raise DataError(
            f"the files at {path} have different headers: {metrics['least']} and {metrics['greatest']}"
        )
    cells = json.loads(metrics["least"])
    column_names = [
        cell if cell and cell not in cells[:index] else f"_c{index}"
        for index, cell in enumerate(cells)
    ]
    headers = file_summaries.select("file_name", "header_id")
    joined = spread_join(
        lines, headers, "file_name", right_bytes=metrics["size"], left_is_spread=True
    )
    return column_names, joined.filter("line_text != '' AND line_id != header_id")


def read_lines(
    spark: SparkSession, path: str, folder: str | None = None, encoding: str = "UTF-8"
) -> DataFrame:
    """Read the lines for ``folder`` from the staging table at ``path``, or from CSV files if ``folder`` is None."""
    if folder is None:
        return read_file_lines(spark, path, encoding)
    return (
        spark.read.schema(SCHEMAS["staged_lines"])
        .parquet(path)
        .filter(col("folder") == folder)
    )


def read_file_lines(
    spark: SparkSession, path: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read lines from UTF-8 or ISO-8859-1 files, with IDs ordered by file name and position in the file.

    Large files are read in parallel, even though quoted cells may contain line breaks. An unterminated
    quote makes only its own line malformed and does not consume subsequent lines. Bytes that are
    invalid in the encoding raise an error.
    """
    fragments, metrics = materialize_measured(
        _numbered(_read_line_fragments(spark, path, encoding)),
        open_cells=count_if("opens"),
        unreadable=expr("count_if(text IS NULL)"),
    )
    if metrics["unreadable"]:
        fail_on_rows(
            fragments.filter("text IS NULL").select("file_name"),
            f"lines are not {encoding}",
        )
    return _records_to_lines(
        _merge_multiline_records(fragments) if metrics["open_cells"] else fragments
    )


def _read_line_fragments(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Split files on line feeds and return each fragment's position and ``text`` (null if it cannot be decoded).

    ``odd`` is 1 if the fragment has an odd number of quotes, else 0. ``opens`` is true if it leaves a quoted cell open.
    """
    require_choice("encoding", encoding.upper(), ("UTF-8", "ISO-8859-1"))
    text = (
        "try_validate_utf8(value)"
        if encoding.upper() == "UTF-8"
        else "decode(binary(value), 'ISO-8859-1')"
    )
    fragments = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS row",
        f"{text} AS text",
    )
    quote_count = octet_length("text") - octet_length(replace("text", lit('"')))
    fragments = fragments.withColumn(
        "odd", coalesce(quote_count % 2, lit(0)).cast("bigint")
    )
    return fragments.withColumn(
        "opens", (col("odd") == 1) & ends_inside_quotes(col("text"))
    )


def _numbered(fragments: DataFrame) -> DataFrame:
    return with_sort_key(fragments, ["file_name", "block", "row"], "line_id").drop(
        "block", "row", "odd"
    )


def _records_to_lines(records: DataFrame, *extra_cols: str) -> DataFrame:
    return records.select(
        "line_id",
        "file_name",
        _strip_trailing_cr(col("text")).alias("line_text"),
        *extra_cols,
    )


def _strip_trailing_cr(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _closes_quoted_cell() -> Column:
    return is_well_formed(_strip_trailing_cr(concat(lit('"'), "text")))


def _merge_multiline_records(fragments: DataFrame) -> DataFrame:
    """Reassemble records split by line breaks inside quoted cells, tolerating malformed lines.

    For most fragments, the text alone determines whether they end inside quotes. The rest either preserve or
    toggle the incoming quote state, so the state is derived from the toggle count since the last unambiguous fragment.
    """
    fragments = fragments.withColumns(
        {
            "stays": ends_inside_quotes(concat(lit('"'), "text")),
            "closes": _closes_quoted_cell(),
        }
    )
    fragments = with_preceding_aggregates(
        fragments,
        "file_name",
        "line_id",
        flips=(F.sum, expr("bigint(opens)")),
        opened_at=(F.max, expr("if(opens, line_id, NULL)")),
    )
    is_unambiguous = "NOT stays AND NOT (opens AND closes)"
    fragments = with_preceding_aggregates(
        materialize(fragments),
        "file_name",
        "line_id",
        settled=(F.max, expr(f"if({is_unambiguous}, flips, NULL)")),
    )
    is_continuation = "(stays OR closes) AND (flips - coalesce(settled, 0)) % 2 = 1"
    fragments = materialize(
        fragments.selectExpr(
            "line_id",
            "file_name",
            "text",
            "closes",
            f"if({is_continuation}, opened_at, line_id) AS start",
        )
    )
    complete_records = fragments.filter("closes AND start != line_id").selectExpr(
        "start", "start AS record_id"
    )
    return (
        fragments.join(complete_records, "start", "left")
        .groupBy("file_name", expr("coalesce(record_id, line_id) AS record_id"))
        .agg(
            array_join(collect_ordered_list(col("text"), "line_id"), "\n").alias("text")
        )
        .withColumnRenamed("record_id", "line_id")
    )


def _filter_valid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((col("line_text") != "") & is_well_formed(col("line_text")))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return non-empty lines that are not valid CSV. The parsers below skip these, as well as null and empty lines."""
    return lines.filter((col("line_text") != "") & ~is_well_formed(col("line_text")))


def with_cells(lines: DataFrame) -> DataFrame:
    """Return the valid lines with a parsed ``cells`` array column."""
    return _filter_valid_lines(lines).withColumn("cells", split_cells(col("line_text")))


def parse_headerless_rows(lines: DataFrame) -> DataFrame:
    """Parse headerless lines into ``line_key`` (first cell), ``cell_values`` (other non-null cells) and ``width``."""
    return with_cells(lines).selectExpr(
        "* EXCEPT (cells)",
        "cells[0] AS line_key",
        "array_compact(slice(cells, 2, size(cells))) AS cell_values",
        "size(cells) AS width",
    )


def parse_rows_with_header(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the data lines with ``columns`` added, resolving their positions from each file's own header.

    A file's first valid line is its header. Duplicate names resolve to the first occurrence. Missing cells and
    columns are null, and extra ones are ignored.
    """
    header = split_cells(expr("min_by(line_text, line_id)"))
    indices = transform(
        lit(list(columns)), lambda name: array_position("_header", name).cast("int") - 1
    )
    headers = (
        _filter_valid_lines(lines)
        .groupBy("file_name")
        .agg(expr("min(line_id) AS _header_id"), header.alias("_header"))
        .select("file_name", "_header_id", indices.alias("_places"))
    )
    data_lines = join_many_to_one(
        with_cells(lines), headers, "file_name", "inner"
    ).filter("line_id != _header_id")
    cells = [
        expr(f"get(cells, _places[{index}])").alias(name)
        for index, name in enumerate(columns)
    ]
    return data_lines.select(*lines.columns, *cells)
