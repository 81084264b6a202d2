"""Convert a CSV adjacency list into a closure table, closure lists or a fixed-level dimension."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, count_if, get, size, struct

from sightline.errors import DataError, fail_on_rows, require_arguments, require_choice
from sightline.functions.columns import column
from sightline.operators import trees
from sightline.operators.hierarchy import (
    build_hierarchy,
    closure_pairs,
    descendant_lists,
    nodes_on_cycles,
    violations,
)
from sightline.runtime import run_concurrently
from sightline.sources.csv_files import read_csv, write_csv, write_ragged_csv
from sightline.sources.uploads import read_upload
from sightline.storage.files import write_table
from sightline.storage.scratch import materialize, materialize_measured

OUTPUT_FORMATS = ("pairs", "lists", "levels")

_LINE_COLUMN = "_line"


def export_hierarchy(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    reports: str,
    form: str,
    id_column: str = "ID",
    manager_column: str = "MANAGERID",
    position_column: str | None = None,
    fields: Sequence[str] = (),
    file_order: bool = False,
    fail_on_unknown: bool = False,
    strict: bool = False,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Flatten the hierarchy in a CSV file, overwrite ``output`` with the result as CSV, and return the result.

    Args:
        spark: The Spark session.
        source: CSV file with a header. Rows with the same id are merged, keeping all managers and the first
            row's fields.
        output: The output directory.
        reports: The directory for the ``left_out`` table of nodes excluded from ``lists`` or ``levels`` output.
        form: The output format: ``pairs`` for one row per ancestor-descendant pair, including self-pairs;
            ``lists`` for one headerless line per node listing its subtree; ``levels`` for one column per level.
        id_column: The column that identifies a node.
        manager_column: The column that references the node's manager.
        position_column: The position column, if managers are referenced by position rather than by id. A row
            without an id represents a vacant position and uses the position as its id.
        fields: Additional columns to copy to the output.
        file_order: For trees, order a manager's direct reports by file position rather than by id.
        fail_on_unknown: Fail if a referenced manager is not in the file.
        strict: Fail before writing unless there is exactly one root, no cycle and at most one manager per node.
        encoding: The encoding of ``source``.
    """
    require_arguments(source=source, output=output, reports=reports)
    require_choice("form", form, OUTPUT_FORMATS)
    source_rows = read_upload(
        spark, source, encoding=encoding, position_column=_LINE_COLUMN
    )
    if position_column:
        source_rows = source_rows.withColumn(
            id_column, coalesce(column(id_column), column(position_column))
        )
    extra_columns = [
        name
        for name in dict.fromkeys([*fields, position_column])
        if name not in (None, id_column)
    ]
    nodes = _merge_rows_by_id(source_rows, id_column, manager_column, extra_columns)
    hierarchy = build_hierarchy(
        nodes,
        id_column,
        "_managers",
        position_column=position_column,
        fail_on_unknown=fail_on_unknown,
    )
    if strict:
        tree_violations = violations(hierarchy).filter("violation != 'unknown_manager'")
        fail_on_rows(
            tree_violations, "violations keep the hierarchy from being one tree"
        )
        if hierarchy.roots.isEmpty():
            raise DataError("the hierarchy has no root")

    if form == "pairs":
        pairs = closure_pairs(hierarchy, fields)
        write_csv(pairs, output)
        return read_csv(spark, output, schema=pairs.schema)

    write_report = partial(write_table, path=f"{reports}/left_out")
    if form == "levels":
        levels = trees.flatten_levels(hierarchy, fields)
        run_concurrently(
            spark,
            partial(write_csv, levels, output),
            partial(write_report, trees.find_unrooted_nodes(hierarchy)),
        )
        return read_csv(spark, output, schema=levels.schema)

    if hierarchy.has_single_parents:
        lists = trees.closure_lists(
            hierarchy, fields, order_by=_LINE_COLUMN if file_order else None
        )
    else:
        lists = descendant_lists(hierarchy, fields)
    lists = materialize(lists)
    write_lists = partial(
        write_ragged_csv, lists, output, ["node", *fields], "subordinate_ids"
    )
    run_concurrently(
        spark,
        write_lists,
        partial(
            write_report,
            nodes_on_cycles(hierarchy).selectExpr("node", "'on_cycle' AS reason"),
        ),
    )
    return lists


def _merge_rows_by_id(
    rows: DataFrame, id_column: str, manager_column: str, extra_columns: Sequence[str]
) -> DataFrame:
    """Merge rows that share an id.

    ``_managers`` is an array only if some id has multiple managers, because trees are cheaper to process.
    """
    merged = (
        rows.filter(column(id_column).isNotNull())
        .groupBy(column(id_column))
        .agg(
            collect_set(column(manager_column)).alias("_managers"),
            F.min(struct(_LINE_COLUMN, *map(column, extra_columns))).alias("_first"),
        )
        .select(column(id_column), "_managers", "_first.*")
    )
    nodes, metrics = materialize_measured(
        merged, with_several=count_if(size("_managers") > 1)
    )
    return (
        nodes
        if metrics["with_several"]
        else nodes.withColumn("_managers", get("_managers", 0))
    )
