"""Run a predefined query by name from the command line."""

from __future__ import annotations

import importlib

from pyspark.sql import DataFrame, SparkSession

from sightline.errors import require_arguments, require_choice
from sightline.storage.files import write_table

MODULES = (
    "changes",
    "files",
    "filters",
    "hierarchy",
    "lookups",
    "membership",
    "visibility",
)


def run_query(
    spark: SparkSession, *, query: str, warehouse: str, output: str
) -> DataFrame:
    """Run a predefined query, such as ``visibility.sharing_model_audit``, and write the result as Parquet."""
    require_arguments(warehouse=warehouse, output=output)
    module_name, _, query_name = query.partition(".")
    require_choice("the query's module", module_name, MODULES)
    module = importlib.import_module(f"{__package__}.{module_name}")
    require_choice("the query", query_name, module.__all__)
    return write_table(getattr(module, query_name)(spark, warehouse), output)
