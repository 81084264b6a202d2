"""Helpers for building small inputs and comparing results."""

import csv
import gzip
import io
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from sightline.sources.warehouse import SCHEMAS, table_path


def at(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def collect_rows(df):
    """Collect DataFrame rows as tuples, with arrays and structs as nested tuples and timestamps in UTC."""
    return [_to_hashable(row) for row in df.toArrow().to_pylist()]


def assert_rows(df, expected):
    """Assert that ``df`` contains exactly the ``expected`` rows, in any order."""
    assert Counter(collect_rows(df)) == Counter(map(_to_hashable, expected))


def write_warehouse(folder, **tables):
    """Write a warehouse from lists of dicts. Omitted tables are empty and omitted columns are null."""
    Path(folder).mkdir(exist_ok=True)
    for name in SCHEMAS:
        write_parquet(table_path(folder, name), name, tables.get(name, []))
    return str(folder)


def write_parquet(path, table_name, rows):
    """Write dicts as one Parquet file with the schema of a warehouse table."""
    Path(path).parent.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(DataType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def write_text(path, text, encoding="utf-8"):
    """Write text to a file without newline translation and return the path as a string."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode(encoding))
    return str(path)


def read_csv_files(folder):
    """Read the rows of each CSV part file under ``folder`` without using Spark."""
    contents = []
    for path in sorted(Path(folder).rglob("part-*")):
        with (gzip.open if path.suffix == ".gz" else open)(
            path, "rt", newline="", encoding="utf-8"
        ) as file:
            contents.append(list(csv.reader(file)))
    return contents


def read_csv_rows(folder, header=None):
    """Return the sorted data rows of the CSV files under ``folder``. Each must start with ``header``, if given."""
    rows = []
    for file_rows in read_csv_files(folder):
        if header:
            assert file_rows.pop(0) == header
        rows += file_rows
    return sorted(rows)


def connect_duckdb(warehouse):
    """Open a DuckDB connection with a view for each warehouse table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(warehouse, name)).create_view(name)
    return connection


def assert_matches_sql(df, sql, warehouse):
    """Assert that ``df`` has the same column names, types and rows as ``sql`` run on the warehouse in DuckDB."""
    table = df.toArrow()
    tz_naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    with connect_duckdb(warehouse) as connection:
        connection.from_arrow(table.cast(pa.schema(tz_naive_fields))).create("actual")
        connection.execute(f"CREATE TABLE expected AS {sql}")
        actual = connection.table("actual")
        expected = connection.table("expected")
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        missing = connection.sql(
            "FROM expected EXCEPT ALL FROM actual LIMIT 5"
        ).fetchall()
        unexpected = connection.sql(
            "FROM actual EXCEPT ALL FROM expected LIMIT 5"
        ).fetchall()
    assert not missing and not unexpected, f"missing: {missing}\nsurplus: {unexpected}"


def physical_plan(df):
    """Return the physical plan of ``df`` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop(*_args, **_kwargs):
    """Raise ``Stopped``. Monkeypatch a step with this to simulate the job being killed at that point."""
    raise Stopped


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Force small test tables through the code paths meant for very large and skewed tables.
LARGE_SCALE_CONF = {
    "spark.sightline.broadcastBytes": "-1",
    "spark.sightline.rowsPerTask": "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}
