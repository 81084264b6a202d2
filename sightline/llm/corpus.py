"""Corpus table schemas, document keys, and helpers for joining results back to documents."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    nullif,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from sightline.functions.columns import column
from sightline.operators.skew import attach, join_many_to_one
from sightline.sources.warehouse import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# A word is a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Non-null composite key that identifies a document and defines the corpus sort order.
DOC_KEY = ["doc", "version"]
DOC_KEY_SCHEMA = "doc bigint, version bigint"
_NULL_ID_SENTINEL = 2**63 - 1

_COMPACT_STORAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read a table defined in ``TABLE_SCHEMAS`` from a directory of Parquet tables."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(directory, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def doc_key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns for a corpus row: its id and a hash of its text."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL))
    return [doc_id.alias("doc"), xxhash64(text_or_empty()).alias("version")]


def restore_doc_id(col_name: str = "doc") -> Column:
    """Recover ``doc_id`` from the first ``DOC_KEY`` column, mapping the sentinel back to null."""
    return nullif(col(col_name), lit(_NULL_ID_SENTINEL))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and ``text`` for each row."""
    return docs.select(*doc_key_columns(), text_or_empty().alias("text"))


def pack_row(docs: DataFrame) -> Column:
    """Pack all columns of ``docs`` into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct(*map(column, docs.columns)).alias("row")


def join_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join ``docs``, packed as a ``row`` struct, to ``results``, which must be unique on ``DOC_KEY``."""
    return join_many_to_one(
        docs.select(*doc_key_columns(), pack_row(docs)), results, DOC_KEY, how
    )


def collect_by_document(
    docs: DataFrame, findings: DataFrame, output_col: str
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``findings``, joined on ``DOC_KEY``, as the sorted array ``output_col``."""
    collected_df = findings.groupBy(DOC_KEY).agg(
        sort_array(collect_list(struct(*findings.drop(*DOC_KEY).columns))).alias(
            output_col
        )
    )
    joined_df = attach(
        docs.select(col("doc_id").cast("bigint"), *doc_key_columns()),
        collected_df,
        DOC_KEY,
    )
    return joined_df.select("doc_id", coalesce(output_col, array()).alias(output_col))


def unpack_row(packed_df: DataFrame, **overrides: Column) -> DataFrame:
    """Expand the ``row`` struct into columns. ``overrides`` replace fields of the same name or are appended."""
    fields = {
        name.lower(): col("row")[name].alias(name)
        for name in packed_df.schema["row"].dataType.names
    }
    return packed_df.select(
        *(
            fields | {name: value.alias(name) for name, value in overrides.items()}
        ).values()
    )


def sample_by_hash(df: DataFrame, hash_col: Column, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` rows with the smallest 64-bit hashes.

    A pre-filter passes only about twice that many to the limit, which would otherwise take ``sample_size`` rows
    from every partition.
    """
    max_hash = (
        min((2 * sample_size + 100) * 2**64 // max(df.count(), 1), 2**64 - 1) - 2**63
    )
    return df.filter(hash_col <= max_hash).orderBy(hash_col).limit(sample_size)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it inside an array function."""
    return transform(array(value), lambda x: func(x))[0]


class _DeferredCall:
    """Unpickles as the result of a call."""

    def __init__(self, func: Callable[..., object], *args: object) -> None:
        self._call = func, args

    def __reduce__(self) -> tuple[Callable[..., object], tuple[object, ...]]:
        return self._call


def broadcast_from_factory(
    spark: SparkSession, factory: Callable[..., object], *args: object
) -> Broadcast:
    """Broadcast ``factory(*args)``. Only the code and arguments are serialized; each Python worker builds it once."""
    return spark.sparkContext.broadcast(
        _DeferredCall(pickle.loads, cloudpickle.dumps(_DeferredCall(factory, *args)))
    )


def lean_storage(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable zstd compression for stored tables and shuffle file cleanup as soon as each step ends."""
    return session_settings(spark, _COMPACT_STORAGE_CONF)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
