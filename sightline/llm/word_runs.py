"""Find repeated word n-grams in a table of lines using only built-in Spark functions.

A corpus has about as many n-grams as words, too many to shuffle and count as individual rows. Each n-gram is
therefore packed into a 64-bit *entry*, with its hash in the high bits and its line number in the low bits. Entries
are shuffled as arrays, one per task and hash bucket (``part``), and sorting a bucket makes equal n-grams adjacent.
Hot n-grams that would skew a bucket are detected by sampling and bucketed by their source task instead. Hash
collisions can only cause false positives. Results are shuffled back to the lines the same way, bucketed by line number.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
)

from sightline import runtime
from sightline.llm import corpus
from sightline.storage.scratch import materialize_measured

# An entry is much smaller than the rows that ``runtime.rows_per_task`` is sized for.
_ENTRIES_PER_ROW = 15
_PARTITIONS_PER_TASK = 8
# Entries sampled per full task, and the minimum count across all samples for an n-gram to be considered hot.
_SAMPLED_PER_TASK, _FREQUENT = 1024, 16
_ROW_GROUP_BYTES = 2**20
# Extra lists a task may collect, beyond one per bucket, before falling back to sort-based aggregation.
_SPARE_LISTS = 2**17
# Bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33
# Low bits of a bucket key that hold the bucket number. For hot n-grams, the high bits hold the sample count.
_PARTITION_BITS = 32
# N-grams are ranked by quantized log frequency: steps per doubling, and the bits needed to store the result.
_RARITY_STEPS, _RARITY_BITS = 16, 10


@dataclass(frozen=True)
class NumberedLines:
    """A materialized ``table`` of lines, with its total word count in ``words``.

    Each of the ``rows`` has a unique ``number`` that fits in ``bits`` and a ``sample`` of its n-grams of size ``length``.
    """

    table: DataFrame
    rows: DataFrame
    bits: int
    words: int
    length: int


def materialize_lines(lines: DataFrame, n: int = 2) -> NumberedLines:
    """Number and materialize rows with ``line``, ``words`` and ``n_words``, in small row groups to allow small splits."""
    partition_id = f"shiftright(number, {_ROW_BITS})"
    row_index = f"(number & {2**_ROW_BITS - 1})"
    with corpus.session_settings(
        lines.sparkSession, {"parquet.block.size": _ROW_GROUP_BYTES}
    ):
        table, metrics = materialize_measured(
            lines.withColumns(
                {
                    "number": monotonically_increasing_id(),
                    "sample": _sample_ngram_hashes(lines, n),
                }
            ),
            partitions=expr(f"coalesce(max({partition_id}), 0) + 1"),
            longest=expr(f"coalesce(max({row_index}), 0) + 1"),
            words=expr("coalesce(sum(n_words), 0)"),
        )
    rows = table.withColumn(
        "number", expr(f"{partition_id} * {metrics['longest']} + {row_index}")
    )
    bits = (metrics["partitions"] * metrics["longest"]).bit_length()
    return NumberedLines(table, rows, bits, metrics["words"], n)


def limit_task_size(numbered: NumberedLines) -> AbstractContextManager[None]:
    """Temporarily configure Spark so each task's entries fit in memory. Compute this module's results in this context.

    Input is split evenly by bytes, so highly compressible lines should not be stored next to each other.
    """
    num_tasks = _task_count(numbered)
    settings = {
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.files.openCostInBytes": _ROW_GROUP_BYTES,
        "spark.sql.shuffle.partitions": num_tasks,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_tasks,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8
        * _entries_per_task(numbered.table),
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": num_tasks
        * _PARTITIONS_PER_TASK
        + _SPARE_LISTS,
        # Without whole-stage codegen, indexing into an exploded array copies the array for every element.
        "spark.sql.codegen.wholeStage": "true",
    }
    return corpus.session_settings(numbered.table.sparkSession, settings)


def find_repeated_ngrams(
    numbered: NumberedLines, lines: DataFrame, n: int
) -> DataFrame:
    """Return the line ``number`` of each repeated n-gram occurrence in ``lines``, a subset of ``numbered.rows``."""
    neighbour_matches = (
        f"shiftright(get(entries, pos + {offset}) ^ col, {numbered.bits}) = 0"
        for offset in (-1, 1)
    )
    return (
        _sorted_run_partitions(numbered, lines, n)
        .selectExpr("estimate", "entries", "posexplode(entries)")
        .filter(f"estimate > 0 OR {' OR '.join(neighbour_matches)}")
        .selectExpr(f"col & {2**numbered.bits - 1} AS number")
    )


def filter_by_repeated_ngrams(
    numbered: NumberedLines, lines: DataFrame, min_repeated: Column
) -> DataFrame:
    """Return the ``number`` of each line with at least ``min_repeated`` repeated n-grams.

    ``lines`` is a subset of ``numbered.rows``. ``min_repeated`` must be positive: it is shuffled as an extra entry
    for its line, which has to sort after that line's n-gram entries.
    """
    repeated = find_repeated_ngrams(numbered, lines, numbered.length).withColumn(
        "value", lit(0)
    )
    return (
        _partition_and_sort_by_line(
            numbered, repeated.union(numbered.rows.select("number", min_repeated))
        )
        .selectExpr("*", "posexplode(entries)")
        .selectExpr("*", f"int(col & {2 ** _value_bits(numbered) - 1}) AS needed")
        .filter("needed > 0 AND get(entries, pos - needed) = col - needed")
        .selectExpr(f"{_line_number(numbered, 'col')} AS number")
    )


def find_rarest_ngrams(numbered: NumberedLines, min_remaining: Column) -> DataFrame:
    """Return ``(line, n_words, run, previous, remaining)`` for each line's repeated n-grams, ranked rarest first.

    ``remaining`` counts the line's n-grams from this rank onward and is at least ``min_remaining``. ``previous`` is
    the next rarer n-gram, or the line itself if there is none. N-grams that occur in exactly the same lines share
    an id (``run``), and only the first of them produces a row.
    """
    value_bits = _value_bits(numbered)
    ranked = (
        _find_equal_prefix_ranges(
            _partition_and_sort_by_line(numbered, _encode_repeated_ngrams(numbered)),
            value_bits,
        )
        .selectExpr(
            f"{_line_number(numbered, 'entries[start]')} AS number",
            "slice(entries, start + 1, found) AS runs",
        )
        .join(
            numbered.rows.select("number", "line", "n_words").hint("shuffle_hash"),
            "number",
        )
    )
    rarest = F.slice("runs", 1, greatest(size("runs") + 1 - min_remaining, lit(0)))
    return (
        ranked.select("*", posexplode(rarest))
        .filter("NOT col <=> get(runs, pos - 1)")
        .selectExpr(
            "line",
            "n_words",
            f"col & {2**value_bits - 1} AS run",
            f"coalesce(get(runs, pos - 1) & {2**value_bits - 1}, line) AS previous",
            "size(runs) - pos AS remaining",
        )
    )


def count_repeated_ngrams(
    numbered: NumberedLines, n: int, *, by_holders: bool = False
) -> DataFrame:
    """Return ``(number, run, copies)`` per occurrence of a repeated n-gram. ``copies`` is estimated for hot n-grams.

    With ``by_holders``, the id (``run``) of a non-hot n-gram is a hash of its occurrence count and some of the line
    numbers it occurs in, so several n-grams can share an id.
    """
    ngram_hash = f"xxhash64(if(estimate > 0, -estimate, part), shiftright(entries[start], {numbered.bits}))"
    offsets = ("0", "1", "int(found div 2)", "found - 2", "found - 1")
    line_numbers = ", ".join(
        f"entries[start + {offset}] & {2**numbered.bits - 1}" for offset in offsets
    )
    ngram_id = (
        f"if(estimate > 0, {ngram_hash}, xxhash64(found, {line_numbers}))"
        if by_holders
        else ngram_hash
    )
    return (
        _find_equal_prefix_ranges(
            _sorted_run_partitions(numbered, numbered.rows, n), numbered.bits
        )
        .filter("estimate > 0 OR found > 1")
        .selectExpr(
            "*", f"{ngram_id} AS run", "if(estimate > 0, estimate, found) AS copies"
        )
        .selectExpr("run", "copies", "explode(slice(entries, start + 1, found))")
        .selectExpr(f"col & {2**numbered.bits - 1} AS number", "run", "copies")
    )


def _encode_repeated_ngrams(numbered: NumberedLines) -> DataFrame:
    """Return ``(number, value)`` per repeated n-gram occurrence. ``value`` packs log frequency (high bits) and id."""
    id_bits = _value_bits(numbered) - _RARITY_BITS
    value = f"shiftleft(floor({_RARITY_STEPS} * log2(copies)), {id_bits}) | run & {2**id_bits - 1}"
    return count_repeated_ngrams(numbered, numbered.length, by_holders=True).selectExpr(
        "number", f"{value} AS value"
    )


def _sample_ngram_hashes(lines: DataFrame, n: int) -> Column:
    """Return the hashes of a line's sampled n-grams, or null if none are sampled."""
    stride = _sampling_stride(lines)
    first = f"int(pmod(line, {stride}))"
    last = f"n_words + {n - 2}"
    hashes = f"transform(sequence({first}, {last}, {stride}), start -> {_run_hash(n)})"
    return expr(
        f"if({first} <= {last}, transform(array({_padded_words(n)}), padded -> {hashes})[0], NULL)"
    )


def _entries_per_task(lines: DataFrame) -> int:
    return _ENTRIES_PER_ROW * runtime.rows_per_task(lines.sparkSession)


def _sampling_stride(lines: DataFrame) -> int:
    return max(1, _entries_per_task(lines) // _SAMPLED_PER_TASK)


def _task_count(numbered: NumberedLines) -> int:
    cores = numbered.table.sparkSession.sparkContext.defaultParallelism
    return max(cores, -(-numbered.words // _entries_per_task(numbered.table)))


def _partition_count(numbered: NumberedLines) -> int:
    return _task_count(numbered) * _PARTITIONS_PER_TASK


def _padded_words(n: int) -> str:
    """Build SQL for a line's words, padded with ``n - 1`` empty tokens per side so n-grams can extend past both ends."""
    padding = " " * (n - 1)
    return f"split('{padding}' || words || '{padding}', ' ')"


def _run_hash(n: int) -> str:
    words = ", ".join(f"padded[start + {offset}]" for offset in range(n))
    return f"xxhash64({words})"


def _sorted_run_partitions(
    numbered: NumberedLines, lines: DataFrame, n: int
) -> DataFrame:
    """Return the sorted n-gram ``entries`` of each bucket (``part``).

    Hot n-grams go to separate buckets, where ``estimate`` is their estimated occurrence count. Elsewhere it is 0.
    """
    sample = col("sample") if n == numbered.length else _sample_ngram_hashes(lines, n)
    hot_ngrams = (
        lines.select(explode(sample).alias("run"))
        .groupBy("run")
        .count()
        .filter(f"count >= {_FREQUENT}")
    )
    hot_bucket = f"shiftleft(count, {_PARTITION_BITS}) | spark_partition_id()"
    entries = (
        lines.selectExpr("number", f"{_padded_words(n)} AS padded")
        .selectExpr("*", f"explode(sequence(0, size(padded) - {n})) AS start")
        .selectExpr("number", f"{_run_hash(n)} AS run")
        .join(broadcast(hot_ngrams), "run", "left")
        .selectExpr(
            f"coalesce({hot_bucket}, pmod(run, {_partition_count(numbered)})) AS part",
            f"run & {-(2**numbered.bits)}L | number AS entry",
        )
    )
    return _collect_sorted_entries(entries).selectExpr(
        "*",
        f"shiftright(part, {_PARTITION_BITS}) * {_sampling_stride(lines)} AS estimate",
    )


def _value_bits(numbered: NumberedLines) -> int:
    """Return the bits left for the value in a ``_partition_and_sort_by_line`` entry, after the in-bucket line index."""
    return 63 - (2**numbered.bits // _partition_count(numbered)).bit_length()


def _partition_and_sort_by_line(
    numbered: NumberedLines, values: DataFrame
) -> DataFrame:
    """Bucket ``(number, value)`` rows by line number and pack each bucket into ``entries`` sorted by both columns."""
    num_buckets = _partition_count(numbered)
    entry = f"shiftleft(number div {num_buckets}, {_value_bits(numbered)}) | value"
    return _collect_sorted_entries(
        values.selectExpr(f"number % {num_buckets} AS part", f"{entry} AS entry")
    )


def _line_number(numbered: NumberedLines, entry: str) -> str:
    return f"shiftright({entry}, {_value_bits(numbered)}) * {_partition_count(numbered)} + part"


def _collect_sorted_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("part").agg(
        expr("sort_array(collect_list(entry)) AS entries")
    )


def _find_equal_prefix_ranges(buckets: DataFrame, suffix_bits: int) -> DataFrame:
    """Return the ``start`` and length (``found``) of each range of entries equal except in the low ``suffix_bits``."""
    is_boundary = f"i -> coalesce(shiftright(get(entries, i - 1) ^ get(entries, i), {suffix_bits}) != 0, true)"
    return (
        buckets.selectExpr(
            "*",
            f"explode(array(filter(sequence(0, size(entries)), {is_boundary}))) AS bounds",
        )
        .selectExpr(
            "*", "posexplode(slice(bounds, 1, size(bounds) - 1)) AS (pos, start)"
        )
        .selectExpr("* EXCEPT (bounds, pos)", "bounds[pos + 1] - start AS found")
    )
