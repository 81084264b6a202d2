"""Document quality filtering: two fixed base checks, then a decision list learned from labelled documents.

Statistics and rules are built-in row-level expressions, so a corpus is evaluated in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    broadcast,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sightline.llm import corpus
from sightline.llm.corpus import WORD_PATTERN, bind_once
from sightline.llm.decision_list import Rule, first_matching_rule, learn_rules

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Must be a power of two, because window hashes are built by repeated doubling.
REPEAT_WINDOW = 8

# Character classes to count, keyed by count name.
_CHAR_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_exclamations": r"[!?]",
}

# Features available to learned rules, as (numerator, denominator) count names.
RATIO_FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rejection rules from ``labels``, which has ``(doc_id, quality)`` rows where 0 marks a bad document.

    Samples at most ``max_examples`` labelled documents by id hash; only their ids are broadcast and only their
    statistics are collected to the driver. Null and unmatched labels are ignored, and conflicts resolve to the
    lowest quality. No rules are learned unless both good and bad documents pass the base checks.
    """
    targets = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(expr("min(int(quality)) = 0 AS bad"))
    )
    sampled = corpus.sample_by_hash(targets, xxhash64("doc_id"), max_examples)
    labelled = docs.select("doc_id", corpus.text_or_empty().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    counts_df = _with_counts(
        labelled, xxhash64("doc_id", "text").alias("draw"), "bad"
    ).filter(~_fails_base_checks())
    rows = (
        counts_df.select("draw", "bad", _compute_ratios().alias("ratios"))
        .orderBy("draw")
        .take(max_examples)
    )
    features = {
        name: np.array([row.ratios[i] for row in rows], float)
        for i, name in enumerate(RATIO_FEATURES)
    }
    return learn_rules(features, np.array([row.bad for row in rows], bool))


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
    """Return ``docs`` with the ``REPORTED_COUNTS`` and quality check results added as columns.

    - ``n_words``, ``word_chars``: number of words, and their total length in code points.
    - ``n_symbols``: number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: number of words in any ``REPEAT_WINDOW``-word window that occurs more than once.
    - ``base_failed``: fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEAT_PERCENT`` of them repeated.
    - ``rejected_by``: ``base`` if a base check fails, otherwise the first matching rule, or null if none match.
    - ``kept``: whether ``rejected_by`` is null.

    Null or empty text has zero counts and is rejected. Threshold comparisons are strict.
    Each row is evaluated independently, regardless of its id.
    """
    counts_df = _with_counts(docs, corpus.pack_row(docs))
    rejected_by = when(_fails_base_checks(), "base").otherwise(
        first_matching_rule(rules, _compute_ratios())
    )
    counts = {name: col("counts")[name] for name in REPORTED_COUNTS}
    return corpus.unpack_row(
        counts_df,
        **counts,
        base_failed=_fails_base_checks(),
        kept=rejected_by.isNull(),
        rejected_by=rejected_by,
    )


def _fails_base_checks() -> Column:
    n_words = col("counts.n_words")
    n_repeat_words = col("counts.n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _compute_ratios() -> Column:
    counts = col("counts")
    ratios = {
        name: counts[num] / greatest(counts[denom], lit(1))
        for name, (num, denom) in RATIO_FEATURES.items()
    }
    return struct(*(ratio.alias(name) for name, ratio in ratios.items()))


def _with_counts(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Select ``passthrough_cols`` plus a ``counts`` struct.

    The struct is emitted by a generator (``explode``), so downstream filters do not recompute it.
    """
    text = corpus.text_or_empty()

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": aggregate(
                words, lit(0), lambda acc, word: acc + length(word)
            ),
            "n_distinct_words": size(array_distinct(words)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            **{
                name: regexp_count(text, lit(pattern))
                for name, pattern in _CHAR_COUNT_PATTERNS.items()
            },
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    all_words = array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts_col = bind_once(
        all_words,
        lambda words: bind_once(
            nonblank_lines, lambda lines: build_counts(words, lines)
        ),
    )
    return docs.select(*passthrough_cols, explode(array(counts_col)).alias("counts"))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows, found by sorting window hashes and comparing neighbours."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        windows = sort_array(
            transform(
                hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
            )
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            bind_once(bind_once(windows, find_duplicate_starts), count_covered_words)
        )

    return when(
        size(words) > REPEAT_WINDOW, bind_once(_window_hashes(words), count_from_hashes)
    ).otherwise(0)


def _window_hashes(words: Column) -> Column:
    """Hash each window by repeatedly combining the hashes of adjacent n-grams, doubling the width each time."""

    def double_width(ngram_hashes: Column, width: int) -> Column:
        def combine_adjacent(bound_hashes: Column) -> Column:
            following = F.slice(bound_hashes, width + 1, size(bound_hashes))
            return zip_with(
                bound_hashes,
                following,
                lambda left, right: left.bitwiseXOR(shiftleft(right, width)),
            )

        return bind_once(ngram_hashes, combine_adjacent)

    hashes, width = transform(words, lambda word: xxhash64(word)), 1
    while width < REPEAT_WINDOW:
        hashes, width = double_width(hashes, width), 2 * width
    return F.slice(hashes, 1, size(words) - REPEAT_WINDOW + 1)
