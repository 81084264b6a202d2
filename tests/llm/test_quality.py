"""Test text statistics against a Python reference, and learned rules against known rules and held-out labels."""

import random
import re
from collections import Counter

import numpy as np

from sightline.llm import queries
from sightline.llm.decision_list import Condition, learn_rules
from sightline.llm.quality import REPORTED_COUNTS, judge_quality, learn_quality_rules
from tests.llm.support import (
    create_corpus,
    edge_case_rows,
    random_words,
    read_sample_rows,
)
from tests.support import assert_rows, physical_plan, collect_rows


def compute_expected_stats(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        num_repeated_words,
    )
    return (
        doc_id,
        *counts,
        len(words) < 20 or 100 * num_repeated_words > 30 * len(words),
    )


def test_statistics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "A ", "b\n", "\n", " \n", "#<😀> "]
    rows = [
        (doc_id, "".join(rng.choices(fragments[: 2 + doc_id % 6], k=doc_id)))
        for doc_id in range(120)
    ] + edge_case_rows()
    rows += [(200, "x " * 9 + " ".join(map(str, range(21)))), (201, "spam " * 50_000)]
    actual_df = judge_quality(create_corpus(spark, rows)).select(
        "doc_id", *REPORTED_COUNTS, "base_failed"
    )
    assert_rows(actual_df, [compute_expected_stats(*row) for row in rows])


def test_sequential_covering_recovers_true_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(3000) for name in "xyzw"}
    true_labels = (features["x"] > 0.85) | (features["y"] < 0.3) & (features["z"] > 0.6)
    noisy_labels = true_labels ^ (rng.random(3000) < 0.02)
    rules = learn_rules(
        {name: values[:2000] for name, values in features.items()}, noisy_labels[:2000]
    )
    predicted = np.any(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert len(rules) <= 4 and max(map(len, rules)) >= 2
    assert np.mean(predicted[2000:] == true_labels[2000:]) > 0.98


def test_random_labels_produce_no_rules():
    rng = np.random.default_rng(1)
    assert (
        learn_rules({name: rng.random(2000) for name in "xy"}, rng.random(2000) < 0.1)
        == []
    )


def test_learned_rules_classify_unlabelled_documents(spark):
    rng = random.Random(2)
    # Synthetic text, deliberately corrupted.
    corruptions = {
        0: lambda words: " | ".join(words),
        1: lambda words: " ".join(words).upper(),
    }
    rows = [
        (
            doc_id,
            corruptions.get(doc_id % 7, " ".join)(
                random_words(rng, rng.randint(25, 90))
            ),
        )
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 7 > 1)) for doc_id in range(150)] + [
        (0, 1),
        (None, 0),
        (3, None),
        (777, 0),
    ]
    docs_df = create_corpus(spark, rows + [(300, None)])
    rules = learn_quality_rules(
        docs_df,
        spark.createDataFrame(labels, "doc_id long, quality int"),
        max_examples=120,
    )
    assert_rows(
        judge_quality(docs_df, rules).filter("kept").select("doc_id"),
        [(doc_id,) for doc_id, _ in rows if doc_id % 7 > 1],
    )


def test_first_matching_rule_sets_rejection_reason_and_threshold_is_exclusive(spark):
    rules = [
        (Condition("symbols_per_word", True, 1.0),),
        (Condition("digit_share", True, 0.0),),
    ]
    letters = "abcdefghijklmnopqrst"
    rows = [
        (1, " ".join(f"{x}1##" for x in letters)),
        (2, " ".join(f"{x}#" for x in letters)),
        (3, "##"),
    ]
    actual_df = judge_quality(create_corpus(spark, rows), rules).select(
        "doc_id", "kept", "rejected_by"
    )
    assert_rows(
        actual_df,
        [(1, False, "symbols_per_word > 1"), (2, True, None), (3, False, "base")],
    )


def test_empty_tables(spark):
    docs_df = create_corpus(spark, [])
    assert (
        learn_quality_rules(
            docs_df, spark.createDataFrame([], "doc_id long, quality int")
        )
        == []
    )
    assert_rows(judge_quality(docs_df), [])


def test_classifies_sample_corpus_without_shuffles_or_python_udfs(
    spark, sample_warehouse
):
    verdicts_df = queries.quality_verdicts(spark, sample_warehouse)
    assert not re.search("Exchange|Python|Arrow", physical_plan(verdicts_df))
    actual = collect_rows(verdicts_df)
    assert sorted(row[:7] for row in actual) == [
        compute_expected_stats(*row)
        for row in sorted(read_sample_rows(sample_warehouse))
    ]
    predictions = {row[0]: row[7] for row in actual}
    labels = read_sample_rows(sample_warehouse, "labels", ("doc_id", "quality"))
    assert np.mean([predictions[doc_id] == label for doc_id, label in labels]) > 0.95
