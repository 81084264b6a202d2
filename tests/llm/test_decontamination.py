"""Test retrieval against exhaustive scoring, and leak detection on injected benchmark items."""

import random

import numpy as np
import pytest

from sightline.llm import queries
from sightline.llm.block_max import BlockMaxIndex
from sightline.llm.decontamination import (
    ContaminationThresholds,
    contamination_report,
    drop_contaminated,
    find_leaks,
    split_benchmark_items,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_corpus,
    edge_case_rows,
    random_words,
    read_sample_rows,
)
from tests.support import assert_rows, collect_rows

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize(("entries", "density"), [(1, 1.0), (37, 0.3), (3000, 0.004)])
@pytest.mark.parametrize("threshold", [0.2, 0.5, 1.0])
def test_index_search_matches_exhaustive_scoring(entries, density, threshold):
    rng = np.random.default_rng(entries)
    weights = (
        rng.random((60, entries))
        * (rng.random((60, entries)) < density)
        * rng.random((60, 1)) ** 3
    )
    weights = weights[weights.any(axis=1)]
    weights /= np.maximum(weights.sum(axis=0), 1e-12)
    query_terms = rng.random((80, len(weights))) < rng.random((80, 1))
    index = BlockMaxIndex(*weights.nonzero(), weights[weights > 0])
    actual = {
        (query, entry): score
        for query, entry, score in index.search(*query_terms.nonzero(), threshold)
    }
    scores = query_terms @ weights
    assert actual == pytest.approx(
        {
            (q, e): scores[q, e]
            for q, e in np.argwhere(scores >= threshold - 1e-9).tolist()
        }
    )


def make_contaminated_corpus():
    rng = random.Random(1)
    items = [
        (random_words(rng, length), random_words(rng, 6))
        for length in (20, 30, 45, 200, 25)
    ]
    reworded = [word if pos % 7 else "other" for pos, word in enumerate(items[2][0], 1)]
    injected_words = {
        1: [word.upper() + "," for word in items[0][0] + items[0][1]],
        2: items[1][0],
        3: reworded + items[2][1],
        4: items[3][0][70:120],
        5: rng.sample(items[4][0], 25),
        6: items[4][1],
    }
    rows = [
        (doc_id, " ".join([*random_words(rng, 3000), *words, *random_words(rng, 40)]))
        for doc_id, words in injected_words.items()
    ]
    rows += [
        (100 + offset, " ".join(random_words(rng, offset) + items[1][0]))
        for offset in range(0, 140, 7)
    ]
    leaks = [
        (1, 0, "question_and_answer"),
        (2, 1, "question"),
        (3, 2, "question_and_answer"),
        (4, 3, "quote"),
    ]
    leaks += [(5, 4, None)]
    leaks += [(100 + offset, 1, "question") for offset in range(0, 140, 7)]
    return (
        rows,
        [(item_id, *map(" ".join, item)) for item_id, item in enumerate(items)],
        leaks,
    )


def test_detects_injected_leaks_regardless_of_shard_count(spark):
    rows, items, expected = make_contaminated_corpus()
    items = spark.createDataFrame(
        [*items, items[0], (7, None, None), (None, "?!", "")], ITEMS_SCHEMA
    )
    docs_df = create_corpus(spark, rows + edge_case_rows())
    single_shard_df = find_leaks(docs_df, items)
    assert_rows(single_shard_df.select("doc", "item_id", "leak"), expected)
    assert_rows(
        find_leaks(docs_df, items, shard_words=120), collect_rows(single_shard_df)
    )


@pytest.mark.parametrize("length", [12, 13])
def test_quote_length_threshold_applies_at_every_offset(spark, length):
    rng = random.Random(2)
    item = random_words(rng, 64)
    items_df = spark.createDataFrame(
        [(1, " ".join(item[:44]), " ".join(item[44:]))], ITEMS_SCHEMA
    )
    offsets = range(len(item) - length + 1)
    rows = [
        (
            offset,
            " ".join(
                ["x"] * 3 * offset
                + item[offset : offset + length]
                + ["x"] * (offset % 2) * 90
            ),
        )
        for offset in offsets
    ]
    report_df = contamination_report(create_corpus(spark, rows), items_df)
    assert_rows(
        report_df.select("doc_id", "contaminated"),
        [(offset, length == 13) for offset in offsets],
    )


def test_detects_short_question_without_its_long_answer(spark):
    rng = random.Random(3)
    question = random_words(rng, 10)
    items_df = spark.createDataFrame(
        [(1, " ".join(question), " ".join(random_words(rng, 22)))], ITEMS_SCHEMA
    )
    rows = [
        (count, " ".join(["x"] * 60 + question[:count] + ["x"] * 60))
        for count in (5, 6, 10)
    ]
    assert_rows(
        find_leaks(create_corpus(spark, rows), items_df).select("doc", "leak"),
        [(6, "question"), (10, "question")],
    )


def test_detects_question_shorter_than_ngram_when_threshold_allows(spark):
    items_df = spark.createDataFrame(
        [(1, "Why so?", " ".join(random_words(random.Random(4), 22)))], ITEMS_SCHEMA
    )
    leaks_df = find_leaks(
        create_corpus(spark, [(1, "But why so"), (2, "why"), (3, "so why")]),
        items_df,
        ContaminationThresholds(words=2),
    )
    assert_rows(leaks_df.select("doc", "leak"), [(1, "question")])


def test_drops_only_contaminated_rows(spark):
    question = "Which made-up river runs through the town of Exampleton?"
    items_df = spark.createDataFrame(
        [(1, question, "The Sample"), (2, "one", None)], ITEMS_SCHEMA
    )
    docs_df = create_corpus(
        spark,
        [
            (1, question),
            (1, question),
            (None, f"Quiz:{question}"),
            (1, "clean"),
            *edge_case_rows(),
        ],
    )
    assert_rows(
        drop_contaminated(docs_df, items_df),
        [(*row, *CONFLICTING_COLUMNS) for row in [(1, "clean"), *edge_case_rows()]],
    )


def test_split_benchmark_items_uses_last_sentence_as_answer(spark):
    rows = [(1, "One. Two?\nThree."), (2, "Only one. "), (3, None)]
    benchmark_df = spark.createDataFrame(rows, "item_id long, text string")
    assert_rows(
        split_benchmark_items(benchmark_df),
        [(1, "One. Two?\n", "Three."), (2, "Only one. ", ""), (3, "", "")],
    )


def test_handles_empty_benchmark_and_empty_corpus(spark):
    empty_items_df = spark.createDataFrame([], ITEMS_SCHEMA)
    assert_rows(
        contamination_report(create_corpus(spark, [(1, "text")]), empty_items_df),
        [(1, False, [])],
    )
    assert_rows(
        contamination_report(
            create_corpus(spark, []),
            spark.createDataFrame([(1, "a b", "c")], ITEMS_SCHEMA),
        ),
        [],
    )


def test_leaks_match_substring_search_on_sample_corpus(spark, sample_warehouse):
    items = [
        text
        for _, text in read_sample_rows(
            sample_warehouse, "benchmark", ("item_id", "text")
        )
    ]
    expected = [
        (doc_id, any(item in (text or "") for item in items))
        for doc_id, text in read_sample_rows(sample_warehouse)
    ]
    assert_rows(
        queries.benchmark_leaks(spark, sample_warehouse).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
