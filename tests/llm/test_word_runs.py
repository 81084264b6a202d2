"""Test repeated word n-gram detection against brute-force counts."""

import random
from collections import Counter, defaultdict

import pytest

from sightline.llm import word_runs
from tests.llm.support import apply_random_edits, random_words
from tests.support import LARGE_SCALE_CONF, collect_rows, settings


def store_test_lines(spark, lines):
    rows = [
        (line_id, " ".join(words), len(words)) for line_id, words in enumerate(lines)
    ]
    return word_runs.materialize_lines(
        spark.createDataFrame(
            rows, "line bigint, words string, n_words int"
        ).repartition(8)
    )


@pytest.mark.parametrize("length, conf", [(1, {}), (2, LARGE_SCALE_CONF), (4, {})])
def test_repeated_ngrams_match_brute_force(spark, length, conf):
    rng = random.Random(1)
    line_ids_by_ngram = defaultdict(list)
    lines = [random_words(rng, rng.randint(1, 15)) for _ in range(20)] + [
        ["tick"] * 30,
        ["tick", "tock"] * 3,
    ]
    lines += [apply_random_edits(rng, words, 1) for words in lines if len(words) > 5]
    lines += [random_words(rng, 2) + "all rights are kept".split() for _ in range(20)]
    for line_id, words in enumerate(lines):
        padded = [""] * (length - 1) + words + [""] * (length - 1)
        for start in range(len(words) + length - 1):
            line_ids_by_ngram[tuple(padded[start : start + length])].append(line_id)
    expected = sorted(
        line_ids for line_ids in line_ids_by_ngram.values() if len(line_ids) > 1
    )

    with settings(spark, conf):
        stored_lines = store_test_lines(spark, lines)
        original_conf = spark.conf.getAll
        with word_runs.limit_task_size(stored_lines):
            repeated_rows = collect_rows(
                word_runs.find_repeated_ngrams(stored_lines, stored_lines.rows, length)
            )
            ngram_counts = collect_rows(
                word_runs.count_repeated_ngrams(stored_lines, length)
            )
        assert spark.conf.getAll == original_conf

    line_id_by_number = dict(collect_rows(stored_lines.rows.select("number", "line")))
    actual = defaultdict(list)
    for number, ngram, count in ngram_counts:
        actual[ngram, count].append(line_id_by_number[number])
    assert Counter(line_id_by_number[number] for (number,) in repeated_rows) == Counter(
        line_id for line_ids in expected for line_id in line_ids
    )
    assert sorted(map(sorted, actual.values())) == expected
    assert all(count == len(line_ids) for (_, count), line_ids in actual.items())


def test_skewed_ngram_keeps_partitions_small_and_has_one_global_count(spark):
    rng = random.Random(2)
    lines = [
        [*random_words(rng, 3), "read", "on", *random_words(rng, 3)]
        for _ in range(4000)
    ]
    with settings(spark, {"spark.sightline.rowsPerTask": "400"}):
        stored_lines = store_test_lines(spark, lines)
        with word_runs.limit_task_size(stored_lines):
            partition_sizes = collect_rows(
                word_runs._sorted_run_partitions(
                    stored_lines, stored_lines.rows, 2
                ).selectExpr("size(entries)")
            )
            actual = Counter(
                collect_rows(
                    word_runs.count_repeated_ngrams(stored_lines, 2).select(
                        "run", "copies"
                    )
                )
            )
    assert max(partition_sizes)[0] < len(lines) / 2
    assert max(actual.values()) == len(lines)
