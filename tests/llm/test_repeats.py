"""Test the run-length index and repeated substring removal against brute-force references."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sightline.llm import arrays, queries
from sightline.llm.repeats import remove_repeated_substrings
from sightline.llm.run_index import RunIndex
from tests.llm.support import (
    TINY_BLOCKS_CONF,
    create_corpus,
    apply_random_edits,
    edge_case_rows,
    random_words,
    read_sample_rows,
)
from tests.support import assert_rows, settings


def brute_force_repeats(rows, min_length):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        repeat_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                repeat_mask[start : start + min_length] = True
            seen.add(data[start : start + min_length])
        spans = list(
            zip(
                *(bounds.tolist() for bounds in arrays.find_true_runs(repeat_mask)),
                strict=True
            )
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            np.frombuffer(data, np.uint8)[~repeat_mask].tobytes(),
        )
    return [results[row] for row in rows]


def repetitive_rows(seed):
    rng = random.Random(seed)
    passage = random_words(rng, 30)
    original = random_words(rng, 150)
    short_passage = random_words(rng, 11)
    texts = [
        [
            *random_words(rng, rng.randint(0, 9)),
            *passage,
            *random_words(rng, rng.randint(0, 9)),
        ]
        for _ in range(60)
    ]
    texts += [
        [*random_words(rng, 3), *short_passage, *rng.choices("ab", k=30)]
        for _ in range(80)
    ]
    texts += [apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(25)]
    texts += [
        ["a" * 9000],
        ["ab"] * 300,
        [*short_passage, "x", *original[::-1], "y", *original[::-1]],
    ]
    return list(
        zip(rng.sample(range(1000), len(texts)), map(" ".join, texts), strict=True)
    )


@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 7), st.integers(1, 40))
def test_matching_statistics_agree_with_naive_suffix_array(pattern, copies, max_length):
    text = [*pattern * copies, 0]
    statistics = RunIndex(np.array(text, np.uint16)).matching_statistics(max_length)
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    assert statistics.row[suffix_array].tolist() == list(range(len(text)))
    assert statistics.source[suffix_array[1:]].tolist() == suffix_array[:-1]
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:], strict=False)
    ]
    assert statistics.length[suffix_array].tolist() == [
        0,
        *(min(length, max_length) for length in lcp_lengths),
    ]


def test_repeating_input_adds_few_index_runs():
    pattern = np.random.default_rng(0).integers(1, 30, 500).astype(np.uint16)
    base_run_count, repeated_run_count = (
        len(RunIndex(np.pad(np.tile(pattern, copies), (0, 1))).end_samples)
        for copies in (1, 50)
    )
    assert repeated_run_count <= base_run_count + 5


@pytest.mark.parametrize(
    ("seed", "length", "conf"), [(1, 100, {}), (2, 100, TINY_BLOCKS_CONF), (3, 41, {})]
)
def test_repeat_removal_matches_brute_force(spark, seed, length, conf):
    rows = repetitive_rows(seed) + edge_case_rows()
    with settings(spark, conf):
        assert_rows(
            remove_repeated_substrings(create_corpus(spark, rows), length).drop("text"),
            brute_force_repeats(rows, length),
        )


def test_matches_require_min_length_and_can_split_multibyte_characters(spark):
    rows = list(
        enumerate(
            [
                "0123456789é",
                "012345678",
                "9é",
                "0123456789è",
                "abcde",
                "fghij",
                "abcdefghij",
            ],
            1,
        )
    )
    expected = [(4, "�") if doc_id == 4 else (doc_id, text) for doc_id, text in rows]
    assert_rows(
        remove_repeated_substrings(create_corpus(spark, rows), 10).select(
            "doc_id", "text"
        ),
        expected,
    )


def test_empty_corpus(spark):
    assert_rows(remove_repeated_substrings(create_corpus(spark, [])), [])


def test_repeated_passages_on_sample_corpus(spark, sample_warehouse):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_repeats(
            read_sample_rows(sample_warehouse), 100
        )
    ]
    assert_rows(queries.repeated_passages(spark, sample_warehouse), expected)
