"""Test the table count sampler against exact distributions, and scoring against token counts and held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from sightline.llm import queries
from sightline.llm.pitman_yor import PitmanYor, score_documents
from sightline.llm.seating import sample_table_counts, log_stirling_numbers
from tests.llm.support import (
    TINY_BLOCKS_CONF,
    create_corpus,
    edge_case_rows,
    read_sample_rows,
    tokenize,
)
from tests.support import assert_rows, collect_rows, settings

SHORT_CHAIN = PitmanYor(strength=1.0, parent_strength=1.0, burn_in=1, samples=2)


def enumerate_seatings(num_customers):
    """Yield the table sizes for every Chinese restaurant process seating of ``num_customers`` customers."""
    if not num_customers:
        yield []
        return
    for sizes in enumerate_seatings(num_customers - 1):
        yield [*sizes, 1]
        for table in range(len(sizes)):
            yield [size + (i == table) for i, size in enumerate(sizes)]


def assert_counts(actual, rows, is_held_out):
    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for token in [*tokenize(text), None]
    )
    total, expected = counts.total(), []
    for doc_id, text in rows:
        train_counts = [counts[token] for token in [*tokenize(text), None]]
        base_score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in train_counts
        )
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(train_counts),
                sum(map(bool, train_counts)),
                total,
                round(base_score, 5),
            )
        )
    assert Counter((*row[:5], round(row[5], 5)) for row in actual) == Counter(expected)


def test_sampled_table_counts_match_exact_distribution():
    discount, rate, weights = 0.6, 2.5, np.zeros(7)
    for sizes in enumerate_seatings(6):
        seating_weight = math.prod(
            occupancy - discount for size in sizes for occupancy in range(1, size)
        )
        weights[len(sizes)] += (discount * rate) ** len(sizes) * seating_weight
    samples = sample_table_counts(
        np.full(40_000, 6), np.full(40_000, rate), discount, np.random.default_rng(0)
    )
    assert np.bincount(samples) / len(samples) == pytest.approx(
        weights / weights.sum(), abs=0.01
    )


@pytest.mark.parametrize("rate", [0.01, 3, 100, 1000, 1e6])
def test_sampler_matches_exact_mean_and_std_for_large_counts(rate):
    table_counts = np.arange(601)
    log_weights = log_stirling_numbers(600, 0.8)[600] + table_counts * np.log(
        0.8 * rate
    )
    exact_probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = exact_probs @ table_counts
    samples = sample_table_counts(
        np.full(20_000, 600), np.full(20_000, rate), 0.8, np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(mean, rel=0.02)
    assert samples.std() == pytest.approx(
        math.sqrt(exact_probs @ (table_counts - mean) ** 2), rel=0.1
    )


def test_sampler_handles_degenerate_cases():
    samples = sample_table_counts(
        np.array([0, 1, 5]), np.array([1.0, 1.0, 0.0]), 0.5, np.random.default_rng(0)
    )
    assert samples.tolist() == [0, 1, 1]


def test_counts_are_exact_and_held_out_text_is_predicted_from_context(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(120):
        chain = [0]
        for _ in range(80):
            chain.append((3 * chain[-1] + rng.randint(1, 2)) % 40)
        rows.append((doc_id, " ".join(f"W{state}" for state in chain)))
    rows += edge_case_rows()
    with settings(spark, TINY_BLOCKS_CONF):
        actual = collect_rows(
            score_documents(
                create_corpus(spark, rows), expr("doc_id BETWEEN 0 AND 19"), SHORT_CHAIN
            )
        )
    assert_counts(actual, rows, lambda doc_id: doc_id in range(20))
    assert all(
        1.9 < perplexity < 2.6 and score > base_score / 3
        for _, held_out, *_, base_score, score, perplexity in actual
        if held_out
    )


def test_scores_match_closed_form_for_corpus_without_repeats(spark):
    model = SHORT_CHAIN
    p_unseen = (
        (model.parent_strength + 3 * model.parent_discount)
        / 4
        / (model.parent_strength + 3)
    )
    p_seen = p_unseen + (1 - model.parent_discount) / (model.parent_strength + 3)
    backoff = (model.strength + model.discount) / (model.strength + 1)
    scored_df = score_documents(
        create_corpus(spark, [(1, "a b"), (2, "b new")]), expr("doc_id = 2"), model
    )
    assert dict(collect_rows(scored_df.select("doc_id", "score"))) == pytest.approx(
        {
            1: 3 * math.log10(1 - backoff + backoff * p_seen),
            2: math.log10(backoff * p_seen * backoff * p_unseen * p_seen),
        }
    )


def test_document_probabilities_sum_to_one(spark):
    rng = random.Random(3)
    train_rows = [
        (doc_id, " ".join(rng.choices("ab", [4, 1], k=rng.choice([0, 0, 1, 1, 2]))))
        for doc_id in range(400)
    ]
    texts = [""]
    for text in texts:
        texts += [
            f"{text} {word}" for word in ("a", "b", "unseen") if len(text.split()) < 8
        ]
    docs_df = create_corpus(spark, train_rows + [(-1, text) for text in texts])
    scores = collect_rows(
        score_documents(docs_df, expr("doc_id < 0"), SHORT_CHAIN)
        .filter("held_out")
        .select("score")
    )
    assert 1 - 1e-4 < sum(10**score for (score,) in scores) <= 1


def test_empty_corpus_and_empty_training_set(spark):
    model = PitmanYor(burn_in=0, samples=1)
    assert_rows(score_documents(create_corpus(spark, []), model=model), [])
    untrained_df = score_documents(create_corpus(spark, [(1, "a b")]), lit(True), model)
    assert_rows(untrained_df, [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)])


def test_language_model_scores_on_sample_corpus(spark, sample_warehouse):
    actual = collect_rows(queries.language_model_scores(spark, sample_warehouse))
    assert_counts(
        actual,
        read_sample_rows(sample_warehouse),
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2,
    )
    assert sum(row[6] - row[5] for row in actual if row[1]) > 0
