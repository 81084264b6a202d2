"""Test the prefix-tree Jaccard similarity join against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sightline.llm import queries
from sightline.llm.jaccard_join import drop_near_duplicates, jaccard_components
from sightline.llm.prefix_tree import OrderedSet, build_prefix_tree, find_similar_sets
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    TINY_BLOCKS_CONF,
    create_corpus,
    apply_random_edits,
    edge_case_rows,
    random_words,
    read_sample_rows,
    tokenize,
)
from tests.support import assert_rows, settings


def brute_force_components(rows, shingle_size, threshold_pct):
    shingle_sets = []
    for _, text in rows:
        words = tokenize(text)
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    sizes = Counter(labels)
    doc_labels = sorted(
        (doc_id, label)
        for (doc_id, _), label in zip(rows, labels, strict=True)
        if doc_id is not None
    )
    min_doc_ids = {label: doc_id for doc_id, label in reversed(doc_labels)}
    return [
        (rows[i][0], len(shingle_sets[i]), min_doc_ids.get(label), sizes[label])
        for i, label in enumerate(labels)
    ]


def families(seed):
    """Generate large and small clusters near the threshold, a chain of edits, and texts with shared passages."""
    rng = random.Random(seed)
    texts = []
    for cluster_size in (70, 12, 3, 2, 2):
        original = random_words(rng, rng.randint(60, 120))
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 5))
            for _ in range(cluster_size)
        ]
    for _ in range(15):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    passages = [random_words(rng, 30) for _ in range(4)]
    texts += [
        [
            *rng.choice(passages),
            *rng.choice(passages),
            *random_words(rng, rng.randint(0, 8)),
        ]
        for _ in range(40)
    ]
    texts += [random_words(rng, rng.randint(1, 50)) for _ in range(20)]
    return list(
        zip(rng.sample(range(1000), len(texts)), map(" ".join, texts), strict=True)
    )


token_sets = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
    min_size=1,
    max_size=12,
)


@given(token_sets, token_sets, st.integers(1, 10))
def test_prefix_tree_search_matches_brute_force(indexed, probes, threshold_tenths):
    def to_ordered_sets(sets):
        return [
            OrderedSet(np.array(sorted(tokens)), len(tokens) + num_unshared)
            for tokens, num_unshared in sets
        ]

    actual = find_similar_sets(
        to_ordered_sets(indexed),
        to_ordered_sets(probes),
        Fraction(threshold_tenths, 10),
    )
    assert sorted((a, b) for a, matches in actual for b in matches) == [
        (a, b)
        for a, (left, left_unshared) in enumerate(indexed)
        for b, (right, right_unshared) in enumerate(probes)
        if 10 * len(left & right)
        >= threshold_tenths * (len(left | right) + left_unshared + right_unshared)
    ]


def test_sets_with_common_prefix_share_tree_path():
    root = build_prefix_tree(
        [
            OrderedSet(np.array(tokens), 4)
            for tokens in ([1, 2, 3, 4], [1, 2, 5], [1, 2])
        ]
    )
    assert (root.label.tolist(), root.ending) == ([1, 2], [2])
    assert sorted(child.label.tolist() for child in root.children) == [[3, 4], [5]]


@pytest.mark.parametrize(
    ("seed", "length", "percent", "conf"),
    [(1, 4, 85, {}), (2, 5, 80, TINY_BLOCKS_CONF), (3, 4, 85, TINY_BLOCKS_CONF)],
)
def test_components_match_brute_force(spark, seed, length, percent, conf):
    rows = families(seed) + edge_case_rows()
    with settings(spark, conf):
        components_df = jaccard_components(
            create_corpus(spark, rows), length, percent / 100
        )
        assert_rows(components_df, brute_force_components(rows, length, percent))


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(14)]
    rows = [
        (3, " ".join(words)),
        (2, " ".join(words[:12])),
        (4, " ".join(words[3:])),
        (5, "x"),
        (5, "x"),
    ]
    rows += [(6, None), (7, ""), (7, ""), (None, "X"), (None, "y")]
    expected = [rows[1], rows[2], (5, "x"), (6, None), (7, ""), (7, ""), (None, "y")]
    assert_rows(
        drop_near_duplicates(create_corpus(spark, rows)),
        [(*row, *CONFLICTING_COLUMNS) for row in expected],
    )


def test_empty_corpus_has_no_components(spark):
    assert_rows(jaccard_components(create_corpus(spark, [])), [])


def test_components_match_brute_force_on_sample_corpus(spark, sample_warehouse):
    expected = brute_force_components(read_sample_rows(sample_warehouse), 4, 85)
    assert_rows(queries.near_duplicate_components(spark, sample_warehouse), expected)
