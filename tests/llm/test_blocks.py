"""Test corpus-wide aggregation and connected components against plain Python baselines."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sightline.llm import arrays, blocks, corpus, packing
from sightline.llm.components import connected_components
from tests.llm.support import (
    TINY_BLOCKS_CONF,
    create_corpus,
    edge_case_rows,
    random_words,
    tokenize,
)
from tests.support import assert_rows, collect_rows, settings


def test_rebatch_splits_by_size_and_preserves_rows():
    texts = ["x" * length for length in (0, 500, 10, 2000, 30, 30, 30)]
    batches = [
        pa.record_batch({"text": pa.array(chunk, pa.string())})
        for chunk in (texts[:2], [], texts[2:])
    ]
    rebatched = [
        batch["text"].to_pylist() for batch in arrays.rebatch_by_bytes(batches, 650)
    ]
    assert rebatched == [texts[:3], texts[3:4], texts[4:]]


def test_words_split_only_on_ascii_whitespace():
    texts = [text or "" for _, text in edge_case_rows()]
    lengths, tokens, words = arrays.split_words(pa.array(texts))
    assert lengths.tolist() == [len(tokenize(text)) for text in texts]
    assert words.take(tokens).to_pylist() == [
        word for text in texts for word in tokenize(text)
    ]


def test_pack_unpack_round_trip():
    original = {
        "signed": np.array([-1, 0, 2**40]),
        "zeros": np.zeros((4, 3), np.int64),
        "floats": np.array([0.5, -0.0], np.float32),
        "flags": np.array([True, False])[::-1],
        "nothing": np.empty((0, 2), np.uint64),
    }
    np.testing.assert_equal(
        packing.unpack(packing.pack(original)), original, strict=True
    )


def test_factorize_distinguishes_hashes_differing_only_in_low_bits():
    hashes = np.random.default_rng(0).integers(2**63, 2**63 + 50, 200, dtype=np.uint64)
    np.testing.assert_equal(
        arrays.factorize_hashes(hashes), np.unique(hashes, return_inverse=True)
    )


@pytest.mark.parametrize("fan_out", ["2", "256"])
def test_blocks_receive_global_totals_with_one_owner_per_key(spark, fan_out):
    rng = random.Random(1)
    rows = [(doc_id, " ".join(random_words(rng, 150))) for doc_id in range(50)] + [
        (50, "")
    ]

    def count_words(batch):
        _, tokens, words = arrays.split_words(batch["text"])
        keys, counts = np.unique(arrays.hash_strings(words)[tokens], return_counts=True)
        return {"key": keys, "count": counts, "fewest": counts}

    def attach_totals(block, totals):
        return pa.table(
            {"key": block["key"].view(np.int64), "own": block["count"], **totals}
        )

    with settings(spark, TINY_BLOCKS_CONF | {blocks.FAN_OUT_KEY: fan_out}):
        corpus_blocks = blocks.build_blocks(
            corpus.select_keyed_texts(create_corpus(spark, rows)), count_words
        )
        totals = blocks.aggregate_by_key(corpus_blocks, dict, least=["fewest"])
        schema = "key bigint, own bigint, count bigint, fewest bigint, owned boolean"
        actual = collect_rows(
            blocks.map_blocks_with_totals(
                corpus_blocks, [totals], attach_totals, schema
            )
        )
    assert corpus_blocks.count > 4
    expected = Counter(word for _, text in rows for word in tokenize(text))
    assert sorted(count for _, _, count, _, owned in actual if owned) == sorted(
        expected.values()
    )
    block_counts = {}
    for key, block_count, *_ in actual:
        block_counts.setdefault(key, []).append(block_count)
    assert all(
        (count, min_count) == (sum(block_counts[key]), min(block_counts[key]))
        for key, _, count, min_count, _ in actual
    )


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = random.Random(2).sample(range(100, 130), 30)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(400, 450)),
    ]
    edges += [(7, 7), (8, None), (-1, -2), (-2, -1)]
    expected = [(node, 100) for node in chain] + [
        (node, 400) for node in (*range(400, 450), 500)
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")),
        [*expected, (-1, -2), (-2, -2)],
    )
