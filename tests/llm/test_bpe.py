"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import hashlib
import json
import random
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sightline.llm import queries
from sightline.llm.bpe import (
    Codec,
    decode_documents,
    encode_documents,
    resolve_tokenizer_path,
)
from sightline.llm.merges import MergeTable
from tests.llm.support import create_corpus, edge_case_rows, read_sample_rows
from tests.support import assert_rows

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\x1c",
    "\x85",
    "'s",
    "'LL",
    "the",
    "aaaa",
    "é",
    "́",
    "ΟΣ",
    "İ",
    "12",
]
TEXT_FRAGMENTS += [
    "½",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "!!!",
    "😀",
    "中文",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=20
).map("".join)


@cache
def both(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return Codec(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_matches_reference_tokenizer(name, texts):
    codec, reference = both(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == expected
    assert codec.decode(encoded).to_pylist() == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
@settings(deadline=None, max_examples=150)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_codec_matches_reference_on_arbitrary_text(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_codec_matches_reference_on_latin_characters_and_long_words(name):
    texts = [
        f"a{chr(codepoint)}b {chr(codepoint)} {chr(codepoint) * 2}1.{chr(codepoint)}"
        for codepoint in range(0x400)
    ]
    assert_matches_reference_tokenizer(
        name,
        [*texts, "a" * 20_001, "".join(random.Random(1).choices("aeinrst", k=20_000))],
    )


@pytest.mark.parametrize("seed", range(20))
def test_token_pair_is_compatible_iff_merge_reproduces_it(seed):
    rng = random.Random(seed)
    token_symbols = [(0,), (1,)]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(range(len(token_symbols)), k=2)
        if token_symbols[left] + token_symbols[right] not in token_symbols:
            merges.append((left, right, len(token_symbols)))
            token_symbols.append(token_symbols[left] + token_symbols[right])
    table = MergeTable(len(token_symbols), merges)
    pairs = list(
        product(
            [
                token
                for token, symbols in enumerate(token_symbols)
                if table.merge(symbols) == [token]
            ],
            repeat=2,
        )
    )
    expected = [
        table.merge(token_symbols[left] + token_symbols[right]) == [left, right]
        for left, right in pairs
    ]
    assert table.compatible(*np.array(pairs).T).tolist() == expected


def test_falls_back_to_exact_merge_only_when_fast_path_fails(monkeypatch):
    table = MergeTable(5, [(1, 2, 3), (0, 1, 4)])
    merge_calls = []
    exact_merge = table.merge_together
    monkeypatch.setattr(
        table,
        "merge_together",
        lambda text, words: merge_calls.append(text.tolist())
        or exact_merge(text, words),
    )
    tokens, counts = table.encode(np.array([0, 1, 0, 0, 1, 2]), np.array([3, 3]))
    assert (tokens.tolist(), counts.tolist(), merge_calls) == (
        [4, 0, 0, 3],
        [2, 2],
        [[0, 1, 2]],
    )


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    config = json.loads(Path(resolve_tokenizer_path(WORD_LEVEL)).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="supported"):
        encode_documents(create_corpus(spark, []), str(tmp_path / "other.json"))


def test_edge_case_rows_round_trip(spark):
    path = resolve_tokenizer_path(BYTE_LEVEL)
    decoded_df = decode_documents(
        encode_documents(create_corpus(spark, edge_case_rows()), path), path
    )
    assert_rows(decoded_df, [(doc_id, text or "") for doc_id, text in edge_case_rows()])


def test_handles_null_and_unknown_token_ids_and_empty_corpus(spark):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [None, 0, -1, 10**6, 1])], "doc_id long, ids array<int>"
    )
    assert_rows(
        decode_documents(encoded_df, resolve_tokenizer_path(WORD_LEVEL)),
        [(1, ""), (2, '! "')],
    )
    assert_rows(
        encode_documents(create_corpus(spark, []), resolve_tokenizer_path(WORD_LEVEL)),
        [],
    )


def test_token_digests_match_reference_on_sample_corpus(spark, sample_warehouse):
    reference, expected = both(WORD_LEVEL)[1], []
    for doc_id, text in read_sample_rows(sample_warehouse):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(
                    hashlib.sha256(value.encode()).hexdigest()
                    for value in digest_inputs
                ),
            )
        )
    assert_rows(queries.token_digests(spark, sample_warehouse), expected)
