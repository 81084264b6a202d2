"""Byte-pair encoding (BPE) and decoding using tokenizer files from the ``tokenizers`` library.

Each task splits a batch of texts into chunks at whitespace, pre-tokenizes each distinct chunk once, and encodes
each distinct word once with ``MergeTable``. There is no shuffle, and only the tokenizer is broadcast.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from sightline.llm import arrays, blocks, corpus
from sightline.llm.merges import MergeTable

# Default pre-tokenizer pattern for byte-level tokenizers that do not define their own.
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Latin text, which all Unicode versions and regex engines treat identically. Other chunks fall back to the
# library's normalizer and pre-tokenizer, which are several times slower.
_LATIN_TEXT_PATTERN = r"^[\t\n\r\x20-\x7E\x{A1}-\x{24F}]*$"

_LOWERCASE_NORMALIZER = {"type": "Lowercase"}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

_OUTPUT_BATCH_ROWS = 256


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode_documents(
    docs: DataFrame, tokenizer_path: str, *, decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, matching ``tokenizers`` with no special tokens added.

    ``tokenizer_path`` is read on the driver. If ``decoded`` is set, a column of that name holds the round-tripped
    text. No truncation or padding is applied, and null or empty text yields no tokens. Each row is encoded
    independently, regardless of its id; other columns are ignored.
    """
    codec = _broadcast_codec(docs.sparkSession, tokenizer_path)
    block_bytes = blocks.get_block_bytes(docs.sparkSession)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches, block_bytes):
            encoded = pa.table(
                {"doc_id": batch["doc_id"], "ids": codec.value.encode(batch["text"])}
            )
            for sub_batch in encoded.to_batches(_OUTPUT_BATCH_ROWS):
                yield (
                    sub_batch.append_column(
                        "decoded", codec.value.decode(sub_batch["ids"])
                    )
                    if decoded
                    else sub_batch
                )

    texts = docs.select(
        col("doc_id").cast("bigint"), corpus.text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        encode_batches, "doc_id bigint, ids array<int>" + ", decoded string" * decoded
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids``, matching ``tokenizers`` with special tokens kept.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown ids are skipped, and a null
    list yields an empty string.
    """
    codec = _broadcast_codec(encoded_df.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in pa.table(batch).to_batches(_OUTPUT_BATCH_ROWS):
                yield pa.record_batch(
                    {
                        "doc_id": sub_batch["doc_id"],
                        "text": codec.value.decode(sub_batch["ids"]),
                    }
                )

    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(ids, array()) AS ids"
    )
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, text string")


def _broadcast_codec(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``Codec``. An unsupported tokenizer fails fast on the driver rather than in every task."""
    source = Path(path).read_text(encoding="utf-8")
    _get_pretokenizer_pattern(json.loads(source))
    return corpus.broadcast_from_factory(spark, Codec, source)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


def _get_stage_steps(stage: dict[str, Any] | None, field: str) -> list[dict[str, Any]]:
    return stage.get(field, [stage]) if stage else []


def _get_pretokenizer_pattern(config: dict[str, Any]) -> str:
    """Return the pre-tokenizer's word regex. Raise ``ValueError`` if ``Codec`` does not support the config."""
    model = config["model"]
    normalizers = _get_stage_steps(config["normalizer"], "normalizers")
    pattern, supported_normalizers = None, [{"type": "NFC"}, _LOWERCASE_NORMALIZER]
    match _get_stage_steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            pattern = _BYTE_LEVEL_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": split_pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if regex.findall(split_pattern, " a 1 . ") == ["a", "1", "."]:
            pattern, supported_normalizers = split_pattern, [
                *supported_normalizers,
                _WHITESPACE_NORMALIZER,
            ]
    if (
        pattern is None
        or model["type"] != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(step not in supported_normalizers for step in normalizers)
        or any(
            step["type"] != "ByteLevel"
            for step in _get_stage_steps(config["decoder"], "decoders")
        )
        or any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or regex.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "only byte-level BPE vocabularies with at most NFC and lower-casing are supported"
        )
    return pattern


def _get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``strings`` and their offsets, including the final end offset."""
    binary = strings.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset :][
        : len(binary) + 1
    ]
    return (
        np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _gather_and_concat_lists(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Gather ``lists`` at ``indices`` and concatenate the results between each pair of consecutive ``offsets``."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(offsets), gathered.values)


class Codec:
    """A BPE encoder and decoder for Arrow arrays, built from the contents of a tokenizer file."""

    def __init__(self, source: str) -> None:
        config = json.loads(source)
        tokenizer = Tokenizer.from_str(source)
        self._word = regex.compile(_get_pretokenizer_pattern(config))
        self._lowercase = _LOWERCASE_NORMALIZER in _get_stage_steps(
            config["normalizer"], "normalizers"
        )
        self._normaliser = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        model = config["model"]
        alphabet = _bytes_to_unicode()
        vocab = model["vocab"] | self._special_ids
        self._byte_of = {ord(char): byte for byte, char in enumerate(alphabet)}
        self._inner_ids = np.array([vocab[char] for char in alphabet])
        self._final_ids = np.array(
            [vocab[char + (model.get("end_of_word_suffix") or "")] for char in alphabet]
        )
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.merges = MergeTable(
            len(vocab),
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        )
        self.spellings = pa.array(sorted(vocab, key=vocab.get))
        self._token_bytes = None
        if config["decoder"]:
            tokens = self.spellings.to_pylist()
            self._token_bytes = pa.array(
                [
                    t.encode() if t in self._special_ids else self._bytes(t)
                    for t in tokens
                ]
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, offsets = _get_bytes_and_offsets(texts)
        # Split before any space or newline adjacent to a visible ASCII character; no word spans that boundary.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_visible = (data > 0x20) & (data < 0x7F)
        is_boundary[1:-2] = ((data == 0x20) | (data == 0x0A))[1:-1] & (
            is_visible[:-2] | is_visible[2:]
        )
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
        )
        chunks = chunks.dictionary_encode()
        return _gather_and_concat_lists(
            self._encode_chunks(chunks.dictionary),
            chunks.indices,
            np.searchsorted(chunk_offsets, offsets),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        tokens = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (tokens >= 0) & (tokens < len(self.spellings))
        offsets = arrays.lengths_to_offsets(in_vocab)[
            ids.offsets.to_numpy() - ids.offsets[0].as_py()
        ].astype(np.int32)
        if self._token_bytes is None:
            return pc.binary_join(
                pa.ListArray.from_arrays(
                    offsets, self.spellings.take(tokens[in_vocab])
                ),
                " ",
            )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._token_bytes.take(tokens[in_vocab])),
            b"",
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _bytes(self, chars: str) -> bytes:
        return chars.translate(self._byte_of).encode("latin-1")

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        fast_path_mask = pc.match_substring_regex(chunks, _LATIN_TEXT_PATTERN)
        for special_token in self._special_ids:
            fast_path_mask = pc.and_not(
                fast_path_mask, pc.match_substring(chunks, special_token)
            )
        find_words = self._word.findall
        normalize_case = str.lower if self._lowercase else str
        flagged_chunks = zip(
            chunks.to_numpy(zero_copy_only=False),
            fast_path_mask.to_numpy(zero_copy_only=False),
            strict=True,
        )
        chunk_words = pa.array(
            (
                (
                    find_words(normalize_case(chunk))
                    if use_fast_path
                    else self._split(chunk)
                )
                for chunk, use_fast_path in flagged_chunks
            ),
            pa.list_(pa.binary()),
        )
        words = chunk_words.values.dictionary_encode()
        return _gather_and_concat_lists(
            self._encode_words(words.dictionary),
            words.indices,
            chunk_words.offsets.to_numpy(),
        )

    def _split(self, chunk: str) -> list[bytes]:
        """Pre-tokenize an arbitrary chunk. Special tokens are prefixed with 0xFF, which never occurs in UTF-8."""
        words = []
        for index, part in enumerate(self._special.split(chunk)):
            if index % 2:
                words.append(b"\xff" + part.encode())
            else:
                normalized = (
                    self._normaliser.normalize_str(part) if self._normaliser else part
                )
                words += [
                    self._bytes(word)
                    for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = _get_bytes_and_offsets(words)
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        tokens, counts = self.merges.encode(symbols, np.diff(offsets))
        special_indices = np.flatnonzero(data[offsets[:-1]] == 0xFF)
        special_ids = [
            [self._special_ids[word[1:].decode()]]
            for word in words.take(special_indices).to_pylist()
        ]
        bpe_ids = pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(counts).astype(np.int32), tokens.astype(np.int32)
        )
        indices = np.arange(len(words))
        indices[special_indices] = len(words) + np.arange(len(special_indices))
        return pa.concat_arrays([bpe_ids, pa.array(special_ids, bpe_ids.type)]).take(
            indices
        )
