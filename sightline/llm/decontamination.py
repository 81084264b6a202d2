"""Detect benchmark contamination in a training corpus using BM25 retrieval and n-gram overlap verification.

Benchmark items are split into short *entries*, whose BM25 weights are computed by Spark over the whole benchmark.
Documents are split into overlapping *passages*, so that any quoted entry is fully contained in one. Each passage is
a query that retrieves every entry for which it reaches a given fraction of the entry's self-score. A quote or a
question can score below that threshold, so passages also retrieve items with enough shared n-grams to qualify as a
leak. The document is then compared with the question and the answer of each candidate item.

The corpus is never shuffled. The index is broadcast in shards sized by word count, with one pass per shard.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    left,
    lit,
    log1p,
    pmod,
    regexp_extract,
    substr,
    when,
)

from sightline.llm import arrays, blocks, corpus
from sightline.llm.block_max import BlockMaxIndex
from sightline.llm.corpus import DOC_KEY
from sightline.operators.skew import attach
from sightline.storage.scratch import materialize

ENTRY_WORDS = 32
PASSAGE_WORDS = 96
_STRIDE = PASSAGE_WORDS - ENTRY_WORDS

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75

# A word of an item counts as matched if it is part of an n-gram of this length that also occurs in the document.
MATCH_WORDS = 3

_MATCHES_PER_BATCH = 250_000

_FINDING_FIELDS = {
    "doc": pa.int64(),
    "version": pa.int64(),
    "item": pa.int64(),
    "score": pa.float64(),
    "question_overlap": pa.float64(),
    "answer_overlap": pa.float64(),
    "matched_words": pa.int64(),
    "longest_quote": pa.int64(),
}


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for flagging a document as contaminated. All bounds are inclusive.

    Attributes:
        score: Minimum fraction of an entry's BM25 self-score needed to retrieve it, regardless of word order.
        overlap: Minimum fraction of the words in a question or answer that must match for it to count as leaked.
        quote_words: Number of consecutive matched words that counts as a leak even if the question has not leaked.
        words: Minimum number of matched words for any leak, so that an item such as "yes" drops no documents.
    """

    score: float = 0.5
    overlap: float = 0.6
    quote_words: int = 13
    words: int = 5


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    thresholds: ContaminationThresholds | None = None,
    shard_words: int = 500_000,
) -> DataFrame:
    """Return one row per document and retrieved item, given ``items`` as rows ``(item_id, question, answer)``.

    Matching ignores case and punctuation. A null text, question or answer is treated as empty, and an item without
    words never matches. Duplicate documents and items count once; null ids are preserved. The result does not
    depend on ``shard_words``, the expected number of words in a broadcast shard of the index.

    Returns:
        ``DOC_KEY``, ``item_id``, the best passage's ``score``, ``question_overlap`` and ``answer_overlap`` (null for
        an empty part), ``matched_words``, ``longest_quote`` and ``leak``: ``question_and_answer``, ``question``,
        ``quote``, or null if the candidate failed verification.
    """
    thresholds = thresholds or ContaminationThresholds()
    if not 0 < thresholds.score <= 1:
        raise ValueError(
            f"the score must be above 0 and at most 1, not {thresholds.score}"
        )
    spark = docs.sparkSession
    tokenized = materialize(_tokenize_items(items))
    totals = tokenized.selectExpr(
        "coalesce(sum(n_words), 0) AS words", "coalesce(sum(entries), 1) AS entries"
    ).first()
    postings = materialize(
        _build_bm25_postings(tokenized, totals.words, totals.entries)
    )
    texts = corpus.select_keyed_texts(docs)
    schema = ", ".join(
        f"{name} {'double' if dtype == pa.float64() else 'bigint'}"
        for name, dtype in _FINDING_FIELDS.items()
    )
    num_shards = totals.words // shard_words + 1
    shard_results = []
    for shard_id in range(num_shards):
        in_shard = pmod("item", lit(num_shards)) == shard_id
        tables = (df.filter(in_shard).toArrow() for df in (tokenized, postings))
        shard = corpus.broadcast_from_factory(spark, _IndexShard, *tables, thresholds)
        search = partial(
            _search_shard, shard, thresholds.score, blocks.get_block_bytes(spark)
        )
        shard_results.append(materialize(texts.mapInArrow(search, schema)))
        shard.destroy()
    candidates = attach(
        reduce(DataFrame.union, shard_results).distinct(),
        tokenized.select("item", "item_id"),
        "item",
        "inner",
    )
    return candidates.select(
        *DOC_KEY,
        "item_id",
        *list(_FINDING_FIELDS)[3:],
        _classify_leak(thresholds).alias("leak"),
    )


def contamination_report(
    docs: DataFrame, items: DataFrame, thresholds: ContaminationThresholds | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and verified ``leaks`` from ``find_leaks``, listed by item."""
    leaks = find_leaks(docs, items, thresholds).filter("leak IS NOT NULL")
    leaks_by_doc = corpus.collect_by_document(docs, leaks, "leaks")
    return leaks_by_doc.selectExpr("doc_id", "size(leaks) > 0 AS contaminated", "leaks")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, thresholds: ContaminationThresholds | None = None
) -> DataFrame:
    """Drop rows with a verified leak, preserving all columns. Rows with null or empty text are kept."""
    contaminated_keys = (
        find_leaks(docs, items, thresholds)
        .filter("leak IS NOT NULL")
        .select(DOC_KEY)
        .distinct()
    )
    return corpus.unpack_row(corpus.join_results(docs, contaminated_keys, "left_anti"))


def split_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Split ``(item_id, text)`` rows into a question and an answer.

    If the text has several sentences, the last one is the answer. Otherwise the whole text is the question.
    """
    text = corpus.text_or_empty()
    question = regexp_extract(text, r"(?s)^(.*[.!?:]\s)\s*+\S", 1)
    split_pos = F.length(when(question == "", text).otherwise(question))
    return benchmark.select(
        "item_id",
        left(text, split_pos).alias("question"),
        substr(text, split_pos + 1).alias("answer"),
    )


def _classify_leak(thresholds: ContaminationThresholds) -> Column:
    question_leaked, answer_leaked = (
        F.col(name) >= thresholds.overlap
        for name in ("question_overlap", "answer_overlap")
    )
    return (
        when(F.col("matched_words") < thresholds.words, lit(None))
        .when(question_leaked & answer_leaked, "question_and_answer")
        .when(question_leaked, "question")
        .when(F.col("longest_quote") >= thresholds.quote_words, "quote")
    )


def _tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize like ``split_words``, but into lowercase alphanumeric terms. The third array may contain duplicates."""
    lengths, tokens, words = arrays.split_words(texts)
    word_parts = pc.ascii_split_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pN\pM]+", " ")
    )
    is_term = pc.binary_length(word_parts.flatten()).to_numpy() > 0
    term_offsets = arrays.lengths_to_offsets(is_term)[word_parts.offsets.to_numpy()]
    term_counts = np.diff(term_offsets)[tokens]
    lengths = np.diff(
        arrays.lengths_to_offsets(term_counts)[arrays.lengths_to_offsets(lengths)]
    )
    return (
        lengths,
        arrays.concat_ranges(term_offsets[tokens], term_counts),
        word_parts.flatten().filter(is_term),
    )


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Tokenize questions and answers, deduplicate the items, and add an ``item`` key, ``n_words`` and ``entries``."""
    text_cols = ("question", "answer")

    def to_term_lists(texts: pa.Array) -> pa.ListArray:
        lengths, tokens, terms = _tokenize_texts(texts)
        return pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(lengths).astype(np.int32), terms.take(tokens)
        )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"item_id": batch["item_id"]}
                | {col: to_term_lists(batch[col]) for col in text_cols}
            )

    texts = items.selectExpr(
        "item_id", *(f"coalesce(string({col}), '') AS {col}" for col in text_cols)
    )
    schema = (
        f"item_id {texts.dtypes[0][1]}, question array<string>, answer array<string>"
    )
    return (
        texts.mapInArrow(tokenize_batches, schema)
        .distinct()
        .selectExpr("*", "size(question) + size(answer) AS n_words")
        .selectExpr(
            "*",
            "xxhash64(*, size(question)) AS item",
            f"ceil(n_words / {ENTRY_WORDS}) AS entries",
        )
        .filter("n_words > 0")
    )


def _build_bm25_postings(
    tokenized: DataFrame, total_words: int, total_entries: int
) -> DataFrame:
    """Build BM25 postings ``(item, entry, term, weight)``, with each entry's weights normalized to sum to 1."""
    entry_window = Window.partitionBy("item", "entry")
    term_counts = (
        tokenized.selectExpr(
            "item",
            "entries",
            "n_words",
            "posexplode(concat(question, answer)) AS (position, term)",
        )
        .groupBy("item", expr("position * entries div n_words AS entry"), "term")
        .agg(expr("count(*) AS tf"))
    )
    idf = term_counts.groupBy("term").agg(
        log1p((total_entries - count("*") + 0.5) / (count("*") + 0.5)).alias("idf")
    )
    length_norm = K1 * (
        1 - B + B * F.sum("tf").over(entry_window) * total_entries / max(total_words, 1)
    )
    weight = F.col("idf") * F.col("tf") / (F.col("tf") + length_norm)
    weighted = attach(term_counts, idf, "term", "inner").withColumn("weight", weight)
    return weighted.select(
        "item",
        "entry",
        "term",
        (F.col("weight") / F.sum("weight").over(entry_window)).alias("weight"),
    )


class _IndexShard:
    """The search index for one shard of items, with their words encoded as ``vocabulary`` ids."""

    def __init__(
        self, items: pa.Table, postings: pa.Table, thresholds: ContaminationThresholds
    ) -> None:
        items = items.sort_by("item")
        postings = postings.sort_by(
            [("item", "ascending"), ("entry", "ascending"), ("term", "ascending")]
        )
        terms = postings["term"].combine_chunks().dictionary_encode()
        is_entry_start = arrays.changes(postings["item"].to_numpy()) | arrays.changes(
            postings["entry"].to_numpy()
        )
        self.vocabulary = terms.dictionary
        self.index = BlockMaxIndex(
            terms.indices.to_numpy(),
            np.cumsum(is_entry_start) - 1,
            postings["weight"].to_numpy(),
        )
        self.items = items["item"].to_numpy()
        self.item_of_entry = np.searchsorted(
            self.items, postings["item"].to_numpy()[is_entry_start]
        )
        self.parts = [
            self._numbered(items[part].combine_chunks())
            for part in ("question", "answer")
        ]
        self.runs = _ItemNgrams(*(part.to_pylist() for part in self.parts), thresholds)
        self._postings = (
            terms.indices.to_numpy(),
            postings["entry"].to_numpy(),
            postings["weight"].to_numpy(),
        )
        self._item_postings = np.append(
            np.searchsorted(postings["item"].to_numpy(), self.items), len(postings)
        )

    def score(self, item: int, passage: np.ndarray) -> float:
        """Return the highest normalized BM25 score of ``passage`` across an item's entries."""
        terms, entries, weights = (
            field[slice(*self._item_postings[item : item + 2])]
            for field in self._postings
        )
        return float(np.bincount(entries, weights * np.isin(terms, passage)).max())

    def _numbered(self, term_lists: pa.ListArray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            term_lists.offsets, pc.index_in(term_lists.values, self.vocabulary)
        )


class _ItemNgrams:
    """An index of the n-grams used by the overlap check, giving an upper bound on the overlap of a text span.

    A question or answer shorter than an n-gram could match anywhere. It is assumed to match, and is indexed only if
    the item's short parts alone have enough words for a leak.
    """

    def __init__(
        self,
        questions: list[list[int]],
        answers: list[list[int]],
        thresholds: ContaminationThresholds,
    ) -> None:
        self._evidence = thresholds
        part_lengths = np.array(
            [list(map(len, questions)), list(map(len, answers))], np.int64
        )
        self._question_words = part_lengths[0]
        self._short = part_lengths * (part_lengths < MATCH_WORDS)
        self._spans = PASSAGE_WORDS + 2 * (part_lengths.sum(axis=0) + ENTRY_WORDS)
        rows_by_length = defaultdict(list)
        for item, (question, answer) in enumerate(zip(questions, answers, strict=True)):
            ngrams = list(enumerate(_iter_ngrams(question + answer, MATCH_WORDS)))
            if self._short[:, item].sum() >= thresholds.words:
                ngrams += [
                    part
                    for part in ((0, question), (len(question), answer))
                    if 0 < len(part[1]) < MATCH_WORDS
                ]
            for offset, ngram in ngrams:
                rows_by_length[len(ngram)].append((item, offset, len(ngram), *ngram))
        tables = [
            np.array(rows, np.int64).T.copy() for rows in rows_by_length.values()
        ] or [np.zeros((4, 0), np.int64)]
        hashes = np.concatenate([arrays.combine_hashes(table[3:]) for table in tables])
        order = np.argsort(hashes)
        self._lengths = list(rows_by_length)
        self._hashes = hashes[order]
        self._items, self._offsets, self._sizes = np.hstack(
            [table[:3] for table in tables]
        )[:, order]
        self._occupied = np.zeros(32 << len(hashes).bit_length(), bool)
        self._occupied[self._slots(hashes)] = True

    def search(
        self, tokens: np.ndarray, doc_offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(doc, item, position)`` for each n-gram in a potential leak. ``doc_offsets`` delimits the documents."""
        if not self._lengths:
            return
        matches = np.hstack(
            [self._matches(tokens.astype(np.int64), length) for length in self._lengths]
        )
        positions, index_starts, counts = matches[:, np.argsort(matches[0])]
        docs = np.searchsorted(doc_offsets, positions, "right") - 1
        doc_starts = np.flatnonzero(arrays.changes(docs))
        batch_starts = doc_starts[
            arrays.changes(
                arrays.lengths_to_offsets(counts)[doc_starts] // _MATCHES_PER_BATCH
            )
        ]
        for batch in np.split(np.arange(len(docs)), batch_starts)[1:]:
            match_ids = np.repeat(batch, counts[batch])
            ngram_ids = arrays.concat_ranges(index_starts[batch], counts[batch])
            order = np.argsort(self._items[ngram_ids], kind="stable")
            order = order[
                (
                    positions[match_ids] + self._sizes[ngram_ids]
                    <= doc_offsets[docs[match_ids] + 1]
                )[order]
            ]
            yield from self._sufficient(
                docs[match_ids[order]], positions[match_ids[order]], ngram_ids[order]
            )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._occupied) - 1)

    def _matches(self, tokens: np.ndarray, length: int) -> np.ndarray:
        """Look up n-grams of ``length`` and return three rows: token positions, first index positions and match counts."""
        num_ngrams = max(len(tokens) - length + 1, 0)
        hashes = arrays.combine_hashes(
            tokens[shift : shift + num_ngrams] for shift in range(length)
        )
        positions = np.flatnonzero(self._occupied[self._slots(hashes)])
        starts, ends = (
            np.searchsorted(self._hashes, hashes[positions], side)
            for side in ("left", "right")
        )
        return np.array([positions, starts, ends - starts])[:, ends > starts]

    def _sufficient(
        self, docs: np.ndarray, positions: np.ndarray, ngram_ids: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Keep the matches whose span covers enough of the item. Input must be sorted by item and position.

        A span ends at a gap wider than a passage's context window.
        """
        items = self._items[ngram_ids]
        lengths = self._sizes[ngram_ids]
        is_span_start = (
            arrays.changes(items)
            | arrays.changes(docs)
            | (np.diff(positions, prepend=0) > self._spans[items])
        )
        span_ids = np.cumsum(is_span_start) - 1
        span_items = items[is_span_start]
        width = self._spans.max()
        covered = arrays.sorted_unique(
            arrays.concat_ranges(span_ids * width + self._offsets[ngram_ids], lengths)
        )
        word_spans, offsets = np.divmod(covered, width)
        question_lens = self._question_words[span_items]
        short_lens = self._short[:, span_items]
        word_counts = np.bincount(
            word_spans, minlength=len(span_items)
        ) + short_lens.sum(axis=0)
        overlap = (
            arrays.sum_by_group(
                word_spans, offsets < question_lens[word_spans], len(span_items)
            )
            + short_lens[0]
        ) / np.maximum(question_lens, 1)
        meets_threshold = (overlap >= self._evidence.overlap) | (
            word_counts >= self._evidence.quote_words
        )
        mask = (meets_threshold & (word_counts >= self._evidence.words))[span_ids]
        return zip(
            docs[mask].tolist(),
            items[mask].tolist(),
            positions[mask].tolist(),
            strict=True,
        )


def _search_shard(
    shard: Broadcast, score: float, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_bytes(batches, size):
        lengths, tokens, terms = _tokenize_texts(batch["text"])
        tokens = (
            pc.index_in(terms, shard.value.vocabulary).fill_null(-1).to_numpy()[tokens]
        )
        doc_offsets = arrays.lengths_to_offsets(lengths)
        passage_counts = np.maximum(-((ENTRY_WORDS - lengths) // _STRIDE), 1)
        passage_docs = arrays.lengths_to_segment_ids(passage_counts)
        starts = (
            doc_offsets[passage_docs]
            + arrays.concat_ranges(np.zeros_like(passage_counts), passage_counts)
            * _STRIDE
        )
        ends = np.minimum(starts + PASSAGE_WORDS, doc_offsets[passage_docs + 1])

        in_vocab = np.flatnonzero(tokens >= 0)
        query_starts = np.searchsorted(in_vocab, starts)
        query_lens = np.searchsorted(in_vocab, ends) - query_starts
        candidates = defaultdict(list)
        queries = (
            arrays.lengths_to_segment_ids(query_lens),
            tokens[in_vocab][arrays.concat_ranges(query_starts, query_lens)],
        )
        for passage, entry, passage_score in shard.value.index.search(*queries, score):
            candidates[passage_docs[passage], shard.value.item_of_entry[entry]].append(
                (passage_score, starts[passage])
            )

        passage_offsets = arrays.lengths_to_offsets(passage_counts)
        ngram_hits = {
            (
                passage_offsets[doc]
                + min(
                    (position - doc_offsets[doc]) // _STRIDE, passage_counts[doc] - 1
                ),
                item,
            )
            for doc, item, position in shard.value.runs.search(tokens, doc_offsets)
        }
        for passage, item in ngram_hits:
            passage_score = shard.value.score(
                item, tokens[starts[passage] : ends[passage]]
            )
            candidates[passage_docs[passage], item].append(
                (passage_score, starts[passage])
            )

        rows = []
        for (doc, item), hits in candidates.items():
            parts = [part[item].as_py() for part in shard.value.parts]
            context = _extract_context_words(
                tokens[doc_offsets[doc] : doc_offsets[doc + 1]],
                [start - doc_offsets[doc] for _, start in hits],
                parts,
            )
            row = {name: batch[name][doc].as_py() for name in DOC_KEY} | {
                "item": shard.value.items[item]
            }
            rows.append(
                row
                | {"score": round(max(hits)[0], 9)}
                | _compute_overlap_metrics(context, *parts)
            )
        yield pa.RecordBatch.from_pylist(rows, pa.schema(_FINDING_FIELDS))


def _extract_context_words(
    tokens: np.ndarray, passage_starts: list[int], parts: list[list[int]]
) -> list[int]:
    """Return the tokens within the item's length plus ``ENTRY_WORDS`` of a matching passage, with -1 for each gap."""
    margin = sum(map(len, parts)) + ENTRY_WORDS
    in_context = np.zeros(len(tokens), bool)
    for start in passage_starts:
        in_context[max(start - margin, 0) : start + PASSAGE_WORDS + margin] = True
    return np.where(in_context, tokens, -1)[
        in_context | arrays.changes(in_context)
    ].tolist()


def _iter_ngrams(tokens: list[int], length: int) -> Iterator[tuple[int, ...]]:
    return zip(*(tokens[shift:] for shift in range(length)), strict=False)


def _matched_word_mask(context: list[int], part: list[int]) -> np.ndarray:
    length = min(MATCH_WORDS, len(part))
    shared_ngrams = set(_iter_ngrams(part, length)).intersection(
        _iter_ngrams(context, length)
    )
    mask = np.zeros(len(part), bool)
    for start, ngram in enumerate(_iter_ngrams(part, length)):
        if ngram in shared_ngrams:
            mask[start : start + length] = True
    return mask


def _compute_overlap_metrics(
    context: list[int], question: list[int], answer: list[int]
) -> dict[str, float | None]:
    question_mask = _matched_word_mask(context, question)
    answer_mask = _matched_word_mask(context, answer)
    # A quote may cross the question/answer boundary with less than a full n-gram on one side.
    starts, ends = arrays.find_true_runs(
        np.concatenate([question_mask, answer_mask])
        | _matched_word_mask(context, question + answer)
    )
    return {
        "question_overlap": question_mask.mean() if question else None,
        "answer_overlap": answer_mask.mean() if answer else None,
        "matched_words": (ends - starts).sum(),
        "longest_quote": (ends - starts).max(initial=0),
    }
