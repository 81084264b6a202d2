"""Score documents with a hierarchical Pitman-Yor bigram language model trained on the same corpus (Teh, ACL 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the words that follow it.
Each table contributes one customer to a shared parent (unigram) restaurant, which has a uniform base distribution.

The seating arrangement is sampled by blocked Gibbs sweeps over the whole corpus. For each word, a sweep first samples
its table count and weight in the parent, and an auxiliary Gamma variable for its own restaurant. Given these, the
table counts of all bigrams are independent, so even the most frequent context can be sampled across many tasks.
A bigram seen once has exactly one table and needs no sampling. Predictions are averaged over the post-burn-in sweeps.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from sightline.llm import arrays, blocks, corpus
from sightline.llm.blocks import BlockTable
from sightline.llm.packing import Arrays
from sightline.llm.seating import sample_table_counts
from sightline.storage.scratch import materialize, release

# The end-of-text token is also the context of the first word. Words contain no whitespace, so it cannot collide.
_BOUNDARY_TOKEN = "\n"

# Per-word statistics recorded for each sample. A *joiner* is a customer seated at an existing table.
_SAMPLED_FIELDS = ("context_joiners", "dish_joiners", "parent_tables")

_SCORES_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class PitmanYor:
    """Hyperparameters for the context and parent Pitman-Yor processes, and Gibbs sampler settings."""

    discount: float = 0.7
    strength: float = 10.0
    parent_discount: float = 0.75
    parent_strength: float = 100.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts must lie between 0 and 1")
        if (
            min(self.strength, self.parent_strength, self.samples) <= 0
            or self.burn_in < 0
        ):
            raise ValueError(
                "strengths and samples must be positive, and burn_in not negative"
            )


@dataclass(frozen=True)
class _ModelTotals:
    """Training token count, vocabulary size, and the parent restaurant's customer and table counts per sample."""

    tokens: int
    words: int
    parent_customers: np.ndarray
    parent_tables: np.ndarray


def score_documents(
    docs: DataFrame, held_out: Column | None = None, model: PitmanYor | None = None
) -> DataFrame:
    """Train ``model`` on all rows that are not ``held_out``, and score every row.

    Each text is tokenized into words, with A-Z lowercased, plus an end token. A null or empty text has only the end
    token. All out-of-vocabulary words count as a single extra word. Rows where ``held_out`` is null are used for
    training, duplicate rows count each time, and null IDs are preserved. With no training rows, every token has
    probability 1.

    Returns:
        ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
        ``base_score`` (the text's log10 probability under a unigram model with add-one smoothing),
        ``score`` (its log10 probability under ``model``), and the model's ``perplexity``.
    """
    model = model or PitmanYor()
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = docs.select(
        corpus.doc_key_columns()[0],
        is_held_out.alias("held_out"),
        corpus.text_or_empty().alias("text"),
    )
    with corpus.lean_storage(docs.sparkSession):
        token_blocks = blocks.build_blocks(texts, _encode_batch)
        counts = [
            materialize(blocks.aggregate_by_key(token_blocks, count_fn))
            for count_fn in (_count_words, _count_bigrams)
        ]
        seating = blocks.update_blocks(
            token_blocks,
            counts,
            partial(_initialize_seating, model),
            ["tokens", "words", "joiners"],
        )
        release(*counts)
        seating, totals = _run_gibbs_chain(seating, model)
        model_stats = [
            materialize(
                blocks.aggregate_by_key(
                    token_blocks,
                    partial(_build_word_requests, model),
                    also=(seating, _get_word_samples),
                )
            ),
            materialize(
                blocks.aggregate_by_key(
                    token_blocks,
                    _build_bigram_requests,
                    also=(seating, _get_bigram_samples),
                )
            ),
        ]
        release(seating.table)
    scores = blocks.map_blocks_with_totals(
        token_blocks, model_stats, partial(_score_block, model, totals), _SCORES_SCHEMA
    )
    return scores.select(
        corpus.restore_doc_id("doc_id").alias("doc_id"),
        "held_out",
        "n_tokens",
        "n_known",
        lit(totals.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        expr("pow(10, -score / n_tokens) AS perplexity"),
    )


def _encode_batch(batch: pa.RecordBatch) -> Arrays:
    """Encode texts as one ``tokens`` array of indexes into hashed ``words``, most frequent first to aid compression."""
    lengths, indexes, words = arrays.split_words(batch["text"])
    hashes = np.append(
        arrays.hash_strings(words), arrays.hash_strings(pa.array([_BOUNDARY_TOKEN]))
    )
    token_stream = np.insert(indexes, np.cumsum(lengths), len(words))
    frequency_order = np.argsort(-np.bincount(token_stream), kind="stable")
    return {
        "doc": batch["doc"].to_numpy(),
        "held_out": batch["held_out"].to_numpy(zero_copy_only=False),
        "lengths": lengths + 1,
        "words": hashes[frequency_order],
        "tokens": np.argsort(frequency_order).astype(np.int32)[token_stream],
    }


def _hash_bigrams(
    words: np.ndarray, contexts: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    return arrays.combine_hashes([words])[contexts] ^ words[targets]


def _index_bigrams(block: Arrays) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's distinct (context, token) bigram keys and each token's index into them."""
    return arrays.factorize_hashes(
        _hash_bigrams(block["words"], np.roll(block["tokens"], 1), block["tokens"])
    )


def _training_token_mask(block: Arrays) -> np.ndarray:
    return np.repeat(~block["held_out"], block["lengths"])


def _count_words(block: Arrays) -> Arrays:
    order = arrays.argsort_hashes(block["words"])
    counts = np.bincount(
        block["tokens"][_training_token_mask(block)], minlength=len(order)
    )
    return {"key": block["words"][order], "count": counts[order]}


def _count_bigrams(block: Arrays) -> Arrays:
    keys, bigram_ids = _index_bigrams(block)
    return {
        "key": keys,
        "count": np.bincount(
            bigram_ids[_training_token_mask(block)], minlength=len(keys)
        ),
    }


def _rank_tokens(block: Arrays) -> np.ndarray:
    """Map each token to its index in the block's word totals."""
    return arrays.factorize_hashes(block["words"])[1][block["tokens"]]


def _initialize_seating(
    model: PitmanYor, block: Arrays, words: Arrays, pairs: Arrays
) -> Arrays:
    """Initialize the sampler state for the words and repeated bigrams that this block owns."""
    tokens = _rank_tokens(block)
    bigram_positions = np.empty(len(pairs["count"]), np.int64)
    bigram_positions[_index_bigrams(block)[1]] = np.arange(len(tokens))
    is_repeated = pairs["owned"] & (pairs["count"] > 1)
    customers = pairs["count"][is_repeated]
    contexts = tokens[bigram_positions[is_repeated] - 1]
    targets = tokens[bigram_positions[is_repeated]]
    counts = words["count"] * words["owned"]
    keep_mask = counts > 0
    keep_mask[contexts] = keep_mask[targets] = True
    new_word_ids = np.cumsum(keep_mask) - 1
    tables = np.ceil(customers**model.discount).astype(np.int64)
    return {
        "key": np.sort(block["words"])[keep_mask],
        "count": counts[keep_mask],
        **{
            name: np.zeros((keep_mask.sum(), model.samples), np.int64)
            for name in _SAMPLED_FIELDS
        },
        "contexts": new_word_ids[contexts],
        "dishes": new_word_ids[targets],
        "customers": customers,
        "tables": tables,
        "sampled_joiners": np.zeros_like(tables),
        "tokens": counts.sum(),
        "words": np.count_nonzero(counts),
        "joiners": (customers - tables).sum(),
    }


def _run_gibbs_chain(
    seating: BlockTable, model: PitmanYor
) -> tuple[BlockTable, _ModelTotals]:
    """Run the Gibbs sampler, recording samples in the seating state and materializing it after each sweep."""
    n_tokens = seating.sums["tokens"]
    vocab_size = seating.sums["words"]
    rng = np.random.default_rng(model.seed)
    customers, tables = [], [vocab_size]
    for sweep in range(model.burn_in + model.samples):
        customers.append(n_tokens - seating.sums["joiners"])
        rate = rng.gamma(model.parent_strength / model.parent_discount + tables[-1]) / (
            vocab_size + 1
        )
        word_params = blocks.aggregate_by_key(
            seating,
            _count_joiners,
            finish=partial(_sample_word_parameters, model, sweep, rate, customers[-1]),
        )
        next_seating = blocks.update_blocks(
            seating,
            [word_params],
            partial(_resample_seating, model, sweep),
            ["joiners", "parent_total"],
        )
        release(seating.table)
        seating = next_seating
        tables.append(seating.sums["parent_total"])
    return seating, _ModelTotals(
        n_tokens,
        vocab_size,
        np.array(customers[-model.samples :]),
        np.array(tables[-model.samples :]),
    )


def _count_joiners(seating: Arrays) -> Arrays:
    joiners = seating["customers"] - seating["tables"]
    n_words = len(seating["key"])
    return {
        "key": seating["key"],
        "count": seating["count"],
        "context_joiners": arrays.sum_by_group(seating["contexts"], joiners, n_words),
        "dish_joiners": arrays.sum_by_group(seating["dishes"], joiners, n_words),
    }


def _sample_word_parameters(
    model: PitmanYor,
    sweep: int,
    rate: float,
    all_customers: int,
    words: Arrays,
    part: int,
) -> Arrays:
    """Sample each word's parent table count, parent weight and context rate, given all context table counts."""
    rng = np.random.default_rng([model.seed, sweep, 0, part])
    parent_customers = words["count"] - words["dish_joiners"]
    parent_tables = sample_table_counts(
        parent_customers,
        np.full(len(parent_customers), rate),
        model.parent_discount,
        rng,
    )
    weights = (
        rng.gamma(parent_customers - model.parent_discount * parent_tables)
        + model.parent_discount * rate
    )
    context_tables = words["count"] - words["context_joiners"]
    return {
        "context_joiners": words["context_joiners"],
        "dish_joiners": words["dish_joiners"],
        "parent_tables": parent_tables,
        "weight": (weights / (model.parent_strength + all_customers)).astype(
            np.float32
        ),
        "rate": rng.gamma(model.strength / model.discount + context_tables).astype(
            np.float32
        ),
    }


def _resample_seating(
    model: PitmanYor, sweep: int, seating: Arrays, words: Arrays
) -> Arrays:
    """Record the current seating as a sample if burn-in is complete, then resample the table counts."""
    is_owned = seating["count"] > 0
    if sweep >= model.burn_in:
        seating["sampled_joiners"] += seating["customers"] - seating["tables"]
        for name in _SAMPLED_FIELDS:
            seating[name][:, sweep - model.burn_in] = words[name] * is_owned
    rng = np.random.default_rng(
        [model.seed, sweep, 1, xxhash.xxh3_64_intdigest(seating["key"])]
    )
    rates = words["rate"][seating["contexts"]] * words["weight"][seating["dishes"]]
    tables = sample_table_counts(seating["customers"], rates, model.discount, rng)
    joiners = (seating["customers"] - tables).sum()
    return seating | {
        "tables": tables,
        "joiners": joiners,
        "parent_total": words["parent_tables"][is_owned].sum(),
    }


def _build_word_requests(model: PitmanYor, block: Arrays) -> Arrays:
    return _count_words(block) | dict.fromkeys(
        _SAMPLED_FIELDS, np.zeros((len(block["words"]), model.samples), np.int64)
    )


def _get_word_samples(seating: Arrays) -> Arrays:
    is_owned = seating["count"] > 0
    return {name: seating[name][is_owned] for name in ("key", *_SAMPLED_FIELDS)} | {
        "count": np.zeros(is_owned.sum(), np.int64)
    }


def _build_bigram_requests(block: Arrays) -> Arrays:
    counts = _count_bigrams(block)
    return counts | {"joiners": np.zeros_like(counts["count"])}


def _get_bigram_samples(seating: Arrays) -> Arrays:
    keys = _hash_bigrams(seating["key"], seating["contexts"], seating["dishes"])
    return {
        "key": keys,
        "count": np.zeros(len(keys), np.int64),
        "joiners": seating["sampled_joiners"],
    }


def _score_block(
    model: PitmanYor, totals: _ModelTotals, block: Arrays, words: Arrays, pairs: Arrays
) -> pa.Table:
    """Score a block's documents, averaging each token's predictive probability over samples before taking the log."""
    tokens = _rank_tokens(block)
    contexts = np.roll(tokens, 1)
    counts = words["count"]
    discounted_counts = (1 - model.discount) * pairs.pop(
        "count"
    ) + model.discount / model.samples * pairs.pop("joiners")
    probs = discounted_counts[_index_bigrams(block)[1]]
    for sample in range(model.samples):
        context_joiners, dish_joiners, parent_tables = (
            words[name][:, sample] for name in _SAMPLED_FIELDS
        )
        uniform_mass = (
            model.parent_strength + model.parent_discount * totals.parent_tables[sample]
        ) / (totals.words + 1)
        parent_probs = (
            counts - dish_joiners - model.parent_discount * parent_tables + uniform_mass
        )
        parent_probs /= (
            model.parent_strength + totals.parent_customers[sample]
        ) * model.samples
        probs += (model.strength + model.discount * (counts - context_joiners))[
            contexts
        ] * parent_probs[tokens]
    probs /= (model.strength + counts)[contexts]
    doc_starts = arrays.lengths_to_offsets(block["lengths"])[:-1]
    return pa.table(
        {
            "doc_id": block["doc"],
            "held_out": block["held_out"],
            "n_tokens": block["lengths"],
            "n_known": np.add.reduceat(
                (counts > 0)[tokens], doc_starts, dtype=np.int64
            ),
            "base_score": np.add.reduceat(
                np.log10((counts + 1) / (totals.tokens + totals.words + 1))[tokens],
                doc_starts,
            ),
            "score": np.add.reduceat(np.log10(probs), doc_starts),
        }
    )
