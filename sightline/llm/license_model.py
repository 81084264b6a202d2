"""Train the licence classifier: multinomial logistic regression on a paragraph's unigrams and bigrams.

Positive examples are templates augmented with token masking and surrounding prose. The ``UNKNOWN`` class consists of
prose, hard negatives and templates with family-specific words masked. The training set does not grow with the corpus.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from sightline.llm.license_notices import STOP_WORDS, HARD_NEGATIVES, LICENSE_TEMPLATES

UNKNOWN = "unknown"

# Token separators for lowercased text: runs of ASCII and Latin-1 symbols, whitespace and Unicode general punctuation.
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\xBF\u2000-\u206F]+"

_AUGMENTATION_COPIES = 40
_STEPS = 150
_LEARNING_RATE = 4.0
_MOMENTUM = 0.9
_SHRINKAGE = 1e-5


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated classifier with ``weights`` of shape ``(n_features, n_classes)`` and a per-class ``bias``.

    ``features`` lists the n-grams. ``templates`` holds the feature indices of each template, grouped by class.
    """

    classes: list[str]
    features: list[str]
    weights: np.ndarray
    bias: np.ndarray
    templates: list[list[list[int]]]
    held_out_accuracy: float


def fit_license_model(
    prose: Sequence[str] = (),
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    max_false_positive_rate: float = 0.01,
    seed: int = 0,
) -> LicenseModel:
    """Fit the classifier on 75% of the examples and calibrate it on the held-out 25%.

    Calibration scales the logits to maximise the likelihood, then raises the ``UNKNOWN`` bias until at most
    ``max_false_positive_rate`` of its held-out examples are classified as a licence family.
    """
    classes = [UNKNOWN, *templates]
    source_texts = [
        text for texts in (*templates.values(), HARD_NEGATIVES) for text in texts
    ]
    features = sorted(
        {ngram for text in source_texts for ngram in _extract_ngrams(_tokenize(text))}
    )
    feature_index = {ngram: i for i, ngram in enumerate(features)}

    def vectorize(words: list[str]) -> list[int]:
        return sorted(
            feature_index[ngram]
            for ngram in _extract_ngrams(words)
            if ngram in feature_index
        )

    # Append an intercept feature to every example; its weights are the bias.
    examples = list(
        _generate_training_examples(
            [_tokenize(text) for text in prose], templates, random.Random(seed)
        )
    )
    rows = [[*vectorize(words), len(features)] for words, _ in examples]
    labels = np.array([classes.index(family) for _, family in examples])
    train_indices = [i for i in range(len(rows)) if i % 4]
    weights = _fit_proximal_gradient(
        [rows[i] for i in train_indices],
        labels[train_indices],
        (len(features) + 1, len(classes)),
    )

    logits = np.array([weights[row].sum(axis=0) for row in rows[::4]])
    held_out_labels = labels[::4]
    label_indices = np.arange(len(held_out_labels)), held_out_labels
    scale = max(
        np.geomspace(0.5, 2, 21),
        key=lambda factor: np.log(_softmax(logits * factor)[label_indices]).sum(),
    )
    margins = (logits[:, 1:].max(axis=1) - logits[:, 0])[held_out_labels == 0]
    bias_offset = max(
        0.0, np.quantile(margins, 1 - max_false_positive_rate, method="higher")
    )
    weights[-1, 0] += bias_offset
    logits[:, 0] += bias_offset
    return LicenseModel(
        classes,
        features,
        weights[:-1] * scale,
        weights[-1] * scale,
        [
            [vectorize(_tokenize(text)) for text in templates.get(family, ())]
            for family in classes
        ],
        float(np.mean(logits.argmax(axis=1) == held_out_labels)),
    )


def _tokenize(text: str) -> list[str]:
    return [
        word
        for word in re.split(
            SEPARATOR_PATTERN, text.lower().replace("licenc", "licens")
        )
        if word
    ]


def _extract_ngrams(words: list[str]) -> set[str]:
    content_words = {
        word for word in words if word not in STOP_WORDS and not word.isdigit()
    }
    return content_words | {
        f"{left} {right}"
        for left, right in pairwise(words)
        if left in content_words or right in content_words
    }


def _generate_training_examples(
    prose: list[list[str]], templates: Mapping[str, Sequence[str]], rng: random.Random
) -> Iterator[tuple[list[str], str]]:
    vocabularies = [
        {word for text in texts for word in _tokenize(text)}
        for texts in templates.values()
    ]
    family_counts = Counter(word for vocabulary in vocabularies for word in vocabulary)
    common_words = {
        word for word, count in family_counts.items() if count > len(templates) / 3
    } | set(STOP_WORDS)

    def augment(words: list[str]) -> list[str]:
        context = rng.choice(prose) if prose and rng.random() < 0.5 else []
        insert_pos = rng.randint(0, len(context))
        masked_words = [
            word if rng.random() > (0.15 if word in common_words else 0.02) else "?"
            for word in words
        ]
        return context[:insert_pos] + masked_words + context[insert_pos:]

    for family, texts in {**templates, UNKNOWN: HARD_NEGATIVES}.items():
        for words in map(_tokenize, texts):
            yield from ((augment(words), family) for _ in range(_AUGMENTATION_COPIES))
            generic_template = [word if word in common_words else "?" for word in words]
            yield from (
                (augment(generic_template), UNKNOWN)
                for _ in range(_AUGMENTATION_COPIES // 8)
            )
    yield from ((words, UNKNOWN) for words in prose)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_proximal_gradient(
    rows: list[list[int]], labels: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Minimise L1-regularised mean log loss on sparse ``rows`` using proximal gradient descent with momentum."""
    lengths = np.array([len(row) for row in rows])
    features = np.concatenate(rows)
    row_offsets = np.cumsum(lengths) - lengths
    feature_order = np.argsort(features, kind="stable")
    active_features, feature_offsets = np.unique(
        features[feature_order], return_index=True
    )
    row_indices = np.repeat(np.arange(len(rows)), lengths)[feature_order]
    weights, velocity = np.zeros((2, *shape), np.float32)
    for _ in range(_STEPS):
        errors = _softmax(
            np.add.reduceat(weights.T[:, features], row_offsets, axis=1).T
        )
        errors[np.arange(len(rows)), labels] -= 1
        velocity *= _MOMENTUM
        gradient = np.add.reduceat(
            errors.T[:, row_indices], feature_offsets, axis=1
        ).T / len(rows)
        velocity[active_features] -= _LEARNING_RATE * gradient
        weights += velocity
        weights -= np.clip(
            weights, -_LEARNING_RATE * _SHRINKAGE, _LEARNING_RATE * _SHRINKAGE
        )
    return weights.astype(np.float64)
