"""Detect licence notices with a trained paragraph classifier, using only built-in Spark functions.

Each paragraph's n-grams are broadcast-joined to the model's fixed-size vocabulary. Only the matching feature indices
are shuffled, and both the class probabilities and the template overlap are computed from them.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    exp,
    explode,
    from_json,
    inline,
    length,
    lit,
    lower,
    posexplode,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from sightline.llm import corpus
from sightline.llm.corpus import DOC_KEY, bind_once
from sightline.llm.license_model import (
    SEPARATOR_PATTERN,
    LicenseModel,
    fit_license_model,
)
from sightline.llm.license_notices import LICENSE_KEYWORD_PATTERN

# Split paragraphs at blank lines or after a line that ends a sentence. Wrapped lines stay in the same paragraph.
PARAGRAPH_BREAK_PATTERN = r"\n(?:(?:[ \t\r]*+\n)++|(?<=[.!?]\n)|(?<=[.!?]\r\n))"

# Maximum length of a paragraph used as a negative example, which bounds the size of the sample.
MAX_EXAMPLE_LENGTH = 2000

# N-grams indicating that an ``UNKNOWN`` paragraph is a notice for an unrecognised licence.
_NOTICE_NGRAMS = ("licensed under", "license identifier", "license version")


def train_license_model(docs: DataFrame, max_paragraphs: int = 500) -> LicenseModel:
    """Fit the classifier, using at most ``max_paragraphs`` prose paragraphs from ``docs`` as negative examples.

    Paragraphs are sampled by hash, so the model does not depend on partitioning. ``docs`` may be empty.
    """
    sampled_docs = corpus.sample_by_hash(
        corpus.select_keyed_texts(docs), xxhash64(*DOC_KEY), max_paragraphs
    )
    paragraphs = sampled_docs.select(
        explode(split("text", PARAGRAPH_BREAK_PATTERN)).alias("text")
    )
    negatives = paragraphs.filter(
        (length("text") <= MAX_EXAMPLE_LENGTH)
        & ~col("text").rlike(LICENSE_KEYWORD_PATTERN)
    )
    return fit_license_model(
        [row.text for row in negatives.orderBy(xxhash64("text")).take(max_paragraphs)]
    )


def find_notices(
    docs: DataFrame, model: LicenseModel, min_overlap: float = 0.6
) -> DataFrame:
    """Return one row per paragraph classified as a licence family or detected as an ``unknown`` licence notice.

    The columns are ``DOC_KEY``, ``paragraph_no``, ``family``, its ``probability``, ``template_overlap`` (the fraction
    of n-grams from the family's best-matching template found in the paragraph) and ``confirmed`` (whether the overlap
    is at least ``min_overlap``). Ties are broken by class order, with ``unknown`` first.
    """
    vocabulary = docs.sparkSession.range(1, numPartitions=1).select(
        posexplode(
            _nested_literal(
                [ngram.split(" ") for ngram in model.features], "array<array<string>>"
            )
        )
    )
    vocabulary = vocabulary.selectExpr("xxhash64(col) AS gram", "pos AS feature")
    normalized_text = replace(lower("text"), lit("licenc"), lit("licens"))
    ngrams = (
        corpus.select_keyed_texts(docs)
        .select(
            *DOC_KEY,
            posexplode(split(normalized_text, PARAGRAPH_BREAK_PATTERN)).alias(
                "paragraph_no", "text"
            ),
        )
        .select(
            *DOC_KEY, "paragraph_no", split("text", SEPARATOR_PATTERN).alias("words")
        )
        .selectExpr(
            *DOC_KEY,
            "paragraph_no",
            "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (word, next)",
        )
        .selectExpr(
            *DOC_KEY,
            "paragraph_no",
            "explode(array(xxhash64(word), xxhash64(word, next))) AS gram",
        )
    )
    matches_by_paragraph = ngrams.join(broadcast(vocabulary), "gram").groupBy(
        *DOC_KEY, "paragraph_no"
    )
    paragraphs = matches_by_paragraph.agg(
        sort_array(collect_set("feature")).alias("features")
    )
    predictions = paragraphs.select(
        "*", inline(array(_classify(col("features"), model)))
    )

    templates = _nested_literal(model.templates, "array<array<array<int>>>")[
        col("class")
    ]
    overlaps = transform(
        templates,
        lambda template: try_divide(
            size(array_intersect(template, "features")), size(template)
        ),
    )
    best_overlap = array_max(overlaps)
    notice_features = [
        i for i, ngram in enumerate(model.features) if ngram in _NOTICE_NGRAMS
    ]
    is_notice = (col("class") > 0) | arrays_overlap(
        "features", _nested_literal(notice_features, "array<int>")
    )
    return predictions.filter(is_notice).select(
        *DOC_KEY,
        "paragraph_no",
        _nested_literal(model.classes, "array<string>")[col("class")].alias("family"),
        "probability",
        coalesce(best_overlap, lit(0.0)).alias("template_overlap"),
        coalesce(best_overlap >= min_overlap, lit(False)).alias("confirmed"),
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_overlap: float = 0.6
) -> DataFrame:
    """Return ``doc_id``, confirmed ``families``, ``needs_review`` and all ``notices`` for each input row.

    ``notices`` holds the results of ``find_notices`` in paragraph order. A document needs review if any notice is
    unconfirmed or ``unknown``. Null or empty texts have no notices. Duplicate rows get identical results, null IDs
    are preserved, and other columns are ignored.
    """
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    return corpus.collect_by_document(
        docs, find_notices(docs, model, min_overlap), "notices"
    ).select(
        "doc_id",
        sort_array(array_distinct(confirmed["family"])).alias("families"),
        (size(confirmed) < size("notices")).alias("needs_review"),
        "notices",
    )


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal from JSON, so it is sent to Spark in a single call and then constant-folded."""
    return from_json(lit(json.dumps(value)), schema)


def _classify(features: Column, model: LicenseModel) -> Column:
    """Return a struct with the predicted ``class`` index and its ``probability``."""
    weights = _nested_literal(model.weights.round(6).tolist(), "array<array<double>>")

    def add_weights(logits: Column, feature: Column) -> Column:
        return zip_with(logits, weights[feature], lambda logit, weight: logit + weight)

    def predict(logits: Column) -> Column:
        def build_prediction(max_logit: Column) -> Column:
            sum_exp = aggregate(
                logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
            )
            class_index = (array_position(logits, max_logit) - 1).cast("int")
            return struct(
                class_index.alias("class"), (1 / sum_exp).alias("probability")
            )

        return bind_once(array_max(logits), build_prediction)

    return aggregate(
        features,
        _nested_literal(model.bias.tolist(), "array<double>"),
        add_weights,
        predict,
    )
