"""Queries that run each corpus operator with production settings on a folder of ``corpus.TABLE_SCHEMAS`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from sightline.llm import bpe, credentials, decontamination, licenses, quality
from sightline.llm.corpus import read_table
from sightline.llm.html_extraction import extract_articles
from sightline.llm.jaccard_join import jaccard_components
from sightline.llm.line_dedup import dedup_lines
from sightline.llm.pitman_yor import score_documents
from sightline.llm.repeats import remove_repeated_substrings

__all__ = [
    "benchmark_leaks",
    "deduplicated_lines",
    "language_model_scores",
    "license_findings",
    "near_duplicate_components",
    "page_articles",
    "quality_verdicts",
    "repeated_passages",
    "secret_findings",
    "token_digests",
]

VOCABULARY_FILE = "word_bpe_49k.json"


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return jaccard_components(
        read_table(spark, folder, "documents"), shingle_words=4, threshold=0.85
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a language model trained on the corpus, holding out one of seven folds."""
    return score_documents(
        read_table(spark, folder, "documents"), expr("crc32(string(doc_id)) % 7 = 2")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and a digest of the remaining bytes."""
    return remove_repeated_substrings(
        read_table(spark, folder, "documents"), min_bytes=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    return bpe.encode_documents(
        docs, bpe.resolve_tokenizer_path(VOCABULARY_FILE), decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base checks and the rules learned from ``labels``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rules = quality.learn_quality_rules(docs, read_table(spark, folder, "labels"))
    return quality.judge_quality(docs, rules).drop("text")


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect licence notices in each document and return their licence families."""
    docs = read_table(spark, folder, "documents")
    return licenses.scan_licenses(docs, licenses.train_license_model(docs))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest of the standalone matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    strong_spans = F.filter(
        "spans", lambda span: span["rank"] < len(credentials.STRONG_PATTERNS)
    )
    return credentials.scan_secrets(
        read_table(spark, folder, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in credentials.STRONG_PATTERNS),
        sha2(format_spans(strong_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document is contaminated and which ``benchmark`` items it contains."""
    items = decontamination.split_benchmark_items(
        read_table(spark, folder, "benchmark")
    )
    return decontamination.contamination_report(
        read_table(spark, folder, "documents"), items
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article text from each row of ``pages``."""
    return extract_articles(read_table(spark, folder, "pages"))
