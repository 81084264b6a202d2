"""Test secret detection against a Python regex baseline, and multipart credential linking. All credentials are fake."""

import hashlib
import random
import re

from sightline.llm import queries
from sightline.llm.credentials import scan_secrets
from tests.llm.support import create_corpus, edge_case_rows
from tests.support import assert_rows, collect_rows

# Fake test credentials that grant no access.
ACCESS_ID = "AKIA" + "MADEUP00" * 2
BARE_KEY = "MadeUp0Key/" * 3 + "ForTest"

BASELINE_RULES = {
    "assign": (
        r"""(?ia)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def compute_baseline_findings(doc_id, text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, min_length)) in enumerate(BASELINE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (sum(span[2] == kind for span in spans) for kind in BASELINE_RULES)
    return (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())


def collect_findings(spark, texts, **options):
    spans_by_doc = dict(
        collect_rows(
            scan_secrets(create_corpus(spark, list(enumerate(texts))), **options)
        )
    )
    return [
        [(kind, text[start:end]) for start, _, end, kind, _, _ in spans_by_doc[doc_id]]
        for doc_id, text in enumerate(texts)
    ]


def test_strong_matches_equal_regex_baseline(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "Token",
        "api_key",
        "PASSWD",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "😀",
        "abc",
        "0f" * 6,
    ]
    fragments += ["AKIA", "MADEUP00"]
    rows = [
        (doc_id, "".join(rng.choices(fragments + ["token=", "0f" * 12], k=60)))
        for doc_id in range(300)
    ] + edge_case_rows()
    rows += [
        (300, "token=abcdef " * 5000),
        (301, "f" * 300_000),
        (None, ACCESS_ID),
        (302, ACCESS_ID),
        (302, ACCESS_ID),
    ]
    create_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(
        queries.secret_findings(spark, str(tmp_path)).drop("spans"),
        [compute_baseline_findings(*row) for row in rows],
    )


def test_findings_span_full_assignments_and_preserve_max_doc_id(spark, tmp_path):
    # The account and its secrets are fake.
    rows = [
        (1, f'😀 token = "{"0f" * 12}"'),
        (2**63 - 1, "user: bob\npassword: madeup123"),
    ]
    create_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    findings_df = queries.secret_findings(spark, str(tmp_path)).select(
        "doc_id", "spans"
    )
    assert_rows(
        findings_df,
        [(1, "assign:2:35,hex:11:35"), (2**63 - 1, "account:6:9,assign:10:29")],
    )


def test_weak_matches_require_complementary_match_in_same_scope(spark):
    cases = {
        f"checksum {BARE_KEY}": [],
        "user = alice, host = db.example.com": [],
        f"pwd=abc1 {BARE_KEY}": [],
        f"{ACCESS_ID} {BARE_KEY}": [("access", ACCESS_ID), ("bare_key", BARE_KEY)],
        f"{ACCESS_ID}\n\n{BARE_KEY}": [("access", ACCESS_ID)],
        "[one]\nuser=alice\n[two]\npwd=abc1\n": [],
        "😀 Server=db.example.com:5432;Uid=bob;Pwd=a!c": [
            ("named_host", "db.example.com:5432"),
            ("account", "bob"),
            ("named_key", "a!c"),
        ],
        "pg://bob:made-up@db.example.com/x": [
            ("url_account", "bob"),
            ("url_password", "made-up"),
            ("url_host", "db.example.com"),
        ],
        "user: bob\npassword: madeup123": [("account", "bob"), ("assign", "madeup123")],
        "user: bob\npassword: ${FROM_VAULT}": [],
    }
    assert dict(zip(cases, collect_findings(spark, list(cases)), strict=True)) == cases


def test_links_matches_within_max_gap_regardless_of_bin_boundaries(spark):
    cases = [(offset, gap) for offset in range(12) for gap in (9, 10, 11)]
    findings = collect_findings(
        spark,
        [f"{' ' * offset}uid=bob{' ' * (gap - 4)}pwd=abc" for offset, gap in cases],
        max_gap=10,
    )
    assert [len(spans) for spans in findings] == [
        2 if gap <= 10 else 0 for _, gap in cases
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert_rows(scan_secrets(create_corpus(spark, [])), [])
