"""Detect secrets and multi-part credentials using only Spark's built-in functions.

*Strong* patterns are reported wherever they match. *Weak* ones, such as a username, a host or a bare random
string, are common in ordinary text and are reported only if there is a complementary match nearby in the same
scope. Only offsets are shuffled; the secrets themselves never leave the task that reads them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    col,
    concat,
    count_if,
    expr,
    inline,
    length,
    lit,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

from sightline.functions.columns import any_of
from sightline.llm import corpus
from sightline.llm.corpus import DOC_KEY
from sightline.storage.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A pattern for one part of a credential.

    The span is group 1 of ``regex``, which must end the match and have at least ``min_length`` characters.
    Every match contains one of the substrings in ``signs``, which serve as a much faster pre-filter.
    """

    kind: str
    role: str
    signs: tuple[str, ...]
    regex: str
    min_length: int = 1

    def occurs_in(self, text: Column) -> Column:
        """Return whether ``regex`` matches anywhere in ``text``."""
        return any_of(
            text.contains(substring) for substring in self.signs
        ) & text.rlike(self.regex)


_ANYWHERE = ("",)
_NAMED = (":", "=")
_IN_URL = ("://",)
_ASSIGNMENT_REGEX = r"""["']?\x20*+[:=]\x20*+["']?"""
_NAME_BOUNDARY_REGEX = r"(?<![A-Za-z])"
_HOST_REGEX = r"[A-Za-z0-9][A-Za-z0-9.-]{1,252}[A-Za-z0-9](?::[0-9]{2,5})?"
_BASE64_CHAR_REGEX = "[A-Za-z0-9+/]"

STRONG_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        _NAMED,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_REGEX}([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    CredentialPattern("access", IDENTIFIER, ("AKIA",), r"(AKIA[A-Z0-9]{16,})"),
    CredentialPattern("hex", SECRET, _ANYWHERE, r"([0-9a-f]{24,})"),
)

WEAK_PATTERNS = (
    CredentialPattern(
        "account",
        IDENTIFIER,
        _NAMED,
        rf"(?i){_NAME_BOUNDARY_REGEX}(?:user_?(?:name|id)?|login|uid|(?:client|app|key|account)_?s?id|account_?name){_ASSIGNMENT_REGEX}"
        r"([A-Za-z0-9@+_.-]{2,})",
    ),
    CredentialPattern(
        "session_access", IDENTIFIER, ("ASIA",), r"(ASIA[A-Z0-9]{16})(?![A-Z0-9])"
    ),
    CredentialPattern(
        "url_account", IDENTIFIER, _IN_URL, r"://([^\s:/@]{1,128})(?=:[^\s/@]{1,256}@)"
    ),
    CredentialPattern(
        "url_password",
        SECRET,
        _IN_URL,
        r"://[^\s:/@]{0,128}:(?![$<{*])([^\s/@]{1,256})(?=@)",
    ),
    CredentialPattern(
        "named_key",
        SECRET,
        _NAMED,
        rf"(?i){_NAME_BOUNDARY_REGEX}(?:pwd|pass(?:word|wd|phrase)?|secret|(?:secret|access|account|private)_?key){_ASSIGNMENT_REGEX}"
        r"""(?![$<{*])([^\s"',;]{3,})""",
    ),
    CredentialPattern(
        "bare_key",
        SECRET,
        _ANYWHERE,
        rf"(?<!{_BASE64_CHAR_REGEX})(?={_BASE64_CHAR_REGEX}{{32}})(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])(?=[A-Za-z+/]*+[0-9])"
        rf"({_BASE64_CHAR_REGEX}{{32,88}}+={{0,2}}+)(?!{_BASE64_CHAR_REGEX})",
    ),
    CredentialPattern(
        "url_host", ENDPOINT, _IN_URL, rf"://(?:[^\s/@]{{1,400}}@)?({_HOST_REGEX})"
    ),
    CredentialPattern(
        "named_host",
        ENDPOINT,
        _NAMED,
        rf"(?i){_NAME_BOUNDARY_REGEX}(?:host(?:name)?|server|endpoint){_ASSIGNMENT_REGEX}(?![a-z]{{1,20}}://)({_HOST_REGEX})",
    ),
)

# A scope ends at an empty line, before a ``[section]`` line or at a ``---`` line.
_SCOPE_END_PATTERN = CredentialPattern(
    "scope_end", "", _ANYWHERE, r"(\n)(?=[ \t\r]*+\n|\[[^\]\n]{1,100}\][ \t\r]*+\n|---)"
)

PATTERNS = (*STRONG_PATTERNS, *WEAK_PATTERNS)


def find_secrets(
    docs: DataFrame, max_gap: int = 200, *, whole_matches: bool = False
) -> DataFrame:
    """Return one row per span: ``DOC_KEY``, ``start``, ``rank``, ``end``, ``kind``, ``role`` and ``linked``.

    ``rank`` is the index in ``PATTERNS``. Offsets are zero-based, count code points and are end-exclusive. Matches of
    one kind are leftmost and non-overlapping. A secret is ``linked`` if an identifier or endpoint is within
    ``max_gap`` characters in the same scope, and vice versa. A weak match is dropped if it overlaps a match of an
    earlier pattern.

    The span of an assignment is its value. With ``whole_matches``, strong spans start at the beginning of the full
    match, including the name. Linking uses the value spans in both cases.
    """
    if max_gap < 1:
        raise ValueError(f"max_gap must be positive, not {max_gap}")
    matches_df = materialize(_find_pattern_matches(docs))
    overlaps = expr("other.start < end AND start < other.end")
    is_complementary = expr(f"(role = '{SECRET}') != (other.role = '{SECRET}')")
    flagged_df = (
        _join_nearby_matches(matches_df, max_gap)
        .groupBy(*DOC_KEY, "start", "rank", "end", "kind", "role", "match_start")
        .agg(
            bool_or(is_complementary & ~overlaps).alias("linked"),
            bool_or(overlaps & expr("other.rank < rank")).alias("taken"),
        )
    )
    is_strong = f"rank < {len(STRONG_PATTERNS)}"
    if whole_matches:
        flagged_df = flagged_df.withColumn(
            "start", expr(f"if({is_strong}, match_start, start)")
        )
    return flagged_df.filter(f"{is_strong} OR linked AND NOT taken").drop(
        "taken", "match_start"
    )


def scan_secrets(
    docs: DataFrame, max_gap: int = 200, *, whole_matches: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` from ``find_secrets`` for each row, ordered by start and then by rank.

    Null or empty text has no spans. Duplicate rows get identical results, null ids are preserved, and other
    columns are ignored.
    """
    return corpus.collect_by_document(
        docs, find_secrets(docs, max_gap, whole_matches=whole_matches), "spans"
    )


def _relative_match_offsets(rank: int, pattern: CredentialPattern) -> Column:
    """Return each match's end offset relative to the previous match's end, its length, and its span length."""
    gaps = split("text", pattern.regex).alias("gap")
    matches, spans = (
        regexp_extract_all("text", lit(pattern.regex), group) for group in (0, 1)
    )

    def build_offset_struct(entry: Column, index: Column) -> Column:
        span_length = length(entry["span"])
        return struct(
            lit(rank).alias("rank"),
            lit(pattern.kind).alias("kind"),
            lit(pattern.role).alias("role"),
            index.alias("number"),
            (length(entry["gap"]) + length(entry["match"])).alias("advance"),
            length(entry["match"]).alias("matched"),
            when(span_length >= pattern.min_length, span_length).alias("length"),
        )

    return transform(
        arrays_zip(gaps, matches.alias("match"), spans.alias("span")),
        build_offset_struct,
    )


def _find_pattern_matches(docs: DataFrame) -> DataFrame:
    """Return every match of ``PATTERNS`` with its ``start``, ``end`` and ``scope``. All windows are per document."""
    candidates_df = corpus.select_keyed_texts(docs).filter(
        any_of(pattern.occurs_in(col("text")) for pattern in PATTERNS)
    )
    relative_offsets = concat(
        *(
            _relative_match_offsets(rank, pattern)
            for rank, pattern in enumerate((*PATTERNS, _SCOPE_END_PATTERN))
        )
    )
    relative_offsets_df = (
        candidates_df.select(*DOC_KEY, inline(relative_offsets))
        .filter("advance IS NOT NULL")
        .distinct()
    )
    absolute_offsets_df = relative_offsets_df.withColumn(
        "end",
        F.sum("advance").over(Window.partitionBy(*DOC_KEY, "rank").orderBy("number")),
    )
    is_scope_end = col("kind") == _SCOPE_END_PATTERN.kind
    return (
        absolute_offsets_df.filter("length IS NOT NULL")
        .selectExpr(
            *DOC_KEY,
            "end - length AS start",
            "end",
            "rank",
            "kind",
            "role",
            "end - matched AS match_start",
        )
        .withColumn(
            "scope",
            count_if(is_scope_end).over(Window.partitionBy(DOC_KEY).orderBy("start")),
        )
        .filter(~is_scope_end)
    )


def _join_nearby_matches(matches_df: DataFrame, max_gap: int) -> DataFrame:
    """Interval-join each match to itself and every ``other`` match within ``max_gap`` in the same scope.

    The join uses bins of width ``max_gap``, so the rows per join key are bounded however many matches a document has.
    """

    def explode_bins(padding: int) -> str:
        return f"explode(sequence(greatest(start - {padding}, 0) div {max_gap}, (end + {padding}) div {max_gap})) AS bin"

    others_df = matches_df.selectExpr(
        *DOC_KEY, "scope", "struct(start, end, rank, role) AS other", explode_bins(0)
    )
    pairs_df = matches_df.selectExpr("*", explode_bins(max_gap)).join(
        others_df, [*DOC_KEY, "scope", "bin"]
    )
    return pairs_df.filter(
        f"other.start <= end + {max_gap} AND start <= other.end + {max_gap}"
    )
