"""Extract the main content of a web page by scoring its element tree.

Each text block is scored by length and comma count, and its score propagates to its ancestors with a weight that
decays at each level. An element's score is discounted by its link density. The top-scoring container is kept along
with any siblings that continue the article. Pages are independent, so this runs in one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm import arrays, blocks
from sightline.llm.html_tree import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    Run,
    parse_page,
)

# Fraction of a block's score added to its container and to each successive ancestor.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Minimum fraction of the top container's score for including a sibling with the same or different markup, respectively.
LIKE_SIBLING_SHARE = 0.2
UNLIKE_SIBLING_SHARE = 0.6
# Score multipliers for an element marked up as content and for one that contains the headline.
CONTENT_BONUS, HEADLINE_BONUS = 1.8, 1.5
# Containers above this link density are treated as menus.
MENU_LINK_DENSITY = 0.7

_FULL_PARAGRAPH_CHARS = 25
_PROSE_TAGS = PARAGRAPH_TAGS | {"blockquote", "dl", "ol", "table", "ul"}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer gdpr masthead modal newsletter notice pager pagination popup promo recommended related
    replies reply share sharing signup social sponsor sponsored subscribe toolbar""".split()
)
# Keywords that usually indicate boilerplate but, like forms, are also used for whole-page wrappers.
_LAYOUT_KEYWORDS = frozenset(
    "aside header menu nav navbar navigation side sidebar widget".split()
)
_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
# Class names with these prefixes describe an element's state or topic rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^|\s)(?:has|with|without|no|tag|category)[-_]\S*"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_PLAIN, _CONTENT, _LAYOUT, _FURNITURE = range(4)


@dataclass
class _TextBlock:
    text: str
    holder: int
    link_chars: int


def extract_articles(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its ``n_chars`` for each row ``(page_id, url, html)``.

    The text has one line per block, in page order, with whitespace inside a block collapsed to single spaces;
    ``<br>`` ends a block. It is empty for null or boilerplate-only pages. Malformed markup and pages of any depth
    or length are supported, and score ties go to the first container. Rows are processed independently, regardless
    of id or url; other columns are ignored.
    """
    block_bytes = blocks.get_block_bytes(pages.sparkSession)

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches, block_bytes, "html"):
            texts = pa.array(
                [extract_main_text(html.as_py()) for html in batch["html"]],
                batch["html"].type,
            )
            yield batch.drop_columns("html").append_column("text", texts)

    normalized = pages.selectExpr(
        "page_id",
        "string(url) AS url",
        "make_valid_utf8(coalesce(string(html), '')) AS html",
    )
    schema = f"page_id {normalized.dtypes[0][1]}, url string, text string"
    return normalized.mapInArrow(extract_batches, schema).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def extract_main_text(html: str) -> str:
    """Extract the article text from a single page."""
    elements, runs = parse_page(html)
    kinds = _classify_elements(elements)
    text_blocks = _extract_content_blocks(
        runs, _flag_boilerplate(elements, kinds, runs)
    )
    if not text_blocks:
        return ""
    link_density = _compute_link_densities(elements, text_blocks)
    scores = _score_elements(elements, kinds, text_blocks, link_density)
    if not any(scores):
        return ""
    selected = _select_content_containers(elements, text_blocks, scores, link_density)
    for idx, element in enumerate(elements):
        is_menu = link_density[idx] > MENU_LINK_DENSITY and element.tag in (
            "div",
            "ol",
            "section",
            "table",
            "ul",
        )
        if element.parent in selected and not is_menu:
            selected.add(idx)
    return "\n".join(block.text for block in text_blocks if block.holder in selected)


def _classify_element(element: Element, in_content: bool) -> int:
    tag, attributes = element.tag, element.attributes
    if tag in ("html", "body"):
        return _PLAIN
    if tag == "main" or attributes.get("role") == "main":
        return _CONTENT
    tokens: set[str] = set()
    if names := " ".join(
        filter(
            None,
            (
                attributes.get("class"),
                None if tag in HEADING_TAGS else attributes.get("id"),
            ),
        )
    ):
        tokens = {
            token.lower()
            for token in _NAME_TOKEN_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub(" ", names)
            )
        }
    if (
        in_content
        and (tag == "header" or "header" in tokens)
        and not tokens & _BOILERPLATE_KEYWORDS
    ):
        return _LAYOUT
    if (
        tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or tokens & _BOILERPLATE_KEYWORDS
    ):
        return _FURNITURE
    if tag == "form" or tokens & _LAYOUT_KEYWORDS:
        return _LAYOUT
    return _CONTENT if tag == "article" or tokens & _CONTENT_KEYWORDS else _PLAIN


def _classify_elements(elements: list[Element]) -> list[int]:
    kinds, in_content = [], []
    for element in elements:
        parent_in_content = bool(in_content) and in_content[element.parent]
        kinds.append(_classify_element(element, parent_in_content))
        in_content.append(parent_in_content or element.tag in ("article", "main"))
    return kinds


def _subtree_sums(
    elements: list[Element], values: Iterator[tuple[int, int]]
) -> list[int]:
    sums = [0] * len(elements)
    for idx, value in values:
        sums[idx] += value
    for idx in range(len(elements) - 1, 0, -1):
        sums[elements[idx].parent] += sums[idx]
    return sums


def _propagate_max_kind(elements: list[Element], kinds: list[int]) -> list[int]:
    """Return the maximum kind over each element and its ancestors.

    A headline does not inherit the kind of its article's header.
    """
    max_kinds = list(kinds)
    for idx, element in enumerate(elements):
        ancestor = element.parent
        if (
            element.tag == "h1"
            and kinds[ancestor] == _LAYOUT
            and max_kinds[elements[ancestor].parent] == _CONTENT
        ):
            ancestor = elements[ancestor].parent
        max_kinds[idx] = max(max_kinds[idx], max_kinds[ancestor])
    return max_kinds


def _flag_boilerplate(
    elements: list[Element], kinds: list[int], runs: list[Run]
) -> list[bool]:
    """Flag each element that is boilerplate or is nested inside boilerplate.

    A layout element is exempted as a page wrapper only if it contains most of the page's prose and all of its
    headlines and content-marked elements.
    """
    max_kinds = _propagate_max_kind(elements, kinds)
    if _LAYOUT in max_kinds:
        prose_runs = (
            run
            for run in runs
            if max_kinds[run.element] < _FURNITURE and not run.is_link
        )
        chars = _subtree_sums(
            elements, ((run.element, len(run.text.strip())) for run in prose_runs)
        )
        content_markers = (
            idx
            for idx, kind in enumerate(kinds)
            if kind == _CONTENT or elements[idx].tag == "h1"
        )
        marker_counts = _subtree_sums(
            elements,
            ((idx, 1) for idx in content_markers if max_kinds[idx] < _FURNITURE),
        )
        wrapper_mask = [
            0 < count == marker_counts[0] and 2 * length > chars[0]
            for count, length in zip(marker_counts, chars, strict=True)
        ]
        kinds = [
            _PLAIN if kind == _LAYOUT and is_wrapper else kind
            for kind, is_wrapper in zip(kinds, wrapper_mask, strict=True)
        ]
        max_kinds = _propagate_max_kind(elements, kinds)
    return [kind >= _LAYOUT for kind in max_kinds]


def _extract_content_blocks(
    runs: list[Run], is_boilerplate: list[bool]
) -> list[_TextBlock]:
    text_blocks = []
    for _, group in groupby(
        (run for run in runs if not is_boilerplate[run.element]), lambda run: run.block
    ):
        parts = list(group)
        if text := " ".join("".join(part.text for part in parts).split()):
            link_chars = sum(
                len(" ".join(part.text.split())) for part in parts if part.is_link
            )
            text_blocks.append(_TextBlock(text, parts[0].holder, link_chars))
    return text_blocks


def _compute_link_densities(
    elements: list[Element], text_blocks: list[_TextBlock]
) -> list[float]:
    chars = _subtree_sums(
        elements, ((block.holder, len(block.text)) for block in text_blocks)
    )
    link_chars = _subtree_sums(
        elements, ((block.holder, block.link_chars) for block in text_blocks)
    )
    return [
        linked / max(total, 1) for linked, total in zip(link_chars, chars, strict=True)
    ]


def _score_elements(
    elements: list[Element],
    kinds: list[int],
    text_blocks: list[_TextBlock],
    link_density: list[float],
) -> list[float]:
    raw_scores = [0.0] * len(elements)
    for block in text_blocks:
        comma_count = sum(map(block.text.count, ",\uff0c\u3001\u060c"))
        block_score = (
            min(len(block.text) / _FULL_PARAGRAPH_CHARS, 1)
            + len(block.text) / 100
            + comma_count
        )
        block_element = elements[block.holder]
        idx = (
            block_element.parent
            if block_element.tag in PARAGRAPH_TAGS
            else block.holder
        )
        for weight in ANCESTOR_SCORE_WEIGHTS:
            raw_scores[idx] += weight * block_score
            if not idx:
                break
            idx = elements[idx].parent
    for idx in {
        elements[block.holder].parent
        for block in text_blocks
        if elements[block.holder].tag == "h1"
    }:
        raw_scores[idx] *= (
            1 if elements[idx].tag in ("", "html", "body") else HEADLINE_BONUS
        )
    return [
        score
        * (1 - density)
        * (CONTENT_BONUS if kind == _CONTENT else density <= MENU_LINK_DENSITY)
        for score, density, kind in zip(raw_scores, link_density, kinds, strict=True)
    ]


def _select_content_containers(
    elements: list[Element],
    text_blocks: list[_TextBlock],
    scores: list[float],
    link_density: list[float],
) -> set[int]:
    """Select the top-scoring container, or its enclosing ``<article>`` if any, and the siblings that continue it.

    If an earlier sibling contains the headline, the article starts at that sibling.
    """
    best = article = max(range(len(elements)), key=scores.__getitem__)
    top_score = scores[best]
    while article and elements[article].tag != "article":
        article = elements[article].parent
    best = article or best
    siblings = [
        idx
        for idx in range(1, len(elements))
        if elements[idx].parent == elements[best].parent
    ]
    headline_counts = _subtree_sums(
        elements,
        (
            (block.holder, 1)
            for block in text_blocks
            if elements[block.holder].tag == "h1"
        ),
    )
    start_idx = max(
        (idx for idx in siblings if idx <= best and headline_counts[idx]), default=best
    )

    def is_continuation(idx: int) -> bool:
        sibling = elements[idx]
        same_markup = (
            sibling.tag == elements[best].tag
            and sibling.attributes == elements[best].attributes
        )
        if article:
            return (
                sibling.tag == "h1"
                or same_markup
                and scores[idx] >= LIKE_SIBLING_SHARE * top_score
            )
        return (
            start_idx <= idx < best
            or sibling.tag in _PROSE_TAGS
            or same_markup
            and (sibling.tag == "section" or "class" in sibling.attributes)
            or scores[idx]
            >= (LIKE_SIBLING_SHARE if same_markup else UNLIKE_SIBLING_SHARE) * top_score
        )

    return {
        best,
        *(idx for idx in siblings if link_density[idx] < 0.5 and is_continuation(idx)),
    }
