"""Test article extraction on synthetic HTML pages with a variety of layouts."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sightline.llm import queries
from sightline.llm.html_extraction import extract_articles, extract_main_text
from tests.llm.support import read_sample_rows
from tests.support import assert_rows

FIRST_PARAGRAPH = "The first paragraph is long enough to count, and it has commas, several of them, too."
SECOND = "The second one goes on about the same matter, at about the same length, and then stops."
BODY_HTML = f"<h1>Title</h1><p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND}</p>"
EXPECTED_TEXT = f"Title\n{FIRST_PARAGRAPH}\nShort.\n{SECOND}"
LINKS_HTML = (
    "<ul>"
    + "<li><a href='/x'>A long, long, long, long link to some other page</a>" * 12
    + "</ul>"
)
COMMENTS_HTML = (
    "<p>A reader writes, at great length, with commas, more commas, and yet more commas, forever.</p>"
    * 9
)
HTML_FRAGMENTS = [
    *"<>/!-[]?&#;= x9",
    "<p>",
    "</div>",
    "<![",
    "<script>",
    "<a href>",
    "<form>",
    "<main>",
]

LAYOUTS = {
    "landmarks": f"<header>Site</header><nav>{LINKS_HTML}</nav><main><article>{BODY_HTML}</article></main>"
    f"<aside>{COMMENTS_HTML}</aside>",
    "plain divs": f"<div>{LINKS_HTML}</div><div>{BODY_HTML}</div><div>Imprint</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{BODY_HTML}<tr><td>Imprint</table>",
    "no container": BODY_HTML,
    "long comments": f"<div class=post>{BODY_HTML}</div><div id=userComments><article>{COMMENTS_HTML}</article></div>",
    "furniture inside": f"<article>{BODY_HTML}<div class='ad-slot'>Buy</div><form><p>Sign up</form>{LINKS_HTML}"
    "<footer>Tags</footer>",
    "form around all": f"<form><div class=menu>{LINKS_HTML}</div><div id=content>{BODY_HTML}</div></form>",
    "form around plain divs": f"<form><div>{LINKS_HTML}</div><div>{BODY_HTML}</div></form>",
    "layout wrapper": f"<div class='content-sidebar-wrap'><article>{BODY_HTML}</article><div class=sidebar>Also</div></div>",
    "modifiers": f"<body class=comments-open><div class=has-ads><article class='post tag-social'>{BODY_HTML}</article>",
    "own header": f"<article><header><h1>Title</h1><p>By someone</p></header><div>{BODY_HTML[14:]}</div></article>",
    "sections": f"<article><h1>Title</h1><section><p>{FIRST_PARAGRAPH}</section><section><p>Short.<p>{SECOND}</section>",
    "split by an advert": f"<div class=part><h1>Title</h1><p>{FIRST_PARAGRAPH}</div><div class=ad>Buy</div>"
    f"<div class=part><p>Short.<p>{SECOND}</div>",
    "unseen": f"<title>T</title><style>p{{}}</style><script>a='</p><p>x'</script><!-- <p>no -->{BODY_HTML}<p hidden>No</p>",
    "cookie notice": f"<div role=dialog>{COMMENTS_HTML}</div><div class=cookie-bar>{COMMENTS_HTML}</div><div>{BODY_HTML}</div>",
    "lead beside the body": f"<div><div class=q1><h1>Title</h1></div><div class=q2>{FIRST_PARAGRAPH}</div>"
    f"<div class=q3><p>Short.<p>{SECOND}</div></div><div class=q4>Imprint</div>",
    "meaningless names": f"<main><div class=q1>{BODY_HTML}</div><div class=q2><div><p>{FIRST_PARAGRAPH}</div><div><p>{FIRST_PARAGRAPH}</div>"
    "</div><div class=q3><p>About this site, in short.</div></main>",
    "very deep": "<div>" * 5000 + BODY_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_main_text(LAYOUTS[layout]) == EXPECTED_TEXT


def test_handles_entities_whitespace_and_inline_markup():
    page = "<article><p> A &amp;amp; b\n\t&#x1F600;&nbsp;<b>c</b>d <a href=x>link</a> e<br>f<ul><li>g<li>h</ul>i < j"
    assert extract_main_text(page) == "A &amp; b 😀 cd link e\nf\ng\nh\ni < j"


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_main_text(
            f"<div>{LINKS_HTML}</div><div class=sidebar>{COMMENTS_HTML}</div><footer>End</footer>"
        )
        == ""
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_returns_trimmed_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows_and_empty_table(spark):
    schema = "page_id long, url string, html string, text string"
    long_text = "\n".join([FIRST_PARAGRAPH] * 20_000)
    rows = [
        (1, None, None, "x"),
        (None, "u", "", "x"),
        (2, "u", "<p>😀", "x"),
        (2, "u", "<p>😀", "x"),
    ]
    rows += [
        (3, "u", f"<p>{FIRST_PARAGRAPH}" * 20_000, "x"),
        (4, "u", f"<p>a&#{'9' * 5000};", "x"),
    ]
    expected = [
        (1, None, "", 0),
        (None, "u", "", 0),
        (2, "u", "😀", 1),
        (2, "u", "😀", 1),
    ]
    expected += [(3, "u", long_text, len(long_text)), (4, "u", "a�", 2)]
    assert_rows(extract_articles(spark.createDataFrame(rows, schema)), expected)
    assert_rows(extract_articles(spark.createDataFrame([], schema)), [])


def test_articles_match_regex_baseline_on_sample_pages(spark, sample_warehouse):
    expected = []
    for page_id, url, markup in read_sample_rows(
        sample_warehouse, "pages", ("page_id", "url", "html")
    ):
        fragments = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"(?s)<article>(.*)</article>", markup)[1].replace("<b>", ""),
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_articles(spark, sample_warehouse), expected)
