"""Tests for HTML block parsing, the decision tree, and text extraction from unseen layouts."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.decision_tree import Split, grow_tree
from salesmart.llm.html_blocks import blocks_of
from salesmart.llm.html_examples import build_example_pages
from salesmart.llm.html_extraction import extract_main_text, train_extractor
from salesmart.llm.queries import main_texts
from tests.llm.support import read_rows, with_conflicting_columns
from tests.support import to_multiset, get_final_plan, make_df

# A synthetic article and the synthetic page layouts that embed it.
PARAGRAPHS = [
    "River festival returns",
    "The boats came back to the old harbour on Sunday after three years away, and the whole town"
    " turned out along the quay to watch them pass under the bridge one after another.",
    "It rained.",
    "Organisers said that next year's race would be longer, and that children would get a course"
    " of their own in the shallow water behind the mill & the weir.",
]
ARTICLE_HTML = "<h1>{}</h1>\n<p>{}</p><p><b>{}</p><p>{}</p>".format(
    *map(html.escape, PARAGRAPHS)
)
READER_COMMENT = "I have lived here for forty years and I never saw anything like it, well done to all."
MENU_HTML = (
    '<ul><li><a href="/">Home</a></li><li><a href="/news?a>b">Local news</a></li></ul>'
)
LAYOUTS = [
    f"""<head><title>Site</title><script>let a = "<p>no</p>";</script></head><body class="sidebar">
    <header>The Daily Example</header><nav>{MENU_HTML}</nav><div role="alert">{READER_COMMENT}</div>
    <article>{ARTICLE_HTML}<footer>Filed under towns</footer></article><aside><p>{READER_COMMENT}</aside>""",
    f"""<form id="page"><div class="site-nav">{MENU_HTML}</div><main><article>{ARTICLE_HTML}
    <div class="ad-slot">{READER_COMMENT}</div><form><label>Your mail</label><button>Go</button></form>
    </article><div class="comment-list"><article><p>{READER_COMMENT}</p></article></div></main></form>""",
    f"""<div class="top">{MENU_HTML}</div><div class="x1">{READER_COMMENT}</div>
    <div class="entry-content">{ARTICLE_HTML}<p hidden>{READER_COMMENT}</p></div><div class="x2"><p>{READER_COMMENT}""",
    f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>&copy; 2020 Example</div>",
    ARTICLE_HTML,
]
# Misleading element names, classes and IDs: they describe state, echo a heading, or wrap the page.
MISLEADING_LAYOUTS = {
    "state of the article": f'<article class="post has-comments tag-social">{ARTICLE_HTML}</article>',
    "state of the layout": f"""<div class="page-with-sidebar comments-open"><div class="post">
    {ARTICLE_HTML}</div><div class="sidebar"><p>{READER_COMMENT}</div></div>""",
    "form around the page": f"""<form id="page">{MENU_HTML}<div id="content">{ARTICLE_HTML}</div>
    <div class="widget"><h1>About us</h1><p>{READER_COMMENT}</div></form>""",
    "widget around the article": f"""<header><h1>Site</h1><p>{READER_COMMENT}</header>
    <div class="widget blog"><div class="post">{ARTICLE_HTML}<form><p>{READER_COMMENT}</form></div></div>""",
    "camel case": f"""<div id="mainContent">{ARTICLE_HTML}<div class="userComments"><p>{READER_COMMENT}</div>
    <div class="cookieBanner"><p>{READER_COMMENT}</div></div>""",
    "custom elements": f"""<main><cookie-notice><p>{READER_COMMENT}</p></cookie-notice>{ARTICLE_HTML}
    <site-footer><p>{READER_COMMENT}</p></site-footer></main>""",
    "inline adverts": f"""<article>{ARTICLE_HTML}<p><span class="sponsored">{READER_COMMENT}</span>
    <p><ins class="ad">{READER_COMMENT}</ins><p style="visibility: hidden">{READER_COMMENT}</article>""",
    "heading anchor": "<article>"
    + ARTICLE_HTML.replace("<h1>", '<h1 id="a-new-menu">')
    + "</article>",
    "item property": f"""<div><p>{READER_COMMENT}</div><div itemprop="articleBody">{ARTICLE_HTML}</div>
    <div><p>{READER_COMMENT}</div>""",
    "title in a header": "<main><header>"
    + ARTICLE_HTML.replace("</h1>", "</h1></header>")
    + "</main>",
}
# The same article marked up with elements other than paragraphs.
ARTICLE_TEMPLATES = {
    "divisions": "<h1>{}</h1><div>{}</div><div>{}</div><div>{}</div>",
    "breaks": "<h2>{}</h2>{}<br><br>{}<br><br>{}",
    "table": "<h1>{}</h1><p>{}<table><tr><td>{}</table><p>{}",
    "caption": "<h1>{}</h1><p>{}<figure><img><figcaption>{}</figcaption></figure><p>{}",
}
FRAGMENTS = '<|>|</|p|a|li|br|="| |x|&|<!--|<a>|script'.split("|")
PAGES_SCHEMA = "page_id bigint, html string"


@pytest.fixture(scope="module")
def tree(spark):
    return train_extractor(build_example_pages(spark))


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<P>a<b>b</b>  c\n&amp;&#x41;&nbsp;&lt;p&gt;<p>d", ["ab c &A <p>", "d"]),
        ("a<br>b<br> <br/>c<hr>d", ["a b", "c", "d"]),
        (
            "1 < 2 <!-- <p>no --> > 0<style>p{}</style><?xml?><script>open",
            ["1 < 2 > 0"],
        ),
        (
            "<svg/>a<select><option>b</select><span style='display: none'>c</span><p",
            ["a"],
        ),
        ("</div></b><ul><li>a<ul><li>b</ul>c<li>d", ["a", "b", "c", "d"]),
    ],
)
def test_markup_is_flattened(markup, texts):
    assert [block.text for block in blocks_of(markup)] == texts


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_arbitrary_markup_yields_normalised_blocks(markup):
    for block in blocks_of(markup):
        assert (
            block.text == " ".join(block.text.split()) != ""
            and 0 <= block.link_density <= 1
        )


def test_decision_tree_learns_xor():
    a = np.array([0, 0, 2, 2])
    b = np.array([0, 1, 0, 1])
    expected = Split("a", 1, Split("b", 0.5, False, True), Split("b", 0.5, True, False))
    assert grow_tree({"a": a, "b": b}, (a > 0) ^ (b > 0), max_depth=2) == expected


def test_query_extracts_article_from_every_page(spark, large_tables):
    expected = []
    for page_id, url, page in read_rows(
        large_tables, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "</?(?:p|h1|b|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert not to_multiset(expected) - to_multiset(main_texts(spark, large_tables))


def test_extracts_only_article_from_unseen_layouts(spark, tree):
    result_df = extract_main_text(
        make_df(spark, PAGES_SCHEMA, enumerate(LAYOUTS)), tree
    )
    assert [row.text.split("\n") for row in sorted(result_df.collect())] == [
        PARAGRAPHS
    ] * len(LAYOUTS)
    assert "Exchange" not in get_final_plan(result_df)


def test_extracts_only_article_from_misleading_and_alternative_markup(spark, tree):
    pages = dict(MISLEADING_LAYOUTS)
    for name, template in ARTICLE_TEMPLATES.items():
        article = template.format(*map(html.escape, PARAGRAPHS))
        pages[name] = (
            f"{MENU_HTML}<div>{READER_COMMENT}</div><article>{article}</article><div>Since 1999</div>"
        )
    result_df = extract_main_text(
        make_df(spark, "name string, html string", pages.items()), tree
    )
    texts = {row.name: row.text.split("\n") for row in result_df.collect()}
    assert {name: text for name, text in texts.items() if text != PARAGRAPHS} == {}


def test_handles_edge_cases(spark, tree):
    long_page = (
        "<article>" + "<div><b>" * 20_000 + f"<p>{READER_COMMENT} 😀</i>" * 20_000
    )
    rows = [(1, None), (1, None), (None, ""), (2, f"<nav>{MENU_HTML}"), (3, long_page)]
    rows.append((4, "<a " * 100_000))
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, rows), "text", "n_chars", "_page"
    )
    long_text = "\n".join([f"{READER_COMMENT} 😀"] * 20_000)
    expected = [(page_id, long_text if page_id == 3 else "") for page_id, _ in rows]
    actual = to_multiset(
        extract_main_text(pages_df, tree), "page_id", "text", "n_chars", "_page"
    )
    assert actual == to_multiset(
        (page_id, text, len(text), "_page") for page_id, text in expected
    )


def test_empty_tables(spark, tree):
    assert extract_main_text(make_df(spark, PAGES_SCHEMA), tree).collect() == []
    assert train_extractor(make_df(spark, "html string, main_text string")) is True
