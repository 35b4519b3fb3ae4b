"""Tests for extracting the main text from HTML. All pages are synthetic."""

import html
import re

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import rows
from tonemill.llm import queries
from tonemill.llm.main_text import extract_main_text, extract_page_text
from tonemill.runtime import create_small_dataframe

STOP_WORDS = frozenset("the of and a in it was to".split())
STORY = " ".join(
    ["It was the first of many days in a valley and the river rose to the door."] * 3
)
OTHER_STORY = STORY.replace("river", "tide")
KEYWORDS = " ".join(["cheap watches discount bargain"] * 8)
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>News of the day</a></ul>"


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            f"{LINKS}<h1>Ebb</h1><p>{STORY}<p>Yes.<p>{OTHER_STORY}{LINKS}",
            ["Ebb", STORY, "Yes.", OTHER_STORY],
        ),
        (f"<div>Log in</div>{LINKS}<p>{STORY}</p>{LINKS}<div>© 2024</div>", [STORY]),
        (f"<p>{STORY}<p>{KEYWORDS}<p>Stray<p>{OTHER_STORY}", [STORY, OTHER_STORY]),
        (
            f"<p>{STORY[:90]}{LINKS}<p>{STORY}<p>So.<p>{OTHER_STORY[:72]}",
            [STORY, "So.", OTHER_STORY[:72]],
        ),
        (f"<p>{STORY}<br>more<br> <br>{OTHER_STORY}", [f"{STORY} more", OTHER_STORY]),
        (
            f"<p>{STORY}<div id=userComments><article>{OTHER_STORY}</article></div>",
            [STORY],
        ),
        (
            f"<div class='has-sidebar'><p>{STORY}<div class='cookie-notice'>{OTHER_STORY}</div>",
            [STORY],
        ),
        (
            f"<header>{OTHER_STORY}</header><p>{STORY}<form><p>{OTHER_STORY}</form><aside>{OTHER_STORY}",
            [STORY],
        ),
        (
            f"<p>{STORY}<p>{OTHER_STORY}<article><a href=/x>Teaser</a></article>",
            [STORY, OTHER_STORY],
        ),
        (
            f"Menu<article><header><h1>T</h1></header><p><b>{KEYWORDS}<div class=ad>Buy</div>"
            f"<p>Fin<i>e</i>.<span class=share>Share</span>{LINKS}</article>Imprint",
            ["T", KEYWORDS, "Fine."],
        ),
        (
            "<main>a &amp;amp; b&#33;\n &eacute;&nbsp;&lt;p&gt;</main>",
            ["a &amp; b! é <p>"],
        ),
        (
            "<title>T</title><style>p{}</style><main><script>'</p>'</script><!-- <p>c -->"
            "<p hidden>h<p style='display: none'>s<p title='a>b'>kept<![bogus[ x ]]></span></main>",
            ["kept"],
        ),
    ],
)
def test_filters_blocks_by_text_markup_and_neighbours(page, expected):
    assert extract_page_text(page, STOP_WORDS).split("\n") == expected


@pytest.mark.parametrize(
    "wrapper",
    ["form id=page", "div class=content-sidebar-wrap", "article class=comments-open"],
)
def test_keeps_article_inside_wrapper_with_boilerplate_name(wrapper):
    page = (
        f"<div class=cookie-notice>{OTHER_STORY}</div><{wrapper}><nav>{LINKS}</nav><h1>Ebb</h1>"
        f"<p>{STORY}<span class=share>Share</span><div class=comments><p>{OTHER_STORY}<p>{OTHER_STORY}</div>"
    )
    assert extract_page_text(page, STOP_WORDS).split("\n") == ["Ebb", STORY]


def test_boilerplate_missing_title_or_prose_is_not_treated_as_wrapper():
    page = f"<header><h1>The Valley Post</h1></header><form><p>{OTHER_STORY}</form><aside>{STORY}"
    assert extract_page_text(page, STOP_WORDS) == ""


def test_extracts_unmarked_article_with_short_paragraphs():
    page = f"<p>{OTHER_STORY[:72]}{LINKS}<h1>Ebb</h1><p>{STORY[:92]}<p>{OTHER_STORY[:72]}{LINKS}<p>Imprint"
    assert extract_page_text(page, STOP_WORDS).split("\n") == [
        "Ebb",
        STORY[:92],
        OTHER_STORY[:72],
    ]


def test_blog_entry_class_identifies_article():
    page = f"<div>Welcome</div><div class=entry-content><p>Brief.<p>{KEYWORDS}</div><p>Imprint"
    assert extract_page_text(page, STOP_WORDS).split("\n") == ["Brief.", KEYWORDS]


def test_handles_edge_case_pages(spark):
    nested_page = "<div>" * 20_000 + f"<p>{STORY}" * 3_000 + "</b>" * 20_000
    input_rows = [
        (k, None, page)
        for k, page in enumerate([nested_page, "<", "<a href", LINKS, *EDGE_CASE_TEXTS])
    ]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, input_rows * 2, queries.SCHEMAS["pages"]), "text"
    )
    texts = [text for _, text in rows(extract_main_text(pages_df), "page_id", "text")]
    assert texts == ["\n".join([STORY] * 3_000)] * 2 + [""] * (2 * len(input_rows) - 2)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_tables):
    expected = []
    for page_id, url, page in rows(queries.table(spark, sample_tables, "pages")):
        article = re.sub(
            "</?br?>", "", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(html.unescape(fragment).split())
            for fragment in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert rows(queries.page_texts(spark, sample_tables)) == expected
