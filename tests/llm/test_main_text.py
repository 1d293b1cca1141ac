"""Tests for main text extraction from synthetic HTML pages."""

import time

import pytest

from tabassay.llm.main_text import LineBlockSettings, extract_main_text
from tests.helpers import to_spark

FIRST_PARAGRAPH = "The river rose through the night and by morning had covered the lower road, the allotments and the mill."
SECOND_PARAGRAPH = "Engineers say that the new barrier held, although water came up through the drains behind it in two streets."
BODY_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Why?</p><p>{SECOND_PARAGRAPH}</p><p>Ends.</p>"
EXPECTED_MAIN_TEXT = f"Flood {FIRST_PARAGRAPH} Why? {SECOND_PARAGRAPH} Ends."
LINKS_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{i}">A rather long link to section {i}</a>' for i in range(12)
    )
    + "</ul>"
)
HEAD_HTML = '<head><title>Site</title><style>p{margin:0}</style><script>var t="</p>";</script></head>'


@pytest.mark.parametrize(
    "page",
    [
        f"{HEAD_HTML}<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><!-- <p>x --><article>{BODY_HTML}</article><footer>{FIRST_PARAGRAPH}",
        f'<div class="cookie-notice">{FIRST_PARAGRAPH}</div><main><article>{BODY_HTML}<section id="comments"><article><p>{SECOND_PARAGRAPH}'
        f"</article></section><form><p>Reply<input></form></article><aside>{FIRST_PARAGRAPH}</aside><div>{FIRST_PARAGRAPH}</div></main>",
        f'<body class="sidebar"><form><main class="has-sidebar">{BODY_HTML}</main></form>',
        f"<article>{BODY_HTML.replace('<h1>Flood</h1>', '<header><h1><a href=/>Flood</a></h1><p>Posted today</p></header>')}",
        f"<article>{BODY_HTML.replace('<p>Why?', '<p class=adSlot>Buy now<p hidden>x<p style=display:none>y<p>Why?')}</article>",
        f'<article>{BODY_HTML}<span class="ad">Buy now</span><ins class="adsbygoogle">Buy more</ins></article>',
        f'<article>{BODY_HTML}<div id="disqus_thread">First!</div><div role="dialog">Sign in</div></article>',
    ],
)
def test_removes_boilerplate_identified_by_markup(page):
    assert LineBlockSettings().extract(page) == EXPECTED_MAIN_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<form><p>Search this site<input></p><article>{BODY_HTML}</article><p>{FIRST_PARAGRAPH}</p></form>",
        f'<article class="post tag-social category-ads comments-closed">{BODY_HTML}</article>',
        f'<html class="ads"><body class="ads"><div class="page modal-open"><article>{BODY_HTML}</article></div>',
        f"<article>{BODY_HTML.replace('Why?', '<code><span class=comment>Why?</span></code>')}</article>",
    ],
)
def test_article_is_not_misclassified_as_boilerplate(page):
    assert LineBlockSettings().extract(page) == EXPECTED_MAIN_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<div>Welcome</div><div>{LINKS_HTML}</div><div>{BODY_HTML}</div>"
        "<div><p>About us</p><p>We are a small paper.</p></div><div>Legal</div>",
        f"<p>Welcome</p>{LINKS_HTML}{BODY_HTML}{LINKS_HTML}<p>All rights reserved</p>",
        f"<table><tr><td>Weather<br>Sunny<td>Flood<br>{FIRST_PARAGRAPH}<br>Why?<br>{SECOND_PARAGRAPH}<br>Ends.<td>Prices<br>Low</table>",
    ],
)
def test_line_block_distribution_finds_article_without_semantic_markup(page):
    assert LineBlockSettings().extract(page) == EXPECTED_MAIN_TEXT


def test_keeps_every_dense_text_region():
    page = f"<div>{BODY_HTML}</div><div><p>Buy</p><p>now</p></div><div><p>{SECOND_PARAGRAPH}</p><p>{FIRST_PARAGRAPH}</p></div>"
    assert (
        LineBlockSettings().extract(page)
        == f"{EXPECTED_MAIN_TEXT} {SECOND_PARAGRAPH} {FIRST_PARAGRAPH}"
    )
    assert LineBlockSettings().profile([0, 5, 7, 0, 0, 0, 1]) == [0, 5, 12, 12, 7, 0, 1]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<article><p>a&amp;b &lt;p&gt; &#233;&#x41;\n\t x<b>y</b>z<br>w</i></div></p>",
            "a&b <p> éA xyz w",
        ),
        (
            f"<div>{FIRST_PARAGRAPH}</div><article><h1>Flood</h1><p><b>Soon.<br></article>",
            "Flood Soon.",
        ),
        ("<![odd]><p>1 < 2", "1 < 2"),
        ("plain  text", "plain text"),
        (LINKS_HTML, ""),
        ("<script>never closed", ""),
        ("<p>Kept.<!-- never closed <p>hidden", "Kept."),
        ('<p>Kept.<a href="/cut-off', "Kept."),
        (
            "<P title='a > b' CLASS = story>Kept<!-->, too.</P><SCRIPT>a</scripts>b</Script ><P CLASS = 'ad'>x",
            "Kept, too.",
        ),
        ('<script src="x"/><p>Kept.', "Kept."),
        pytest.param(
            f"&#{'9' * 5000}; &#{'0' * 5000}65; &#x{'f' * 5000};",
            "\ufffd A \ufffd",
            id="overlong references",
        ),
    ],
)
def test_handles_character_references_whitespace_and_malformed_html(page, text):
    assert LineBlockSettings().extract(page) == text


@pytest.mark.parametrize(
    "opening",
    ["<a ", "<a b='", "<a b=", "<!--", "</a ", "<?", "<![", "<script>", "<a/"],
)
def test_parses_unclosed_markup_in_linear_time(opening):
    start_time = time.process_time()
    assert (
        LineBlockSettings().extract(f"<article>{BODY_HTML}{opening * 200_000}")
        == EXPECTED_MAIN_TEXT
    )
    assert time.process_time() - start_time < 10


def test_extract_main_text_handles_null_duplicate_deeply_nested_and_long_pages(spark):
    pages = [
        None,
        "",
        BODY_HTML,
        BODY_HTML,
        "<div><b>" * 20_000 + "deep",
        f"<article>{BODY_HTML * 5000}</article>",
    ]
    result = (
        to_spark(spark, html=pages, text=["extra"] * 6)
        .select(extract_main_text())
        .collect()
    )
    assert [row[0] for row in result] == [
        "",
        "",
        EXPECTED_MAIN_TEXT,
        EXPECTED_MAIN_TEXT,
        "deep",
        " ".join([EXPECTED_MAIN_TEXT] * 5000),
    ]
