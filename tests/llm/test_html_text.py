"""Test main text extraction on synthetic HTML pages with different layouts."""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fishladder.llm import html_text, queries
from fishladder.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    main_text,
    smooth,
)
from fishladder.scratch import create_small_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, read_parquet_rows, rows_of, get_sample_study_dir

BLOCKS = [
    "The headline",
    generate_text(1, 60),
    "Short.",
    "A heading",
    generate_text(2, 45),
    "one",
    "two",
    "The end.",
]
BODY = "<p>{1}</p><p>{2}</p><h2>{3}</h2><p>{4}</p><ul><li>{5}<li>{6}</ul><p>{7}</p>".format(
    *BLOCKS
)
ARTICLE = f"<h1>{BLOCKS[0]}</h1>{BODY}"
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(i, 2)}</a></li>' for i in range(8))
    + "</ul>"
)
NOTICE = f'<p>{generate_text("notice", 30)} <a href="/ok">Accept</a></p>'
COMMENTS = "".join(
    f'<div><a href="/u">reader</a><p>{generate_text(("said", i), 70)}</p></div>'
    for i in range(6)
)
HTML_FRAGMENTS = "<p> </p> <div> </div> <h1> <a href=x> </a> <nav> <li> </html> <body> <svg> <article> <form> <![ <!-- < &# x"
SUBJECTS = ("discussion", "related-work", "side-effects")
COPYRIGHT_NOTICE = f"<p>&copy; {generate_text('rights', 14)}</p>"


def split_article_body(second_class: str) -> str:
    return BODY.replace(
        "<h2>", f'</div><div class="x2">{NOTICE}</div><div class="{second_class}"><h2>'
    )


LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{ARTICLE}
        <aside>{generate_text(5, 40)}</aside><footer>Filed under fish</footer></article><section>{COMMENTS}</section></main>
        <form><p>{generate_text(6, 20)}</p><button>Send</button></form><footer>{COPYRIGHT_NOTICE}</footer>""",
    "named": f"""<div class="page has-sidebar"><div id="cookieBanner">{NOTICE}</div><div class="top-nav">{MENU}</div>
        <div class="post"><h1>{BLOCKS[0]}</h1><div class="ad_slot">{generate_text(7, 25)}</div>{BODY}</div>
        <div class="sidebar"><p>{generate_text(8, 200)}</p></div></div><div id="comments">{COMMENTS[:600]}</div>""",
    "unnamed": f"""<div><div>{NOTICE}</div><div>{MENU}</div><div><div>{ARTICLE}</div><div>{COMMENTS}</div></div>
        <div><h3>About</h3><p>{generate_text(9, 35)}</p>{MENU}</div><div>{COPYRIGHT_NOTICE}</div></div>""",
    "table": f"<table><tr><td colspan=2>{NOTICE}<tr><td>{MENU}<td>{ARTICLE}<tr><td>{COPYRIGHT_NOTICE}</table>",
    "breaks": f"<div>{MENU}</div><div>{'<br><br>'.join(BLOCKS)}</div><div>{MENU}</div><div>{COPYRIGHT_NOTICE}</div>",
    "divs": f"<div>{MENU}</div><div>{''.join(f'<div>{block}</div>' for block in BLOCKS)}</div><div>{NOTICE}</div>",
    "split": f'{MENU}<div><h1>{BLOCKS[0]}</h1><div class="x1">{split_article_body("x1")}</div></div><div>{COPYRIGHT_NOTICE}</div>',
    "random names": f'{MENU}<div><h1>{BLOCKS[0]}</h1><div class="c3ad9">{split_article_body("f7e")}</div></div>{COPYRIGHT_NOTICE}',
    "outweighed": f'<div class="post has-comments">{ARTICLE}</div><div class="comments">{COMMENTS}</div>',
    "one form": f"<form><div>{MENU}</div><div>{ARTICLE}</div><div>{COPYRIGHT_NOTICE}</div></form>",
    "teasers first": f"<article><a href=/a>Other</a><p>{generate_text(3, 25)}</p></article><article>{ARTICLE}</article>",
    "comments inside": f"<div>{MENU}</div><article>{ARTICLE}<div><h3>Readers say</h3>{COMMENTS}</div></article>",
    "advert inside": f"{MENU}<div>{ARTICLE.replace('<h2>', '<div>Buy now <a href=/b>here</a></div><h2>')}</div>",
    "bare": f"<div>{NOTICE}</div>{MENU}{ARTICLE}{MENU}<div>{COPYRIGHT_NOTICE}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text(layout):
    head = '<head><title>Title</title><style>p {margin: 0}</style><script>let p = "</p>";</script></head>'
    assert (
        main_text(
            f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
        ).split("\n")
        == BLOCKS
    )


@pytest.mark.parametrize(
    ("inner", "blocks"),
    [
        (
            "<section><h2><a href=#x>Heading</a></h2><p>text</p></section>",
            ["Heading", "text"],
        ),
        (
            "<div><h2><a href=#x>A longer heading</a></h2><p>text</p></div>" * 2,
            ["A longer heading", "text"] * 2,
        ),
        ("<div><h2><a href=#x>Heading</a></h2></div><p>text</p>", ["Heading", "text"]),
        (
            "<div><p>Salmon leap weirs.</p><p><a href=/s>Source</a></p></div>",
            ["Salmon leap weirs.", "Source"],
        ),
        (
            "<ul><li>salmon<li><a href=/t>trout</a></ul><p><a href=/s>Source</a></p>",
            ["salmon", "trout", "Source"],
        ),
        (f"<div><h3>More</h3>{MENU}</div>{MENU}{COMMENTS}<a href=#top>Top</a>", []),
    ],
    ids=[
        "section",
        "two boxes",
        "wrapped heading",
        "source",
        "list item",
        "menus and comments",
    ],
)
def test_article_links_are_classified_by_enclosing_container(inner, blocks):
    assert (
        main_text(f"{MENU}<article>{ARTICLE}{inner}</article>").split("\n")
        == BLOCKS + blocks
    )


@pytest.mark.parametrize(
    ("inner", "blocks"),
    [
        *((f"<div>{'x' * size}</div>", ["x" * size]) for size in (5, 299, 300)),
        (
            "<div><p>See the <a href=/r>report</a> too.</p></div>",
            ["See the report too."],
        ),
        *(
            (f"<section id={name}><h2>On</h2><p>it</p></section>", ["On", "it"])
            for name in SUBJECTS
        ),
        *(
            (
                f"<div class={name}><p>{generate_text(name, 50)}</p></div>",
                [generate_text(name, 50)],
            )
            for name in SUBJECTS
        ),
        ("<h2 id=market-share>Market share</h2>", ["Market share"]),
        ("<pre><span class=comment># leap</span></pre>", ["# leap"]),
        (
            "<p>Salmon <span class=advert>Buy <span>nets</span> now</span>leap.</p>",
            ["Salmon leap."],
        ),
        ("<div class=share><p>Like</p></div>", []),
        (f"<div><a href=/u>reader</a><p>{generate_text('lone', 70)}</p></div>", []),
    ],
    ids=lambda value: value[:30] if isinstance(value, str) else "",
)
def test_preserves_article_text_regardless_of_length_or_ambiguous_class_or_id(
    inner, blocks
):
    page = f'{MENU}<article class="post tag-cookies">{BODY}{inner}</article>'
    assert main_text(page).split("\n") == BLOCKS[1:] + blocks


@pytest.mark.parametrize(
    ("step", "stand_in"),
    [("smooth", lambda values, _: values), ("cluster_threshold", lambda _: 0.0)],
)
def test_extraction_requires_both_smoothing_and_clustering(monkeypatch, step, stand_in):
    blocks = [
        generate_text(1, 80),
        generate_text(2, 80),
        "a + b",
        generate_text(3, 80),
        generate_text(4, 80),
    ]
    ticker = (
        "<div>"
        + "<div><i></i><span><b>FSH</b></span> <span>+2</span></div>" * 12
        + "</div>"
    )
    formula = "<div><span><i>a</i> + <i>b</i></span></div>"
    page = f"<div><p>{blocks[0]}</p><p>{blocks[1]}</p>{formula}<p>{blocks[3]}</p>{ticker}<p>{blocks[4]}</p></div>"
    assert main_text(page).split("\n") == blocks
    monkeypatch.setattr(html_text, step, stand_in)
    assert main_text(page).split("\n") != blocks


def test_prefers_dense_text_and_breaks_ties_by_document_order():
    prices = (
        "<div>"
        + "<div><span><b>trout</b></span> <span><i>4.50</i></span></div>" * 60
        + "</div>"
    )
    first, second = (
        f"<div><p>{letter * 200}</p><p>{letter * 200}</p></div>" for letter in "ab"
    )
    assert (
        main_text(f"{prices}{MENU}{first}{MENU}{second}{MENU}").split("\n")
        == ["a" * 200] * 2
    )


def test_page_texts_query_matches_article_element_text(spark):
    def extract_with_regex(html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    data_dir = get_sample_study_dir("sf0.1")
    pages = read_parquet_rows(f"{data_dir}/pages.parquet", "page_id", "url", "html")
    expected = [
        (*page, text := extract_with_regex(html), len(text)) for *page, html in pages
    ]
    assert rows_of(queries.page_texts(spark, data_dir)) == expected


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a \n\t <b>b</b>c &amp;lt; &#233;&#x41;&nbsp;<a href=x>link</a> 1 < 2",
            "a bc &lt; éA link 1 < 2",
        ),
        (
            "<p><b>one<br><p>two</b></i></div><!-- no --><p hidden>no<p>three",
            "one\ntwo\nthree",
        ),
        (
            '<p>a<span style="display: none">b<span>c</span>d</span>e<svg><text>f</text></svg>',
            "ae",
        ),
        ("<![odd[ x ]]><p>text &#" + "9" * 5000 + "; <a hre", "text �"),
        ("no markup at all", "no markup at all"),
        ("<div>" * 5000 + "deep", "deep"),
        (
            f"<nav>{MENU}</nav><article></article><footer>{COPYRIGHT_NOTICE}</footer><script>cut",
            "",
        ),
    ],
    ids=["spaces", "unclosed", "hidden", "broken", "plain", "deep", "no article"],
)
def test_handles_markup_edge_cases(html, text):
    assert main_text(html) == text


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split())))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text(" ".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def test_smoothing_keeps_short_line_in_high_density_cluster():
    ratios = np.array([0, 0, 0, 0, 6, 6, 1, 6, 6, 0, 0, 0, 1, 0.0])
    smoothed = smooth(ratios, sigma=1)
    assert np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist() == [
        4,
        5,
        6,
        7,
        8,
    ]


def test_extracts_full_article_for_every_row(spark):
    paragraphs = [generate_text(seed, 40) for seed in range(4000)]
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>𝔘é"),
        (3, "<p>𝔘é"),
        (None, MENU + "<div><p>" + "<p>".join(paragraphs)),
    ]
    pages_df = with_conflicting_columns(
        create_small_df(spark, rows, "page_id long, html string"), "text", "n_chars"
    )
    expected = [
        (1, "", 0),
        (2, "", 0),
        (3, "𝔘é", 2),
        (3, "𝔘é", 2),
        (None, "\n".join(paragraphs), len("\n".join(paragraphs))),
    ]
    assert rows_of(
        extract_main_text(pages_df), "page_id", "text", "n_chars"
    ) == sort_rows(expected)
    assert_conflicting_columns_preserved(extract_main_text(pages_df))
    assert extract_main_text(pages_df.limit(0)).isEmpty()
