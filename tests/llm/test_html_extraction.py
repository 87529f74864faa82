"""Tests for main text extraction from synthetic page layouts and malformed HTML."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lateflow.llm import queries
from lateflow.llm.html_extraction import extract_article, extract_main_text
from tests.llm.corpus import make_documents, sort_rows, make_text, read_table_rows

ONE, TWO, THREE = (
    make_text(n, 60).replace("a ", "a, ").replace("o ", "o. ") for n in range(3)
)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>No.</p><h2>More</h2><ul><li>an item<li>another</ul><p>{TWO}</p>"
ARTICLE = "\n\n".join(["Title", ONE, "No.", "More", "an item", "another", TWO])
LINKS = "".join(f'<li><a href="/{n}">{make_text(n, 4)}</a></li>' for n in range(30))
BODY_AFTER_TITLE = BODY.partition("</h1>")[2]
UNTITLED_BODY = BODY.replace("h1", "h2")
COMMENT = f"<div><b>ann</b><p>{THREE}</p></div>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{THREE}</p></header><nav><ul>{LINKS}</ul></nav>
        <main><article>{BODY}<aside>{THREE}</aside></article></main><footer>{THREE}</footer>""",
    "named": f"""<div id="page" class="has-sidebar"><div class="cookieNotice">{THREE}</div>
        <div class="story">{BODY}<div class="ad-300">{THREE}</div><form><p>Sign up, now.</p></form></div>
        <section id="comments">{f"<div><p>{THREE}</p></div>" * 9}</section></div>""",
    "unnamed": f"""<div class="c1"><ul>{LINKS}</ul></div><div class="c2">We use biscuits, to serve you.</div>
        <div class="c3"><div class="c4">{BODY}<div class="c5">Buy one, now!</div></div>
        <div class="c6"><h3>Also</h3><p>A short teaser.</p><p>Another one.</p></div></div><p>Rights reserved.</p>""",
    "table": f"<table><tr><td class=l><ul>{LINKS}</ul><td class=m>{BODY}</table><div>Last changed on Monday.</div>",
    "within a form": f"<form action=/><div class=x><ul>{LINKS}</ul></div><div class=y>{BODY}</div></form>",
    "headline apart": f"<article><header><h1>Title</h1></header><div>{BODY_AFTER_TITLE}</div></article>",
    "look-alikes": f"<div><p>{THREE}</p></div><div>{BODY}</div><div>{f'<div><p>{THREE}</p></div>' * 4}</div>",
    "wrapped blocks": f"<article>{BODY.replace('<p>No.</p>', '<div>No.</div>')}</article><p>{THREE * 9}</p>",
    "bare": BODY,
    "header in main": f"<main><header><h1>Title</h1></header><div class=text>{BODY_AFTER_TITLE}</div></main>{COMMENT * 9}",
    "header in a role": f"<div role=main><header><h1>Title</h1></header><div>{BODY_AFTER_TITLE}</div></div>{COMMENT * 9}",
    "header in a post": f"<header><a href=/>Site</a></header><div class=post><header><h1>Title</h1></header>{BODY_AFTER_TITLE}",
    "named header": f"<div><div class=entry-header><h1>Title</h1></div><div class=entry-content>{BODY_AFTER_TITLE}</div></div>",
    "heading group": f"<div class=a><hgroup><h1>Title</h1></hgroup>{BODY_AFTER_TITLE}</div>",
    "headline in a section": f"<div class=a><section><h1>Title</h1></section><section>{BODY_AFTER_TITLE}</section></div>",
    "wrapped headline": f"<div class=a><div class=t><h1>Title</h1></div><div class=b>{BODY_AFTER_TITLE}</div></div>{COMMENT * 5}",
    "linked headline": f"<article><h1><a href=/own>Title</a></h1>{BODY_AFTER_TITLE}</article>",
    "two headlines": f"<div class=a><h1>Site</h1></div><div class=b>{BODY}</div><div class=c>{COMMENT * 5}</div>",
    "headline of the site only": f"<h1>Site</h1><article>{UNTITLED_BODY}</article><div>{COMMENT * 30}</div>",
    "no headline": f"<main>{UNTITLED_BODY}</main><div>{COMMENT * 9}</div>",
    "sibling articles": f"<main><article>{BODY}</article>{f'<article><h2>Next</h2><p>{THREE}</article>' * 5}</main>",
    "nested articles": f"<article>{BODY}<section>{f'<article><p>{THREE}</p></article>' * 5}</section></article>",
    "body in a nested article": f"<article><h1>Title</h1><article>{BODY_AFTER_TITLE}</article></article>",
    "announced comments": f"<article>{BODY}<section><h2>5 Comments</h2>{COMMENT * 5}</section></article>",
    "custom elements": f"<x-page>{BODY}<cookie-notice><p>{THREE}</cookie-notice><site-footer>{THREE}</x-page>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        extract_article(
            f"<!DOCTYPE html><html><head><title>{THREE}</title></head><body>{LAYOUTS[layout]}"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<P title='a>b'>Caf&eacute; &amp;lt; &#x1F3D9;\n\t <B>bo</B>ld<br>1 < 2</P>",
            "Café &lt; 🏙 bold 1 < 2",
        ),
        (
            '<p>a<script>let x = "</p><p>b";</script><!-- <p>c --><style>p{}</style>d<button>e</button></p>',
            "ad",
        ),
        ("<div>one.<br> <br>two.<hr>three.</div>", "one.\n\ntwo.\n\nthree."),
        (
            "<p><b>open.<br><p>next.</i></div><p hidden>unseen.<p>cut off <a href=",
            "open.\n\nnext.\n\ncut off",
        ),
        (f"<p>{ONE}<p><a href=/>All link</a>", f"{ONE}\n\nAll link"),
        (f"<nav>{ONE}</nav><ul>{LINKS}</ul>", ""),
        (
            '<p>a<span style="display:none">x <span>y</span> z</span>b<ins class=ad>Buy!</ins> <i class=lead>c',
            "ab c",
        ),
        (
            "<p>one <span hidden>never closed, <img class=ad>two",
            "one never closed, two",
        ),
        ("<p>Sent <local-time>today</local-time>, twice.", "Sent today, twice."),
        (
            f"<div><p>{ONE}<h2>Comments</h2><p>{TWO}</div>",
            f"{ONE}\n\nComments\n\n{TWO}",
        ),
        ("no markup at all", "no markup at all"),
        (f"&#{'9' * 5000};", "�"),
    ],
)
def test_strips_markup_and_decodes_entities_once(page, text):
    assert extract_article(page) == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/\"'=& x.", *"<p> </p> <div </div> <li> <!-- <script> &# <td>".split()]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = extract_article("".join(fragments))
    assert text == "\n\n".join(
        " ".join(block.split()) for block in text.split("\n\n") if block
    )


def test_unclosed_hidden_elements_parse_in_linear_time():
    assert (
        extract_article("".join(f"<x{n} hidden><span hidden>a" for n in range(50_000)))
        == "a" * 50_000
    )


def test_handles_null_duplicate_large_and_deeply_nested_pages(spark):
    pages = [
        (1, None),
        (None, ""),
        *[(2, "<p>Twice.")] * 2,
        (3, f"<p>{ONE}" * 5000),
        (4, "<div>" * 50_000 + "Deep."),
    ]
    expected = [
        (1, ""),
        (None, ""),
        *[(2, "Twice.")] * 2,
        (3, "\n\n".join([ONE] * 5000)),
        (4, "Deep."),
    ]
    assert sort_rows(
        make_documents(spark, pages)
        .select("doc_id", extract_main_text("text"))
        .collect()
    ) == sort_rows(expected)
    assert make_documents(spark, []).select(extract_main_text("text")).collect() == []


def test_page_texts_query_extracts_sample_articles(spark, sample_data):
    def extract_expected_article(page: str) -> str:
        blocks = re.split(
            r"<p>|<h1>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub(r"<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    articles = [
        (page["page_id"], page["url"], extract_expected_article(page["html"]))
        for page in read_table_rows(sample_data, "pages")
    ]
    expected = [(*row, len(row[-1])) for row in articles]
    assert sort_rows(queries.page_texts(spark, sample_data).collect()) == sort_rows(
        expected
    )
