"""Tests for article text extraction across HTML layouts. All pages are synthetic."""

import html
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docktide.llm import queries
from docktide.llm.__main__ import main
from docktide.llm.html_text import extract_main_text, extract_article_text
from tests.llm.corpus import make_df, generate_text, sample
from tests.support import to_sorted_tuples

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "html": pa.string(), "text": pa.string()}
)

_RNG = random.Random(0)
ONE, TWO, THREE, NOISE = (
    ", ".join(generate_text(_RNG, 12) for _ in range(4)) + "." for _ in range(4)
)
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
LINKS = (
    "<ul>" + '<li><a href="/x">Another story, and its long title</a></li>' * 9 + "</ul>"
)
COMMENTS = f'<div id="comments"><h3>Comments</h3>{f"<article><p>{NOISE}</p><p>{NOISE}</p></article>" * 9}</div>'

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><h1>Title</h1>{BODY}</article>"
    f"{COMMENTS}</main><aside><p>{NOISE}</p></aside><footer>{NOISE}</footer>",
    "named divisions": f'<div class="cookieBanner">{NOISE}</div><div class="page has-sidebar"><h1>Title</h1>'
    f'<div class="post-body">{BODY}</div><div class="sidebar"><p>{NOISE}</p></div>{COMMENTS}</div>',
    "nameless divisions": f"<div>{LINKS}</div><div><div><h1>Title</h1>{BODY}</div><div>{LINKS}</div></div>"
    "<div>© Us</div>",
    "nameless comments": f"<div><div><h1>Title</h1>{BODY}</div>"
    f"<div>{f'<div><b>A reader</b><p>{NOISE}</p></div>' * 6}</div></div>",
    "divisions as paragraphs": f'<div class="story"><div><div>Title</div><div>{ONE}</div><div>{TWO}</div></div>'
    f"<div><div>{THREE}</div></div></div><div>{NOISE}</div>",
    "teasers": f"<div><h1>Title</h1>{BODY}</div><div>{'<article><h2>More</h2><p>Read on.</p></article>' * 4}</div>",
    "furniture within": f"<article><header><h1>Title</h1><p>By someone</p></header><p>{ONE}<button>Like</button></p>"
    f'<div class="ad">{NOISE}</div><p>{TWO}</p><div>{LINKS}</div><form><p>{NOISE}</p></form><p hidden>{NOISE}</p>'
    f'<p>{THREE}<span class="share">Share this</span></p><footer>Tags</footer></article>',
    "sections": f"<article><h1>Title</h1><section><p>{ONE}</p><p>{TWO}</p></section>"
    f"<section>{THREE}</section></article>",
    "split by an advert": f'<div><div class="a"><h2>Title</h2><p>{ONE}<p>{TWO}</div><div class="promo">{NOISE}</div>'
    f'<div class="b"><p>{THREE}</div></div>',
    "table": f"<table><tr><td>{LINKS}<td><b>Title</b><br><br>{ONE}<br>{TWO}<br>{THREE}<tr><td>© Us</table>",
    "inside a form": f"<form><nav>{LINKS}</nav><div><h1>Title</h1>{BODY}</div></form>",
    "lists and quotations": f"<div><h1>Title</h1><ul><li>{ONE}<li>{TWO}</ul><blockquote><p>{THREE}</blockquote></div>",
    "cut off": f'<style>p {{}}</style><script>"</p><p>{NOISE}"</script><!-- <p>{NOISE} --><DIV title="a > b">'
    f"<H1>Title</h1></span></p>{BODY}<a href='",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_article_text(LAYOUTS[layout]).split("\n") == [
        "Title",
        ONE,
        TWO,
        THREE,
    ]


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p> Fish &amp;\n\tch<b>ip</b>s &lt;p&gt; &#233;&#x1F600;&nbsp;&amp;lt; 1 < 2 <a href=x>here</a><p>Ok."
    assert extract_article_text(page) == "Fish & chips <p> é😀 &lt; 1 < 2 here\nOk."


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > / <p <div </div> <td> <a href=\" <nav> <h1> <!-- <script> & # 9 x , ' '".split()
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert "\n\n" not in extract_article_text("".join(fragments))


def test_handles_edge_case_rows(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NOISE}</nav>", ""),
        ("bare", "bare"),
        (f"&#{'9' * 5000};", "�"),
    ]
    cases += [
        ("<div>" * 50_000 + "deep", "deep"),
        ("<p>long" * 50_000, "\n".join(["long"] * 50_000)),
    ]
    cases += [
        (
            "<div><article>first</article>x</div><div><article>other</article>y</div>",
            "first",
        )
    ]
    rows = [
        *((n, page, "old") for n, (page, _) in enumerate(cases)),
        (None, "<p>twice"),
        (None, "<p>twice"),
    ]
    expected = [
        *((n, text) for n, (_, text) in enumerate(cases)),
        (None, "twice"),
        (None, "twice"),
    ]
    assert (
        to_sorted_tuples(
            extract_main_text(make_df(spark, rows, PAGE_SCHEMA)), "page_id", "text"
        )
        == expected
    )
    assert extract_main_text(make_df(spark, [], PAGE_SCHEMA)).collect() == []


def test_sample_text_matches_article_elements(spark, sample_dir):
    def build_expected_row(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        return page["page_id"], page["url"], text, len(text)

    assert to_sorted_tuples(queries.page_texts(spark, sample_dir)) == sorted(
        map(build_expected_row, sample(sample_dir, "pages"))
    )


def test_cli_writes_output(spark, sample_dir, output_dir):
    main(["page_texts", "--data", sample_dir, "--output", output_dir])
    assert spark.read.parquet(output_dir).count() == len(sample(sample_dir, "pages"))
