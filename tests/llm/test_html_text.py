"""Tests that HTML text extraction follows browser layout. The markup is synthetic and often deliberately malformed."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import count_rows, table
from tests.support import make_df
from wakeline.llm import queries
from wakeline.llm.html_text import extract_text, render
from wakeline.llm.html_tree import Page

LAYOUT_CASES = {
    "blocks": (
        "<h1>Title</h1><div>a</div><div>b</div><p>c</p>d",
        "Title\n\na\nb\n\nc\n\nd",
    ),
    "inline": (
        "<p> un<b>believ</b>able \n <i> really </i> so",
        "unbelievable really so",
    ),
    "breaks": ("a<br>b<br><br>c</br>d<br><p>e", "a\nb\n\nc\nd\n\ne"),
    "implied paragraphs": (
        "<p><b>one<br><p>two</p>three</p>four",
        "one\n\ntwo\n\nthree\n\nfour",
    ),
    "misnested": ("<b>a<p>b</b>c</p>d<h1>e<h2>f</h1>g", "a\n\nbc\n\nd\n\ne\n\nf\n\ng"),
    "references": (
        "a&nbsp;&nbsp;b &lt;i&gt; &amp;amp; &#x263A; 1 < 2 &bogus;",
        "a  b <i> &amp; ☺ 1 < 2 &bogus;",
    ),
    "preformatted": ("x<pre>\n  a  b\n\n\tc\n</pre>y", "x\n\n  a  b\n\n\tc\n\ny"),
    "lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e</ul>",
        "* a\n  9. b\n     c\n  10. d\n* e",
    ),
    "numbering": (
        "<ol reversed><li>a<li hidden>x<li>b</ol><ol><li value=5>c<li>d</ol>",
        "2. a\n1. b\n\n5. c\n6. d",
    ),
    "indents": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote><p>d<p>e</blockquote>",
        "a\n  b\nc\n\n  d\n\n  e",
    ),
    "table": (
        "<table><th>Name<th>Qty<tr><td>Pineapple<td align=right>7</table>",
        "Name       Qty\nPineapple    7",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide header<tr><td>b<td>c<br>d<tr><td>日本<td><td>e</table>",
        "a     wide header\n      b  c\n         d\n日本     e",
    ),
    "table parts": (
        "<table>x<tfoot><td>end<tbody><td>start</tbody><caption>Sum</table>",
        "x\nSum\nstart\nend",
    ),
    "nested tables": (
        "<table><td>a<td><table><td>b<td>c<tr><td>dd</table><td>e</table>",
        "a  b   c  e\n   dd",
    ),
    "not rendered": (
        "<head><title>t</title><script>'</p><p>x'</script></head><!-- <p>x --><template><p>x</template>"
        "<svg><title/><text>x</text></svg><svg/><noscript>x</noscript>a",
        "a",
    ),
    "hidden": (
        "<p hidden>x<p>a<span style='color: red; DISPLAY : none'>x<b>x</b></span>b<dialog>x</dialog>",
        "ab",
    ),
    "visibility": (
        '<div style="visibility:hidden">x<b style="visibility:visible">a</b>x</div>',
        "a",
    ),
    "details": (
        "<details><summary>a</summary>x<p>x</details><details open>b</details>",
        "a\nb",
    ),
    "style sheet": (
        "<style>/* { */ .ad, #x {display: none} @media print {p {display: none}} b.own {display: block}</style>"
        "<p class='big ad'>x<p id=x>x<p class=ad style='display:block'>a<b class=own>b</b>",
        "a\nb",
    ),
    "unclosed drawing": (
        '<p>before</p><svg><path d="M0 0"><p>article text</p>',
        "before\n\narticle text",
    ),
    "markup within a drawing": (
        "<svg><foreignObject><p>x</p></foreignObject></svg>a",
        "a",
    ),
    "later style sheet": ("<p class=ad>x<p>a<style>.ad {display: none}</style>", "a"),
    "importance": (
        "<style>.ad {display: none !important}</style><p class=ad style='display: block'>x<p>a",
        "a",
    ),
    "specificity": (
        "<style>#own {display: block} p[lang], [lang='x'] {display: none}</style><p id=own lang>a",
        "a",
    ),
    "ancestors": (
        "<style>nav .m, body > b, a:hover {display: none}</style><nav><p><i class=m>x</i><b>a</b></nav><b>x</b>"
        "<a class=m>b</a>",
        "a\n\nb",
    ),
    "hidden body": ("<html><body hidden><p>x</p></body></html>", ""),
    "wide cells": (
        f"<table><td>{'a' * 3000}<td>b<tr><td>c<td>d</table>",
        f"{'a' * 3000}  b\n{'c':<3000}  d",
    ),
    "wide spans": (
        f"<table><td colspan=300>a<td>b<tr>{'<td>c' * 301}</table>",
        f"{'a':<900}b\n{'c  ' * 300}c",
    ),
    "deep lists": (
        "<ul><li>a" * 150,
        "\n".join(f"{'  ' * depth}* a" for depth in range(150)),
    ),
    "attributes": (
        "<a title='1 > 0' href=/x?y=z>a</a><img alt=\"<p>\">b<p class='cut off",
        "ab",
    ),
}


@pytest.mark.parametrize("name", LAYOUT_CASES)
def test_layout(name):
    markup, expected = LAYOUT_CASES[name]
    assert render(Page(markup)) == expected


@pytest.mark.parametrize("name", ["lists", "table", "spans", "preformatted"])
def test_unclosed_inline_tags_do_not_affect_layout(name):
    markup, expected = LAYOUT_CASES[name]
    assert render(Page("<font>" * 5000 + markup)) == expected


VISIBLE_TAGS = "a b blockquote br button caption dd div dl h1 li option p pre select table tbody td th tr ul".split()


@given(
    st.lists(
        st.sampled_from(
            [f"<{slash}{tag}>" for tag in VISIBLE_TAGS for slash in ("", "", "/")]
        ),
        max_size=60,
    )
)
@settings(deadline=None, database=None, max_examples=500)
def test_malformed_html_does_not_drop_or_duplicate_text(tags):
    text = render(Page("".join(f"{tag} w{i} " for i, tag in enumerate(tags))))
    assert sorted(map(int, re.findall(r"w(\d+)", text))) == list(range(len(tags)))


@pytest.mark.parametrize(
    "unit",
    [
        "<div>w",
        "<b>w</i>",
        "<ul><li>w",
        "<table><td>w",
        "<td rowspan=0>w<tr>",
        "w<",
        "w&#9",
    ],
)
def test_large_and_deeply_nested_pages_render_all_text_in_linear_time(unit):
    start_time = time.process_time()
    assert (
        render(
            Page("<table>" + f"{unit} " * 10_000 + "&#" + "9" * 5000 + "<!--" * 10_000)
        ).count("w")
        == 10_000
    )
    assert time.process_time() - start_time < 20


def test_page_exceeding_layout_limit_is_marked_flattened_and_keeps_list_numbering(
    spark, tmp_path
):
    ordered_list = "<ol start=9><li><p>a</p><li><li>b</ol>"
    records = [
        (1, "u", ordered_list),
        (2, "u", ordered_list + "<ul><li>c" * 2000),
        (3, "u", None),
    ]
    make_df(spark, records, "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert count_rows(
        queries.page_texts(spark, str(tmp_path)), "page_id", "text", "flattened"
    ) == {
        (1, "9. a\n11. b", False): 1,
        (2, "9. a\n\n11. b" + "\n\n* c" * 2000, True): 1,
        (3, "", False): 1,
    }


def test_handles_null_empty_and_duplicate_pages(spark):
    html_inputs = [
        None,
        "",
        "<title> A \n b </title>c",
        "<title> A \n b </title>c",
        "just\0 text",
    ]
    pages = make_df(
        spark, [(markup, "old") for markup in html_inputs], "html string, text string"
    )
    assert count_rows(extract_text(pages), "title", "text") == {
        (None, ""): 2,
        ("A b", "c"): 2,
        (None, "just text"): 1,
    }


def test_query_output_matches_body_words(spark, data_dir):
    texts = dict(
        queries.page_texts(spark, data_dir).select("page_id", "text").collect()
    )
    for page in table(data_dir, "pages"):
        body = html.unescape(
            re.sub("<[^>]*>", " ", page["html"].partition("<body>")[2])
        )
        assert re.sub(r"(?m)^\* ", "", texts[page["page_id"]]).split() == body.split()
