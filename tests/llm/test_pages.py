"""Tests for HTML-to-text rendering against hand-written expected output. The malformed markup is synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kithwork.llm import queries
from kithwork.llm.pages.extraction import extract_text
from kithwork.llm.pages.layout import render_page
from kithwork.llm.pages.tree import HtmlPage
from kithwork.workspace import create_small_df
from tests.llm.corpus import collect_by_key
from tests.support import assert_rows, get_physical_plan, collect_rows

LAYOUT_CASES = {
    "blocks": (
        "<h1>T</h1><p>a\n  <b>b</b>c<p>d<div>e</div><div>f<br>g<br><br>h</div>",
        "T\n\na bc\n\nd\n\ne\nf\ng\n\nh",
    ),
    "references": (
        "a&amp;b &lt;p&gt; &#233;&#x4e2d;&nbsp;&copy 1 < 2 &nope;",
        "a&b <p> é中\xa0© 1 < 2 &nope;",
    ),
    "stray end tags": ("a</p>b</br>c</div></span>d", "a\n\nb\ncd"),
    "misnesting": ("<b>a<p>b</b>c</p>d<h1>e<h2>f</h1>g", "a\n\nbc\n\nd\n\ne\n\nf\n\ng"),
    "attributes": ('<A title="a>b" x=\'">\'>c</A><img alt="no"><p class="open', "c"),
    "code": (
        '<title>t</title><script>a="</p><!--"</SCRIPT >x<!-- <p>y --><?z?><style>w</style><!-- v',
        "x",
    ),
    "preformatted": ("a<pre>\n  b\n\n   <i>c</i></pre>d", "a\n\n  b\n\n   c\n\nd"),
    "nested lists": (
        "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li><li>e</ul>",
        "- a\n  9. b\n  10. c\n      d\n- e",
    ),
    "numbering": (
        "<ol reversed><li>a<li>b</ol><ol><li hidden>x<li>c<li value=7>d<li>e",
        "2. a\n1. b\n\n1. c\n7. d\n8. e",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote><p>d</blockquote>",
        "a\n    b\nc\n\n    d",
    ),
    "hidden": (
        "a<p hidden>x<p style='DISPLAY: none'>y<p>b<template><p>z</template><noscript>n</noscript>",
        "a\n\nb",
    ),
    "visibility": (
        "<div style='visibility:hidden'>x<b style='visibility:visible'>a</b>y</div>",
        "a",
    ),
    "closed boxes": (
        "<details><summary>a</summary>x</details><details open>b</details><dialog>y</dialog>",
        "a\nb",
    ),
    "style sheets": (
        "<i class='k off'>x</i><i class=off id=on>a</i><u>b</u><s style='display:inline'>y</s>"
        "<style>#on{display:inline} q,.off{display:none} s{display:none!important}"
        "@media print{u{display:none}}</style>",
        "ab",
    ),
    "display": (
        "<span style='display:block'>a</span><div style='display:inline'>b</div>c",
        "a\nbc",
    ),
    "table": (
        "<table><caption>Cap<tfoot><tr><td>sum<td>3<tbody><tr><th>name<th>n<tr><td>漢字<td>1<tr><td><td>22</table>",
        "Cap\nname | n\n漢字 | 1\n     | 22\nsum  | 3",
    ),
    "spans": (
        "<table><td rowspan=2>a<td>b<td>c<tr><td>d<br>ee<td>f<tr><td colspan=2>wide one<td hidden>x<td>g",
        "a | b    | c\n  | d    | f\n  | ee   |\nwide one | g",
    ),
    "outside cells": (
        "<table>a<tr><b>b</b><td>c<td><table><td>d<td>e</table></table><td>f",
        "ab\n\nc | d | e\n\nf",
    ),
    "layout table": (
        f"<table><td>menu<br>two<td><p>{'long ' * 60}<p>end",
        f"menu\ntwo\n{'long ' * 59}long\n\nend",
    ),
    "foreign": (
        "<svg><title>x</title><style/><text>a</text></svg> <button>b</button><button>c</button>",
        "a b c",
    ),
}


@pytest.mark.parametrize("case", LAYOUT_CASES)
def test_layout(case):
    source, expected_text = LAYOUT_CASES[case]
    assert render_page(HtmlPage(source)) == expected_text


NESTED_HTML = "<div class='a b' id=top>1 <p class=a>2 <i data-state='x, y'>3 </i></p><i lang=en>4 </i></div><i>5</i>"


@pytest.mark.parametrize(
    ("selector", "shown"),
    [
        ("p.a", "145"),
        (".a.b", "5"),
        (".a .a", "145"),
        ("#top i", "125"),
        ("DIV>i", "1235"),
        ("div > * > i", "1245"),
        ("html body > i", "1234"),
        ("[LANG]", "1235"),
        ('i[data-state="x, y"], [lang = en]', "125"),
        ("p.b, i p, [lang=fr]", "12345"),
        (
            "i:hover, p + i, :not(b, i, u), :is(:not(b), i, u), > i, div >, i[lang^=e], p ., [",
            "12345",
        ),
    ],
)
def test_css_rule_hides_only_matching_elements(selector, shown):
    assert (
        "".join(
            render_page(
                HtmlPage(f"<style>{selector} {{display: none}}</style>{NESTED_HTML}")
            ).split()
        )
        == shown
    )


def test_more_specific_css_rule_takes_precedence():
    stylesheet = "<style>#top > i {display: inline} p i {display: inline} .a.b i {display: none} i {display: none}</style>"
    assert render_page(HtmlPage(stylesheet + NESTED_HTML)).split() == ["1", "2", "4"]


def test_handles_many_css_rules_on_deeply_nested_page():
    stylesheet = "".join(f".c{i} b {{display: none}}" for i in range(5000))
    text = render_page(
        HtmlPage(
            f"<style>{stylesheet}</style>{'<div><b>x</b>' * 10_000}<div class=c77><div><b>y</b>"
        )
    )
    assert text.count("x") == 10_000 and "y" not in text


VISIBLE_TAGS = "a b br button caption dd div dl h1 li ol option p pre select table tbody td tfoot th tr ul".split()
TAG_SOUP_FRAGMENTS = [
    *(template % tag for tag in VISIBLE_TAGS for template in ("<%s>", "</%s>")),
    "<td colspan=2 rowspan=3>",
]
MALFORMED_HTML_FRAGMENTS = [
    *"</>=\"' {}&#9!-",
    *"<table <td <tr <template <svg <style <ol <li /> hidden".split(),
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TAG_SOUP_FRAGMENTS)))
def test_tag_soup_never_drops_or_duplicates_visible_text(tags):
    text = render_page(HtmlPage("".join(f"{tag} w{i} " for i, tag in enumerate(tags))))
    assert sorted(map(int, re.findall(r"w(\d+)", text))) == list(range(len(tags)))


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS)))
def test_malformed_html_never_raises(fragments):
    assert isinstance(render_page(HtmlPage("".join(fragments))), str)


@pytest.mark.parametrize(
    "part",
    [
        "<div>x",
        "<ul><li>x",
        "<b>x</p>",
        "x< ",
        "x</i>",
        "<table><td>x</table>",
        "x&#" + "9" * 110,
    ],
)
def test_handles_deeply_nested_and_long_pages(part):
    text = render_page(HtmlPage(part * 20_000))
    assert text.count("x") == 20_000 and len(text) < 1_000_000


def test_extract_text_returns_one_row_per_input_row(spark):
    page = "<title> A &amp;\nB </title><p>text"
    rows = [(1, "u", page), (1, "u", page), (None, None, None), (3, "v", "")]
    pages_df = create_small_df(
        spark, rows, "page_id long, url string, html string"
    ).withColumn("text", F.lit(0))
    assert_rows(
        extract_text(pages_df),
        [*[(1, "u", "A & B", "text")] * 2, (None, None, None, ""), (3, "v", None, "")],
    )
    assert not collect_rows(extract_text(pages_df.limit(0)))


def test_page_texts_preserves_body_words_without_shuffle(spark, small_data):
    result_df = queries.page_texts(spark, small_data)
    rows_by_page_id = collect_by_key(result_df, "page_id")
    for page in spark.read.parquet(f"{small_data}/pages.parquet").collect():
        body = html.unescape(re.sub("<[^>]*>", " ", page.html.partition("<body>")[2]))
        assert (
            re.sub(r"(?m)^- ", "", rows_by_page_id[page.page_id]["text"]).split()
            == body.split()
        )
    assert "Exchange" not in get_physical_plan(result_df)
