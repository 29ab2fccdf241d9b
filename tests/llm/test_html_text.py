import itertools
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gleanmill.llm.html_layout import render
from gleanmill.llm.html_text import render_pages
from gleanmill.llm.html_tree import parse_html
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, executed_plan


def render_html_text(html):
    return render(parse_html(html))


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<h1>Title</h1><p>one\n  two<p>three<div>four</div>five",
            "Title\n\none two\n\nthree\n\nfour\nfive",
        ),
        ("<div><div> <p>a</p> </div></div><div></div>b", "a\n\nb"),
        ("un<b>bro</b>ken <i> and </i> spaced", "unbroken and spaced"),
        ("a<br>b<br/><br>c</br>d<br><div>e</div>", "a\nb\n\nc\nd\ne"),
        ("a<pre>\n  x\n\n\ty <b>z</b></pre>b", "a\n\n  x\n\n\ty z\n\nb"),
        ("<span style='white-space: pre'>a  b</span>", "a  b"),
        (
            "a<blockquote>b<br>c</blockquote><dl><dt>d<dd>e<dt>f</dl>",
            "a\n\n  b\n  c\n\nd\n  e\nf",
        ),
        (
            "&lt;p&gt; &amp;amp; &copy &#x41;&#66;&nbsp;&nosuch;",
            "<p> &amp; © AB\xa0&nosuch;",
        ),
        ("1 < 2 <a title='x>y' href=a'b>link</a> <3", "1 < 2 link <3"),
        ("a</div></b>b</p>c", "ab\n\nc"),
        ("<h1>a<h2>b</h1>c", "a\n\nb\n\nc"),
        ("<b><p>a</b>b</p>c", "ab\n\nc"),
        (
            "<select><option>a<option>b</select><textarea><p>&lt;</textarea>",
            "a\nb\n<p><",
        ),
    ],
)
def test_renders_blocks_and_whitespace(html, text):
    assert render_html_text(html) == text


@pytest.mark.parametrize(
    "html",
    [
        "<!DOCTYPE html><head><title>The <body> tag</title><style>p{}</style><meta x=y>shown",
        '<SCRIPT>var t = "</p><!--";</Script >shown<!-- <p>no --><![if x]><?pi?><!-- open',
        "<template><p>no</template><noscript><p>no</noscript><video>no</video>shown<script>no",
        "<p hidden>no<p>shown",
        "<div style='color:red; DISPLAY : none !important'><p>no</div>shown",
        "<div style='visibility:hidden'>no <i style='visibility:visible'>shown</i></div>",
        "<details>no<summary>shown</summary><p>no</details><dialog>no</dialog>",
        "<details open><dialog open>shown</dialog></details>",
        "<table><tr hidden><td>no<tr><td hidden>no<td>shown</table>",
        "<svg><title/><desc>no</desc></svg><input hidden><img hidden>shown",
        "<font style='display:none'><p>no</font></p><p>shown",
        "<a hidden><div><i><ul><li>no</a><li style='display:inline'>shown",
        "<svg><title>no</svg><p>shown",
        "<svg><style>a {}</svg><svg><defs>no<p>shown",
        "<style>.t{display:none} [data-open]{display:block}</style><p class=t data-open>shown",
        "<style>.t{display:none} div > *{display:block}</style><div><p class=t>shown",
        "<style>.t{display:none} P[a='b c']:not(.x y){display:block}</style><p class=t>shown",
        r"<style>.t{display:none} .md\:t{display:block}</style><p class='t md:t'>shown",
        "<style>p{visibility:hidden} p b{visibility:visible}</style><p>no <b>shown</b>",
        "<p><desc>sh</desc><metadata>ow</metadata><svg><foreignObject><defs>n",
    ],
)
def test_renders_only_visible_text(html):
    assert render_html_text(html) == "shown"


@pytest.mark.parametrize(
    "html, lines",
    [
        (
            "<ul><li>a<br>b<ol start=9><li>c<li>d<li value=3>e</ol><li><li>f</ul>g",
            ["* a", "  b", "  9. c", "  10. d", "  3. e", "* f", "", "g"],
        ),
        ("<ol reversed><li><p>a<li><ul><li>b</ul></ol>", ["2. a", "", "1. * b"]),
        (
            "<table><caption>Stock<tr><th>Item<th>Count<tr><td>Nut<td align=right>7</table>end",
            ["Stock", "Item  Count", "Nut       7", "", "end"],
        ),
        (
            "<table><td rowspan=2>a<td colspan=2>a wide cell<td>z<tr><td>b<td>c<br>d<td>y</table>",
            ["a  a wide cell  z", "   b  c         y", "      d"],
        ),
        (
            "<table><tr><td>日本<td>x<tr><td>é<td>y<tr><td><td>z",
            ["日本  x", "é     y", "      z"],
        ),
        (
            "<table><tr><td>a<td><table><td>1<td>2<tr><td>33<td>4</table><td>b</tr>stray</table>",
            ["stray", "a  1   2  b", "   33  4"],
        ),
        (
            "<ul><li><table><td>a<td>b<tr><td>cc<td>d</table></ul>",
            ["* a   b", "  cc  d"],
        ),
        (
            f"<table><td>{'a' * 900}<td>x<tr><td>b<td>y",
            ["a" * 900 + "  x", "b".ljust(902) + "y"],
        ),
        ("<ul><li>x" * 300, ["  " * depth + "* x" for depth in range(300)]),
        (
            "<table><td rowspan=3>a<td rowspan=2>b<td>c<tr><td>d<tr><td>e<td>f<tr><td>g",
            ["a  b  c", "      d", "   e  f", "g"],
        ),
    ],
)
def test_renders_lists_and_tables(html, lines):
    assert render_html_text(html).split("\n") == lines


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["<{}>", "<{}>", "</{}>", "<{} colspan=2 rowspan=0/>"]),
            st.sampled_from(
                "table caption tbody tr td th ul ol li p div b a pre h1 dd svg".split()
            ),
        ),
        max_size=40,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    text = render_html_text(
        "".join(
            f"{template.format(tag)} w{n} " for n, (template, tag) in enumerate(tags)
        )
    )
    words = sorted(word for word in text.split() if word.startswith("w"))
    assert words == sorted(f"w{n}" for n in range(len(tags)))


def extract_reference_lines(tags):
    """Return the visible words per line using only an open-tag stack (no DOM or layout boxes)."""
    open_tags, lines = [], [[]]

    def close_tags_from(depth):
        visible_tags = itertools.takewhile(lambda element: not element[1], open_tags)
        if any(tag in ("div", "p") for tag, _ in list(visible_tags)[depth:]):
            lines.append([])
        del open_tags[depth:]

    for index, (template, tag) in enumerate(tags):
        depths = {name: depth for depth, (name, _) in enumerate(open_tags)}
        if template != "</{}>":
            if tag in ("div", "p") and "p" in depths:
                close_tags_from(depths["p"])
            open_tags.append((tag, "hidden" in template))
        elif tag in depths:
            last_block_depth = max(depths.get("div", -1), depths.get("p", -1))
            if tag in ("div", "p") or last_block_depth < depths[tag]:
                close_tags_from(depths[tag])
            else:
                close_tags_from(last_block_depth + 1)
                del open_tags[depths[tag]]
        if not any(is_hidden for _, is_hidden in open_tags):
            lines[-1].append(f"w{index}")
    return lines


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["<{}>", "</{}>", "</{}>", "<{} hidden>"]),
            st.sampled_from(["div", "p", "b", "font"]),
        ),
        max_size=25,
    )
)
def test_malformed_html_visibility_matches_reference_renderer(tags):
    text = render_html_text(
        "".join(
            f"{template.format(tag)} w{n} " for n, (template, tag) in enumerate(tags)
        )
    )
    lines = [line for line in extract_reference_lines(tags) if line]
    assert text.split() == sum(lines, [])
    assert all(f"{line[-1]}\n" in f"{text}\n" for line in lines)


def test_aligns_staggered_spanning_cells():
    lines = render_html_text(
        "<table>" + "<td rowspan=0 colspan=999>x<tr>" * 1500
    ).split("\n")
    assert lines == ["   " * row + "x" for row in range(1500)]


def test_deeply_nested_tables_take_linear_time():
    start = time.process_time()
    assert render_html_text("<table><td>x<br>" * 2000) == "\n\n".join("x" * 2000)
    assert time.process_time() - start < 1


def test_exceeding_max_padding_preserves_text_and_lines():
    page = parse_html("<table><td>wide<td>x<tr><td>b<td>y")
    assert render(page, max_padding=7) == "wide  x\nb     y"
    assert render(page, max_padding=6) == "wide x\nb y"


@pytest.mark.parametrize(
    "piece, n_times",
    [
        ("<ul><li>x", 20_000),
        ("<div></b>x", 20_000),
        ("<a x='", 50_000),
        ("<!--", 50_000),
        ("<table><td>x", 10_000),
        ("<b><div><i><div></b>x", 5000),
        ("<td rowspan=0 colspan=999>x<tr>", 15_000),
        ("&#" + "9" * 9000, 2),
    ],
    ids=range(8),
)
def test_pathological_html_has_bounded_output_size_and_runtime(piece, n_times):
    html = "<table>" + piece * n_times
    start = time.process_time()
    assert len(render_html_text(html)) < 20 * len(html)
    assert time.process_time() - start < 3


def test_render_pages_preserves_rows_and_columns_without_shuffle(spark):
    rows = [
        (1, "<p>a<p>b"),
        (1, "<p>a<p>b"),
        (None, None),
        (3, ""),
        (4, "<p>word" * 200_000),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    )
    pages = pages.withColumn("text", F.lit("old"))
    rendered = render_pages(pages)
    assert rendered.columns == pages.columns
    assert_same_rows(
        rendered.select("page_id", "text"),
        [
            (1, "a\n\nb"),
            (1, "a\n\nb"),
            (None, ""),
            (3, ""),
            (4, "\n\n".join(["word"] * 200_000)),
        ],
    )
    assert "Exchange" not in executed_plan(rendered.filter("page_id = 1"))
    assert render_pages(pages.limit(0)).collect() == []


@pytest.mark.parametrize(
    "sheet, is_shown",
    [
        (".ad { display: none }", False),
        ("h1, SPAN#top { color: red; visibility: hidden }", False),
        ("@import 'a{.css'; /* } */ .wide { display: none", False),
        (".Ad, p.ad, #ad, div .ad { display: none }", True),
        (".ad { display: none } .wide { display: inline }", True),
        ("#top { display: none } span.ad { display: inline }", False),
        ("span { display: none ! important } #top { display: inline }", False),
        ("@media print { .ad { display: none } }", True),
        ("@media print { b { display: none } } .ad { display: none }", False),
        (
            ".ad { display: none } @media (min-width: 40em) { .wide { display: inline } }",
            True,
        ),
        (".ad { display: none } .open > .ad { display: inline }", True),
    ],
)
def test_stylesheets_hide_only_unambiguously_hidden_elements(sheet, is_shown):
    page = f'a <span id=top class="ad wide">b</span><style>{sheet}</style>'
    assert render(parse_html(page)) == ("a b" if is_shown else "a")


@pytest.mark.parametrize(
    "page, text",
    [
        ("<style>b { display: none }</style><b style='display: inline'>a</b>", "a"),
        (
            "<style>b { display: none !important }</style><b style='display: inline'>a</b>",
            "",
        ),
        ("<style>body { display: none; visibility: hidden }</style>a", "a"),
        ("<style media=print>b { display: none }</style><b>a</b>", "a"),
        ("<template><style>b { display: none }</style></template><b>a</b>", "a"),
        (
            "<style>b { display: block; white-space: pre }</style>a<b>c  d</b>",
            "a\nc  d",
        ),
    ],
)
def test_style_precedence_and_applicability(page, text):
    assert render(parse_html(page)) == text


def test_many_rules_and_elements_take_linear_time():
    rules = "".join(f".c{i}, i {{ display: inline }}" for i in range(20_000))
    page = f"<style>{rules}{'{' * 50_000}</style>" + "<i class=c7>a</i>" * 20_000
    assert render(parse_html(page)) == "a" * 20_000
