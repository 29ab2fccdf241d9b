"""Tests for HTML and URL functions, using synthetic malformed pages."""

import html
import random
from html.entities import html5

import pytest
from pyspark.sql import functions as F

from gleanmill.functions import markup, urls
from gleanmill.functions.entities import decode_entities
from tests.markup_model import Page

FRAGMENTS = [
    "<!DOCTYPE html>",
    "<p>",
    "</P>",
    "<br/>",
    "word",
    " дом\n",
    " 1 < 2 > 0 ",
    "&amp;lt;",
    "&nbsp;",
    "&#8212;",
    " & ",
    "<TITLE> A &amp;\n b </TITLE>",
    "<title></title>",
    "<!-- <a href='/no'> <title>no</title> <script> -->",
    "<script>var a = \"</p><a href='/no'></style>\";</script>",
    "<style media='a>b'>td>b {}</STYLE >",
    '<a href=" /a?x=1&amp;y=2 ">',
    "<A class=x HREF='b.html'>",
    "<a href=/c/d>",
    '<a data-href="/no" title="href=/no >" href = "">',
    '<a href="/first" href="/second">',
    '<a name="end">',
    '<abbr href="/no">',
    "<img alt=\"<a href='/no'> <!--\">",
]


def test_page_extraction_matches_reference_parser(evaluate):
    rng = random.Random(2)
    pages = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 9))) for _ in range(2000)]

    def extract_content(value):
        return F.struct(
            markup.page_title(value),
            markup.page_text(value),
            markup.link_addresses(value),
        )

    for source, actual in zip(pages, evaluate(extract_content, pages)):
        page = Page(source)
        assert tuple(actual) == (page.title, page.text, page.addresses), source


def test_unclosed_markup_extends_to_end_of_input(check):
    cases = {
        "a<script>b<p>c": "a",
        "a<!-- b<p>c": "a",
        "a<p class=": "a",
        "a<": "a<",
        None: None,
    }
    check(markup.page_text, cases)


def test_unclosed_title_excludes_body(check):
    check(markup.page_title, {"<title>a</head><body>b": "a"})
    check(markup.page_text, {"<title>a<body>b": "b"})


def test_closed_title_preserves_embedded_tags(check):
    page = "<title>The <body> tag</title><p>t"
    check(
        markup.page_title,
        {page: "The <body> tag", "<title></head><title></title>": "</head><title>"},
    )
    check(
        markup.page_text,
        {page: "t", "<title>a<body>b" * 20_000: " ".join("b" * 20_000)},
    )


def test_every_entity_is_decoded_once(evaluate):
    texts = [f"a&{name} b" for name in html5]
    texts += [
        "&#x1F33F;&#1076&#150;&#0;&#xD800;&#99999999999;&#xFEFF;&#x0000041;",
        "&amp;amp;",
    ]
    texts += ["&unknown; &notit; && &; &#; &#x; &", ""]
    assert evaluate(decode_entities, texts) == [html.unescape(text) for text in texts]


def test_url_parameters_are_not_decoded_as_entities(check):
    check(
        markup.link_addresses,
        {"<a href='?a&copy=1&region=2&amp'>": ["?a&copy=1&region=2&"]},
    )


def offer_cells(value):
    rows = markup.table_rows(value, "offers")
    return F.transform(rows, lambda row: F.transform(row, markup.cell_text))


def test_table_rows(check):
    cases = {
        "<table class=offers><tr><td> a <td><b>1</b>&nbsp;0<tr><th>h<td></table>": [
            ["a", "1\xa00"],
            [""],
        ],
        "<TABLE id='x' CLASS='offers'><tbody><TR><TD title='<td>'>a</TD> stray <td>1 < 2": [
            ["a", "1 < 2"]
        ],
        '<table class="offers"><td>a<!-- <td>no --><script>"<tr>"</script>b</table><td>no': [
            ["ab"]
        ],
        '<table><tr><td><table class="offers"><tr><td>a</table><td>no</table>': [["a"]],
        '<table class="offers"><tr><td>a<table><tr><td>b<td>c</table>d<td>e</table>': [
            ["abcd", "e"]
        ],
        '<table class="offers"><tr><td>a</td></tr><table class="hours"><tr><td>no': [
            ["a"]
        ],
        "<table class=offers><td>a</table><table class=offers><td>b</table>": [
            ["a"],
            ["b"],
        ],
        '<table class="offers-old"><td>no</table><table data-class="offers"><td>no': [],
        '<!-- <table class="offers"><td>no</table> -->': [],
    }
    check(offer_cells, cases)


@pytest.mark.parametrize("depth", [1, 13, 200, 20_000])
def test_extracts_all_rows_regardless_of_nesting_depth(evaluate, depth):
    nested = "<table><tr><td>" * depth + "x" + "</td></tr></table>" * depth
    page = f"<table class=offers><tr><td>A{nested}<td>1<tr><td>B<tr><td>C</table><td>no"
    assert evaluate(offer_cells, [page]) == [[["Ax", "1"], ["B"], ["C"]]]


def test_nested_matching_table_adds_rows_in_document_order(check):
    inner = "<table class=offers><tr><td>I<tr><td>J</table>"
    cases = {
        f"<table class=offers><tr><td>A<tr><td>b{inner}c<td>d<tr><td>E</table>": [
            ["A"],
            ["bIJc", "d"],
            ["I"],
            ["J"],
            ["E"],
        ],
        f"</table></table><table class=offers><td>a<table><td>b{inner}": [
            ["ab"],
            ["I"],
            ["J"],
        ],
    }
    check(offer_cells, cases)


def test_many_unclosed_tables_yield_separate_rows(evaluate):
    assert evaluate(offer_cells, ["<table class=offers><td>a" * 20_000]) == [
        [["a"]] * 20_000
    ]


def test_long_pages_are_not_truncated(evaluate):
    rows = "<tr><td><a href=/x>a&amp;</a><td>b" * 20_000
    page = f"<table class=offers>{rows}<title>t</title>"

    def summarize_page(value):
        return F.struct(
            F.size(offer_cells(value)),
            F.size(markup.link_addresses(value)),
            F.length(markup.page_text(value)),
            markup.page_title(value),
        )

    assert tuple(evaluate(summarize_page, [page])[0]) == (
        20_000,
        20_000,
        5 * 20_000 - 1,
        "t",
    )


def test_resolve_url_matches_rfc_3986_examples(check):
    cases = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g": "http://a/b/c/g",
        "g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q",
        "g;x?y#s": "http://a/b/c/g;x?y",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../..": "http://a/",
        "../../../g": "http://a/g",
        "/./g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g#s/../x": "http://a/b/c/g",
        "http:g": "http:g",
    }
    check(lambda v: urls.resolve_url(F.lit("http://a/b/c/d;p?q"), v), cases)


def test_resolve_url_applies_no_extra_normalization(check):
    cases = {
        "x//y": "https://h/x//y",
        "HTTP://H:80/%7e/../A?": "HTTP://H:80/A?",
        "": "https://h?a/b",
    }
    check(lambda v: urls.resolve_url(F.lit("https://h?a/b#f"), v), cases)


def test_hosts(check):
    check(
        urls.host,
        {"http://me@Shop.Example:81/a@b": "shop.example", "http://[::1]/": "[::1]"},
    )
    invalid = ["mailto:a@b", "http:g", "https://", "http://[broken/", "ftp://h/"]
    check(urls.is_web_address, {"HTTPS://h": True} | dict.fromkeys(invalid, False))
