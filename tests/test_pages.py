"""Tests for HTML text extraction, whitespace normalization and the minimum length filter."""

import random
import sys
from html.parser import HTMLParser

from sitevec.functions.text import collapse_whitespace, has_word
from sitevec.operators.pages import extract_text, filter_min_text
from tests.support import evaluate_column, collect_tuples

# Synthetic pages, several of them intentionally malformed.
EXPECTED_TEXT_BY_HTML = {
    None: "",
    '<title>T</title><script>x="</p>"</script><!-- c -->a<b>b</b>&amp;': "T a b &",
    "<!DOCTYPE html><nav>n</nav><noscript>s</noscript><footer>f": "n s f",
    "a<SCRIPT type='x'>1 < 2</ScRiPt >b<STYLE>p > q {}</style>c": "a b c",
    "<img alt=\"a > b\" title='>'>x<a href=it's>y": "x y",
    "3 < 5 <3 a<é <": "3 < 5 <3 a<é <",
    "&amp;lt; &amp &copy2 &#8217;&#x20AC;&#150; &nosuch; &lt;b&gt;": "&lt; & ©2 ’€– &nosuch; <b>",
    "a&nbsp;\u2003\x1fb\u200bc": "a b\u200bc",
    "a<template><p>x<template>y</template>z</TEMPLATE>b</template>c": "a b c",
    "a<template><script>'</template>'</script>x</template>b &lt;template>": "a b <template>",
    "a<!-- <script> -->b<scripts>c</scripts><script/>d": "a b c",
    "<script src=x/>var a=1;</script>b": "b",
    "<a href=/x?q='y>one</a> it's <b>two</b>": "one it's two",
    "a&#11;b&#x1C;c&#1;&#38;lt;&#0;": "a b c\x01&lt;\ufffd",
    f"&#{'9' * 5000};&#{'0' * 5000}65;": "\ufffdA",
    "&am<b></b>p;": "&am p;",
    "a<script>never closed": "a",
    "a<template>never closed": "a",
    "a<!-- never closed": "a",
}


class TextNodeParser(HTMLParser):
    def __init__(self, page):
        super().__init__()
        self.pieces, self.hidden = [], 0
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.hidden += tag in ("script", "style", "template")
        self.pieces.append(" ")

    def handle_endtag(self, tag):
        self.hidden = max(0, self.hidden - (tag in ("script", "style", "template")))
        self.pieces.append(" ")

    def handle_comment(self, data):
        self.pieces.append(" ")

    def handle_data(self, data):
        self.pieces.append("" if self.hidden else data)


def extract_page_texts(spark, pages):
    df = spark.createDataFrame(list(enumerate(pages)), "n int, html string")
    return [text for _, text in collect_tuples(extract_text(df))]


def test_extracts_expected_text_from_known_pages(spark):
    assert extract_page_texts(spark, EXPECTED_TEXT_BY_HTML) == list(
        EXPECTED_TEXT_BY_HTML.values()
    )


def test_extraction_matches_html_parser_on_random_pages(spark):
    fragments = [
        "a",
        "é ",
        " < ",
        "&lt;",
        "&amp ",
        "&nbsp;",
        "<p>",
        "</p>",
        "<br/>",
        "<a b='>' c>",
    ]
    fragments += ["<!-- > -->", "<script>a<b></script>", "<style>x</style>"]
    fragments += ["<template>", "</template>"]
    pages = [
        "".join(random.Random(seed).choices(fragments, k=20)) for seed in range(500)
    ]
    expected = [
        " ".join("".join(TextNodeParser(page).pieces).split()) for page in pages
    ]
    assert extract_page_texts(spark, pages) == expected


def test_large_pages_are_not_truncated(spark):
    page = f"<p {'a=b ' * 200_000}><script>{'<x' * 500_000}</script>{'word<br>' * 300_000}end"
    assert extract_page_texts(spark, [page]) == ["word " * 300_000 + "end"]


def test_whitespace_handling_matches_python_str_split(spark):
    text = (
        "x".join(chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c <= 0xDFFF)
        + " \n"
    )
    assert evaluate_column(spark, collapse_whitespace, [text, None]) == [
        " ".join(text.split()),
        None,
    ]
    assert evaluate_column(spark, has_word, ["\u200b", "\u00a0\x1c", ""]) == [
        True,
        False,
        False,
    ]


def test_length_filter_counts_code_points_after_collapsing_whitespace(spark):
    texts = [None, "x" * 99, "x" * 100, "😀" * 50, f"  {'x' * 97}   x "]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, scraped_text string")
    assert collect_tuples(filter_min_text(df), "n", "text_chars") == [(2, 100)]
