"""Test visible text extraction on synthetic HTML pages with hand-written expected output."""

import random

import pytest

from gridcast.llm.html_text import extract_text

PAGES = {
    "null": (None, ""),
    "empty": ("", ""),
    "plain": ("1 < 2 &amp; 3 &gt; 2 &copy &#x41;&#000000000066;", "1 < 2 & 3 > 2 © AB"),
    "blanks": ("<p> a \n\t<b> b</b>c <i></i> d&nbsp;</p>", "a bc d "),
    "blocks": ("<h1>T</h1><p>a<p>b<div>c</div><div>d</div>e", "T\n\na\n\nb\n\nc\nd\ne"),
    "breaks": ("<p>a<br>b<br><br>c<br></p><p>d</br>e", "a\nb\n\nc\n\nd\ne"),
    "stray ends": ("a</p>b</div></td>c", "a\n\nbc"),
    "open bold": ("<p><b>a<br><p>b</p><footer>c", "a\n\nb\n\nc"),
    "misnested": ("<b>a<p>b</b>c</p>d", "a\n\nbc\n\nd"),
    "head": (
        "<title>t</title><style>p{}</style><script>x='</p>'</script>a<!-- <p>b -->c",
        "ac",
    ),
    "quoted bracket": ("<a title='a > b' href=x>link</a>", "link"),
    "cut off": ("a<p>b<a href='x", "a\n\nb"),
    "hidden": (
        "a<p hidden>b<p style='color:red; DISPLAY: none'>c</p><template><p>d</template>e",
        "ae",
    ),
    "visibility": (
        "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b>c</div>",
        "b",
    ),
    "style sheet": (
        "<style>/* p{display:none} */ .ad, P#x{color:red; display:none} i{display:block}</style>"
        "a<div class='top ad'>b</div><p id=x>c</p><b id=x class=AD>d</b><i>e</i>",
        "ad\ne",
    ),
    "cascade": (
        "<style>#x{display:block} .a.b{display:block} .a{display:none} .c{display:none!important}"
        ".d{display:none} .d{display:block}</style><p class=a id=x>a<p class='a b'>b<p class=a>c"
        "<p class=a style=display:block>d<p class=c style=display:block>e<p class=d>f",
        "a\n\nb\n\nd\n\nf",
    ),
    "combinators": (
        "<nav><b>a</b><u><b>b</b><i>c</i></u></nav><i>d</i>"
        "<style>nav>b, html body nav i{display:none}</style>",
        "b\nd",
    ),
    "rules that do not hold": (
        "<style>@import 'x'; @media print{p{display:none}} p:hover, body{display:none}"
        "b{content:'}'} @media screen{i{display:none}} :not(u, p, s){display:none}</style>"
        "<style media=print>p{display:none}</style>"
        "<template><style>p{display:none}</style></template><p>a<i>b</i>",
        "a",
    ),
    "large style sheet": (
        "<style>"
        + "".join(f".c{i} b{{display:none}}" for i in range(20_000))
        + "</style>"
        + "".join(f"<i class=c{i}>a<b>b</b></i>" for i in range(20_000)),
        "a" * 20_000,
    ),
    "details": (
        "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>",
        "a\nc",
    ),
    "display": (
        "a<i style='display:block'>b</i><p style='display:inline'>c</p>d",
        "a\nb\ncd",
    ),
    "drawing": ("<svg><title/><desc>a</desc><text>b</text></svg>c", "bc"),
    "preformatted": ("a<pre>\n  b   c\n\n d\n</pre>e", "a\n\n  b   c\n\n d\n\ne"),
    "lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li>d<li value=3>e</ol><li><li>f</ul>g",
        "* a\n  9. b\n     c\n  10. d\n  3. e\n* f\n\ng",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>",
        "a\n    b\nc\n\n    d",
    ),
    "table": (
        "<table><caption>Load</caption><tr><th>zone<th>MW<tr><td>DE<td>1200<tr><td>日本<td>7</table>",
        "Load\nzone  MW\nDE    1200\n日本  7",
    ),
    "spans": (
        "<table><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<br>d<td>y</table>",
        "a  wide cell  z\n   b  c       y\n      d",
    ),
    "row groups": (
        "<table>stray<tfoot><tr><td>c<tbody><tr hidden><td>x<tr><td><td>b<thead><td>a</table>",
        "stray\n\na\n   b\nc",
    ),
    "nested tables": (
        "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>",
        "a  b   c  f\n   dd  e",
    ),
    "deep": ("<div><span>" * 3000 + "a", "a"),
    "deep tables": ("<table><td>" * 500 + "a", "a"),
    "deep hidden": ("<div>" * 200 + "a<div hidden><p>x</p></div>b", "ab"),
    "deep cells": ("<font>" * 200 + "<table><td><b>a</b><td>b<td>c</table>", "a  b  c"),
    "deep inside hidden": (
        "<div hidden>" + "<div>" * 3000 + "</div>" * 3000 + "x</div>a",
        "a",
    ),
    "deep rows": ("<table><td>a<td>" * 2000, "  ".join("a" * 2000)),
    "deep stray ends": ("<p><button>" + "<div>" * 50_000 + "</i>" * 50_000 + "a", "a"),
    "long": ("<p>a" * 100_000, "\n\n".join("a" * 100_000)),
}


@pytest.fixture(scope="module")
def rendered(spark):
    pages = [(name, html) for name, (html, _) in PAGES.items()]
    rows = extract_text(
        spark.createDataFrame(pages, "name string, html string")
    ).collect()
    return {row.name: row for row in rows}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_expected_text(rendered, name):
    assert rendered[name].text == PAGES[name][1]


@pytest.mark.parametrize("unclosed", ["<section>", "<font>"])
def test_deeply_nested_unclosed_tags_do_not_change_text(spark, unclosed):
    pages = [
        (name, unclosed * 3000 + html) for name, (html, _) in PAGES.items() if html
    ]
    rows = extract_text(
        spark.createDataFrame(pages, "name string, html string")
    ).collect()
    assert [row.name for row in rows if row.text != PAGES[row.name][1]] == []


def test_extracts_title_into_separate_column(rendered):
    assert (rendered["head"].title, rendered["plain"].title) == ("t", None)


def test_preserves_visible_words_in_malformed_html(spark):
    tags = "p div b a ul ol li table tr td th tbody caption h1 h2 pre dl dd br span button".split()
    rng, pages = random.Random(0), []
    for _ in range(2000):
        random_tags = [
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}>" for _ in range(40)
        ]
        pages.append(("".join(f"{tag} w{i} " for i, tag in enumerate(random_tags)),))
    for row in extract_text(spark.createDataFrame(pages, "html string")).collect():
        words = sorted(word for word in row.text.split() if word.startswith("w"))
        assert words == sorted(f"w{i}" for i in range(40)), row.html


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    pages = spark.createDataFrame(
        [(None, "<p>a", 7)] * 2, "page_id long, html string, text int"
    )
    assert [(row.page_id, row.text) for row in extract_text(pages).collect()] == [
        (None, "a")
    ] * 2
    assert extract_text(pages.limit(0)).collect() == []
