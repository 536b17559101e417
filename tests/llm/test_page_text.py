"""Visible text of small made-up pages."""

import pytest

from surveyframe.llm.page_text import extract_pages, page_layout


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        ("plain < text & more", "plain < text & more"),
        ("<p>One<p>Two <b>bold</b>", "One\n\nTwo bold"),
        ("<title>T</title><body>a<script>if (a < b) x('</p>')</script>b", "ab"),
        ("<div>a</div><div hidden>b</div><div style='display: none'>c<p>d</p></div><div>e</div>", "a\ne"),
        ("<ul><li>a<li>b<ol><li>c</ol></ul>", "- a\n- b\n 1. c"),
        ("<table><tr><th>name<th>n<tr><td>longer<td>2</table>", "name    n\nlonger  2"),
        ("<pre>a\n  b</pre>c", "a\n  b\n\nc"),
        ("a<br>b</i></div>c<!-- x > y -->d", "a\nbcd"),
        ("&lt;b&gt; &eacute;&#8212;", "<b> é—"),
        ("<ul><li>a<ul><li>b</ul></ul>", "- a\n  - b"),
        ("<article data-title='10 hidden gems'><a title=\"the hidden valley\">a</a></article>", "a"),
        ("<div class='menu hidden md:block'>a</div><div data-style='display:none'>b</div>", "a\nb"),
        ("<p HIDDEN>a</p><p hidden=''>b</p><p style=\"color:red; Visibility : hidden\">c</p><p style=display:none>d</p>e", "e"),
        ("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds", "so x=2 holds"),
        ("<svg><title>t</title><desc>d</desc><text>a</text><text>b</text></svg>", "a b"),
        ("<div>a<svg/>b<math/>c<svg><title/><desc/><path d='M0'/></svg>d</div>", "abcd"),
        ("<p>say <textarea>\n<b> &amp;\n  c</textarea></p>", "say <b> &\n  c"),
        ("<p>pick <select><option>a<option selected>b</select> now</p>", "pick\na\nb\nnow"),
    ],
)
def test_layout(page, text):
    assert page_layout(page) == text


def test_deep_and_broken_pages_end():
    assert page_layout("<div>" * 50_000 + "x") == "x"
    assert page_layout("<a " * 50_000) is not None
    assert page_layout("<a " + "hidden" * 50_000 + " = " * 50_000 + ">x") == "x"


def test_long_tables_and_lists_stay_in_proportion():
    def table(rows):
        return "<table><tr><td>" + "word " * rows + "<td>x</tr>" + "<tr><td>a<td>b</tr>" * rows + "</table>"

    assert len(page_layout(table(8_000))) < 2.1 * len(page_layout(table(4_000)))
    assert page_layout("<table><tr><td>a<td>b</tr><tr><td>ccc<td>d</tr></table>") == "a    b\nccc  d"
    deep = page_layout("<div>" * 20_000 + "<ul>" + "<li><div>x" * 20_000)
    assert deep.count("x") == 20_000


def test_odd_rows(spark):
    rows = [(1, None, None, "x"), (2, "u", "<p>a", "x"), (2, "u", "<p>a", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(r.text for r in extract_pages(pages).collect()) == ["", "a", "a"]
    assert extract_pages(pages.limit(0)).count() == 0
